"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Compute each document's signature in a single scan. Documents with identical shingle sets collapse to one node.
2. Index every signature chunk under one key per mask of allowed mismatches. Two signatures within the index's
   radius are guaranteed to share a key, so linking signatures within each key's bucket puts every such pair in
   the same candidate class.
3. Verify links within each class against the full shingle sets, and build the groups from verified links only.

Text is shuffled for comparison only for documents that have a candidate match, and pairs are never materialized.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, unique_column_name
from tablewright.llm.components import connected_components
from tablewright.llm.linking import find_spanning_links
from tablewright.llm.shingles import (
    SignatureIndex,
    shingle_sets,
    build_jaccard_predicate,
)
from tablewright.llm.texts import chunks, map_texts, sanitize_text
from tablewright.plans.joins import flag_members, lookup_join
from tablewright.plans.tasks import Columns, map_batches
from tablewright.plans.workspace import checkpoint, partitions_for, stored

# Average block size within a bucket or class. A task compares at most two blocks at a time.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 400_000
# Above this size, pruning a group first is cheaper than comparing all its members. The result is the same.
CROWD_DOCUMENTS = 16_384

_CAN_LINK = "n_shingles > 0 AND row.id IS NOT NULL"


def _row_key(key: str, text: str) -> Column:
    """Build a composite key that distinguishes rows with the same id but different text."""
    return F.struct(
        named(key).cast("long").alias("id"),
        F.xxhash64(sanitize_text(text)).alias("text"),
    )


def _compute_sketches(
    docs: DataFrame, width: int, index: SignatureIndex, key: str, text: str
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts.to_pylist(), width)
        return [
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [len(shingles) for shingles in sets],
            index.signatures(sets),
        ]

    sketch_col = map_texts(
        docs,
        sketch_batch,
        "set_digest binary, n_shingles long, signature array<long>",
        sanitize_text(text),
    )
    return docs.select(
        _row_key(key, text).alias("row"), sketch_col.alias("sketch")
    ).select("row", "sketch.*")


def find_candidate_buckets(signatures: DataFrame, index: SignatureIndex) -> DataFrame:
    """Return (``group``, ``id``) rows such that any two ids with signatures within the radius share a group."""
    # Each signature explodes into dozens of keys, so partitions sized by input bytes would be far too large.
    num_partitions = partitions_for(
        signatures.sparkSession, signatures.count(), fewest_rows=1000, most_rows=20_000
    )
    entries = signatures.repartition(num_partitions, "id").select(
        "id", F.posexplode("signature").alias("place", "chunk")
    )
    entries = entries.withColumn(
        "mask", F.explode(F.array(*(F.lit(mask).cast("long") for mask in index.masks)))
    )
    entries = entries.select(
        F.xxhash64("place", "mask", F.col("chunk").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        "id",
    )

    # Near-duplicates share dozens of buckets. Merge buckets with the same minimum id into one group,
    # so that each signature is shuffled and compared a few times instead of once per bucket.
    id_ranges = entries.groupBy("bucket").agg(
        F.min("id").alias("group"), F.max("id").alias("last")
    )
    buckets = stored(id_ranges.filter("group != last").drop("last"), "buckets")
    return stored(
        lookup_join(entries, buckets, ["bucket"], "inner")
        .select("group", "id")
        .distinct(),
        "members",
    )


def _with_block_counts(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Add each group's ``size`` and number of ``blocks``, given the fraction of a block that each member occupies."""
    clamped_fraction = F.least(
        F.greatest(block_fraction, F.lit(1 / BLOCK_DOCUMENTS)), F.lit(0.5)
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum(clamped_fraction)).alias("blocks")
    )
    return lookup_join(members, stored(sizes, "sizes"), ["group"])


def hamming_classes(
    members: DataFrame, signatures: DataFrame, index: SignatureIndex
) -> DataFrame:
    """Return the ``component`` of each ``id`` whose signature is within the radius of another in one of its groups."""
    payloads = signatures.selectExpr("id", "signature AS payload")
    members = _with_block_counts(members, F.lit(0)).join(payloads, "id")
    return connected_components(find_spanning_links(members, index.within_radius))


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``%.

    Words are split on ASCII whitespace, and A-Z is folded to a-z. A text with fewer than ``width`` words forms one
    shingle. Rows with a null ``key``, null text or no words are never linked.
    Rows with the same key but different text are evaluated separately. Empty input produces an empty result.
    """

    width: int = 5
    percent: int = 75
    index: SignatureIndex = SignatureIndex()
    key: str = "doc_id"
    text: str = "text"

    def _sets(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        for chunk in chunks(pa.array(texts, pa.large_string())):
            yield from shingle_sets(texts[chunk], self.width)

    def _with_texts(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        texts = docs.select(
            _row_key(self.key, self.text).alias("row"),
            sanitize_text(self.text).alias("payload"),
        )
        return lookup_join(
            texts, stored(candidates, "candidates"), ["row"], "inner"
        ).distinct()

    def _without_loners(
        self, docs: DataFrame, sets: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Prune members of oversized groups that provably have no link within any of those groups.

        Boilerplate creates large groups of otherwise unrelated documents, and comparing them all would be quadratic.
        A document cannot be linked if over ``100 - percent``% of its shingles are unique to it across those groups.
        """

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            for node_id, hashes in zip(
                batch["id"].to_pylist(), self._sets(batch["payload"].to_pylist())
            ):
                yield [np.full(len(hashes), node_id), hashes.view(np.int64)]

        large_groups = (
            members.groupBy("group").count().filter(F.col("count") > CROWD_DOCUMENTS)
        )
        if not large_groups.count():
            return members
        large_groups = checkpoint(large_groups.select("group"))
        large_group_sets = sets.join(
            lookup_join(members, large_groups, ["group"], "inner"), "id", "left_semi"
        )
        shingles = map_batches(
            self._with_texts(docs, large_group_sets.select("id", "row")),
            explode_shingles,
            "id long, shingle long",
        )
        unique_shingles = (
            shingles.groupBy("shingle")
            .agg(F.min("id").alias("id"), F.max("id").alias("last"))
            .filter("id = last")
        )
        unique_counts = (
            unique_shingles.groupBy("id")
            .count()
            .join(sets.select("id", "n_shingles"), "id")
        )
        isolated_ids = checkpoint(
            unique_counts.filter(
                f"100 * count > {100 - self.percent} * n_shingles"
            ).select("id")
        )
        flagged = flag_members(
            flag_members(members, ["group"], large_groups, "crowded"),
            ["id"],
            isolated_ids,
            "alone",
        )
        return stored(
            flagged.filter("NOT (crowded AND alone)").select("group", "id"), "members"
        )

    def _confirmed(
        self, docs: DataFrame, sets: DataFrame, classes: DataFrame
    ) -> DataFrame:
        """Return the connected components of the links verified against the full shingle sets."""

        def build_predicate(texts: Sequence[str]) -> Callable:
            return build_jaccard_predicate(list(self._sets(texts)), self.percent)

        candidates = lookup_join(
            sets.select("id", "row", "n_shingles"),
            classes.toDF("id", "group"),
            ["id"],
            "inner",
        )
        members = self._with_texts(
            docs, _with_block_counts(candidates, F.col("n_shingles") / BLOCK_SHINGLES)
        )
        return connected_components(find_spanning_links(members, build_predicate))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        sketches = stored(
            _compute_sketches(docs, self.width, self.index, self.key, self.text),
            "sketches",
        )
        representative = F.min(F.struct("row", "n_shingles", "signature")).alias(
            "first"
        )
        sets = (
            sketches.filter(_CAN_LINK)
            .groupBy("set_digest")
            .agg(representative, F.count("*").alias("copies"))
        )
        # Materialize the generated graph node ids to keep them stable. Results do not depend on their values.
        sets = sets.select(
            F.monotonically_increasing_id().alias("id"),
            "set_digest",
            "first.*",
            "copies",
        )
        sets = stored(sets, "shingle-sets")

        members = self._without_loners(
            docs, sets, find_candidate_buckets(sets, self.index)
        )
        components = self._confirmed(
            docs, sets, hamming_classes(members, sets, self.index)
        )
        grouped = lookup_join(sets, components, ["id"]).filter(
            "component IS NOT NULL OR copies > 1"
        )
        grouped = grouped.select(
            "set_digest", F.coalesce("component", "id").alias("component"), "row.id"
        )
        canonical_ids = checkpoint(
            grouped.groupBy("component").agg(F.min("id").alias("leader"))
        )
        canonical_ids = checkpoint(
            lookup_join(grouped, canonical_ids, ["component"]).select(
                "set_digest", "leader"
            )
        )
        doc_id = F.col("row.id")
        component = F.when(doc_id.isNotNull(), F.coalesce("leader", doc_id))
        result_cols = [
            component.alias("component_id"),
            component.eqNullSafe(doc_id).alias("kept"),
        ]
        return lookup_join(sketches, canonical_ids, ["set_digest"]).select(
            "row", "n_shingles", *result_cols
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return only each row's key, ``n_shingles``, ``component_id`` (its group's smallest key) and ``kept``."""
        return (
            self._grouped(docs)
            .withColumn("row", F.col("row.id"))
            .withColumnRenamed("row", self.key)
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the rows with each group's smallest key as is. Repeated rows are kept once."""
        grouped = self._grouped(docs).filter(_CAN_LINK)
        join_key = unique_column_name("row", docs)
        duplicates = (
            grouped.groupBy(F.col("row").alias(join_key), "kept")
            .count()
            .filter("NOT kept OR count > 1")
        )
        duplicates = stored(duplicates, "duplicates")
        keyed_docs = docs.withColumn(join_key, _row_key(self.key, self.text))
        deduplicated = lookup_join(
            keyed_docs, duplicates.select(join_key), [join_key], "left_anti"
        )
        repeated = duplicates.filter("kept")
        if not repeated.isEmpty():
            representatives = lookup_join(
                keyed_docs, repeated.select(join_key), [join_key], "inner"
            ).dropDuplicates([join_key])
            deduplicated = deduplicated.unionByName(representatives)
        return deduplicated.drop(join_key)

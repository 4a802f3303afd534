"""Distributed inference for forests of any size."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_sum, safe_divide
from tablewright.ml.base import Fitted, argmax_class
from tablewright.ml.trees.binning import Binning
from tablewright.ml.trees.bundles import Bundle, Parcel, UpperNodes, build_row_blocks
from tablewright.ml.trees.gini import TreeSet
from tablewright.ml.trees.nodes import Nodes
from tablewright.plans.tasks import (
    map_arrays,
    map_batches,
    map_groups,
    meet,
    serialize,
    deserialize_column,
)
from tablewright.plans.workspace import checkpoint, remove_checkpoint

BROADCAST_FOREST_BYTES = 128 << 20
# Approximate maximum number of votes per row block during scoring, across all trees and prunings.
BLOCK_VOTES = 10_000_000

_PAIRS_AT_ONCE = 200_000
# Number of rows in a parcel that take as much space as one feature row.
_PACKED_ROWS = 8
_TALLY = "block int, row_ids binary, votes binary"


class Pruning(NamedTuple):
    """A sub-forest of a trained forest: its first ``trees`` trees, as if trained with stricter stopping criteria."""

    trees: int
    max_depth: float = math.inf
    min_split: int = 2


class Ballot(NamedTuple):
    """Vote lookup table with each node's ``tree`` index and, per pruning, its class probabilities (``shares``).

    Prunings that truncate the trees identically share one array object, so their votes are computed only once.
    """

    prunings: Sequence[Pruning]
    tree: np.ndarray
    shares: list[np.ndarray]

    @classmethod
    def of(
        cls,
        tree_set: TreeSet,
        prunings: Sequence[Pruning],
        root_lookup: "Ballot | None" = None,
    ) -> "Ballot":
        """Build the lookup table. Subtrees inherit from ``root_lookup``, since a pruning may stop above their roots."""
        get_stops = cache(tree_set.stops)
        node_probs = tree_set.shares()
        pruned_probs = []
        probs_cache = {}
        for index, pruning in enumerate(prunings):
            limits = min(pruning.max_depth, tree_set.depth.max()), pruning.min_split
            inherited = root_lookup.shares[index] if root_lookup else node_probs[:0]
            if (key := (limits, inherited.tobytes())) not in probs_cache:
                node_probs[: len(inherited)] = inherited
                probs_cache[key] = node_probs.take(get_stops(*limits), axis=0)
            pruned_probs.append(probs_cache[key])
        return cls(
            prunings,
            root_lookup.tree[tree_set.roots()] if root_lookup else tree_set.roots(),
            pruned_probs,
        )

    def take(self, nodes: np.ndarray) -> "Ballot":
        return Ballot(
            self.prunings, self.tree[nodes], [probs[nodes] for probs in self.shares]
        )

    def distinct(self) -> tuple["Ballot", np.ndarray]:
        """Deduplicate prunings with identical votes and map each original vote column to its deduplicated column."""
        groups = defaultdict(list)
        num_classes = self.shares[0].shape[1]
        for index, (pruning, probs) in enumerate(zip(self.prunings, self.shares)):
            num_active = np.count_nonzero(self.tree < pruning.trees)
            groups[(num_active, id(probs)) if num_active else None].append(index)
        columns = np.empty((len(self.shares), num_classes), np.intp)
        first_ids = [group[0] for group in groups.values()]
        for group_id, indexes in enumerate(groups.values()):
            columns[indexes] = group_id * num_classes + np.arange(num_classes)
        prunings, probs = (
            [values[i] for i in first_ids] for values in (self.prunings, self.shares)
        )
        return Ballot(prunings, self.tree, probs), columns.ravel()

    def votes(self, row_count: int, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Sum the class probabilities of the leaves each row reached, with columns ordered by pruning, then class."""
        num_classes = self.shares[0].shape[1]
        tree_ids = self.tree[leaves]
        votes = np.zeros((len(self.shares), row_count * num_classes))
        for index, pruning in enumerate(self.prunings):
            if (active := tree_ids < pruning.trees).any():
                # Leaves contain few of the classes, so only add the nonzero probabilities.
                row_idx, leaf_idx = (
                    (rows, leaves)
                    if active.all()
                    else (rows.compress(active), leaves.compress(active))
                )
                probs = self.shares[index].take(leaf_idx, axis=0)
                pair_idx = (nonzero := np.flatnonzero(probs != 0)) // num_classes
                vote_idx = nonzero + (row_idx.take(pair_idx) - pair_idx) * num_classes
                votes[index] = np.bincount(
                    vote_idx, probs.take(nonzero), row_count * num_classes
                )
        return (
            votes.reshape(-1, row_count, num_classes)
            .swapaxes(0, 1)
            .reshape(row_count, -1)
        )


class _Votes(NamedTuple):
    """Sparse vote matrix for some ``rows`` of a block: a (row, pruning, class) bitmask plus the nonzero values.

    If duplicate columns are stored only once, ``columns`` maps each original column to its stored column.
    """

    rows: np.ndarray
    given: np.ndarray
    shares: np.ndarray
    columns: np.ndarray | None

    @classmethod
    def of(
        cls, rows: np.ndarray, votes: np.ndarray, columns: np.ndarray | None = None
    ) -> "_Votes":
        nonzero = votes != 0
        return cls(
            rows.astype(np.int32),
            np.packbits(nonzero),
            votes.take(np.flatnonzero(nonzero)),
            columns,
        )

    def matrix(self, width: int) -> np.ndarray:
        votes = np.zeros(
            (len(self.rows), width if self.columns is None else self.columns.max() + 1)
        )
        votes.ravel()[
            np.flatnonzero(np.unpackbits(self.given).view(bool))
        ] = self.shares
        return votes if votes.shape[1] == width else votes.take(self.columns, axis=1)


class TreeBatch(NamedTuple):
    """A batch of a forest's trees: their upper nodes, a DataFrame of subtree bundles, and the total node count."""

    top: UpperNodes
    bundles: DataFrame
    node_count: int

    @classmethod
    def of(cls, top: UpperNodes, bundles: DataFrame) -> "TreeBatch":
        return cls(
            top,
            bundles,
            top.grove.nodes.size
            + (bundles.select(F.sum(F.array_size("left"))).first()[0] or 0),
        )

    def voting_bytes(self, prunings: Sequence[Pruning]) -> int:
        return (
            self.node_count * 8 * (3 + self.top.grove.counts.shape[1] * len(prunings))
        )

    def _own(self, prunings: Sequence[Pruning]) -> list[Pruning]:
        return [
            pruning._replace(trees=pruning.trees - self.top.trees[0])
            for pruning in prunings
        ]

    def voter(self, prunings: Sequence[Pruning]) -> Callable[[np.ndarray], np.ndarray]:
        """Assemble the full trees on the driver and return a function that maps binned features to votes."""
        bundles = list(Bundle.read(self.bundles.toArrow()))
        roots = np.arange(len(self.top.trees))
        parts, counts, depths = zip(
            self.top.grove, *[bundle.grove for bundle in bundles]
        )
        nodes = Nodes.joined(parts)
        for bundle, offset in zip(bundles, np.cumsum([part.size for part in parts])):
            nodes.move(offset + np.arange(len(bundle.roots)), bundle.roots)
        lookup = Ballot.of(
            TreeSet(nodes, np.concatenate(counts), np.concatenate(depths)),
            self._own(prunings),
        )

        def score_trees(bins: np.ndarray, root_ids: np.ndarray) -> np.ndarray:
            rows = np.tile(np.arange(len(bins)), len(root_ids))
            return lookup.votes(
                len(bins), rows, nodes.descend(bins, rows, root_ids.repeat(len(bins)))
            )

        def score_in_chunks(bins: np.ndarray) -> np.ndarray:
            num_chunks = min(len(roots), 1 + len(roots) * len(bins) // _PAIRS_AT_ONCE)
            return sum(
                score_trees(bins, root_ids)
                for root_ids in np.array_split(roots, num_chunks)
            )

        return score_in_chunks

    def added_to(
        self, totals: DataFrame, blocks: DataFrame, prunings: Sequence[Pruning]
    ) -> DataFrame:
        """Add this batch's votes to the running ``totals`` for each row block and return the checkpointed result."""
        top, prunings = self.top, self._own(prunings)
        top_lookup = Ballot.of(top.grove, prunings)
        width = len(prunings) * top.grove.counts.shape[1]

        def estimate_loads(batch: pa.RecordBatch) -> Iterator[list]:
            for block in deserialize_column(batch["block"]):
                rows_by_leaf = block.route(top.grove.nodes, top.trees)
                leaves, sizes = np.array(
                    [(leaf, len(rows)) for leaf, rows in rows_by_leaf]
                ).T
                yield [top.bundle[leaves], 1 + sizes // _PACKED_ROWS]

        def route_to_bundles(batch: pa.RecordBatch) -> Iterator[list]:
            for block in deserialize_column(batch["block"]):
                row_idx = np.arange(len(block.bins), dtype=np.int32)
                for bundle_id, payload in top.parcels(
                    block.bins, row_idx, block.route(top.grove.nodes, top.trees)
                ):
                    yield [[bundle_id], [block.number], [serialize(payload)]]

        def score_bundle(group: pa.Table, bundle: pa.Table) -> Iterator[list]:
            lookup = top_lookup
            if len(bundle):
                roots, tree_set = next(Bundle.read(bundle))
                lookup = Ballot.of(tree_set, prunings, top_lookup.take(roots))
            lookup, columns = lookup.distinct()
            for block, (bins, row_idx, rows, leaves, sizes) in zip(
                group["block"], deserialize_column(group["parcel"])
            ):
                rows = rows.astype(np.intp)
                row_leaves = leaves.repeat(sizes)
                if len(bundle):
                    row_leaves = tree_set.nodes.descend(
                        bins, rows, np.searchsorted(roots, leaves).repeat(sizes)
                    )
                votes = _Votes.of(
                    row_idx, lookup.votes(len(row_idx), rows, row_leaves), columns
                )
                yield [[block.as_py()], [None], [serialize(votes)]]

        def sum_votes(group: pa.Table) -> Iterator[list]:
            (row_ids,) = deserialize_column(
                serialized_ids := group["row_ids"].drop_null()
            )
            sums = np.zeros((len(row_ids), width))
            for votes in deserialize_column(group["votes"].drop_null()):
                sums[votes.rows] += votes.matrix(width)
            yield [
                group["block"][:1],
                serialized_ids,
                [serialize(_Votes.of(np.arange(len(sums)), sums))],
            ]

        # Routing the rows twice is cheaper than persisting the payloads, which contain each row once per tree.
        routed_rows = map_batches(
            blocks, route_to_bundles, "bundle int, block int, parcel binary"
        )
        loads = checkpoint(map_batches(blocks, estimate_loads, "bundle int, load long"))
        partials = meet(
            routed_rows,
            self.bundles,
            "bundle",
            F.col("block"),
            score_bundle,
            _TALLY,
            loads,
        )
        updated = map_groups(
            totals.unionByName(partials),
            "block",
            blocks.rdd.getNumPartitions(),
            sum_votes,
            _TALLY,
        )
        updated = checkpoint(updated, free_shuffles=True)
        remove_checkpoint(loads)
        return updated


def _accumulate_votes(
    examples: DataFrame,
    binning: Binning,
    classes: int,
    batches: Iterable[TreeBatch],
    prunings: Sequence[Pruning],
) -> DataFrame:
    """Add a ``_votes`` column, batch by batch. Only running totals are kept, limiting storage to one batch's worth."""
    width = classes * len(prunings)

    def init_totals(batch: pa.RecordBatch) -> Iterator[list]:
        return (
            [[block.number], [serialize(block.row_ids)], [None]]
            for block in deserialize_column(batch["block"])
        )

    def explode_votes(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_ids, votes in zip(
            deserialize_column(batch["row_ids"]), deserialize_column(batch["votes"])
        ):
            num_chunks = min(len(row_ids), 1 + len(row_ids) * width // _PAIRS_AT_ONCE)
            yield from zip(
                np.array_split(row_ids, num_chunks),
                np.array_split(votes.matrix(width), num_chunks),
            )

    max_block_rows = max(
        2000, BLOCK_VOTES // max(4 * width, sum(pruning.trees for pruning in prunings))
    )
    blocks = build_row_blocks(
        examples, examples.count(), binning, F.lit(0), max_block_rows
    )
    totals = map_batches(blocks, init_totals, _TALLY)
    for batch in batches:
        prev_totals = totals
        totals = batch.added_to(totals, blocks, prunings)
        remove_checkpoint(prev_totals)
    remove_checkpoint(blocks)
    return examples.join(
        map_batches(totals, explode_votes, "row_id long, _votes array<double>").hint(
            "merge"
        ),
        "row_id",
    )


def with_pruned_predictions(
    examples: DataFrame,
    binning: Binning,
    classes: list[int],
    batches: Iterable[TreeBatch],
    prunings: Sequence[Pruning],
) -> DataFrame:
    """Add a ``predictions`` column with one entry per pruning. A batch is never read after the next is requested."""
    starts = F.sequence(
        F.lit(1), F.lit(len(classes) * len(prunings)), F.lit(len(classes))
    )
    predictions = F.transform(
        starts,
        lambda start: argmax_class(classes, F.slice("_votes", start, len(classes))),
    )
    scored = _accumulate_votes(examples, binning, len(classes), batches, prunings)
    return scored.withColumn("predictions", predictions).drop("_votes")


@dataclass(eq=False)
class ForestModel(Fitted):
    """A fitted forest, broadcast if within ``BROADCAST_FOREST_BYTES``. Otherwise rows are shuffled to its bundles."""

    classes: list[int]
    binning: Binning
    batches: list[TreeBatch]

    def _transform(self, examples: DataFrame) -> DataFrame:
        votes = F.col("_votes")
        positive = votes[self.classes.index(1)] if 1 in self.classes else F.lit(0.0)
        cols = {
            "probability": safe_divide(positive, array_sum(votes)),
            "prediction": argmax_class(self.classes, votes),
        }
        return self._with_votes(examples).withColumns(cols).drop("_votes")

    def with_predictions(
        self, examples: DataFrame, prunings: Sequence[Pruning]
    ) -> DataFrame:
        """Add a ``predictions`` column with one entry per pruning."""
        return with_pruned_predictions(
            examples, self.binning, self.classes, self.batches, prunings
        )

    def _with_votes(self, examples: DataFrame) -> DataFrame:
        binning = self.binning
        unpruned = [Pruning(sum(len(batch.top.trees) for batch in self.batches))]
        if (
            sum(batch.voting_bytes(unpruned) for batch in self.batches)
            > BROADCAST_FOREST_BYTES
        ):
            return _accumulate_votes(
                examples, binning, len(self.classes), self.batches, unpruned
            )
        scorers = [batch.voter(unpruned) for batch in self.batches]

        def compute_votes(features: np.ndarray) -> np.ndarray:
            bins = binning.apply(features)
            return sum(scorer(bins) for scorer in scorers)

        return examples.withColumn(
            "_votes", map_arrays(examples, compute_votes, "array<double>")
        )

"""Storage layout for a batch of trees: a small set of upper nodes, and a table of bundles with their subtrees.

Rows are stored in blocks and shuffled to the bundles as ``Parcel`` payloads. Spark treats each block or payload
as a single value, so the cost depends on its size in bytes, with no overhead per row and tree.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_uint64_array, scrambled_copies
from tablewright.ml.trees.binning import Binning
from tablewright.ml.trees.gini import TreeSet
from tablewright.ml.trees.nodes import Nodes, to_column_major
from tablewright.plans.tasks import map_partitions, to_matrix, serialize, values_of
from tablewright.plans.workspace import checkpoint, partitions_for

BUNDLE_SCHEMA = (
    "bundle int, roots array<int>, feature array<int>, cut array<short>, left array<int>, "
    "counts array<int>, depth array<int>"
)

# Approximate limits on a block's row count and on the size of its bins in bytes. The tighter one applies.
BLOCK_ROWS = 500_000
BLOCK_BYTES = 16 << 20


class RowBlock(NamedTuple):
    """A block of binned rows with their class indices. ``bins`` is stored in column-major order."""

    number: int
    row_ids: np.ndarray
    labels: np.ndarray
    bins: np.ndarray

    def route(
        self,
        nodes: Nodes,
        trees: np.ndarray,
        leaves: np.ndarray | None = None,
        bootstrap_seed: int | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, row indices) for each non-empty leaf in ``leaves``, which defaults to all leaves.

        ``trees`` gives the tree ID of each root in ``nodes``. With a ``bootstrap_seed``, each row appears as often
        as it does in the tree's bootstrap sample. Sampling is only done for rows that reach a requested leaf.
        """
        should_visit = np.full(nodes.size, leaves is None)
        all_rows = np.arange(len(self.bins))
        if leaves is not None:
            should_visit[leaves] = True
            for node in nodes.inner()[::-1]:
                should_visit[node] = (
                    should_visit[nodes.left[node]] or should_visit[nodes.left[node] + 1]
                )
        random_keys = (
            None
            if bootstrap_seed is None
            else random_uint64_array(bootstrap_seed, self.row_ids)
        )
        for root in np.flatnonzero(should_visit[: len(trees)]):
            stack = [(root, all_rows)]
            while stack:
                node, rows = stack.pop()
                if not len(rows):
                    continue
                if (left := nodes.left[node]) == node:
                    if random_keys is not None:
                        rows = rows.repeat(
                            scrambled_copies(trees[root], random_keys.take(rows))
                        )
                    if len(rows):
                        yield node, rows
                    continue
                goes_right = (
                    self.bins[:, nodes.feature[node]].take(rows) > nodes.cut[node]
                )
                children = (left + 1, goes_right), (left, ~goes_right)
                stack += [
                    (child, rows.compress(mask))
                    for child, mask in children
                    if should_visit[child]
                ]


def build_row_blocks(
    examples: DataFrame,
    row_count: int,
    binning: Binning,
    label: Column,
    most_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pack the examples into similarly sized blocks, one ``block`` per partition, and checkpoint the result."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if batches := list(batches):
            block_ids, row_ids, labels, bins = pa.Table.from_batches(batches).columns
            labels = values_of(labels)
            labels = labels.astype(np.min_scalar_type(labels.max()))
            yield [
                [
                    serialize(
                        RowBlock(
                            block_ids[0].as_py(),
                            values_of(row_ids),
                            labels,
                            to_column_major(to_matrix(bins)),
                        )
                    )
                ]
            ]

    most_rows = min(most_rows, BLOCK_ROWS, 1 + BLOCK_BYTES // len(binning.sources))
    num_blocks = partitions_for(
        examples.sparkSession, row_count, fewest_rows=5000, most_rows=most_rows
    )
    binned_df = examples.select("row_id", label, binning.column(examples)).repartition(
        num_blocks
    )
    return checkpoint(
        map_partitions(
            binned_df.select(F.spark_partition_id(), "*"),
            pack_partition,
            "block binary",
        ),
        True,
    )


class Parcel(NamedTuple):
    """Shuffle payload for a bundle. ``rows`` indexes ``bins`` and ``tags``; ``sizes`` is the row count per leaf."""

    bins: np.ndarray
    tags: np.ndarray
    rows: np.ndarray
    leaves: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, payloads: Sequence["Parcel"]) -> "Parcel":
        offsets = np.cumsum([0] + [len(payload.tags) for payload in payloads])
        reindexed = [
            payload._replace(rows=payload.rows + offset)
            for payload, offset in zip(payloads, offsets)
        ]
        return cls(*map(np.concatenate, zip(*reindexed)))


class UpperNodes(NamedTuple):
    """Upper nodes for the tree IDs in ``trees``. ``bundle`` maps each node to its subtree's bundle, or -1 if none."""

    trees: np.ndarray
    grove: TreeSet
    bundle: np.ndarray

    def parcels(
        self,
        bins: np.ndarray,
        tags: np.ndarray,
        routed_rows: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[tuple[int, Parcel]]:
        """Yield (bundle ID, payload) with the deduplicated rows routed to that bundle's leaves and their tags."""
        by_bundle, bins, positions = (
            defaultdict(dict),
            np.ascontiguousarray(bins),
            np.empty(len(bins), np.int32),
        )
        for leaf, rows in routed_rows:
            by_bundle[int(self.bundle[leaf])][leaf] = rows.astype(np.int32)
        for bundle_id, by_leaf in by_bundle.items():
            sorted_rows = np.sort(rows := np.concatenate(list(by_leaf.values())))
            unique_rows = sorted_rows.compress(
                np.diff(sorted_rows, prepend=-1) > 0
            ).astype(np.intp)
            positions[unique_rows] = np.arange(len(unique_rows))
            leaves, sizes = np.array(
                [(leaf, len(leaf_rows)) for leaf, leaf_rows in by_leaf.items()]
            ).T
            rows = positions.take(rows).astype(np.min_scalar_type(len(unique_rows)))
            yield bundle_id, Parcel(
                bins.take(unique_rows, axis=0),
                tags.take(unique_rows),
                rows,
                leaves,
                sizes,
            )


class Bundle(NamedTuple):
    """A group of subtrees. ``roots`` lists the upper-tree leaves they attach to, in ascending order."""

    roots: np.ndarray
    grove: TreeSet

    def arrays(self) -> list[np.ndarray]:
        """Return the values for the array fields of ``BUNDLE_SCHEMA``."""
        return [
            self.roots,
            *self.grove.nodes,
            self.grove.counts.ravel(),
            self.grove.depth,
        ]

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch) -> Iterator["Bundle"]:
        arrays = table.select(["roots", "feature", "cut", "left", "counts", "depth"])
        for index in range(len(arrays)):
            roots, feature, cut, left, counts, depth = map(
                values_of, arrays.slice(index, 1).columns
            )
            nodes = Nodes(
                feature.astype(np.intp), cut.astype(np.uint8), left.astype(np.intp)
            )
            yield cls(roots, TreeSet(nodes, counts.reshape(len(left), -1), depth))

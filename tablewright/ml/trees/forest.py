"""Random forests, extremely randomised trees and single decision trees, for any number of classes.

Training follows PLANET (Panda et al., 2009). The large upper nodes are split one level per pass, using
histogram counts shuffled by node. The rows of the smaller nodes below are then shuffled into bundles of
bounded size, and a single task grows each bundle's subtrees. The subtrees stay in a DataFrame because the
size of unpruned trees grows with the data; only the upper nodes, one per task's worth of rows, are held in memory.

A row is shuffled up to once per tree, so trees are grown in batches, and each batch's shuffle data is freed
before the next begins. Splitting upper nodes needs no row shuffle, so several batches share those passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_uint64_array
from tablewright.ml.base import MAX_CLASSES, Census, Learner, class_index
from tablewright.ml.trees.binning import Binning
from tablewright.ml.trees.bundles import (
    BUNDLE_SCHEMA,
    Bundle,
    Parcel,
    UpperNodes,
    build_row_blocks,
)
from tablewright.ml.trees.forest_model import ForestModel, Pruning, TreeBatch
from tablewright.ml.trees.gini import (
    Frontier,
    TreeSet,
    GrowthParams,
    Level,
    Splits,
    sum_counts_by_cell,
    grow_subtrees,
)
from tablewright.ml.trees.nodes import Nodes
from tablewright.plans.tasks import (
    map_batches,
    map_groups,
    serialize,
    deserialize_column,
    values_of,
)
from tablewright.plans.workspace import checkpoint, partitions_for, remove_checkpoint

# A bundle holds about BUNDLE_ROWS (row, tree) pairs. If that would create more than MOST_BUNDLES
# bundles, and therefore too many upper nodes, the bundle size increases instead, up to MOST_BUNDLE_ROWS.
BUNDLE_ROWS = 500_000
MOST_BUNDLES = 250_000
MOST_BUNDLE_ROWS = 16_000_000
# Batches are sized to give each core this many (row, tree) pairs. Every batch scans the full dataset,
# so the number of batches is capped at the square root of the number of trees, regardless of the row count.
BATCH_ROWS_PER_CORE = 2_000_000
# Approximate limit on the large-node histogram cells each task counts. Determines how many batches share a pass.
PASS_CELLS = 5_000_000


class BinnedExamples(NamedTuple):
    """Binned examples packed into blocks, with labels encoded as indices into ``classes``."""

    blocks: DataFrame
    row_count: int
    classes: list[int]
    binning: Binning

    @classmethod
    def of(
        cls, examples: DataFrame, max_bins: int, most_classes: int = MAX_CLASSES
    ) -> "BinnedExamples":
        stats = Census.of(examples, most_classes)
        classes = stats.classes or [0]
        binning = Binning.fit(examples, max_bins)
        return cls(
            build_row_blocks(examples, stats.rows, binning, class_index(classes)),
            stats.rows,
            classes,
            binning,
        )


@dataclass(eq=False)
class RandomForest(Learner):
    """An ensemble that averages the class probabilities of trees split by Gini impurity.

    ``max_features`` is the fraction of features considered per split, or 'sqrt' (alias 'auto').
    If none of them yields a valid split, the next features are tried. With ``random_cuts``, only one
    random threshold is evaluated per feature. The result does not depend on partitioning.
    """

    trees: int = 50
    max_depth: int | None = 24
    max_features: float | str = 0.25
    min_split: int = 4
    min_leaf: int = 1
    bootstrap: bool = False
    random_cuts: bool = False
    max_bins: int = 256
    seed: int = 0

    def __post_init__(self):
        super().__post_init__()
        if (
            min(self.trees, self.min_leaf, self.min_split - 1, self.pruning.max_depth)
            < 1
        ):
            raise ValueError(
                f"trees, max_depth and min_leaf must be at least 1, and min_split at least 2: {self}"
            )
        self.candidates(1)

    @property
    def pruning(self) -> Pruning:
        return Pruning(
            self.trees,
            math.inf if self.max_depth is None else self.max_depth,
            self.min_split,
        )

    def candidates(self, num_features: int) -> int:
        """Return the number of candidate features per split, out of ``num_features``."""
        if self.max_features in ("sqrt", "auto"):
            return math.isqrt(num_features)
        if isinstance(self.max_features, str) or not 0 < self.max_features <= 1:
            raise ValueError(
                f"max_features is a share above 0, 'sqrt' or 'auto', not {self.max_features!r}"
            )
        return max(1, int(self.max_features * num_features))

    def _fit(self, examples: DataFrame) -> ForestModel:
        binned = BinnedExamples.of(examples, self.max_bins, self.most_classes)
        batches = list(self.grow(binned))
        remove_checkpoint(binned.blocks)
        return ForestModel(binned.classes, binned.binning, batches)

    def grow(self, examples: BinnedExamples) -> Iterator[TreeBatch]:
        """Grow and yield the trees one batch at a time. Batching does not affect the resulting trees."""
        row_budget = (
            BATCH_ROWS_PER_CORE
            * examples.blocks.sparkSession.sparkContext.defaultParallelism
        )
        num_batches = min(
            1 + math.isqrt(self.trees - 1),
            1 + self.trees * examples.row_count // row_budget,
        )
        builder = _ForestBuilder(self, examples, math.ceil(self.trees / num_batches))
        for batch_group in batched(
            np.array_split(np.arange(self.trees), num_batches), builder.batches_per_pass
        ):
            upper_trees = builder.split_large_nodes(
                group_trees := np.concatenate(batch_group)
            )
            for trees in batch_group:
                yield builder.finish_small_nodes(
                    trees, *_select_trees(trees - group_trees[0], *upper_trees)
                )


def _select_trees(
    roots: np.ndarray, tree_set: TreeSet, pending: Frontier
) -> tuple[TreeSet, Frontier]:
    """Return the trees with the given ``roots`` and their pending leaves, reindexed as a standalone tree set."""
    node_ids = np.flatnonzero(mask := np.isin(tree_set.roots(), roots))
    (feature, cut, left), pending = (
        values[node_ids] for values in tree_set.nodes
    ), pending.take(mask[pending.leaf])
    subset = TreeSet(
        Nodes(feature, cut, np.searchsorted(node_ids, left)),
        tree_set.counts[node_ids],
        tree_set.depth[node_ids],
    )
    return subset, pending._replace(leaf=np.searchsorted(node_ids, pending.leaf))


class _ForestBuilder:
    """Runs the Spark jobs that grow a forest's trees, identified by ID, in batches of up to ``trees_per_batch``."""

    def __init__(
        self, forest: RandomForest, examples: BinnedExamples, trees_per_batch: int
    ):
        self.spark = examples.blocks.sparkSession
        self.forest = forest
        binning = examples.binning
        self.blocks = examples.blocks
        self.bootstrap_seed = forest.seed if forest.bootstrap else None
        num_pairs = examples.row_count * trees_per_batch
        max_rows = min(
            max(BUNDLE_ROWS, examples.row_count * forest.trees // MOST_BUNDLES),
            MOST_BUNDLE_ROWS,
        )
        self.bundle_rows = 1 + num_pairs // partitions_for(
            self.spark, num_pairs, fewest_rows=20_000, most_rows=max_rows
        )
        self.rule = GrowthParams(
            bin_counts=binning.sizes,
            classes=len(examples.classes),
            candidates=forest.candidates(len(binning.sources)),
            max_depth=forest.pruning.max_depth,
            min_split=forest.min_split,
            min_leaf=forest.min_leaf,
            bin_values=binning.values() if forest.random_cuts else None,
        )
        num_large_nodes = max(trees_per_batch, num_pairs // self.bundle_rows)
        cells_per_node = self.rule.candidates * self.rule.classes * binning.sizes.mean()
        self.batches_per_pass = max(
            1, int(PASS_CELLS / (num_large_nodes * cells_per_node))
        )

    def split_large_nodes(self, trees: np.ndarray) -> tuple[TreeSet, Frontier]:
        """Split the roots and all nodes too large for a bundle. Return the partial trees and their pending leaves."""
        roots = np.arange(len(trees))
        zeros = np.zeros(len(trees), np.int64)
        tree_set = TreeSet(
            Nodes.leaves(len(roots)),
            np.zeros((len(roots), self.rule.classes), np.int64),
            depth=zeros,
        )
        frontier = Frontier(
            roots, random_uint64_array(self.forest.seed, trees), tries=zeros
        )
        pending = []
        while len(frontier.leaf):
            level = Level(self.rule, frontier)
            tree_set, frontier = level.apply(
                tree_set, self._best_splits(trees, tree_set, level)
            )
            is_large = tree_set.counts[frontier.leaf].sum(1) > self.bundle_rows
            pending.append(frontier.take(~is_large))
            frontier = frontier.take(is_large)
        return tree_set, Frontier(*map(np.concatenate, zip(*pending)))

    def _best_splits(
        self, trees: np.ndarray, tree_set: TreeSet, level: Level
    ) -> Splits:
        seed = self.bootstrap_seed
        params = self.rule
        positions = level.frontier.places(tree_set)
        node_offsets = level.lane_starts[:: params.candidates] * params.classes
        max_cells = int(node_offsets[-1]) * self.blocks.rdd.getNumPartitions()
        num_groups = min(
            len(level.frontier.leaf),
            partitions_for(self.spark, max_cells, 400_000, most_rows=2_000_000),
        )

        def build_histograms(batch: pa.RecordBatch) -> Iterator[list]:
            for block in deserialize_column(batch["block"]):
                encoded = params.coded(block.bins, block.labels)
                by_group = defaultdict(list)
                for leaf, rows in block.route(
                    tree_set.nodes, trees, level.frontier.leaf, seed
                ):
                    by_group[positions[leaf] % num_groups].append(
                        level.tally_node(encoded, rows, positions[leaf])
                    )
                for group_id, histograms in by_group.items():
                    yield [
                        [group_id],
                        *(np.concatenate(arrays)[None] for arrays in zip(*histograms)),
                    ]

        def select_splits(group: pa.Table) -> Iterator[Splits]:
            yield level.best_splits(
                *sum_counts_by_cell(values_of(group["cells"]), values_of(group["rows"]))
            )

        histograms_df = map_batches(
            self.blocks,
            build_histograms,
            "group int, cells array<long>, rows array<long>",
        )
        schema = (
            "place long, feature long, cut long, left array<long>, right array<long>"
        )
        best_splits = (
            map_groups(histograms_df, "group", num_groups, select_splits, schema)
            .toArrow()
            .sort_by("place")
        )
        position, feature, cut, left, right = map(values_of, best_splits.columns)
        return Splits(
            position,
            feature,
            cut,
            left.reshape(-1, params.classes),
            right.reshape(-1, params.classes),
        )

    def finish_small_nodes(
        self, trees: np.ndarray, tree_set: TreeSet, pending: Frontier
    ) -> TreeBatch:
        """Shuffle the rows of the ``pending`` leaves into bundles and grow each bundle's subtrees."""
        sizes = tree_set.counts[pending.leaf].sum(1)
        bundle_ids = np.full(tree_set.nodes.size, -1)
        bundle_ids[pending.leaf] = (np.cumsum(sizes) - sizes // 2) // self.bundle_rows
        seed = self.bootstrap_seed
        params = self.rule
        positions = pending.places(tree_set)
        upper_nodes = UpperNodes(trees, tree_set, bundle_ids)

        def route_to_bundles(batch: pa.RecordBatch) -> Iterator[list]:
            for block in deserialize_column(batch["block"]):
                routed_rows = block.route(tree_set.nodes, trees, pending.leaf, seed)
                for bundle_id, payload in upper_nodes.parcels(
                    block.bins, block.labels, routed_rows
                ):
                    yield [[bundle_id], [serialize(payload)]]

        def grow_bundle(group: pa.Table) -> Iterator[list]:
            bins, labels, rows, leaves, leaf_sizes = Parcel.joined(
                list(deserialize_column(group["parcel"]))
            )
            roots, root_indices = np.unique(leaves, return_inverse=True)
            initial = TreeSet(
                Nodes.leaves(len(roots)),
                tree_set.counts[roots].astype(np.int32),
                tree_set.depth[roots],
            )
            frontier = pending.take(positions[roots])._replace(
                leaf=np.arange(len(roots))
            )
            subtrees = grow_subtrees(
                params,
                initial,
                frontier,
                bins,
                labels,
                rows,
                root_indices.repeat(leaf_sizes),
            )
            yield [
                bundle_ids[roots[:1]],
                *[values[None] for values in Bundle(roots, subtrees).arrays()],
            ]

        routed_df = map_batches(
            self.blocks, route_to_bundles, "bundle int, parcel binary"
        )
        bundles_df = map_groups(
            routed_df, "bundle", bundle_ids.max() + 1, grow_bundle, BUNDLE_SCHEMA
        )
        return TreeBatch.of(upper_nodes, checkpoint(bundles_df, free_shuffles=True))

"""Cached training data and distributed gradient histograms for boosting.

The binned rows are cached once and shared by any number of models. The only state that changes, one margin per
row and model, lives in a co-partitioned RDD. Each pass sends the partially grown trees of a group of models to the
executors, and each partition returns one histogram per active node. Unless the histograms are small enough to
collect, they are shuffled by tree and only the best splits are returned to the driver.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_uniform_array
from tablewright.ml.trees.binning import Binning
from tablewright.ml.trees.nodes import Nodes, to_column_major
from tablewright.plans.tasks import map_partitions, to_matrix, prepare_worker, values_of
from tablewright.plans.workspace import (
    checkpoint_on_use,
    partitions_for,
    remove_checkpoint,
)

CHECKPOINT_EVERY = 10
# Histograms stay on the executors if the partition count or their estimated size over a fit exceeds these limits.
DIRECT_PARTITIONS = 32
DIRECT_BYTES = 768 << 20
# Batches are coalesced into blocks to reduce call overhead, up to these limits on rows, total margins and bytes.
BLOCK_ROWS = 50_000
BLOCK_MARGINS = 500_000
BLOCK_BYTES = 4 << 20

_PAIRS_AT_ONCE = 50_000
# Size limits for joint feature histograms: the maximum cells per leaf and the minimum leaf rows per cell.
_MOST_JOINT_CELLS = 4096
_ROWS_PER_JOINT_CELL = 16


class Stage(NamedTuple):
    """The trees of one boosting round. The ``values`` of the leaves a row reaches are added to its margin."""

    trees: int
    nodes: Nodes
    values: np.ndarray

    @classmethod
    def of(cls, trees: int, nodes: Nodes, values: np.ndarray) -> "Stage":
        """Build a stage with downcast integers, since a search keeps all its models' rounds and sends them to tasks."""
        feature = nodes.feature.astype(np.min_scalar_type(nodes.feature.max()))
        return cls(
            trees,
            Nodes(
                feature, nodes.cut, nodes.left.astype(np.min_scalar_type(nodes.size))
            ),
            values,
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row in each tree, concatenated in tree order."""
        if self.nodes.sweep_is_quicker(self.trees, len(bins), len(bins)):
            node_ids = np.arange(
                self.nodes.size, dtype=np.min_scalar_type(self.nodes.size)
            )
            return np.concatenate(
                [self.nodes.sweep(bins, root, node_ids) for root in range(self.trees)],
                dtype=np.intp,
            )
        rows = np.tile(np.arange(len(bins)), self.trees)
        roots = np.arange(self.trees).repeat(len(bins))
        feature, cut, left = self.nodes
        return Nodes(feature.astype(np.intp), cut, left.astype(np.intp)).descend(
            bins, rows, roots
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return sum(self.values.take(self.leaves(bins)).reshape(self.trees, -1))


class Block(NamedTuple):
    """A batch of binned rows. ``copies`` holds the number of times each row occurs in each sample."""

    row_ids: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


class BoostingRound(NamedTuple):
    """Inputs to one model's round: weighted stages to add to its margins, and row subsampling settings."""

    additions: Sequence[tuple[Stage, float]]
    start: float = 0.0
    sample: int = 0
    trees: int = 1
    row_share: float = 1.0
    seed: Sequence[int] = ()


class _BlockState(NamedTuple):
    """A block's margins for each model, and a bitmask of the sampled rows for each tree."""

    margins: np.ndarray
    drawn: np.ndarray


def _start_round(
    rounds: Sequence[BoostingRound], pairs: Iterator[tuple[Block, _BlockState | None]]
) -> Iterator[_BlockState]:
    prepare_worker()
    for block, prev_state in pairs:
        margins, row_masks = [], []
        for model, spec in enumerate(rounds):
            base_margins = (
                np.full(len(block.labels), spec.start)
                if prev_state is None
                else prev_state.margins[model]
            )
            margins.append(
                sum(
                    (
                        weight * stage.predict(block.bins)
                        for stage, weight in spec.additions
                    ),
                    base_margins,
                )
            )
            draws = random_uniform_array(
                *spec.seed, np.arange(spec.trees)[:, None], block.row_ids
            )
            row_masks.append((draws < spec.row_share) & (block.copies[spec.sample] > 0))
        yield _BlockState(
            np.stack(margins), np.packbits(np.concatenate(row_masks), axis=1)
        )


class _Sparse(NamedTuple):
    """Sparse histogram encoding for task output: a bitmask of the nonzero cells, and their sums."""

    filled: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "_Sparse":
        nonzero_mask = dense != 0
        return cls(np.packbits(nonzero_mask), dense.take(np.flatnonzero(nonzero_mask)))

    def add_to(self, dense: np.ndarray) -> None:
        dense.ravel()[
            np.flatnonzero(np.unpackbits(self.filled).view(bool))
        ] += self.sums

    @staticmethod
    def total(parts: Iterable["_Sparse"], shape: tuple[int, ...]) -> np.ndarray:
        dense = np.zeros(shape, complex)
        for part in parts:
            part.add_to(dense)
        return dense


class _Joint(NamedTuple):
    """A group of ``columns``, with bin counts ``sizes``, whose joint histogram needs only one addition per row."""

    columns: list[int]
    sizes: list[int]

    @classmethod
    def cover(cls, bin_counts: np.ndarray, max_cells: int) -> list["_Joint"]:
        """Pack all columns into groups using first-fit decreasing on their bin counts."""
        groups = []
        for column, size in sorted(
            enumerate(bin_counts.tolist()), key=lambda entry: -entry[1]
        ):
            if (
                group := next((g for g in groups if g.cells * size <= max_cells), None)
            ) is None:
                groups.append(group := cls([], []))
            group.columns.append(column)
            group.sizes.append(size)
        return groups

    @property
    def cells(self) -> int:
        return math.prod(self.sizes)

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's cell index in the joint histogram."""
        codes = bins[:, self.columns[0]]
        for column, size in zip(self.columns[1:], self.sizes[1:]):
            codes = codes * np.uint16(size) + bins[:, column]
        return codes

    def parted(self, joint_hist: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each column and its marginal histogram, given a joint histogram with cells on the last axis."""
        for column, size in zip(self.columns[:-1], self.sizes):
            joint_hist = joint_hist.reshape(*joint_hist.shape[:-1], size, -1)
            yield column, joint_hist.sum(-1)
            joint_hist = joint_hist.sum(-2)
        yield self.columns[-1], joint_hist


def _nonzero_indices(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` of a (trees, rows) matrix, several times faster."""
    rows = [np.flatnonzero(row_mask) for row_mask in chosen]
    return np.arange(len(chosen)).repeat(list(map(len, rows))), np.concatenate(rows)


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``leaves`` at a given ``depth``, with shape (layers, leaves, total bins).

    The roots of ``nodes`` are the trees of the round, with the same number for each model. The first layer sums the
    output of ``gradients``, which maps labels and margins to a gradient and Hessian per model and row. These are
    packed into a complex number so that one indexed addition accumulates both. They are multiples of a power of
    two, so their sums are exact in any order. If ``count_rows`` is set, a second layer holds row counts.
    ``tree_rows`` is the approximate number of rows that each tree samples from a partition.
    """

    gradients: Callable[[np.ndarray, np.ndarray], np.ndarray]
    samples: list[int]
    bin_counts: np.ndarray
    nodes: Nodes
    leaves: np.ndarray
    depth: int = 0
    count_rows: bool = False
    tree_rows: int = 0

    @property
    def shape(self) -> tuple[int, int, int]:
        return 1 + self.count_rows, len(self.leaves), self.bin_counts.sum()

    def _reached(
        self, block: Block, row_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Route sampled rows to ``leaves``, yielding (models, rows, leaf positions) for each batch of trees."""
        num_rows = len(block.labels)
        batch_size = 1 + _PAIRS_AT_ONCE // len(block.labels)
        # Map each requested leaf to its 1-based position, and every other node to 0.
        leaf_codes = np.zeros(self.nodes.size, np.min_scalar_type(len(self.leaves)))
        leaf_codes[self.leaves] = 1 + np.arange(len(self.leaves))
        for start in range(0, len(row_masks), batch_size):
            sampled = np.unpackbits(
                row_masks[start : start + batch_size], axis=1, count=num_rows
            ).view(bool)
            roots = start + np.arange(len(sampled))
            if self.nodes.sweep_is_quicker(
                len(row_masks), num_rows, np.count_nonzero(sampled) / len(sampled)
            ):
                row_codes = np.stack(
                    [
                        self.nodes.sweep(block.bins, root, leaf_codes)
                        for root in roots.tolist()
                    ]
                )
                trees, rows = _nonzero_indices(sampled & (row_codes > 0))
                row_codes = row_codes.take(trees * num_rows + rows)
            else:
                trees, rows = _nonzero_indices(sampled)
                node_ids = start + trees
                for _ in range(self.depth):
                    node_ids = self.nodes.step(block.bins, rows, node_ids)
                matched = np.flatnonzero((row_codes := leaf_codes.take(node_ids)) > 0)
                trees = trees.take(matched)
                rows = rows.take(matched)
                row_codes = row_codes.take(matched)
            yield (roots * len(self.samples) // len(row_masks)).take(
                trees
            ), rows, row_codes.astype(np.intp) - 1

    def _counted(self, pairs: Iterable[tuple[Block, _BlockState]]) -> np.ndarray:
        prepare_worker()
        max_cells = min(
            _MOST_JOINT_CELLS, (self.tree_rows >> self.depth) // _ROWS_PER_JOINT_CELL
        )
        groups = _Joint.cover(self.bin_counts, max_cells)
        joint_hists = [
            np.zeros((*self.shape[:2], group.cells), complex) for group in groups
        ]
        for block, state in pairs:
            weights = block.copies[self.samples]
            codes = [group.codes(block.bins) for group in groups]
            row_stats = (
                self.gradients(block.labels, state.margins) * weights,
                weights,
            )[: self.shape[0]]
            for models, rows, positions in self._reached(block, state.drawn):
                # Unpickled arrays also need this cast, or ``add.at`` falls back to a path that is 25 times slower.
                values = [
                    stat.take(models * len(block.labels) + rows).astype(complex)
                    for stat in row_stats
                ]
                for joint_hist, group_codes in zip(joint_hists, codes):
                    cells = positions * joint_hist.shape[2]
                    cells += group_codes.take(rows)
                    for layer, increments in zip(joint_hist, values):
                        np.add.at(layer.ravel(), cells, increments)
        by_column = dict(
            item
            for group, joint_hist in zip(groups, joint_hists)
            for item in group.parted(joint_hist)
        )
        return np.concatenate(
            [by_column[column] for column in range(len(by_column))], axis=2
        )

    def histograms(self, pairs: Iterable[tuple[Block, _BlockState]]) -> list[_Sparse]:
        return [_Sparse.of(self._counted(pairs))]

    def addressed(
        self, task_ids: np.ndarray, pairs: Iterable[tuple[Block, _BlockState]]
    ) -> Iterator[tuple]:
        """Yield (depth, histograms) records keyed by task. ``task_ids`` assigns each leaf to a task."""
        layers = self._counted(pairs)
        for task_id in np.unique(task_ids).tolist():
            yield task_id, (
                self.depth,
                _Sparse.of(layers.compress(task_ids == task_id, axis=1)),
            )


def _cached(rdd: RDD) -> RDD:
    """Persist with a serializer batch size of 1. PySpark reserializes both sides of a ``zip`` otherwise."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _release(rdd: RDD) -> None:
    rdd.unpersist()
    remove_checkpoint(rdd)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables, flushing once the buffer reaches ``rows`` rows or about ``BLOCK_BYTES``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows or len(buffer) * batch.nbytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class BinnedRows:
    """Context manager that bins, repartitions and caches the examples, with each row's count in each of ``samples``.

    The data is held in an RDD because a fit makes hundreds of short passes, and query planning would double their
    runtime. Lost partitions are reloaded from the checkpoint. Every partition returns full histograms, so fewer
    partitions are used when ``num_groups`` booster groups run concurrently and already keep the cores busy.
    ``num_models`` is the total across all groups.
    """

    def __init__(
        self,
        examples: DataFrame,
        row_count: int,
        binning: Binning,
        samples: Sequence[Column],
        num_groups: int = 1,
        num_models: int = 1,
    ):
        block_rows = min(BLOCK_ROWS, BLOCK_MARGINS // num_models)

        def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for table in _coalesce_batches(batches, block_rows):
                weights = to_matrix(table["copies"]).T
                weights = np.ascontiguousarray(
                    weights, np.min_scalar_type(weights.max())
                )
                bins = to_column_major(to_matrix(table["bins"]))
                yield [
                    [
                        pickle.dumps(
                            Block(
                                values_of(table["row_id"]),
                                bins,
                                values_of(table["label"]),
                                weights,
                            )
                        )
                    ]
                ]

        max_rows = max(20_000, min(1_000_000, 32_000_000 // len(samples)))
        base_partitions = partitions_for(
            examples.sparkSession, row_count, fewest_rows=8000, most_rows=max_rows
        )
        num_partitions = max(
            2,
            min(base_partitions, 2 * base_partitions // num_groups),
            -(-row_count // max_rows),
        )
        weights = F.array(*(sample.cast("int") for sample in samples)).alias("copies")
        binned_df = examples.select(
            "row_id", binning.column(examples), "label", weights
        ).repartition(num_partitions)
        blocks_df = map_partitions(binned_df, serialize_blocks, "block binary")
        self.blocks = _cached(blocks_df.rdd.map(lambda row: pickle.loads(row.block)))
        checkpoint_on_use(self.blocks)
        self.blocks.count()
        self.partition_rows = row_count // num_partitions

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_) -> None:
        _release(self.blocks)


class Margins:
    """Context manager for a booster group's margins on shared rows. Lost partitions are rebuilt from a checkpoint."""

    def __init__(self, rows: BinnedRows):
        self._blocks = rows.blocks
        self._pairs = rows.blocks.map(lambda block: (block, None))
        self._cached = []
        self._checkpoints = []
        self._rounds = 0
        self.partitions = rows.blocks.getNumPartitions()
        self.partition_rows = rows.partition_rows

    def __enter__(self) -> "Margins":
        return self

    def __exit__(self, *_) -> None:
        for state_rdd in (*self._cached, *self._checkpoints):
            _release(state_rdd)

    def begin(self, rounds: Sequence[BoostingRound]) -> None:
        state_rdd = _cached(self._pairs.mapPartitions(partial(_start_round, rounds)))
        self._cached.append(state_rdd)
        self._pairs, self._rounds = self._blocks.zip(state_rdd), self._rounds + 1
        if self._rounds % CHECKPOINT_EVERY == 0:
            checkpoint_on_use(state_rdd)
            self._checkpoints.append(state_rdd)

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        histogram_rdd = self._pairs.mapPartitions(request.histograms)
        shape = request.shape
        if self.partitions > DIRECT_PARTITIONS:
            parts = [
                histogram_rdd.treeReduce(
                    lambda *pair: _Sparse.of(_Sparse.total(pair, shape)), depth=4
                )
            ]
        else:
            parts = histogram_rdd.collect()
        self.drop_superseded()
        return _Sparse.total(parts, shape)

    def may_collect(self, histogram_bytes: int) -> bool:
        """Return whether the driver can collect ``histogram_bytes`` from every partition within the limits."""
        return (
            self.partitions <= DIRECT_PARTITIONS
            and self.partitions * histogram_bytes <= DIRECT_BYTES
        )

    def shuffled(
        self, request: HistogramRequest, task_ids: np.ndarray, num_tasks: int
    ) -> RDD:
        """Shuffle each partition's histograms to the tasks assigned to their leaves."""
        return self._pairs.mapPartitions(
            partial(request.addressed, task_ids)
        ).partitionBy(num_tasks, int)

    def drop_superseded(self) -> None:
        """Release the margins of earlier rounds. Call once a pass has materialized the current round's margins."""
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > 1:
            remove_checkpoint(self._checkpoints.pop(0))


# Split evaluator: maps leaf histograms and their positions among all active leaves to arrays with one row per leaf.
type Judge = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


def _with_sibling_histograms(histograms: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.concatenate([histograms, parents - histograms], axis=1)


class CollectedLevels:
    """Aggregates and evaluates a round's histograms on the driver, level by level, when they are small enough."""

    def __init__(self, margins: Margins):
        self._margins, self._histograms = margins, None

    def judged(
        self, request: HistogramRequest, parents: np.ndarray | None, judge: Judge
    ) -> list[np.ndarray]:
        """Evaluate the requested leaves, followed by their siblings. ``parents`` indexes into the previous level."""
        computed = self._margins.histograms(request)
        self._histograms = (
            computed
            if parents is None
            else _with_sibling_histograms(computed, self._histograms[:, parents])
        )
        return judge(self._histograms, np.arange(self._histograms.shape[1]))

    def close(self) -> None:
        self._histograms = None


def _evaluate_task_histograms(
    levels: Sequence[tuple], shape: tuple, judge: Judge, task: int, parts: Iterable
) -> Iterator[list]:
    """Aggregate the histograms of a task's trees, derive siblings by subtraction, and evaluate the last level."""
    prepare_worker()
    assigned_by_level = [np.flatnonzero(task_ids == task) for task_ids, _ in levels]
    level_histograms = [
        np.zeros((shape[0], len(assigned), shape[2]), complex)
        for assigned in assigned_by_level
    ]
    for _, (depth, part) in parts:
        part.add_to(level_histograms[depth])
    histograms = level_histograms[0]
    positions = assigned_by_level[0]
    for (task_ids, parents), assigned, computed in zip(
        levels[1:], assigned_by_level[1:], level_histograms[1:]
    ):
        histograms = _with_sibling_histograms(
            computed, histograms[:, np.searchsorted(positions, parents[assigned])]
        )
        positions = np.concatenate([assigned, assigned + len(task_ids)])
    if len(positions):
        yield [positions, *judge(histograms, positions)]


class ShuffledLevels:
    """Like ``CollectedLevels``, but histograms are partitioned by tree, then aggregated and evaluated on executors.

    Each task rereads the earlier levels from their shuffle files, which are kept until the round is closed.
    """

    def __init__(self, margins: Margins, num_tasks: int):
        self._margins = margins
        self._tasks = num_tasks
        self._levels = []
        self._parts = None
        self._owners = None

    def judged(
        self, request: HistogramRequest, parents: np.ndarray | None, judge: Judge
    ) -> list[np.ndarray]:
        task_ids = (
            request.leaves % self._tasks if parents is None else self._owners[parents]
        )
        histogram_rdd = self._margins.shuffled(request, task_ids, self._tasks)
        # A union of RDDs with the same partitioner preserves their partitioning.
        self._parts = (
            histogram_rdd if parents is None else self._parts.union(histogram_rdd)
        )
        self._owners = task_ids if parents is None else np.tile(task_ids, 2)
        self._levels.append((task_ids, parents))
        results = self._parts.mapPartitionsWithIndex(
            partial(_evaluate_task_histograms, self._levels, request.shape, judge)
        )
        positions, *columns = map(np.concatenate, zip(*results.collect()))
        self._margins.drop_superseded()
        return [column[np.argsort(positions)] for column in columns]

    def close(self) -> None:
        if self._parts is not None:
            self._parts.cleanShuffleDependencies()


class CandidateSplits:
    """One candidate split per bin, identified by its ``column`` and its bin index ``cut`` within that column.

    Histograms are built only for each feature's first column, with bin counts ``feature_bins``. A second column
    reuses the same sums, with the missing-value bin moved from last to first.
    """

    def __init__(self, binning: Binning):
        self.sources = np.array(binning.sources)
        self.bin_counts, self.feature_bins = (
            binning.sizes[self.sources],
            binning.sizes[: self.sources.max() + 1],
        )
        self.column = np.arange(len(self.bin_counts)).repeat(self.bin_counts)
        self.cut = np.concatenate([np.arange(count) for count in self.bin_counts])
        offsets = (np.cumsum(self.feature_bins) - self.feature_bins)[
            self.sources[self.column]
        ]
        self._cells = (
            offsets
            + (self.cut - (self.column >= len(self.feature_bins)))
            % self.bin_counts[self.column]
        )

    def totals(self, histograms: np.ndarray) -> np.ndarray:
        """Return each node's totals. One feature is enough, since its histogram covers all of the node's rows."""
        return histograms[..., : self.bin_counts[0]].sum(-1)

    def sides(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right child sums for each candidate split."""
        total = self.totals(histograms)[..., None]
        left = histograms.take(self._cells, axis=-1)
        left[..., np.cumsum(self.bin_counts)[:-1]] -= total
        np.cumsum(left, axis=-1, out=left)
        return left, total - left

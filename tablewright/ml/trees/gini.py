"""Level-wise training of classification trees: build histograms and select splits from them.

A histogram cell is a (node, candidate feature, bin, class). Cell counts are additive across partitions, and all
randomness derives from the node's seed, so splits do not depend on how the rows are partitioned.
"""

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tablewright.functions.draws import random_uint64_array, random_uniform_array
from tablewright.ml.trees.nodes import Nodes, to_column_major

# Class probabilities are rounded to multiples of this so that their sum over trees is order-independent.
_SHARE_STEP = 2.0**-36
# Approximate maximum number of non-empty cells per chunk of nodes when searching a level for splits.
CELLS_PER_CHUNK = 100_000
# Histograms of nodes with at most this many rows are recomputed in batches. Larger nodes may cache theirs.
LARGE_NODE_ROWS = 150
# Squaring a larger count may overflow int64.
_MAX_SQUARABLE_COUNT = 3_000_000_000


class GrowthParams(NamedTuple):
    """Tree training parameters. ``bin_values`` holds each feature's bin values and is only set for random splits."""

    bin_counts: np.ndarray
    classes: int
    candidates: int
    max_depth: float
    min_split: int
    min_leaf: int
    bin_values: np.ndarray | None

    def coded(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the cell index of each (row, feature) within that feature's histogram."""
        cells = bins.astype(np.min_scalar_type(256 * self.classes))
        cells *= self.classes
        cells += labels.astype(cells.dtype)[:, None]
        return cells

    @property
    def table_starts(self) -> np.ndarray:
        """Each feature's offset in the concatenated histogram of all features, followed by the total length."""
        return _prefix_sums(self.bin_counts) * self.classes

    def placed(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the cell index of each (row, feature) within the concatenated histogram, in row-major order."""
        offsets = self.table_starts
        cells = np.ascontiguousarray(
            self.coded(bins, labels), np.min_scalar_type(offsets[-1])
        )
        cells += offsets[:-1].astype(cells.dtype)
        return cells


class Splits(NamedTuple):
    """Best splits and their child class counts, by frontier position. ``right`` is 0 if there is no valid split."""

    place: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray


class TreeSet(NamedTuple):
    """Trees with the class counts and the depth of every node."""

    nodes: Nodes
    counts: np.ndarray
    depth: np.ndarray

    def stops(self, max_depth: float, min_split: int) -> np.ndarray:
        """Map each node to the ancestor that becomes a leaf under these limits, or to itself if there is none."""
        internal = self.nodes.inner()
        pruned = internal[
            (self.depth[internal] >= max_depth)
            | (self.counts[internal].sum(1) < min_split)
        ]
        ancestors = np.arange(self.nodes.size)
        ancestors[self.nodes.left[pruned]] = ancestors[self.nodes.left[pruned] + 1] = (
            pruned
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def roots(self) -> np.ndarray:
        """Return the root of each node's tree."""
        return self.stops(max_depth=0, min_split=0)

    def shares(self) -> np.ndarray:
        return (
            np.rint(
                self.counts
                / np.maximum(self.counts.sum(1, keepdims=True), 1)
                / _SHARE_STEP
            )
            * _SHARE_STEP
        )


class Frontier(NamedTuple):
    """Leaves still to be split, ordered by tree. ``tries`` counts the feature samples that yielded no split."""

    leaf: np.ndarray
    seed: np.ndarray
    tries: np.ndarray

    def take(self, selection: np.ndarray) -> "Frontier":
        return Frontier(*[values[selection] for values in self])

    def places(self, tree_set: TreeSet) -> np.ndarray:
        """Return each node's position in the frontier, or -1 if it is absent."""
        positions = np.full(tree_set.nodes.size, -1)
        positions[self.leaf] = np.arange(len(self.leaf))
        return positions


class _SplitCandidates(NamedTuple):
    """One candidate split after each non-empty bin, with each side's row count and sum of squared class counts.

    ``spot`` is the global bin index, ``lanes`` the histogram IDs, and ``lane_bounds`` their candidate offsets.
    """

    spot: np.ndarray
    rows: tuple[np.ndarray, np.ndarray]
    squares: tuple[np.ndarray, np.ndarray]
    lanes: np.ndarray
    lane_bounds: np.ndarray

    def lane(self, candidate_ids: np.ndarray) -> np.ndarray:
        return self.lanes[np.searchsorted(self.lane_bounds, candidate_ids, "right") - 1]


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``amounts``, followed by the total."""
    sums = np.zeros(len(amounts) + 1, np.int64)
    np.cumsum(amounts, out=sums[1:])
    return sums


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges and return each element's range index and value."""
    range_ids = np.arange(len(starts)).repeat(lengths)
    return range_ids, np.arange(len(range_ids)) + (
        starts - _prefix_sums(lengths)[:-1]
    ).take(range_ids)


def _left_right_sums(
    cum_sums: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use prefix sums to compute each entry's left (inclusive) and right (exclusive) sum within its segment."""
    lengths = np.diff(bounds)
    bound_sums = cum_sums.take(bounds)
    return (
        cum_sums[1:] - bound_sums[:-1].repeat(lengths),
        bound_sums[1:].repeat(lengths) - cum_sums[1:],
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _unique_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(_run_bounds(sorted_values)[:-1])


def _squared_count_deltas(
    hist_ids: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each cell's contribution to the left and right sums of squared class counts."""
    order = np.argsort(labels.astype(np.min_scalar_type(labels.max())), kind="stable")
    freqs = counts.take(order)
    deltas = np.empty((2, len(counts)), np.int64)
    left, right = _left_right_sums(
        _prefix_sums(freqs),
        _run_bounds((labels * (hist_ids[-1] + 1) + hist_ids).take(order)),
    )
    deltas[0][order], deltas[1][order] = freqs * (2 * left - freqs), freqs * (
        2 * right + freqs
    )
    return deltas


def _segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment delimited by ``bounds``."""
    max_idx = np.flatnonzero(
        values == np.maximum.reduceat(values, bounds[:-1]).repeat(np.diff(bounds))
    )
    return max_idx[np.searchsorted(max_idx, bounds[:-1])]


class Level:
    """Split search for a frontier. Each (node, candidate feature) has a contiguous histogram (lane) over its bins."""

    def __init__(self, rule: GrowthParams, frontier: Frontier):
        self.rule, self.frontier = rule, frontier

    @cached_property
    def features(self) -> np.ndarray:
        num_features = len(self.rule.bin_counts)
        num_candidates = self.rule.candidates
        order = np.argsort(
            random_uint64_array(self.frontier.seed[:, None], np.arange(num_features)),
            axis=1,
        )
        sample_idx = (
            self.frontier.tries[:, None] * num_candidates + np.arange(num_candidates)
        ) % num_features
        return np.take_along_axis(order, sample_idx, axis=1).ravel()

    @cached_property
    def lane_starts(self) -> np.ndarray:
        return _prefix_sums(self.rule.bin_counts[self.features])

    def gathered(
        self, matrix: np.ndarray, rows: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Gather each row's values for its node's candidate features. ``rows`` must be ordered by frontier node."""
        flat_idx = self.features.reshape(len(sizes), -1).repeat(sizes, axis=0)
        flat_idx += (rows * matrix.shape[1])[:, None]
        return matrix.ravel().take(flat_idx)

    def cells(
        self, row_cells: np.ndarray, rows: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each row's cells for its node's candidate features. ``rows`` must be ordered by frontier node."""
        offsets = self.lane_starts * self.rule.classes
        feature_offsets = self.rule.table_starts
        index_dtype = np.promote_types(
            np.min_scalar_type(-offsets[-1] - feature_offsets[-1]), np.int32
        )
        shifts = (offsets[:-1] - feature_offsets[self.features]).astype(index_dtype)
        cells = shifts.reshape(len(sizes), -1).repeat(sizes, axis=0).ravel()
        cells += self.gathered(row_cells, rows, sizes).ravel()
        return cells

    def tally(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct ``cells`` and their counts."""
        # Histograms are dense near the roots, so count directly. Deeper ones are sparse, and sorting is faster.
        if self.lane_starts[-1] * self.rule.classes < 3 * len(cells):
            counts = np.bincount(cells)
            nonzero = np.flatnonzero(counts > 0)
            return nonzero, counts.take(nonzero)
        bounds = _run_bounds(cells := np.sort(cells))
        return cells.take(bounds[:-1]).astype(np.int64), np.diff(bounds)

    def tally_node(
        self, encoded: np.ndarray, rows: np.ndarray, position: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count cells like ``tally`` for a single large node. Fastest when ``encoded`` is column-major."""
        params = self.rule
        hist_id = position * self.rule.candidates
        features = self.features[hist_id : hist_id + params.candidates]
        counts = np.concatenate(
            [
                np.bincount(
                    encoded[:, i].take(rows),
                    minlength=params.bin_counts[i] * params.classes,
                )
                for i in features
            ]
        )
        nonzero = np.flatnonzero(counts)
        return nonzero + self.lane_starts[hist_id] * params.classes, counts[nonzero]

    def best_splits(self, cells: np.ndarray, counts: np.ndarray) -> Splits:
        """Find each node's split with the lowest Gini impurity. ``cells`` must be sorted and complete per node."""
        candidates = self._options(cells, counts)
        best, hist_ids, thresholds = self._choose(candidates)
        bounds = (
            self.lane_starts[hist_ids],
            candidates.spot[best] + 1,
            self.lane_starts[hist_ids + 1],
        )
        child_counts = [
            self._class_counts(cells, counts, *bin_range)
            for bin_range in pairwise(bounds)
        ]
        return Splits(
            hist_ids // self.rule.candidates,
            self.features[hist_ids],
            thresholds,
            *child_counts,
        )

    def two_class_splits(
        self, bin_ids: np.ndarray, neg_sums: np.ndarray, pos_sums: np.ndarray
    ) -> Splits:
        """Find the best splits for binary labels from class prefix sums over non-empty bins, without listing cells."""
        hist_ids, bounds = self._lanes(bin_ids)
        sides = list(
            zip(
                *(
                    _left_right_sums(cum_sums.astype(float), bounds)
                    for cum_sums in (neg_sums, pos_sums)
                )
            )
        )
        row_counts, squares = zip(
            *((neg + pos, neg * neg + pos * pos) for neg, pos in sides)
        )
        best, hist_id, thresholds = self._choose(
            _SplitCandidates(bin_ids, row_counts, squares, hist_ids, bounds)
        )
        child_counts = [
            np.column_stack([neg[best], pos[best]]).astype(np.int64)
            for neg, pos in sides
        ]
        return Splits(
            hist_id // self.rule.candidates,
            self.features[hist_id],
            thresholds,
            *child_counts,
        )

    def _choose(
        self, candidates: _SplitCandidates
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, histogram ID and threshold bin of each node's best candidate split."""
        params, (bin_ids, (left_rows, right_rows), (left_squares, right_squares)) = (
            self.rule,
            candidates[:3],
        )
        valid = (left_rows >= params.min_leaf) & (right_rows >= params.min_leaf)
        if params.bin_values is not None:
            sampled_bins = self._random_spots(candidates)
            valid &= (bin_ids <= sampled_bins) & (sampled_bins < np.roll(bin_ids, -1))

        # A higher score means lower impurity. A node with no valid split gets the one that sends all rows left.
        scores = left_squares / left_rows + right_squares / np.maximum(right_rows, 1)
        invalid = np.flatnonzero(~valid)
        scores[invalid] = -right_rows.take(invalid)
        best = _segment_argmax(
            scores, _unique_sorted(candidates.lane_bounds[:: params.candidates])
        )
        hist_ids = candidates.lane(best)
        mid = (bin_ids[best] + bin_ids.take(best + 1, mode="wrap") - 1) // 2
        return (
            best,
            hist_ids,
            (mid if params.bin_values is None else sampled_bins[best])
            - self.lane_starts[hist_ids],
        )

    def _lanes(self, bin_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the histogram IDs of the nodes spanned by the sorted ``bin_ids``, and their offsets in that array."""
        num_candidates = self.rule.candidates
        first_node, last_node = (
            np.searchsorted(self.lane_starts, bin_ids[[0, -1]], "right") - 1
        ) // num_candidates
        hist_ids = np.arange(
            first_node * num_candidates, (last_node + 1) * num_candidates
        )
        return hist_ids, np.searchsorted(
            bin_ids, self.lane_starts[hist_ids[0] : hist_ids[-1] + 2]
        )

    def _class_counts(
        self,
        cells: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Count the rows per class in each range of global bin indices."""
        classes = self.rule.classes
        first = np.searchsorted(cells, starts * classes)
        end = np.searchsorted(cells, ends * classes)
        range_ids, idx = _expand_ranges(first, end - first)
        totals = np.bincount(
            range_ids * classes + cells.take(idx) % classes,
            counts.take(idx),
            len(first) * classes,
        )
        return totals.astype(np.int64).reshape(-1, classes)

    def _options(self, cells: np.ndarray, counts: np.ndarray) -> _SplitCandidates:
        """Build candidate splits, computing each side's sum as a difference of prefix sums over all histograms.

        Time and memory scale with the number of non-empty cells, regardless of the number of classes.
        """
        classes = self.rule.classes
        bin_ids = cells // classes
        labels = cells - bin_ids * classes
        bin_bounds = _run_bounds(bin_ids)
        bin_ids = bin_ids.take(bin_bounds[:-1])
        hist_ids, bounds = self._lanes(bin_ids)

        def sum_sides(amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _left_right_sums(_prefix_sums(amounts).take(bin_bounds), bounds)

        row_counts = sum_sides(counts)
        if classes <= 2:
            pairs = zip(row_counts, sum_sides(counts * labels))
            squares = [
                np.square(total - pos, dtype=float) + np.square(pos, dtype=float)
                for total, pos in pairs
            ]
        elif row_counts[0].max() <= _MAX_SQUARABLE_COUNT:
            left, right = _squared_count_deltas(
                hist_ids.repeat(np.diff(bin_bounds.take(bounds))), labels, counts
            )
            squares = sum_sides(left)[0], sum_sides(right)[1]
        else:
            squares = sum(
                np.square(sum_sides(counts * (labels == label)), dtype=float)
                for label in range(classes)
            )
        return _SplitCandidates(bin_ids, row_counts, tuple(squares), hist_ids, bounds)

    def _random_spots(self, candidates: _SplitCandidates) -> np.ndarray:
        """Sample a uniform threshold in each histogram's non-empty range and return its global bin per candidate."""
        bounds = _unique_sorted(candidates.lane_bounds)
        hist_ids = candidates.lane(bounds[:-1])
        offsets = self.lane_starts[hist_ids]
        low = candidates.spot[bounds[:-1]] - offsets
        high = candidates.spot[bounds[1:] - 1] - offsets
        return (offsets + self._random_cuts(hist_ids, low, high)).repeat(
            np.diff(bounds)
        )

    def _random_cuts(
        self, hist_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each histogram's last bin below a value sampled uniformly between its bins ``low`` and ``high``."""
        thresholds = low.astype(np.intp)
        wide = np.flatnonzero(high - low > 1)
        values = self.rule.bin_values.ravel()
        features = self.features[hist_ids[wide]]
        positions = hist_ids[wide] // self.rule.candidates
        offsets = features * self.rule.bin_values.shape[1]
        low = offsets + low[wide]
        high = offsets + high[wide]
        fraction = random_uniform_array(
            self.frontier.tries[positions], self.frontier.seed[positions], features
        )
        sampled = values[low] * (1 - fraction) + values[high] * fraction
        active = np.arange(len(wide))
        while len(active := active[high[active] - low[active] > 1]):
            mid = (low[active] + high[active]) // 2
            is_below = values[mid] <= sampled[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below],
                mid[~is_below],
            )
        thresholds[wide] = low - offsets
        return thresholds

    def random_splits(
        self, bins: np.ndarray, labels: np.ndarray, sizes: np.ndarray
    ) -> Splits:
        """Find the best random splits from the ``gathered`` bins of all rows, ordered by node and then by label.

        With one threshold per feature, only the min and max bins and left counts are needed, so no histogram is built.
        """
        params = self.rule
        nodes = np.arange(len(sizes))
        starts = _prefix_sums(sizes)[:-1]
        bins = np.ascontiguousarray(bins.T)
        low, high = (
            ufunc.reduceat(bins, starts, axis=1).T.ravel()
            for ufunc in (np.minimum, np.maximum)
        )
        thresholds = self._random_cuts(np.arange(len(low)), low, high).reshape(
            len(sizes), -1
        )
        goes_left = bins <= thresholds.T.astype(bins.dtype).repeat(sizes, axis=1)
        bounds = np.union1d(starts, _run_bounds(labels))
        group_idx = (
            labels[bounds[:-1]],
            np.searchsorted(starts, bounds[:-1], "right") - 1,
        )
        left = np.zeros((params.classes, len(sizes), params.candidates), np.int64)
        totals = np.zeros((params.classes, len(sizes), 1), np.int64)
        left[group_idx] = np.add.reduceat(
            goes_left, bounds[:-1], axis=1, dtype=np.min_scalar_type(sizes.max())
        ).T
        totals[group_idx] = np.diff(bounds)[:, None]
        sides = left, totals - left
        valid = np.minimum(*(side.sum(0) for side in sides)) >= params.min_leaf
        scores = sum(
            np.square(side, dtype=float).sum(0) / np.maximum(side.sum(0), 1)
            for side in sides
        )
        best = (scores * valid).argmax(1)
        left = np.where(valid[nodes, best], left[:, nodes, best], totals[..., 0]).T
        feature = self.features[nodes * params.candidates + best]
        return Splits(
            nodes, feature, thresholds[nodes, best], left, totals[..., 0].T - left
        )

    def apply(self, tree_set: TreeSet, splits: Splits) -> tuple[TreeSet, Frontier]:
        """Apply ``splits``, which must be sorted by frontier position, and return the new trees and next frontier."""
        attempted = self.frontier.take(splits.place)
        has_split = splits.right.any(1)
        parents = attempted.leaf[has_split]
        children = np.stack(
            [splits.left[has_split], splits.right[has_split]], axis=1
        ).reshape(-1, self.rule.classes)
        updated = TreeSet(
            tree_set.nodes.split(
                parents, splits.feature[has_split], splits.cut[has_split]
            ),
            np.concatenate([tree_set.counts, children], dtype=tree_set.counts.dtype),
            np.concatenate([tree_set.depth, tree_set.depth[parents].repeat(2) + 1]),
        )
        updated.counts[attempted.leaf] = splits.left + splits.right

        # Replace each split leaf with its two children. Unsplit leaves are retried with their next candidate features.
        source_idx = np.arange(len(has_split)).repeat(1 + has_split)
        (leaf, seed, tries), is_child = (
            attempted.take(source_idx),
            has_split[source_idx],
        )
        leaf[is_child] = np.arange(tree_set.nodes.size, updated.nodes.size)
        seed[is_child] = random_uint64_array(
            np.arange(len(children)) % 2, seed[is_child]
        )
        return updated, self._splittable(
            updated, Frontier(leaf, seed, np.where(is_child, 0, tries + 1))
        )

    def _splittable(self, tree_set: TreeSet, leaves: Frontier) -> Frontier:
        params = self.rule
        counts = tree_set.counts[leaves.leaf].T.copy()
        sizes = counts.sum(0)
        impure_and_large = (counts.max(0, initial=0) < sizes) & (
            sizes >= max(params.min_split, 2 * params.min_leaf)
        )
        has_untried_features = leaves.tries * params.candidates < len(params.bin_counts)
        return leaves.take(
            impure_and_large
            & has_untried_features
            & (tree_set.depth[leaves.leaf] < params.max_depth)
        )


class _Crowd(NamedTuple):
    """Row indices grouped by leaf, stored contiguously in the order of ``leaves``."""

    leaves: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, positions: np.ndarray, rows: np.ndarray, row_leaves: np.ndarray
    ) -> "_Crowd":
        """Group ``rows`` by leaf, keeping only frontier leaves and preserving row order within each."""
        active = np.flatnonzero(positions.take(row_leaves) >= 0)
        row_leaves = row_leaves.take(active).astype(np.min_scalar_type(len(positions)))
        leaves = np.flatnonzero(sizes := np.bincount(row_leaves))
        return cls(
            leaves,
            sizes[leaves],
            rows.take(active.take(np.argsort(row_leaves, kind="stable"))),
        )

    def going_right(self, nodes: Nodes, column_major_bins: np.ndarray) -> np.ndarray:
        """Return a mask of the rows routed to a right child by the splits just applied."""
        flat_idx = (nodes.feature[self.leaves] * len(column_major_bins)).repeat(
            self.sizes
        )
        flat_idx += self.rows
        return column_major_bins.ravel("F").take(flat_idx) > nodes.cut[
            self.leaves
        ].repeat(self.sizes)

    def passed_down(
        self, tree_set: TreeSet, positions: np.ndarray, goes_right: np.ndarray
    ) -> "_Crowd":
        """Regroup rows for the next frontier. Left children come first, keeping groups contiguous without a sort."""
        left = tree_set.nodes.left[self.leaves]
        in_frontier = np.append(positions >= 0, False)
        sides = (left, ~goes_right), (
            np.where(left == self.leaves, -1, left + 1),
            goes_right,
        )
        rows = [
            self.rows.compress(mask & in_frontier[child].repeat(self.sizes))
            for child, mask in sides
        ]
        leaves = np.concatenate([child[in_frontier[child]] for child, _ in sides])
        return _Crowd(leaves, tree_set.counts[leaves].sum(1), np.concatenate(rows))


class _LocalSplitSearch:
    """Split search over the rows held by a single task.

    Large nodes cache a histogram over all features. Most splits are unbalanced, so only the smaller child is
    counted and its sibling is derived by histogram subtraction. A node is large only if its rows have more
    entries than a histogram has cells, so the cache never has more entries than the row data.
    """

    def __init__(self, rule: GrowthParams, bins: np.ndarray, labels: np.ndarray):
        self.rule = rule
        self.placed = rule.placed(bins, labels)
        self.tables = {}
        self.bins = np.ascontiguousarray(bins)
        self.labels = labels
        self.lanes = [slice(*bounds) for bounds in pairwise(rule.table_starts.tolist())]
        self.small_rows = max(LARGE_NODE_ROWS, self.lanes[-1].stop // len(self.lanes))

    def _table(self, rows: np.ndarray) -> np.ndarray:
        hist = np.zeros(self.lanes[-1].stop, np.int32)
        step = max(self.small_rows, CELLS_PER_CHUNK // len(self.lanes))
        for start in range(0, len(rows), step):
            hist += np.bincount(
                self.placed.take(rows[start : start + step], axis=0).ravel(),
                minlength=len(hist),
            )
        return hist

    def _split_large(
        self, level: Level, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Splits:
        nodes = (
            level.frontier.leaf,
            starts,
            starts + sizes,
            level.features.reshape(len(sizes), -1),
        )
        feature_hists = []
        for leaf, start, end, features in zip(*(values.tolist() for values in nodes)):
            if (hist := self.tables.get(leaf)) is None:
                hist = self.tables[leaf] = self._table(rows[start:end])
            feature_hists += [hist[self.lanes[feature]] for feature in features]
        counts = np.concatenate(feature_hists)
        if self.rule.classes == 2:
            bin_ids = np.flatnonzero(counts[::2] + counts[1::2] > 0)
            return level.two_class_splits(
                bin_ids,
                *map(_prefix_sums, counts.reshape(-1, 2).take(bin_ids, axis=0).T),
            )
        nonzero = np.flatnonzero(counts > 0)
        return level.best_splits(nonzero, counts.take(nonzero).astype(np.int64))

    def _split_small(
        self, level: Level, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Splits:
        rows = rows.take(_expand_ranges(starts, sizes)[1])
        if self.rule.bin_values is not None:
            return level.random_splits(
                level.gathered(self.bins, rows, sizes), self.labels.take(rows), sizes
            )
        cells = level.cells(self.placed, rows, sizes)
        if self.rule.classes != 2:
            return level.best_splits(*level.tally(cells))
        cells.sort()
        bounds = _run_bounds(bin_ids := cells >> 1)
        pos_sums = _prefix_sums(cells & 1).take(bounds)
        return level.two_class_splits(
            bin_ids.take(bounds[:-1]).astype(np.int64), bounds - pos_sums, pos_sums
        )

    def hand_down(
        self,
        groups: _Crowd,
        tree_set: TreeSet,
        positions: np.ndarray,
        goes_right: np.ndarray,
    ) -> None:
        """Replace the cached histograms with those of the next frontier's large leaves, using histogram subtraction."""
        large, parent_hists, self.tables = (
            np.flatnonzero(groups.sizes > self.small_rows),
            self.tables,
            {},
        )
        nodes = (
            groups.leaves[large],
            tree_set.nodes.left[groups.leaves[large]],
            _prefix_sums(groups.sizes)[large],
        )
        for leaf, left, start, size in zip(
            *(values.tolist() for values in (*nodes, groups.sizes[large]))
        ):
            hist, right_mask = parent_hists.pop(leaf), goes_right[start : start + size]
            right_is_smaller = 2 * int(np.count_nonzero(right_mask)) < size
            smaller_rows = groups.rows[start : start + size].compress(
                right_mask if right_is_smaller else ~right_mask
            )
            if size - len(smaller_rows) > self.small_rows:
                hist -= (smaller_hist := self._table(smaller_rows))
                self.tables[left + 1 - right_is_smaller] = hist
                if len(smaller_rows) > self.small_rows:
                    self.tables[left + right_is_smaller] = smaller_hist
        self.tables = {
            leaf: hist for leaf, hist in self.tables.items() if positions[leaf] >= 0
        }

    def splits(
        self, frontier: Frontier, groups: _Crowd, positions: np.ndarray
    ) -> Splits:
        """Find the best splits for a frontier, processing a bounded number of cells per chunk."""
        params, order, results = self.rule, np.argsort(positions[groups.leaves]), []
        starts = _prefix_sums(groups.sizes)[order]
        sizes = groups.sizes[order]
        is_large = sizes > self.small_rows
        cells = sizes.clip(params.classes, self.small_rows) * params.candidates
        for idx, split_fn in zip(
            map(np.flatnonzero, (is_large, ~is_large)),
            (self._split_large, self._split_small),
        ):
            for start, end in pairwise(
                _run_bounds(np.cumsum(cells[idx]) // CELLS_PER_CHUNK)
                if len(idx)
                else ()
            ):
                chunk = idx[start:end]
                splits = split_fn(
                    Level(params, frontier.take(chunk)),
                    groups.rows,
                    starts[chunk],
                    sizes[chunk],
                )
                results.append(splits._replace(place=chunk[splits.place]))
        splits = Splits(*map(np.concatenate, zip(*results)))
        order = np.argsort(splits.place, kind="stable")
        return Splits(*(values[order] for values in splits))


def sum_counts_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their summed counts."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, counts).astype(np.int64)


def grow_subtrees(
    rule: GrowthParams,
    tree_set: TreeSet,
    frontier: Frontier,
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    row_leaves: np.ndarray,
) -> TreeSet:
    """Fully grow a frontier's subtrees, given all of its ``rows`` and each row's current leaf in ``row_leaves``."""
    if rule.bin_values is not None:
        label_order = np.argsort(labels.take(rows), kind="stable")
        rows = rows.take(label_order)
        row_leaves = row_leaves.take(label_order)
    search = _LocalSplitSearch(rule, bins, labels)
    column_major_bins = to_column_major(bins)
    groups = _Crowd.of(positions := frontier.places(tree_set), rows, row_leaves)
    while len(frontier.leaf):
        tree_set, frontier = Level(rule, frontier).apply(
            tree_set, search.splits(frontier, groups, positions)
        )
        positions = frontier.places(tree_set)
        goes_right = groups.going_right(tree_set.nodes, column_major_bins)
        search.hand_down(groups, tree_set, positions, goes_right)
        groups = groups.passed_down(tree_set, positions, goes_right)
    return tree_set

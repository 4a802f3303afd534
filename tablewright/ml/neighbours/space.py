"""Partitioning of feature space with a k-d tree, and radius queries over its leaves."""

from typing import NamedTuple

import numpy as np

from tablewright.ml.trees.nodes import Nodes, split_midpoint, gather

# Relative floating-point tolerance, so that a point lying exactly on a bound is never pruned.
ROUNDING_TOLERANCE = 1e-12


class DistanceMetric(NamedTuple):
    """Squared Euclidean distance, except that each mismatched categorical feature in ``codes`` adds ``code_penalty``."""

    codes: tuple[int, ...] = ()
    code_penalty: float = 0.0

    def terms(
        self, differences: np.ndarray, axes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each difference's contribution to the squared distance. ``axes`` defaults to the matrix's columns."""
        if not self.codes:
            return np.square(differences)
        is_categorical = np.isin(
            np.arange(differences.shape[-1]) if axes is None else axes, self.codes
        )
        return np.where(
            is_categorical,
            self.code_penalty * (differences != 0),
            np.square(differences),
        )


def _sort_axes_by_spread(points: np.ndarray, metric: DistanceMetric) -> np.ndarray:
    spread = np.sqrt(metric.terms(points - np.median(points, axis=0))).mean(0)
    return np.argsort(-spread, kind="stable")


def _find_median_split(
    points: np.ndarray, indices: np.ndarray, axes: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find a near-median split of ``points[indices]`` on the first axis leaving at least ``min_leaf_size`` per side."""
    for axis in axes:
        values = np.sort(points[indices, axis])[
            min_leaf_size - 1 : len(indices) - min_leaf_size + 1
        ]
        if len(split_positions := np.flatnonzero(values[1:] > values[:-1])):
            middle = split_positions[
                np.abs(split_positions + 1 - len(values) / 2).argmin()
            ]
            return axis, split_midpoint(values[middle], values[middle + 1])
    return None


def build_kd_tree(
    points: np.ndarray,
    max_leaf_size: int,
    min_leaf_size: int,
    metric: DistanceMetric,
    sample_size: int | None = None,
) -> Nodes:
    """Build a k-d tree whose leaves hold at least ``min_leaf_size`` points and, if splittable, at most ``max_leaf_size``.

    Each node is split on the axis with the largest spread, measured on all its points or about ``sample_size`` of them.
    """
    tree = Nodes.leaves(1, float)
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) <= max_leaf_size:
            continue
        sample_idx = (
            indices[:: 1 + len(indices) // sample_size] if sample_size else indices
        )
        if split := _find_median_split(
            points,
            indices,
            _sort_axes_by_spread(points[sample_idx], metric),
            min_leaf_size,
        ):
            axis, threshold = split
            is_right = points[indices, axis] > threshold
            stack += [
                (tree.size, indices[~is_right]),
                (tree.size + 1, indices[is_right]),
            ]
            tree = tree.split(np.array([node]), axis, threshold)
    return tree


def box_of(tree: Nodes, points: np.ndarray) -> np.ndarray:
    return tree.descend(points, np.arange(len(points)), np.zeros(len(points), np.intp))


class Boxes(NamedTuple):
    """A k-d tree with each node's lower and upper bounds along its split axis."""

    tree: Nodes
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, tree: Nodes) -> "Boxes":
        parent = np.arange(tree.size)
        internal_nodes = tree.inner()
        parent[tree.left[internal_nodes]] = parent[tree.left[internal_nodes] + 1] = (
            internal_nodes
        )
        low = np.full(tree.size, -np.inf)
        high = np.full(tree.size, np.inf)
        nodes = np.arange(tree.size)
        while not np.array_equal(ancestors := parent[nodes], nodes):
            same_axis = (ancestors != nodes) & (tree.feature[ancestors] == tree.feature)
            np.minimum(
                high,
                tree.cut[ancestors],
                out=high,
                where=same_axis & (tree.left[ancestors] == nodes),
            )
            np.maximum(
                low,
                tree.cut[ancestors],
                out=low,
                where=same_axis & (tree.left[ancestors] != nodes),
            )
            nodes = ancestors
        return cls(tree, low, high)

    def others_within(
        self, points: np.ndarray, sq_radii: np.ndarray, metric: DistanceMetric
    ) -> tuple[np.ndarray, ...]:
        """Return (point index, leaf, squared distance) arrays for leaves within ``sq_radii``, except each point's own."""
        tree, results = self.tree, []
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.intp)
        sq_dists = np.zeros(len(points))
        while len(rows):
            is_leaf = tree.left[nodes] == nodes
            results.append((rows[is_leaf], nodes[is_leaf], sq_dists[is_leaf]))
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            sq_dists = sq_dists[~is_leaf]
            axes = tree.feature[nodes]
            values = gather(points, rows, axes)
            offsets = values - np.clip(values, self.low[nodes], self.high[nodes])
            far_sq_dists = sq_dists + (
                metric.terms(values - tree.cut[nodes], axes)
                - metric.terms(offsets, axes)
            )
            is_right = values > tree.cut[nodes]
            search_far = ~(far_sq_dists * (1 - ROUNDING_TOLERANCE) > sq_radii[rows])
            rows = np.concatenate([rows, rows[search_far]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[search_far]])
            nodes = np.concatenate(
                [
                    tree.left[nodes] + is_right,
                    (tree.left[nodes] + ~is_right)[search_far],
                ]
            )
        rows, leaves, leaf_sq_dists = map(np.concatenate, zip(*results))
        is_other_leaf = leaves != box_of(tree, points)[rows]
        return rows[is_other_leaf], leaves[is_other_leaf], leaf_sq_dists[is_other_leaf]


def _group_rows_by_leaf(leaves: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(leaf_ids, np.split(rows[order], starts[1:])))


class CellIndex:
    """A k-d tree index over one cell's points, with small leaves that are each compared against a batch of queries."""

    BOX_POINTS = 512
    # Number of points sampled to choose a split axis. Leaf shape affects only search speed, not the results.
    PROBES = 64

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, count: int, metric: DistanceMetric
    ):
        self.points = points
        self.ids = ids
        self.count = count
        self.metric = metric
        self.boxes = Boxes.of(
            build_kd_tree(points, self.BOX_POINTS, count, metric, self.PROBES)
        )
        self.members = _group_rows_by_leaf(
            box_of(self.boxes.tree, points), np.arange(len(points))
        )
        self.numeric = (
            np.setdiff1d(np.arange(points.shape[1]), metric.codes)
            if metric.codes
            else slice(None)
        )

    def nearest(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, point index, squared distance) arrays with up to ``count`` neighbours per query.

        The search is bounded by ``sq_radii``, the squared search radii, which are tightened in place.
        """
        queries_by_leaf = _group_rows_by_leaf(
            box_of(self.boxes.tree, queries), np.arange(len(queries))
        )
        matches = [
            self._compare(queries, sq_radii, leaf, rows)
            for leaf, rows in queries_by_leaf.items()
        ]
        rows, leaves, _ = self.boxes.others_within(queries, sq_radii, self.metric)
        matches += [
            self._compare(queries, sq_radii, leaf, rows)
            for leaf, rows in _group_rows_by_leaf(leaves, rows).items()
        ]
        rows, point_idx, sq_dists = map(np.concatenate, zip(*matches))
        order = np.lexsort([self.ids[point_idx], sq_dists, rows])
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) + 1
        top_k = order[rank <= self.count]
        kth = order[rank == self.count]
        sq_radii[rows[kth]] = np.fmin(sq_radii[rows[kth]], sq_dists[kth])
        return rows[top_k], point_idx[top_k], sq_dists[top_k]

    def _compare(
        self, queries: np.ndarray, sq_radii: np.ndarray, leaf: int, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Bound distances with a matrix product, then compute exactly only those that may be within the radius."""
        members = self.members[leaf]
        centre = self.points[members[0], self.numeric]
        query_vecs = queries[rows][:, self.numeric] - centre
        point_vecs = self.points[members][:, self.numeric] - centre
        query_sq_norms, point_sq_norms = (
            np.einsum("ij,ij->i", vecs, vecs) for vecs in (query_vecs, point_vecs)
        )
        # A query's norm is constant across points, so subtract it from the radius instead of adding it to every pair.
        lower_bounds = query_vecs @ (-2 * point_vecs.T)
        query_terms = (1 - ROUNDING_TOLERANCE) * query_sq_norms
        lower_bounds += (1 - ROUNDING_TOLERANCE) * point_sq_norms
        is_pruned = lower_bounds > (sq_radii[rows] - query_terms)[:, None]
        candidate_counts = len(members) - np.bitwise_count(
            np.packbits(is_pruned, axis=1)
        ).sum(1)
        if len(saturated := np.flatnonzero(candidate_counts >= self.count)):
            saturated_bounds = lower_bounds[saturated]
            saturated_rows = rows[saturated]
            upper_bounds = saturated_bounds + 2 * ROUNDING_TOLERANCE * point_sq_norms
            upper_bounds.partition(self.count - 1, axis=1)
            kth_bound = (
                upper_bounds[:, self.count - 1]
                + (1 + ROUNDING_TOLERANCE) * query_sq_norms[saturated]
            )
            sq_radii[saturated_rows] = np.fmin(
                sq_radii[saturated_rows],
                kth_bound + self.metric.code_penalty * len(self.metric.codes),
            )
            is_pruned[saturated] = (
                saturated_bounds
                > (sq_radii[saturated_rows] - query_terms[saturated])[:, None]
            )
        query_idx, point_idx = np.divmod(np.flatnonzero(~is_pruned), len(members))
        query_idx = rows[query_idx]
        point_idx = members[point_idx]
        return (
            query_idx,
            point_idx,
            self.metric.terms(queries[query_idx] - self.points[point_idx]).sum(1),
        )

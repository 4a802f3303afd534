"""Binary trees stored as flat arrays, for vectorized traversal of many trees by a batch of rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Cost of one NumPy call and of routing one row through a small tree, in equivalent byte comparisons.
_CALL_BYTES = 15_000
_DESCENT_BYTES = 200


def gather(matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix[rows, columns]`` for a contiguous matrix, twice as fast as advanced indexing."""
    row_stride, column_stride = (stride // matrix.itemsize for stride in matrix.strides)
    flat_indices = (
        rows * row_stride + columns
        if column_stride == 1
        else rows + columns * column_stride
    )
    return matrix.ravel("K").take(flat_indices)


def to_column_major(matrix: np.ndarray) -> np.ndarray:
    """Copy a tall matrix to column-major order like ``np.asfortranarray``, in chunks that fit the CPU cache."""
    result = np.empty(matrix.shape, matrix.dtype, order="F")
    for start in range(0, len(matrix), 2048):
        result[start : start + 2048] = matrix[start : start + 2048]
    return result


def split_midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint as a split threshold, clipped so that it never rounds up to ``high``."""
    return np.clip(low / 2 + high / 2, low, np.nextafter(high, low))


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays. Rows whose ``feature`` is at most ``cut`` go to ``left``, others to ``left + 1``.

    A leaf points to itself. Roots come first, and children come after their parent.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def leaves(cls, count: int, dtype: type = np.uint8) -> "Nodes":
        max_value = np.inf if np.issubdtype(dtype, np.floating) else np.iinfo(dtype).max
        return cls(
            np.zeros(count, np.intp), np.full(count, max_value, dtype), np.arange(count)
        )

    @classmethod
    def joined(cls, parts: Sequence["Nodes"]) -> "Nodes":
        """Concatenate the nodes of all parts, offsetting their child indices."""
        offsets = np.cumsum([0] + [part.size for part in parts])
        shifted = [
            part._replace(left=part.left + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*map(np.concatenate, zip(*shifted)))

    @property
    def size(self) -> int:
        return len(self.left)

    def inner(self) -> np.ndarray:
        """Return the indices of the internal nodes."""
        return np.flatnonzero(self.left != np.arange(self.size))

    def split(
        self, leaves: np.ndarray, feature: np.ndarray, threshold: np.ndarray
    ) -> "Nodes":
        """Return a copy with two children added to each of ``leaves``, appended in that order."""
        expanded = Nodes.joined([self, Nodes.leaves(2 * len(leaves), self.cut.dtype)])
        expanded.feature[leaves], expanded.cut[leaves] = feature, threshold
        expanded.left[leaves] = self.size + 2 * np.arange(len(leaves))
        return expanded

    def move(self, roots: np.ndarray, leaves: np.ndarray) -> None:
        """Move the subtrees at ``roots`` to ``leaves``, in place. The old roots become leaves."""
        has_children = self.left[roots] != roots
        roots = roots[has_children]
        leaves = leaves[has_children]
        for values in (self.feature, self.cut):
            values[leaves], values[roots] = values[roots], values[leaves]
        self.left[leaves], self.left[roots] = self.left[roots], roots

    def step(
        self, matrix: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Route the matrix's ``rows`` one level down from ``node_ids`` and return their new nodes."""
        return self.left.take(node_ids) + (
            gather(matrix, rows, self.feature.take(node_ids)) > self.cut.take(node_ids)
        )

    def descend(
        self, matrix: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Return the leaves that the matrix's ``rows`` reach, starting from ``node_ids``."""
        while True:
            next_ids = self.step(matrix, rows, node_ids)
            moved = next_ids != node_ids
            if 2 * np.count_nonzero(moved) <= len(node_ids):
                break
            node_ids = next_ids
        if len(active := np.flatnonzero(moved)):
            next_ids[active] = self.descend(
                matrix, rows.take(active), next_ids.take(active)
            )
        return next_ids

    def sweep_is_quicker(self, trees: int, num_rows: int, rows_per_tree: float) -> bool:
        """Estimate whether ``sweep`` on ``num_rows`` rows of bytes is faster than ``descend`` on ``rows_per_tree``."""
        return (self.size - trees) // 2 * (
            num_rows + _CALL_BYTES
        ) <= _DESCENT_BYTES * trees * rows_per_tree

    def sweep(
        self, matrix: np.ndarray, node: int, leaf_codes: np.ndarray
    ) -> np.ndarray:
        """Return the code of the leaf that each row reaches from ``node``, comparing a whole column at each split."""
        return np.broadcast_to(self._marks_below(matrix, node, leaf_codes), len(matrix))

    def _marks_below(
        self, matrix: np.ndarray, node: int, leaf_codes: np.ndarray
    ) -> np.ndarray:
        if (left := self.left.item(node)) == node:
            return leaf_codes[node]
        if_left = self._marks_below(matrix, left, leaf_codes)
        if_right = self._marks_below(matrix, left + 1, leaf_codes)
        goes_right = matrix[:, self.feature.item(node)] > self.cut.item(node)
        return if_left ^ (if_left ^ if_right) * goes_right.view(np.uint8)

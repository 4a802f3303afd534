"""Quantile binning that encodes each feature value as a one-byte bin index."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tablewright.ml.trees.nodes import split_midpoint
from tablewright.plans.tasks import map_arrays, to_matrix, reduce_batches

MAX_CELLS = 8192


class _Cells(NamedTuple):
    """A mergeable histogram of sorted value ranges (cells), each with exact bounds and a row count.

    A cell groups values that differ only in their lowest ``blur`` bits, where ``blur`` is the smallest number
    that yields at most ``MAX_CELLS`` cells. Merging is therefore order-independent, and low-cardinality
    features get one cell per distinct value.
    """

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    blur: int = 0

    @classmethod
    def of(cls, values: np.ndarray) -> "_Cells":
        distinct, counts = np.unique(values + 0.0, return_counts=True)
        return cls(distinct, distinct, counts).merge()

    def beside(self, *others: "_Cells") -> "_Cells":
        low, high, counts = map(
            np.concatenate, zip(*(cells[:3] for cells in (self, *others)))
        )
        order = np.argsort(low)
        return _Cells(
            low[order],
            high[order],
            counts[order],
            max(cells.blur for cells in (self, *others)),
        )

    def merge(self, *others: "_Cells") -> "_Cells":
        low, high, counts, ignored_bits = self.beside(*others)
        bit_diffs = low.view(np.uint64) ^ np.roll(low.view(np.uint64), 1)
        bit_diffs[:1] = np.iinfo(np.uint64).max
        if len(bit_diffs) > MAX_CELLS:
            ignored_bits = max(
                ignored_bits, int(np.sort(bit_diffs)[-MAX_CELLS - 1]).bit_length()
            )
        starts = np.flatnonzero(bit_diffs >> np.uint64(ignored_bits))
        return _Cells(
            low[starts],
            np.maximum.reduceat(high, starts),
            np.add.reduceat(counts, starts),
            ignored_bits,
        )


def _count_cells(
    examples: DataFrame, ranges: list[tuple[int, float, float]] | None = None
) -> tuple[int, list[_Cells]]:
    """Return the row count and a histogram per (feature, low, high) range, by default each feature's full range."""

    def count_batch(batch: pa.RecordBatch) -> tuple[int, list[_Cells]]:
        features = to_matrix(batch["features"]).T.copy()
        bounds = ranges or [
            (source, -np.inf, np.inf) for source in range(len(features))
        ]
        values_in_range = (
            features[i][(low <= features[i]) & (features[i] <= high)]
            for i, low, high in bounds
        )
        return len(batch), list(map(_Cells.of, values_in_range))

    def merge_counts(left: tuple, right: tuple) -> tuple[int, list[_Cells]]:
        return left[0] + right[0], list(map(_Cells.merge, left[1], right[1]))

    return reduce_batches(
        examples.select("features"), count_batch, merge_counts, (0, [])
    )


def _refine_cells(
    examples: DataFrame, histograms: list[_Cells], num_bins: int
) -> list[_Cells]:
    """Repeatedly subdivide cells that hold multiple distinct values and more than ``1 / num_bins`` of the rows."""
    while True:
        too_coarse = [
            (cells.low < cells.high) & (cells.rows * num_bins > cells.rows.sum())
            for cells in histograms
        ]
        ranges = [
            (source, *bounds)
            for source, (cells, mask) in enumerate(zip(histograms, too_coarse))
            for bounds in zip(cells.low[mask], cells.high[mask])
        ]
        if not ranges:
            return histograms
        histograms = [
            _Cells(*(values[~mask] for values in cells[:3]))
            for cells, mask in zip(histograms, too_coarse)
        ]
        for (source, *_), refined in zip(ranges, _count_cells(examples, ranges)[1]):
            histograms[source] = histograms[source].beside(refined)


def _compute_bin_edges(cells: _Cells, max_bins: int) -> list[float]:
    """Return equal-frequency bin edges, placed midway between cells. The last edge is the maximum value.

    A value frequent enough to fill several bins gets one dedicated bin, and the other values share the rest.
    """
    ends = np.arange(len(cells.rows))
    if len(ends) > max_bins:
        heavy_hitters = (
            np.flatnonzero(cells.rows[1:] * max_bins > 2 * cells.rows.sum()) + 1
        )
        num_bins = max_bins - len(heavy_hitters)
        counts = np.sort(cells.rows)[::-1]
        size = (
            (counts.sum() - np.cumsum(counts) + counts)[:num_bins]
            / np.arange(num_bins, 0, -1)
        ).min()
        quantiles = np.searchsorted(
            np.cumsum(np.minimum(cells.rows, size)),
            size * (np.arange(1, num_bins) - 1e-9),
        )
        ends = np.unique(np.concatenate([quantiles, heavy_hitters - 1, ends[-1:]]))
    return split_midpoint(
        cells.high[ends], np.append(cells.low[1:], cells.high[-1:])[ends]
    ).tolist()


class Binning(NamedTuple):
    """Binned column ``c`` is derived from feature ``sources[c]``, and its bin ``b`` has upper edge ``edges[c][b]``.

    Missing values are filled with ``fills[c]`` (``-inf`` or ``inf``), which puts them in a dedicated first or last bin.
    """

    sources: list[int]
    edges: list[list[float]]
    fills: list[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, max_bins: int, missing_both_ways: bool = False
    ) -> "Binning":
        """Compute bin edges from exact counts over all examples, so they do not depend on partitioning.

        If there are enough bins, each distinct value of a feature gets its own, however rare it is.
        With ``missing_both_ways``, a feature with missing values gets a second column in which they
        sort first. A split can then send missing values left or right by choosing between the two columns.
        """
        if not 3 <= max_bins <= 256:
            raise ValueError(
                f"the number of bins must lie between 3 and 256, not {max_bins}"
            )
        row_count, histograms = _count_cells(examples)
        edges = [
            _compute_bin_edges(cells, max_bins - 2)
            for cells in _refine_cells(examples, histograms, max_bins)
        ]
        columns = [
            (source, feature_edges, np.inf)
            for source, feature_edges in enumerate(edges)
        ]
        if missing_both_ways:
            with_missing = [
                source
                for source, cells in enumerate(histograms)
                if cells.rows.sum() < row_count
            ]
            columns += [
                (source, [-np.inf, *edges[source]], -np.inf) for source in with_missing
            ]
        return cls(*map(list, zip(*columns or [(0, [], np.inf)])))

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins in each column."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def values(self) -> np.ndarray:
        """Return each column's upper bin edges, padded to 256 entries by repeating the last edge."""
        return np.array(
            [
                np.take(edges or [0.0], np.arange(256), mode="clip")
                for edges in self.edges
            ]
        )

    def column(self, examples: DataFrame) -> Column:
        """Return a binary ``bins`` column with each example's bin indices, one byte per binned column."""
        return map_arrays(examples, self.apply, "binary").alias("bins")

    def apply(self, features: np.ndarray) -> np.ndarray:
        bins = np.empty((len(features), len(self.sources)), np.uint8, order="F")
        for column, (source, edges, fill_value) in enumerate(zip(*self)):
            values = np.minimum(features[:, source], edges[-1] if edges else np.inf)
            bins[:, column] = np.searchsorted(
                edges, np.where(np.isnan(values), fill_value, values)
            )
        return bins

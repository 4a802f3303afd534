"""Approximate and exact quantiles for multiple columns at once. Nulls and non-finite values are ignored."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import finite_or_null, named
from tablewright.plans.ordering import with_running_sum

SKETCH_ACCURACY = 10_000


class Quantiles(NamedTuple):
    """A column's finite value count and its quantiles, which are ``None`` if the count is zero."""

    value_count: int
    values: list[float] | None


def sketched_quantiles(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute approximate quantiles in one pass, with a relative rank error of at most ``1 / SKETCH_ACCURACY``."""
    values = [finite_or_null(named(name)) for name in columns]
    sketches = [
        F.struct(
            F.count(value), F.percentile_approx(value, list(shares), SKETCH_ACCURACY)
        )
        for value in values
    ]
    return {
        name: Quantiles(*result)
        for name, result in zip(columns, rows.select(F.array(*sketches)).first()[0])
    }


def _clamp_to_ranges(value: Column, bounds: Sequence[float]) -> Column:
    """Clamp values outside the (low, high) pairs in ``bounds`` to an adjacent bound, preserving sort order."""
    clamped = F.when(value < bounds[0], bounds[0]).when(value > bounds[-1], bounds[-1])
    for high, next_low in zip(bounds[1::2], bounds[2::2]):
        clamped = clamped.when((value > high) & (value < next_low), high)
    return clamped.otherwise(value)


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact, linearly interpolated quantiles for the ascending probabilities in ``shares``.

    Approximate quantiles bracket each target. Values outside the brackets are clamped and pre-aggregated
    before the shuffle, so only a narrow range of distinct values around each quantile is ranked.
    """
    margin = 0.01
    bracket_probs = [
        min(1.0, max(0.0, prob + offset))
        for prob in shares
        for offset in (-margin, margin)
    ]
    brackets = sketched_quantiles(rows, columns, bracket_probs)
    non_empty_columns = [name for name in columns if brackets[name].value_count]
    if not non_empty_columns:
        return brackets

    values, positions = [], []
    for name in non_empty_columns:
        count, bounds = brackets[name]
        value = finite_or_null(named(name))
        brackets_cover_adjacent_ranks = count * (margin - 1 / SKETCH_ACCURACY) >= 2
        values.append(
            _clamp_to_ranges(value, bounds) if brackets_cover_adjacent_ranks else value
        )
        positions.append([prob * (count - 1) for prob in shares])

    unpivoted = rows.select(
        F.posexplode(F.array(*values)).alias("column", "value")
    ).filter("value IS NOT NULL")
    value_counts = unpivoted.groupBy("column", "value").agg(
        F.count("*").alias("copies")
    )
    ranked = with_running_sum(
        value_counts, F.col("copies"), ["value"], "through", by=["column"]
    )
    target_ranks = [
        [
            round_fn(pos)
            for pos in column_positions
            for round_fn in (math.floor, math.ceil)
        ]
        for column_positions in positions
    ]
    matched_ranks = F.filter(
        F.lit(target_ranks)[F.col("column")],
        lambda rank: rank.between(
            F.col("through") - F.col("copies"), F.col("through") - 1
        ),
    )
    value_by_rank = {
        (row[0], row[1]): row[2]
        for row in ranked.select("column", F.explode(matched_ranks), "value").collect()
    }

    def interpolate(column_index: int, pos: float) -> float:
        low = value_by_rank[column_index, math.floor(pos)]
        high = value_by_rank[column_index, math.ceil(pos)]
        return low + (high - low) * (pos - math.floor(pos))

    return brackets | {
        name: Quantiles(
            brackets[name].value_count,
            [interpolate(column_index, pos) for pos in positions[column_index]],
        )
        for column_index, name in enumerate(non_empty_columns)
    }

"""Running totals and row numbers that avoid moving a whole table or group into a single task.

Rows are range-partitioned by sort key. A window function runs within each partition, and its result
is combined with a per-partition offset aggregated from the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.draws import random_long
from tablewright.plans.workspace import checkpoint
from tablewright.sources.tables import literal_table

_PARTITION_ID = "_slice"
_OFFSET = "_carry"


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range bounds are sampled, so checkpoint to ensure both downstream plans see the same partitions.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _PARTITION_ID, F.spark_partition_id()
    )
    return checkpoint(partitioned)


def _cumulative_window(by: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*by, _PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_partition_offsets(totals: DataFrame, combine: Callable) -> DataFrame:
    """Return one row per partition with the combined totals of all preceding partitions."""

    def combine_non_null(acc, total):
        return total if acc is None else acc if total is None else combine((acc, total))

    sorted_totals = sorted(totals.collect())
    offsets = [
        None,
        *accumulate((row[_OFFSET] for row in sorted_totals), combine_non_null),
    ]
    rows = [(row[_PARTITION_ID], offset) for row, offset in zip(sorted_totals, offsets)]
    return F.broadcast(
        literal_table(totals.sparkSession, rows, totals.schema.toNullable())
    )


def _running_sum(
    partitioned: DataFrame,
    value: Column,
    order_by: Sequence[str],
    name: str,
    by: Sequence[str],
) -> DataFrame:
    totals = partitioned.groupBy(*by, _PARTITION_ID).agg(F.sum(value).alias(_OFFSET))
    if by:
        preceding_window = (
            Window.partitionBy(*by)
            .orderBy(_PARTITION_ID)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = totals.withColumn(_OFFSET, F.sum(_OFFSET).over(preceding_window))
    else:
        offsets = _compute_partition_offsets(totals, sum)
    summed = partitioned.withColumn(
        name, F.sum(value).over(_cumulative_window(by, order_by))
    ).join(offsets, [*by, _PARTITION_ID])
    return summed.withColumn(name, F.col(name) + F.coalesce(_OFFSET, F.lit(0))).drop(
        _PARTITION_ID, _OFFSET
    )


def with_running_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum of ``value``. ``by`` must be non-null, and ``order_by`` unique per group."""
    return _running_sum(
        _range_partition(df, [*by, *order_by]), value, order_by, name, by
    )


def with_running_max(
    df: DataFrame, value: Column, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add the inclusive running maximum of ``value``, ignoring nulls. ``order_by`` must be unique."""
    partitioned = _range_partition(df, order_by)
    offsets = _compute_partition_offsets(
        partitioned.groupBy(_PARTITION_ID).agg(F.max(value).alias(_OFFSET)), max
    )
    joined = partitioned.withColumn(
        name, F.max(value).over(_cumulative_window((), order_by))
    ).join(offsets, _PARTITION_ID)
    return joined.withColumn(name, F.greatest(name, _OFFSET)).drop(
        _PARTITION_ID, _OFFSET
    )


def with_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number. ``order_by`` must be unique."""
    return with_running_sum(df, F.lit(1), order_by, name)


def with_random_position(
    df: DataFrame, key: str, seed: int, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based random position within each ``by`` group, determined only by ``seed`` and the unique ``key``.

    Rows are ordered by a hash whose leading bits give balanced partitions, so no sampling pass is needed.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_bits = (8 * shuffle_partitions).bit_length()
    hashed = df.withColumn("_draw", random_long(seed, "position", key))
    partitioned = hashed.withColumn(
        _PARTITION_ID, F.shiftright("_draw", 64 - partition_bits)
    )
    numbered = _running_sum(partitioned, F.lit(1), ["_draw", key], name, by)
    return numbered.withColumn(name, F.col(name) - 1).drop("_draw")

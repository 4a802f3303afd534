"""Lookup joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from tablewright.functions.columns import unique_column_name

BROADCAST_BYTES = 32 << 20
HOT_KEY_SHARE = 0.001


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * 8
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda total, item: total + _value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType | VariantType):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes.cast("long"), F.lit(0)) + 8


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure the in-memory size of ``rows`` by scanning the data rather than using plan estimates."""
    return rows.select(F.sum(_value_bytes(F.struct("*"), rows.schema))).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key. Supports inner, left, left_semi and left_anti.

    A lookup within ``BROADCAST_BYTES`` is broadcast. Otherwise both sides are shuffled, and hot keys
    (at most ``1 / HOT_KEY_SHARE``) are salted across tasks. Either way, ``rows`` appears only once in
    the plan. Pass ``lookup_bytes`` when an upper bound on the lookup size is already known.
    """
    on = list(on)
    if (
        measure_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    nullable_schema = rows.schema.toNullable()
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(nullable_schema[name].dataType) for name in on]
    )
    hot_key_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    salt_column = unique_column_name("salt", rows, lookup)
    # Salt by partition ID: it is stable across task retries and also spreads exact duplicates.
    salted = rows.withColumn(salt_column, F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, salt_column], how).drop(salt_column)


def flag_members(
    rows: DataFrame, columns: Sequence[str], keys: DataFrame, flag: str
) -> DataFrame:
    """Add a ``flag`` column marking rows whose ``columns`` match one of the distinct ``keys``. Nulls never match."""
    flagged_keys = keys.toDF(*columns).withColumn(flag, F.lit(True))
    return lookup_join(rows, flagged_keys, columns).withColumn(
        flag, F.col(flag).isNotNull()
    )

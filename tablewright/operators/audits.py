"""Audit stored tables against their declared key and type constraints."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, named
from tablewright.functions.dates import parse_iso_date
from tablewright.operators.constraints import Constraints
from tablewright.plans.joins import HOT_KEY_SHARE, union_all
from tablewright.plans.workspace import map_concurrently


def _two_stage_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count in two shuffles, collapsing duplicates early and spreading a key's distinct rows across all tasks."""
    distinct_df = rows.groupBy(*map(named, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    return distinct_df.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def _ranked_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count in one shuffle, using each key's last row number and dense rank. All rows of a key go to one task."""
    non_key_columns = [named(name) for name in rows.columns if name not in key]
    window = Window.partitionBy(*key).orderBy(*(non_key_columns or key))
    ranked_df = rows.select(
        *key,
        F.row_number().over(window).cast("long").alias("row_count"),
        F.dense_rank().over(window).cast("long").alias("distinct_rows"),
        F.lead(F.lit(False), default=True).over(window).alias("_is_last"),
    )
    return ranked_df.filter("_is_last").drop("_is_last")


def _is_hot_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate for keys with more than ``HOT_KEY_SHARE`` of the rows, estimated by a fixed-size sketch."""
    key_hash = F.xxhash64(*key)
    top_k = round(1 / HOT_KEY_SHARE)
    sketch = F.call_function("approx_top_k", key_hash, F.lit(top_k), F.lit(4 * top_k))
    estimates, total = rows.select(sketch, F.count("*")).first()
    return key_hash.isin(
        [value for value, count in estimates if count > HOT_KEY_SHARE * total]
    )


def _key_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact ``row_count`` and ``distinct_rows`` per key. Only hot keys are shuffled twice, to avoid skew."""
    # Maps and intervals may not be orderable, and strings that are equal under a collation may hash differently.
    if any(
        re.search("map<|interval|collate", data_type) for _, data_type in rows.dtypes
    ):
        return _two_stage_counts(rows, key)
    is_hot = _is_hot_key(rows, key)
    return _two_stage_counts(rows.filter(is_hot), key).unionByName(
        _ranked_counts(rows.filter(~is_hot), key)
    )


def find_key_violations(
    tables: Mapping[str, DataFrame], constraints: Constraints
) -> DataFrame:
    """Return one row per primary key value that contains a null or is duplicated.

    ``distinct_rows`` is 1 for exact duplicates. Key columns of other tables are null.
    This call eagerly scans the key columns to choose each table's query plan.
    """

    def find_table_violations(table: str) -> DataFrame:
        rows = tables[table]
        key = constraints.primary_keys[table]
        has_null = any_of(F.col(name).isNull() for name in key)
        violation = F.when(has_null, "null_key").when(
            F.col("row_count") > 1, "repeated_key"
        )
        # If the key is under half the columns, check it alone first so that a valid table never shuffles full rows.
        invalid_keys_df = (
            rows.groupBy(*key)
            .agg(F.count("*").alias("row_count"))
            .filter(violation.isNotNull())
        )
        if 2 * len(key) < len(rows.columns) and invalid_keys_df.isEmpty():
            counts_df = _two_stage_counts(rows.limit(0), key)
        else:
            counts_df = _key_counts(rows, key)
        return counts_df.withColumns(
            {"table_name": F.lit(table), "problem": violation}
        ).filter("problem IS NOT NULL")

    key_columns = dict.fromkeys(
        name for table in tables for name in constraints.primary_keys[table]
    )
    spark = next(iter(tables.values())).sparkSession
    violations_df = union_all(map_concurrently(spark, find_table_violations, tables))
    return violations_df.select(
        "table_name", *key_columns, "problem", "row_count", "distinct_rows"
    )


def count_nulls(tables: Mapping[str, DataFrame], constraints: Constraints) -> DataFrame:
    """Count the nulls in every column in one pass per table. Primary key columns are marked ``required``."""

    def count_table_nulls(table: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(named(name).isNull()).alias("null_rows"),
                F.lit(name in constraints.primary_keys.get(table, ())).alias(
                    "required"
                ),
            )
            for name in tables[table].columns
        ]
        return tables[table].select(F.inline(F.array(*column_stats)))

    return union_all(map(count_table_nulls, tables)).withColumn(
        "violated", F.col("required") & (F.col("null_rows") > 0)
    )


def find_missing_parents(
    child_df: DataFrame, column: str, parent_keys_df: DataFrame
) -> DataFrame:
    """Return non-null ``column`` values with no matching parent key, as ``missing_id`` with an ``orphan_rows`` count.

    Child rows are aggregated before the join, so each foreign key value contributes only one row to it.
    """
    counts_df = child_df.groupBy(F.col(column).alias("missing_id")).agg(
        F.count("*").alias("orphan_rows")
    )
    return counts_df.filter("missing_id IS NOT NULL").join(
        parent_keys_df.toDF("missing_id"), "missing_id", "left_anti"
    )


def find_orphans(
    tables: Mapping[str, DataFrame], constraints: Constraints
) -> DataFrame:
    """Return the values of every foreign key that have no matching parent row."""
    return union_all(
        find_missing_parents(
            tables[fk.table],
            fk.column,
            tables[fk.parent].select(*constraints.primary_keys[fk.parent]),
        ).select(
            F.lit(fk.table).alias("child_table"),
            F.lit(fk.column).alias("child_column"),
            "missing_id",
            F.lit(fk.parent).alias("parent_table"),
            "orphan_rows",
        )
        for fk in constraints.foreign_keys
    )


def _violates_type(text: Column, declared_type: str) -> Column:
    if declared_type == "date":
        return text.isNotNull() & parse_iso_date(text).isNull()
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", declared_type):
        return F.length(text) > int(varchar_match[1])
    raise ValueError(f"cannot check text against the type {declared_type!r}")


def count_type_violations(
    tables: Mapping[str, DataFrame], constraints: Constraints
) -> DataFrame:
    """Count the type violations in each string column declared as ``varchar(n)`` or ``date``."""

    def count_table_violations(table: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(declared_type).alias("declared_type"),
                F.count(named(name)).alias("checked_values"),
                F.count_if(_violates_type(named(name), declared_type)).alias(
                    "violations"
                ),
                F.max(F.length(named(name))).alias("max_length"),
            )
            for name, declared_type in constraints.declared_types[table].items()
        ]
        return tables[table].select(F.inline(F.array(*column_stats)))

    return union_all(
        count_table_violations(table)
        for table in tables
        if table in constraints.declared_types
    )

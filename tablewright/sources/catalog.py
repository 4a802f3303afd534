"""Register, list, describe, query and export databases and tables in the Spark catalog."""

import json
from collections.abc import Iterable, Mapping
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import quote_identifier
from tablewright.operators.constraints import Constraints
from tablewright.plans.joins import union_all
from tablewright.plans.workspace import map_concurrently
from tablewright.sources import files
from tablewright.sources.store import StoredTable, store
from tablewright.sources.tables import literal_table

_PRIMARY_KEY = "primary_key"
_FOREIGN_KEYS = "foreign_keys"
_DECLARED_TYPES = "declared_types"


def _qualified_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_sql_string_literal(folder)}"
    )


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop an external table, keeping its files. Managed tables are rejected, as their files would be deleted."""
    name = _qualified_name(database, table)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    constraints: Constraints | None = None,
    schema: StructType | None = None,
) -> None:
    """Register existing Parquet data as an external table, replacing any previous catalog entry.

    Keys and declared types are saved as table properties. If omitted, ``schema`` is inferred from the files.
    """
    constraints = constraints or Constraints({})
    foreign_keys = [
        [key.column, key.parent, key.on_delete.value]
        for key in constraints.keys_of(table)
    ]
    metadata = {
        _PRIMARY_KEY: constraints.primary_keys.get(table, ()),
        _FOREIGN_KEYS: foreign_keys,
    }
    metadata[_DECLARED_TYPES] = constraints.declared_types.get(table, {})
    columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
    properties = ", ".join(
        f"{name} = {_sql_string_literal(json.dumps(value))}"
        for name, value in metadata.items()
    )
    drop_table(spark, database, table)
    spark.sql(
        f"CREATE TABLE {_qualified_name(database, table)} {columns_ddl} USING parquet "
        f"LOCATION {_sql_string_literal(files.qualify_path(spark, location))} TBLPROPERTIES ({properties})"
    )


def store_table(
    df: DataFrame,
    database: str,
    table: str,
    folder: str,
    constraints: Constraints | None = None,
) -> None:
    """Write ``df`` under ``folder`` and register it in the catalog once the write completes."""
    spark = df.sparkSession
    location = StoredTable(spark, f"{folder}/{table}").replace(df).location()
    register_table(spark, database, table, location, constraints, df.schema)


def list_databases(spark: SparkSession) -> list[str]:
    return [row.namespace for row in spark.sql("SHOW DATABASES").collect()]


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the tables in a database, excluding views and temporary tables."""
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {quote_identifier(database)}").collect()
        if not row.isTemporary
    }
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return [
        row.tableName
        for row in tables
        if not row.isTemporary and row.tableName not in views
    ]


def open_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by name. Identifiers are quoted to prevent SQL injection."""
    if not spark.catalog.tableExists(_qualified_name(database, table)):
        raise ValueError(f"database {database!r} has no table {table!r}")
    return spark.table(_qualified_name(database, table))


def table_sizes(
    spark: SparkSession, databases: Iterable[str] | None = None
) -> DataFrame:
    """Return column and row counts for every table in the catalog, optionally limited to ``databases``."""
    database_filter = (
        None if databases is None else {name.lower() for name in databases}
    )
    size_dfs = [
        literal_table(
            spark,
            [],
            "database_name string, table_name string, column_count int, row_count bigint",
        )
    ]
    for database in list_databases(spark):
        for table in (
            list_tables(spark, database)
            if database_filter is None or database in database_filter
            else []
        ):
            df = open_table(spark, database, table)
            size_df = df.select(
                F.lit(database), F.lit(table), F.lit(len(df.columns)), F.count("*")
            )
            size_dfs.append(size_df.toDF(*size_dfs[0].columns))
    return union_all(size_dfs)


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Return each column's ordinal, stored type and primary key position (0 for non-key columns)."""
    schema = open_table(spark, database, table).schema
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_qualified_name(database, table)}").collect()
    )
    key_positions = {
        name: pos
        for pos, name in enumerate(json.loads(properties.get(_PRIMARY_KEY, "[]")), 1)
    }
    return literal_table(
        spark,
        [
            (
                table,
                field.name,
                ordinal,
                field.dataType.simpleString(),
                key_positions.get(field.name, 0),
            )
            for ordinal, field in enumerate(schema)
        ],
        "table_name string, column_name string, ordinal int, data_type string, key_position int",
    )


def export_database(
    spark: SparkSession, database: str, folder: str
) -> dict[str, DataFrame]:
    """Export each table to its own subfolder, overwriting any previous export, and read the exports back."""

    def export_table(table: str) -> DataFrame:
        return store(
            open_table(spark, database, table), f"{folder}/{quote(table, safe='')}"
        )

    table_names = list_tables(spark, database)
    return dict(zip(table_names, map_concurrently(spark, export_table, table_names)))


def run_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query``, binding ``params`` to its ``:name`` markers."""
    for name, df in tables.items():
        df.createOrReplaceTempView(quote_identifier(name))
    return spark.sql(query, args=dict(params or {}))

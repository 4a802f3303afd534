"""Bulk load unvalidated tables into a database, enforcing primary and foreign key constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import any_of, named
from tablewright.operators.audits import find_missing_parents
from tablewright.operators.constraints import Constraints, ForeignKey, OnDelete
from tablewright.operators.deletes import CLEARED, nullify_references
from tablewright.operators.updates import fill_by_key
from tablewright.plans.joins import flag_members
from tablewright.plans.workspace import checkpoint, map_concurrently
from tablewright.sources import catalog
from tablewright.sources.store import StoredTable, conform_to_schema
from tablewright.sources.tables import literal_table

_COPIES = "_copies"
_REASON = "_reason"
_FILLED = "_filled"
_ACCEPTED = f"{_REASON} IS NULL"

_REPORT_SCHEMA = (
    "table_name string, input_rows long, dropped_copies long, rejected_rows long, loaded_rows long, "
    "cleared_references long, backfilled_rows long"
)


@dataclass(frozen=True)
class Backfill:
    """Fills a null ``table.column`` with the key of the ``parent`` row whose ``parent_column`` references that row."""

    table: str
    column: str
    parent: str
    parent_column: str


def _deduplicate_and_validate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows, adding an occurrence count and a rejection reason for null or conflicting keys."""
    distinct_df = checkpoint(
        df.groupBy(*map(named, df.columns)).agg(F.count("*").alias(_COPIES))
    )
    conflicts_df = checkpoint(
        distinct_df.groupBy(*key).count().filter("count > 1").select(*key)
    )
    has_null = any_of(F.col(name).isNull() for name in key)
    reason = F.when(has_null, "null_key").when(F.col("_contested"), "conflicting_key")
    return (
        flag_members(distinct_df, key, conflicts_df, "_contested")
        .withColumn(_REASON, reason)
        .drop("_contested")
    )


def _compute_load_counts(df: DataFrame) -> tuple:
    is_accepted = F.expr(_ACCEPTED)
    counts = df.select(
        F.sum(_COPIES),
        F.sum(F.col(_COPIES) - 1),
        F.count_if(~is_accepted),
        F.count_if(is_accepted),
        F.sum(F.when(is_accepted, F.col(CLEARED))),
        F.count_if(is_accepted & F.col(_FILLED)),
    ).first()
    return tuple(count or 0 for count in counts)


def load_database(
    tables: Mapping[str, DataFrame],
    constraints: Constraints,
    database: str,
    folder: str,
    backfills: Sequence[Backfill] = (),
) -> DataFrame:
    """Load ``tables`` into a catalog database under ``folder`` and return load metrics for each table.

    A table with a declared schema is cast to it first, and the load fails if it has columns outside that schema.
    Exact duplicates are removed. Rows with a null key, distinct rows that share a key, and rows with an orphaned
    CASCADE foreign key are written to ``<folder>/rejected/<table>`` with a rejection reason. Orphaned SET NULL
    foreign keys are nullified. Finally, ``backfills`` populate the circular references.
    """
    spark = next(iter(tables.values())).sparkSession
    schemas = {
        table: StructType.fromDDL(ddl) for table, ddl in constraints.schemas.items()
    }
    tables = {
        table: conform_to_schema(df, schemas.get(table, df.schema))
        for table, df in tables.items()
    }
    validated_tables: dict[str, DataFrame] = {}

    def select_accepted(table: str, *columns: str) -> DataFrame:
        return (
            validated_tables[table]
            .filter(_ACCEPTED)
            .select(*columns, *constraints.primary_keys[table])
        )

    def find_missing_keys(df: DataFrame, fk: ForeignKey) -> DataFrame:
        return checkpoint(
            find_missing_parents(df, fk.column, select_accepted(fk.parent)).select(
                "missing_id"
            )
        )

    def validate_table(table: str) -> DataFrame:
        df = _deduplicate_and_validate_keys(
            tables[table], constraints.primary_keys[table]
        )
        for fk in constraints.keys_of(table, OnDelete.CASCADE):
            flagged_df = flag_members(
                df, [fk.column], find_missing_keys(tables[table], fk), "_orphan"
            )
            reason = F.coalesce(
                _REASON, F.when(F.col("_orphan"), f"missing_{fk.parent}")
            )
            df = flagged_df.withColumn(_REASON, reason).drop("_orphan")
        return df

    def repair_references(table: str) -> DataFrame:
        df = validated_tables[table].withColumns(
            {CLEARED: F.lit(0), _FILLED: F.lit(False)}
        )
        for fk in constraints.keys_of(table, OnDelete.SET_NULL):
            df = nullify_references(df, fk.column, find_missing_keys(tables[table], fk))
        for backfill in backfills:
            if backfill.table == table:
                lookup_df = select_accepted(backfill.parent, backfill.parent_column)
                df = fill_by_key(
                    df,
                    constraints.primary_keys[table][0],
                    backfill.column,
                    lookup_df,
                    "_filled_now",
                )
                df = df.withColumn(_FILLED, F.col(_FILLED) | F.col("_filled_now")).drop(
                    "_filled_now"
                )
        return df

    def write_table(table: str) -> tuple:
        df = checkpoint(repair_references(table))
        columns = [named(name) for name in tables[table].columns]
        rejected_df = df.filter(~F.expr(_ACCEPTED)).select(
            *columns, F.col(_REASON).alias("reason")
        )
        StoredTable(spark, f"{folder}/rejected/{table}").replace(rejected_df)
        catalog.store_table(
            df.filter(_ACCEPTED).select(columns),
            database,
            table,
            f"{folder}/tables",
            constraints,
        )
        return table, *_compute_load_counts(df)

    catalog.create_database(spark, database, folder)
    for level in constraints.cascade_levels(list(tables)):
        validated_tables.update(
            zip(level, map_concurrently(spark, validate_table, level))
        )
    return literal_table(
        spark, map_concurrently(spark, write_table, tables), _REPORT_SCHEMA
    )

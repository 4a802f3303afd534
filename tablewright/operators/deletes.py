"""Deletes with their referential actions: ON DELETE CASCADE and ON DELETE SET NULL."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.operators.constraints import Constraints, OnDelete
from tablewright.plans.joins import flag_members
from tablewright.plans.workspace import checkpoint, map_concurrently
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import literal_table

DELETED = "_deleted"
CLEARED = "_cleared"


def nullify_references(
    df: DataFrame, column: str, missing_keys_df: DataFrame
) -> DataFrame:
    """Set ``column`` to null where it matches ``missing_keys_df``, and increment ``CLEARED`` for those rows."""
    flagged_df = flag_members(df, [column], missing_keys_df, "_gone")
    return flagged_df.withColumns(
        {
            column: F.when(~F.col("_gone"), F.col(column)),
            CLEARED: F.col(CLEARED) + F.col("_gone").cast("int"),
        }
    ).drop("_gone")


class DeletePlan:
    """A plan for deleting rows and applying the resulting referential actions across a database.

    ``requests`` maps each table to a predicate or a DataFrame of primary keys. Keys that match no row are
    ignored, so existing orphaned references are left unchanged. Only the keys of deleted parents are
    computed eagerly; the large child tables are filtered against them on read.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        constraints: Constraints,
        requests: Mapping[str, Column | DataFrame],
    ):
        self.spark = next(iter(tables.values())).sparkSession
        self.tables = tables
        self.constraints = constraints
        self.requests = requests
        self._gone: dict[str, DataFrame] = {}
        parents = {fk.parent for fk in constraints.foreign_keys if fk.table in tables}
        for level in constraints.cascade_levels(list(tables)):
            level_parents = [table for table in level if table in parents]
            self._gone.update(
                zip(
                    level_parents,
                    map_concurrently(self.spark, self._deleted_keys, level_parents),
                )
            )

    def marked(self, table: str) -> DataFrame:
        """Return all rows with SET NULL applied, a ``DELETED`` flag and a ``CLEARED`` count of nullified references."""
        df = self._with_deleted(table).withColumn(CLEARED, F.lit(0))
        for fk in self.constraints.keys_of(table, OnDelete.SET_NULL):
            if fk.parent in self._gone:
                df = nullify_references(df, fk.column, self._gone[fk.parent])
        return df.select(*map(named, self.tables[table].columns), DELETED, CLEARED)

    def store(self, destinations: Mapping[str, StoredTable]) -> DataFrame:
        """Write the remaining rows to each destination and return its before, deleted, after and updated counts."""

        def write_table(table: str) -> tuple:
            observation = Observation()
            is_deleted = F.col(DELETED)
            metrics = {
                "before": F.lit(True),
                "deleted": is_deleted,
                "after": ~is_deleted,
            }
            metrics["updated"] = ~is_deleted & (F.col(CLEARED) > 0)
            df = self.marked(table).observe(
                observation,
                *(F.count_if(cond).alias(name) for name, cond in metrics.items()),
            )
            destinations[table].replace(df.filter(~is_deleted).drop(DELETED, CLEARED))
            return table, *(observation.get.get(name, 0) for name in metrics)

        return literal_table(
            self.spark,
            map_concurrently(self.spark, write_table, destinations),
            "table_name string, rows_before long, rows_deleted long, rows_after long, rows_updated long",
        )

    def _with_deleted(self, table: str) -> DataFrame:
        df = self.tables[table]
        request = self.requests.get(table, F.lit(False))
        if isinstance(request, DataFrame):
            df = flag_members(
                df, self.constraints.primary_keys[table], request.distinct(), DELETED
            )
        else:
            df = df.withColumn(DELETED, F.coalesce(request, F.lit(False)))
        for fk in self.constraints.keys_of(table, OnDelete.CASCADE):
            if fk.parent in self._gone:
                flagged_df = flag_members(
                    df, [fk.column], self._gone[fk.parent], "_gone"
                )
                df = flagged_df.withColumn(
                    DELETED, F.col(DELETED) | F.col("_gone")
                ).drop("_gone")
        return df

    def _deleted_keys(self, table: str) -> DataFrame:
        deleted_df = self._with_deleted(table).filter(DELETED)
        return checkpoint(
            deleted_df.select(*self.constraints.primary_keys[table]).distinct()
        )

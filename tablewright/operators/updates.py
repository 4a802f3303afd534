"""Conditional updates and backfills by key."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of, named
from tablewright.plans.joins import lookup_join
from tablewright.sources.store import StoredTable

log = logging.getLogger(__name__)


def update_rows(
    table: StoredTable, condition: Column, assignments: Mapping[str, Any]
) -> int:
    """Apply ``assignments`` (literals or expressions over the existing row) where ``condition`` is true.

    Returns the number of rows that changed. If there are none, the table is not rewritten.
    """
    df = table.read()
    if unknown_columns := set(assignments) - set(df.columns):
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
    updates = {
        name: F.lit(value).cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    changed_count = df.filter(
        condition & any_of(~named(name).eqNullSafe(updates[name]) for name in updates)
    ).count()
    if changed_count:
        table.replace(
            df.withColumns(
                {
                    name: F.when(condition, updates[name]).otherwise(named(name))
                    for name in updates
                }
            )
        )
    log.info("updated %d rows of %s", changed_count, table.path)
    return changed_count


def fill_by_key(
    df: DataFrame,
    key: str,
    column: str,
    candidates: DataFrame,
    flag: str = "backfilled",
) -> DataFrame:
    """Backfill nulls in ``column`` with the minimum value per key from the (key, value) ``candidates``.

    This resolves a circular reference, where the first row must be inserted before the row it references.
    The ``flag`` column marks the backfilled rows.
    """
    min_values = (
        candidates.toDF(key, "_offer").groupBy(key).agg(F.min("_offer").alias("_offer"))
    )
    backfilled = lookup_join(df, min_values, [key]).withColumns(
        {
            flag: F.col(column).isNull() & F.col("_offer").isNotNull(),
            column: F.coalesce(column, "_offer"),
        }
    )
    return backfilled.select(*map(named, df.columns), flag)

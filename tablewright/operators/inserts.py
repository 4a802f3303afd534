"""Batch inserts that enforce a primary key, with the same result as running them sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.joins import lookup_join
from tablewright.plans.ordering import with_running_max, with_running_sum
from tablewright.plans.workspace import checkpoint
from tablewright.sources.store import StoredTable

INSERTED = "inserted"

_WIDE_KEY_TYPE = "decimal(21,0)"


def assign_keys(
    inserts_df: DataFrame, key: str, order_by: Sequence[str], max_key: int | None = None
) -> DataFrame:
    """Fill null keys with auto-increment values: the maximum key at that point plus 1, or 1 in an empty table.

    A generated key increments the maximum by one, and an explicit key raises it to at least its own value. With
    ``_asked`` as the running count of null keys, the maximum key is ``_asked`` plus the running maximum of
    ``explicit_key - _asked``, so two running aggregates replace a loop. A key that overflows 64 bits stays null.
    """
    explicit_key = F.col(key).cast(_WIDE_KEY_TYPE)
    null_counts_df = with_running_sum(
        inserts_df, F.col(key).isNull().cast("long"), order_by, "_asked"
    )
    offsets_df = with_running_max(
        null_counts_df, explicit_key - F.col("_asked"), order_by, "_raised"
    )
    if max_key is None:
        starts_with_null_key = inserts_df.select(
            F.min_by(F.col(key).isNull(), F.struct(*order_by))
        ).first()[0]
        max_key = 0 if starts_with_null_key else None
    generated_key = F.col("_asked") + F.greatest(
        "_raised", F.lit(max_key).cast(_WIDE_KEY_TYPE)
    )
    return offsets_df.withColumn(
        key, F.coalesce(key, generated_key.try_cast("long"))
    ).drop("_asked", "_raised")


def validate_inserts(
    existing_df: DataFrame, inserts_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``status``: 'null_key', 'duplicate_key' if the table or an earlier insert has the key, or 'inserted'."""
    seq = F.struct(*order_by)
    non_null_df = inserts_df.filter(F.col(key).isNotNull())
    key_stats_df = non_null_df.groupBy(key).agg(
        F.min(seq).alias("_first"), F.count("*").alias("_n")
    )
    existing_keys_df = (
        existing_df.select(key).distinct().withColumn("_taken", F.lit(True))
    )
    conflicts_df = checkpoint(
        key_stats_df.join(existing_keys_df, key, "left")
        .filter("_taken OR _n > 1")
        .drop("_n")
    )
    status = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_taken") | (seq != F.col("_first")), "duplicate_key")
        .otherwise(INSERTED)
    )
    return lookup_join(inserts_df, conflicts_df, [key]).select(
        *inserts_df.columns, status.alias("status")
    )


def insert_rows(
    table: StoredTable,
    inserts_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    quarantine: StoredTable,
    batch: str,
    auto_key: bool = False,
) -> DataFrame:
    """Append valid inserts to ``table`` and key violations to ``quarantine``; return all rows with a ``status``.

    ``order_by`` must uniquely order the inserts. Omitted columns are stored as null.
    With ``auto_key``, null keys get generated values instead of being rejected. Writes are idempotent per ``batch``.
    """
    existing_df = table.read()
    if auto_key:
        inserts_df = checkpoint(
            assign_keys(
                inserts_df, key, order_by, existing_df.select(F.max(key)).first()[0]
            )
        )
    validated_df = checkpoint(validate_inserts(existing_df, inserts_df, key, order_by))
    is_accepted = F.col("status") == INSERTED
    quarantine.append(validated_df.filter(~is_accepted), batch)
    table.append(
        validated_df.filter(is_accepted).select(
            *[c for c in existing_df.columns if c in inserts_df.columns]
        ),
        batch,
    )
    return validated_df

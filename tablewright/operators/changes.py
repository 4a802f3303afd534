"""Merge a change data capture (CDC) log of inserts, partial updates and deletes into a keyed table.

Each key's history is reduced to a digest: its latest insert or delete, and the latest update to each column.
Digests are aggregated with ``max``, so hot keys are partially aggregated before any shuffle, and
duplicate, late or out-of-order changes do not affect the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources.store import StoredTable

OPERATIONS = ("insert", "update", "delete")

_LAST_RESET = "_last_reset"


@dataclass(frozen=True)
class ChangeLogSpec:
    """Specification of a change log whose rows contain ``op``, the ``order`` columns and the table's ``columns``.

    An insert upserts the full row by key. An update sets its non-null columns
    if the row exists at that point in the log. A delete removes the row.
    """

    key: str
    columns: Sequence[str]
    order: Sequence[str]

    @property
    def _values(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    def _problem(self) -> Column:
        is_known_op = F.coalesce(F.col("op").isin(*OPERATIONS), F.lit(False))
        return F.when(F.col(self.key).isNull(), "null_key").when(
            ~is_known_op, "unknown_op"
        )

    def unusable(self, changes_df: DataFrame) -> DataFrame:
        """Return the distinct changes with a null key or an unknown ``op``, along with the rejection ``reason``."""
        return (
            changes_df.withColumn("reason", self._problem())
            .filter("reason IS NOT NULL")
            .distinct()
        )

    def digest_changes(self, changes_df: DataFrame) -> DataFrame:
        """Convert each valid change to a digest."""
        seq = F.struct(*self.order).alias("turn")
        op = F.col("op")
        reset = F.struct(
            seq, (op == "insert").alias("exists"), F.struct(*self._values).alias("row")
        )
        updates = [
            F.when(
                (op == "update") & F.col(name).isNotNull(),
                F.struct(seq, F.col(name).alias("value")),
            ).alias(name)
            for name in self._values
        ]
        valid_df = changes_df.filter(self._problem().isNull())
        return valid_df.select(
            self.key, F.when(op != "update", reset).alias(_LAST_RESET), *updates
        )

    def digest_rows(self, df: DataFrame, change_schema: StructType) -> DataFrame:
        """Convert existing rows to insert digests with null ordering columns, so they sort before every change."""
        null_order_columns = {
            name: F.lit(None).cast(change_schema[name].dataType) for name in self.order
        }
        return self.digest_changes(
            df.withColumns({"op": F.lit("insert"), **null_order_columns})
        )

    def combine(self, digests_df: DataFrame) -> DataFrame:
        """Aggregate the digests into one per key."""
        return digests_df.groupBy(self.key).agg(
            *[F.max(name).alias(name) for name in [_LAST_RESET, *self._values]]
        )

    def resolve(self, combined_df: DataFrame) -> DataFrame:
        """Reconstruct the current table rows from the combined digests."""
        reset = F.col(_LAST_RESET)
        latest_values = {
            name: F.when(
                F.col(name)["turn"] > reset["turn"], F.col(name)["value"]
            ).otherwise(reset["row"][name])
            for name in self._values
        }
        return (
            combined_df.filter(reset["exists"])
            .withColumns(latest_values)
            .select(*self.columns)
        )

    def apply(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return ``df`` with all valid changes applied."""
        existing_df = self.digest_rows(df, changes_df.schema).select(
            self.key, F.col(_LAST_RESET).alias("_stored")
        )
        joined_df = existing_df.join(
            self.combine(self.digest_changes(changes_df)), self.key, "full"
        )
        return self.resolve(
            joined_df.withColumn(_LAST_RESET, F.coalesce(_LAST_RESET, "_stored"))
        )


def merge_changes(
    table: StoredTable,
    changes_df: DataFrame,
    spec: ChangeLogSpec,
    quarantine: StoredTable,
) -> None:
    """Merge a batch of changes into a stored table in a single write, and quarantine the invalid ones."""
    quarantine.replace(spec.unusable(changes_df))
    table.replace(spec.apply(table.read(), changes_df))

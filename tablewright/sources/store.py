"""Parquet tables with atomic commits and idempotent labelled writes.

Overwriting a Parquet folder loses the table if the job fails midway, and appending to one duplicates
rows on a rerun. Instead, each write goes to a new numbered subfolder and is committed only once its
marker file exists. A table consists of its latest full snapshot plus subsequent appends. Nothing is ever
deleted, so superseded subfolders are left to the owner's retention policy. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tablewright.functions.columns import named
from tablewright.sources import files
from tablewright.sources.tables import literal_table

_WRITE_MARKER = "_written.json"


class _WriteMetadata(NamedTuple):
    folder: str
    full: bool
    label: str | None
    schema: StructType


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns become null; unknown ones raise ValueError."""
    input_cols = set(rows.columns)
    if unknown_cols := input_cols - set(schema.names):
        raise ValueError(f"the table has no columns {sorted(unknown_cols)}")
    columns = [
        named(name) if name in input_cols else F.lit(None) for name in schema.names
    ]
    return rows.select(
        *[
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema)
        ]
    )


class StoredTable:
    """A Parquet table stored at ``path``. A write's optional ``label`` acts as an idempotency key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._known: dict[str, _WriteMetadata] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def has(self, label: str) -> bool:
        return any(write.label == label for write in self._writes())

    @property
    def schema(self) -> StructType:
        return self._current()[-1].schema

    def read(self) -> DataFrame:
        return self._scan(self._current())

    def read_labelled(self, label: str) -> DataFrame:
        """Return the rows written with ``label``."""
        return self._scan([write for write in self._writes() if write.label == label])

    def location(self) -> str:
        """Return one Parquet folder with all current rows, compacting if needed, for readers such as the catalog."""
        if len(self._current()) > 1:
            self.replace(self.read())
        return self._current()[0].folder

    def create(self, schema: StructType | str) -> "StoredTable":
        """Create an empty table, replacing any existing one."""
        return self.replace(literal_table(self.spark, [], schema))

    def replace(self, rows: DataFrame, label: str | None = None) -> "StoredTable":
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(rows, rows.schema, True, label)

    def append(self, rows: DataFrame, label: str | None = None) -> "StoredTable":
        """Append ``rows``, matching columns by name."""
        if not self.exists():
            return self.replace(rows, label)
        schema = self.schema
        return self._write(conform_to_schema(rows, schema), schema, False, label)

    def add_column(self, name: str, data_type: str) -> "StoredTable":
        """Add a column that is null in all existing rows, without rewriting them."""
        if name.lower() in map(str.lower, self.schema.names):
            raise ValueError(f"column {name!r} already exists")
        new_schema = StructType(
            [*self.schema, StructField(name, DataType.fromDDL(data_type))]
        )
        return self._write(
            literal_table(self.spark, [], new_schema), new_schema, False, None
        )

    def drop_column(self, name: str) -> "StoredTable":
        """Rewrite the table without the column, so that re-adding it cannot restore the old values."""
        if name not in self.schema.names:
            raise ValueError(f"there is no column {name!r}")
        return self.replace(self.read().drop(name))

    def _write(
        self, rows: DataFrame, schema: StructType, is_snapshot: bool, label: str | None
    ) -> "StoredTable":
        if label is None or not self.has(label):
            versions = [
                int(name)
                for name in files.list_subfolders(self.spark, self.path)
                if name.isdigit()
            ]
            folder = f"{self.path}/{max(versions, default=0) + 1:08d}"
            rows.write.parquet(folder)
            marker = {
                "full": is_snapshot,
                "label": label,
                "schema": schema.toNullable().jsonValue(),
            }
            files.write_atomically(
                self.spark, f"{folder}/{_WRITE_MARKER}", json.dumps(marker).encode()
            )
        return self

    def _writes(self) -> list[_WriteMetadata]:
        for name in files.list_subfolders(self.spark, self.path):
            folder = f"{self.path}/{name}"
            if name not in self._known and (
                marker_json := files.read_text(self.spark, f"{folder}/{_WRITE_MARKER}")
            ):
                marker = json.loads(marker_json)
                schema = StructType.fromJson(marker["schema"])
                self._known[name] = _WriteMetadata(
                    folder, marker["full"], marker["label"], schema
                )
        return [self._known[name] for name in sorted(self._known)]

    def _current(self) -> list[_WriteMetadata]:
        writes = self._writes()
        if not writes:
            raise FileNotFoundError(f"no table is stored in {self.path}")
        return writes[max(index for index, write in enumerate(writes) if write.full) :]

    def _scan(self, writes: list[_WriteMetadata]) -> DataFrame:
        folders = [files.escape_glob(write.folder) for write in writes]
        return self.spark.read.schema(writes[-1].schema).parquet(*folders)


class KeyedTable(StoredTable):
    """A merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    ``combine`` reduces rows to one per key and must be associative and commutative.
    Batches are appended, merged on read, and compacted into a full snapshot every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.combine = combine
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        writes = self._current()
        return (
            self._scan(writes) if len(writes) == 1 else self.combine(self._scan(writes))
        )

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert a batch, which must have one row per key."""
        self.append(rows, label)
        if len(self._current()) > self.compact_every:
            self.replace(self.read())


def latest_by(
    key_cols: Sequence[str], order_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function for ``KeyedTable`` that keeps the latest row per key by ``order_cols``."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*rows.columns), F.struct(*order_cols))
        return (
            rows.groupBy(*key_cols).agg(latest_row.alias("_latest")).select("_latest.*")
        )

    return deduplicate


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return StoredTable(rows.sparkSession, path).replace(rows).read()

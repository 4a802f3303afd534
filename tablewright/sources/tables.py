"""Batch and streaming I/O for Parquet and CSV tables."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import any_of, named
from tablewright.plans.workspace import map_concurrently
from tablewright.sources import files

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table from the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    names = list(names)
    return dict(
        zip(names, map_concurrently(spark, partial(read_table, spark, data_dir), names))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream that also picks up files added later.

    If ``schema`` is omitted, it is inferred from the existing files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path
        if files.is_folder(spark, path)
        else f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Unlike a parallelised list, reading it needs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_csv(df: DataFrame, folder: str, **options: str) -> None:
    """Export ``df`` to a new folder of CSV files, each with a header."""
    df.write.options(header=True, **CSV_DIALECT, **options).csv(folder)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string value contains a line break, which makes a CSV export unsplittable."""
    string_cols = [
        named(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    return not df.where(
        any_of(column.rlike("[\r\n]") for column in string_cols)
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    line_breaks_in_values: bool = False,
) -> DataFrame:
    """Read CSV files with headers using ``schema``, or as strings if omitted. A header mismatch fails the read.

    Values that cannot be parsed as their column type become null. Files are split across tasks unless
    ``line_breaks_in_values`` is set, since multiline records can only be parsed by reading the whole file.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": line_breaks_in_values,
        **CSV_DIALECT,
    }
    return spark.read.options(**options).csv(folder, schema)

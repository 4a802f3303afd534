"""Incremental ingestion of files from an inbox folder as a stream of object versions.

Spark's built-in file source skips empty files and names that start with '_' or '.', and never reprocesses a
path. Instead, the executors list the folder recursively and append each new version to an arrivals table.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.joins import union_all
from tablewright.plans.tasks import map_batches
from tablewright.plans.workspace import checkpoint
from tablewright.sources import files
from tablewright.sources.tables import literal_table

ARRIVALS_SCHEMA = (
    "version_id long, object_key string, last_modified timestamp_ntz, content binary"
)


def list_files_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``path``, ``size`` and ``modified_nanos`` of every file, using one job per folder level."""
    root_uri = files.to_arrow_uri(spark, folder)

    def list_entries(batch: pa.RecordBatch) -> Iterator[list]:
        file_system, root = FileSystem.from_uri(root_uri)
        for parent in batch["path"].to_pylist():
            infos = file_system.get_file_info(
                FileSelector(posixpath.join(root, parent))
            )
            rows = [
                (
                    posixpath.join(parent, info.base_name),
                    info.size,
                    info.mtime_ns,
                    info.is_file,
                )
                for info in infos
            ]
            if rows:
                yield list(zip(*rows))

    listings = []
    folders = literal_table(spark, [[""]], "path string")
    while not folders.isEmpty():
        schema = "path string, size long, modified_nanos long, is_file boolean"
        listings.append(checkpoint(map_batches(folders, list_entries, schema)))
        folders = (
            listings[-1]
            .filter("NOT is_file")
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return union_all(listings).filter("is_file").drop("is_file")


def watch_folder(
    spark: SparkSession,
    inbox: str,
    suffix: str,
    arrivals_path: str,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Append new and modified files ending in ``suffix`` to the table at ``arrivals_path``, and stream that table.

    A file's ``object_key`` is its relative path, and its ``version_id`` is a hash of its path, size and mtime.
    ``origins`` can override both by mapping a ``path`` to the object version it was downloaded from.
    """
    root_uri = files.to_arrow_uri(spark, inbox)

    def read_files(batch: pa.RecordBatch) -> Iterator[list]:
        file_system, root = FileSystem.from_uri(root_uri)
        for index, path in enumerate(batch["path"].to_pylist()):
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                yield [*batch.slice(index, 1).columns[:-1], [stream.read()]]

    if origins is None:
        origins = literal_table(
            spark, [], "path string, version_id long, object_key string"
        )
    listing = (
        list_files_recursively(spark, inbox)
        .filter(F.col("path").endswith(suffix))
        .join(origins, "path", "left")
    )
    versions = listing.select(
        F.coalesce("version_id", F.xxhash64("path", "size", "modified_nanos")).alias(
            "version_id"
        ),
        F.coalesce("object_key", "path").alias("object_key"),
        F.convert_timezone(
            None, F.lit("UTC"), F.expr("timestamp_micros(modified_nanos DIV 1000)")
        ).alias("modified"),
        "path",
    )
    files.make_folder(spark, arrivals_path)
    ingested = (
        spark.read.schema(ARRIVALS_SCHEMA)
        .parquet(files.escape_glob(arrivals_path))
        .select("version_id")
    )
    new_versions = versions.join(ingested, "version_id", "left_anti").repartition(
        spark.sparkContext.defaultParallelism
    )
    map_batches(new_versions, read_files, ARRIVALS_SCHEMA).write.mode("append").parquet(
        arrivals_path
    )
    return spark.readStream.schema(ARRIVALS_SCHEMA).parquet(
        files.escape_glob(arrivals_path)
    )

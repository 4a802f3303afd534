"""List, read and export objects from an object store represented as a table with one row per version.

The table has the columns ``version_id``, ``bucket_name``, ``object_key``, ``last_modified`` and ``content``.
"""

import hashlib
import logging
import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import any_of
from tablewright.plans.tasks import map_batches
from tablewright.plans.workspace import checkpoint
from tablewright.sources import files

log = logging.getLogger(__name__)

OBJECT_ID_COLUMNS = ("bucket_name", "object_key")
VERSION_ORDER = ("last_modified", "version_id")
# Writing small files is I/O-bound, so each task writes several concurrently.
WRITES_PER_TASK = 8


def filter_by_prefix(objects: DataFrame, bucket: str, *prefixes: str) -> DataFrame:
    """Return the versions in ``bucket`` whose key starts with any of the literal, case-sensitive ``prefixes``."""
    matches_prefix = any_of(
        F.col("object_key").startswith(prefix) for prefix in prefixes
    )
    return objects.filter((F.col("bucket_name") == bucket) & matches_prefix)


def newest_versions(objects: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each object, with optional ``aggregates`` computed over all its versions."""
    version = F.struct(
        *[name for name in objects.columns if name not in OBJECT_ID_COLUMNS]
    )
    latest_version = F.max_by(version, F.struct(*VERSION_ORDER))
    latest_df = objects.groupBy(*OBJECT_ID_COLUMNS).agg(
        latest_version.alias("_newest"), *aggregates
    )
    return latest_df.select(
        *OBJECT_ID_COLUMNS,
        "_newest.*",
        *latest_df.columns[len(OBJECT_ID_COLUMNS) + 1 :],
    )


def size_bytes() -> Column:
    return F.octet_length("content").cast("long").alias("size_bytes")


def list_objects(objects: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """List each key under the prefix with its version count and its latest version's timestamp and size."""
    versions = filter_by_prefix(objects, bucket, prefix).select(
        *OBJECT_ID_COLUMNS, "version_id", "last_modified", size_bytes()
    )
    return newest_versions(versions, F.count("*").alias("versions")).drop("bucket_name")


def read_folder_objects(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """Recursively read the files under ``folder`` as objects in ``bucket``, keyed by relative path.

    Spark's file listing skips empty files and names that start with '_' or '.'.
    """
    root = files.qualify_path(spark, folder)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    typed_reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return typed_reader.load(files.escape_glob(root)).select(
        F.xxhash64("path", "modificationTime").alias("version_id"),
        F.lit(bucket).alias("bucket_name"),
        F.substr("path", F.lit(len(root) + 2)).alias("object_key"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
            "last_modified"
        ),
        "content",
    )


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def explode_object_lines(objects: DataFrame) -> DataFrame:
    """Explode UTF-8 ``content`` into one row per line, replacing it with ``line_number`` (1-based) and ``line``.

    The lines are repartitioned so that a very large file is not parsed by a single task.
    """
    metadata_cols = [name for name in objects.columns if name != "content"]
    lines = objects.select(
        *metadata_cols,
        F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias(
            "index", "line"
        ),
    )
    numbered_lines = lines.select(
        *metadata_cols,
        (F.col("index").cast("long") + 1).alias("line_number"),
        strip_carriage_return(F.col("line")).alias("line"),
    )
    return numbered_lines.repartition("version_id", "line_number")


def _write_file(file_system: FileSystem, path: str, content: bytes) -> tuple[int, str]:
    """Write ``content`` via a temporary file and return the size and SHA-256 of the file as read back.

    The temporary name is derived from the path, so a rerun overwrites any file left by an interrupted run.
    """
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{hashlib.sha256(path.encode()).hexdigest()}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
    with file_system.open_input_stream(path, compression=None) as stream:
        written_bytes = stream.read()
    return len(written_bytes), hashlib.sha256(written_bytes).hexdigest()


def write_files(objects: DataFrame, folder: str, relative_path: Column) -> DataFrame:
    """Write each object's ``content`` to its ``relative_path`` under ``folder`` from the executors.

    Returns ``object_key``, ``version_id``, ``status``, ``path``, ``size_bytes`` and ``sha256``. A path that
    ends in '/' has the status 'folder', and one with an empty, '.' or '..' segment is 'unsafe'; neither is written.
    """
    root_uri = files.to_arrow_uri(objects.sparkSession, folder)

    def write_batch(batch: pa.RecordBatch) -> Iterator[list]:
        file_system, root = FileSystem.from_uri(root_uri)
        keys, version_ids, statuses, paths, contents = batch.columns

        def copy_object(status: str, path: str, content: pa.Scalar) -> tuple:
            return (
                _write_file(file_system, f"{root}/{path}", content.as_py())
                if status == "copied"
                else (None, None)
            )

        with ThreadPoolExecutor(WRITES_PER_TASK) as pool:
            results = list(
                pool.map(copy_object, statuses.to_pylist(), paths.to_pylist(), contents)
            )
        yield [keys, version_ids, statuses, paths, *zip(*results)]

    status = (
        F.when(relative_path.endswith("/"), "folder")
        .when(
            F.arrays_overlap(F.split(relative_path, "/"), F.lit(["", ".", ".."])),
            "unsafe",
        )
        .otherwise("copied")
    )
    plan_df = objects.select(
        "object_key",
        "version_id",
        status.alias("status"),
        relative_path.alias("path"),
        "content",
    )
    schema = "object_key string, version_id long, status string, path string, size_bytes long, sha256 string"
    return checkpoint(map_batches(plan_df, write_batch, schema))


def copy_prefix(
    objects: DataFrame, bucket: str, prefix: str, destination: str
) -> DataFrame:
    """Copy the latest version of every object under the prefix, using its key as the relative path."""
    latest_df = newest_versions(filter_by_prefix(objects, bucket, prefix))
    return write_files(latest_df, destination, F.col("object_key")).drop(
        "version_id", "path"
    )


def download_versions(objects: DataFrame, folder: str, extension: str) -> DataFrame:
    """Write each version to ``<day>/<version_id><extension>`` so that Spark's file readers can load it.

    Object keys are unsuitable as file names: they repeat across versions, and Spark skips names that look hidden.
    """
    files.make_folder(objects.sparkSession, folder)
    day = F.col("last_modified").cast("date").cast("string")
    return write_files(
        objects, folder, F.concat(day, F.lit("/"), "version_id", F.lit(extension))
    )


def import_object(
    objects: DataFrame, bucket: str, key: str, destination_file: str
) -> DataFrame:
    """Overwrite a file with an object's latest version. If the object is missing, log a warning and return no rows."""
    folder, file_name = posixpath.split(
        files.qualify_path(objects.sparkSession, destination_file)
    )
    versions = objects.filter(
        (F.col("bucket_name") == bucket) & (F.col("object_key") == key)
    )
    result_df = write_files(newest_versions(versions), folder, F.lit(file_name)).drop(
        "status", "path"
    )
    if result_df.isEmpty():
        log.warning("bucket %r has no object %r", bucket, key)
    return result_df

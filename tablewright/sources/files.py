"""Utilities for small file operations on any file system Spark can access."""

import re
from urllib.parse import quote

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark resolves it."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that tasks can open with Arrow."""
    scheme, rest = qualify_path(spark, path).split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat them literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the content of a small file, or None if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    content = read_bytes(spark, path)
    return None if content is None else content.decode()


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file via a temporary file and rename, so readers never see a partial write."""
    file_system, temp_path = resolve(spark, f"{path}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, resolve(spark, path)[1]):
        raise OSError(f"could not publish {path}")

"""Helpers for shared storage, checkpointing, repartitioning and running independent jobs concurrently."""

import atexit
import hashlib
import logging
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STATE_SETTING = "spark.tablewright.state.dir"
MAX_CONCURRENT_JOBS = 8
EVEN_PARTITION_ROWS = 250_000

_setup_lock = threading.Lock()
_own_checkpoints = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tablewright-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    log.info("writing to %s", folder)
    return folder


def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Return the checkpoint and table folder for a stream over ``data_dir``. ``STATE_SETTING`` makes it resumable."""
    if not (root := spark.conf.get(STATE_SETTING, None)):
        return new_folder(spark, job)
    return f"{root.rstrip('/')}/{job}-{hashlib.sha256(files.qualify_path(spark, data_dir).encode()).hexdigest()[:12]}"


def checkpoint(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss.

    With ``free_shuffles``, upstream shuffle files are removed immediately rather than at a later garbage collection.
    """
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _own_checkpoints.add(checkpointed)
    if free_shuffles:
        rows.rdd.cleanShuffleDependencies()
    return checkpointed


def checkpoint_on_use(items: RDD) -> None:
    """Mark ``items`` to be checkpointed to the shared folder by the next job that computes it."""
    shared_folder(SparkSession.active())
    items.checkpoint()
    _own_checkpoints.add(items)


def remove_checkpoint(kept: DataFrame | RDD) -> None:
    """Delete a checkpoint's files if this module created it in the current run. It must not be read afterwards."""
    if kept in _own_checkpoints:
        jvm_rdd = (
            kept._jrdd.rdd() if isinstance(kept, RDD) else kept._jdf.logicalPlan().rdd()
        )
        if (folder := jvm_rdd.getCheckpointFile()).isDefined():
            file_system, location = files.resolve(SparkSession.active(), folder.get())
            file_system.delete(location, True)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as Parquet, which is smaller than a ``checkpoint`` and supports column pruning."""
    folder = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))


def stored_lightly(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise like ``stored``, trading slightly larger files for less CPU. Suits large text that is read once."""
    folder = new_folder(rows.sparkSession, purpose)
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        folder, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))


def partitions_for(
    spark: SparkSession, rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Choose a partition count for CPU-heavy work.

    Uses one partition per core if each gets at least ``fewest_rows``, and more if each would exceed ``most_rows``.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // fewest_rows)
    return int(max(2, usable_cores, -(-rows // most_rows)))


def spread(rows: DataFrame) -> DataFrame:
    """Ensure a scan or checkpoint has at least one partition per core, shuffling only if it has fewer."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition like ``spread``, but check row counts: a file with few row groups yields mostly empty splits."""
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    total_rows, max_rows = (
        value or 0
        for value in partition_sizes.select(F.sum("count"), F.max("count")).first()
    )
    if max_rows <= max(
        EVEN_PARTITION_ROWS,
        1.5 * total_rows / rows.sparkSession.sparkContext.defaultParallelism,
    ):
        return spread(rows)
    return rows.repartition(
        partitions_for(
            rows.sparkSession, total_rows, fewest_rows=1, most_rows=EVEN_PARTITION_ROWS
        )
    )


def map_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``work`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]

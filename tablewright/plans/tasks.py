"""Helpers for running vectorised Python functions inside a query plan.

A ``step`` function reads Arrow data and yields lists of columns, one per field of the output schema.
A column can be anything convertible to Arrow; a NumPy matrix becomes an array column.
"""

import gc
import io
import pickle
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tablewright.plans.joins import lookup_join
from tablewright.plans.workspace import checkpoint, partitions_for, shared_folder
from tablewright.sources import files

type Columns = Iterable[Sequence]

GROUP_ROWS = 100_000
TASKS_PER_CORE = 32
SUMMARIES_PER_TASK = 32

_PACKAGE = Path(__file__).parent.parent
_SLICE = "_slice"

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()
_stage_cache = {}


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        path = f"{shared_folder(spark)}/code/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        files.write_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


@cache
def _freeze_libraries() -> None:
    """Exclude loaded libraries from post-task garbage collection, which can take longer than a short task."""
    gc.freeze()


def release_unused_memory() -> None:
    """Release pooled allocator memory that a worker would otherwise hold while idle or in later stages."""
    pa.default_memory_pool().release_unused()
    # This is the C library's allocator, which NumPy uses too.
    pa.system_memory_pool().release_unused()


def prepare_worker() -> None:
    """Prepare a worker to run a step, evicting anything cached by an earlier stage."""
    _freeze_libraries()
    if any(stage_id != TaskContext.get().stageId() for stage_id, _ in _stage_cache):
        _stage_cache.clear()
        gc.collect()
        release_unused_memory()


def get_stage_cached[K, T](factory: Callable[[K], T], key: K) -> T:
    """Return ``factory(key)``, cached per worker across the tasks of the current stage."""
    cache_key = TaskContext.get().stageId(), (factory, key)
    if cache_key not in _stage_cache:
        prepare_worker()
        _stage_cache[cache_key] = factory(key)
        release_unused_memory()
    return _stage_cache[cache_key]


def values_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a NumPy array, flattening array columns. Numeric nulls become NaN."""
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays or byte strings to a matrix with one row per value."""
    if pa.types.is_list(column.type):
        return values_of(column).reshape(len(column), -1)
    width = len(column[0].as_py())
    packed = pa.chunked_array(column.cast(pa.binary(width))).combine_chunks()
    return np.frombuffer(
        packed.buffers()[1], np.uint8, len(packed) * width, packed.offset * width
    ).reshape(-1, width)


def serialize(value: object) -> bytes:
    """Pickle arrays, or a record of arrays, into one binary value to be read only by steps in the same run."""
    return pickle.dumps(value, protocol=5)


def deserialize_column(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Unpickle each value in a column of ``serialize`` output."""
    return (pickle.loads(value.as_buffer()) for value in column)


def to_arrow(column, data_type: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    elif isinstance(column, np.ndarray) and column.ndim == 2:
        num_rows, width = column.shape
        if pa.types.is_list(data_type):
            column = pa.ListArray.from_arrays(
                np.arange(num_rows + 1) * width, column.ravel()
            )
        else:
            column = pa.Array.from_buffers(
                pa.binary(width), num_rows, [None, pa.py_buffer(column.tobytes())]
            )
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _to_record_batches(results: Columns, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    prepare_worker()
    for columns in results:
        yield pa.record_batch(
            [to_arrow(*pair) for pair in zip(columns, schema.types, strict=True)],
            schema,
        )
    release_unused_memory()


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    ship_package(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_arrays(
    rows: DataFrame,
    func: Callable[[np.ndarray], np.ndarray],
    data_type: str,
    array_column: Column | str = "features",
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a batch of ``array_column`` as a matrix and returns a result per row."""
    ship_package(rows.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(column: pa.Array) -> pa.Array:
        prepare_worker()
        return to_arrow(func(to_matrix(column)), arrow_type)

    return F.arrow_udf(apply, data_type)(array_column)


def map_partitions(
    rows: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Columns], schema: str
) -> DataFrame:
    """Run ``step`` on an iterator over each partition's non-empty batches."""
    arrow_schema = _prepare_arrow_schema(rows, schema)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(step(filter(len, batches)), arrow_schema),
        schema,
    )


def map_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run ``step`` on each non-empty batch of rows."""
    return map_partitions(
        rows,
        lambda batches: (columns for batch in batches for columns in step(batch)),
        schema,
    )


def reduce_batches[T](
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    default: T,
) -> T:
    """Tree-reduce the bounded-size batch summaries from ``step``, limiting fan-in per task and on the driver."""

    def reduce_partitions(
        df: DataFrame, summarise: Callable[[pa.RecordBatch], T]
    ) -> DataFrame:
        def fold(batches: Iterator[pa.RecordBatch]) -> Columns:
            summaries = map(summarise, batches)
            return (
                [[pickle.dumps(reduce(merge, summaries, first))]] for first in summaries
            )

        return map_partitions(df, fold, "summary binary")

    def merge_summaries(summaries: pa.RecordBatch | pa.Table) -> T:
        return reduce(
            merge, (pickle.loads(summary.as_py()) for summary in summaries["summary"])
        )

    partials = reduce_partitions(rows, step)
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > SUMMARIES_PER_TASK:
        num_partitions = -(-num_partitions // SUMMARIES_PER_TASK)
        partials = reduce_partitions(
            partials.repartition(num_partitions), merge_summaries
        )
    collected = partials.toArrow()
    return merge_summaries(collected) if len(collected) else default


def sum_batches(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``step`` returns for each batch."""
    return reduce_batches(rows, step, np.add, np.zeros(shape))


def map_groups(
    rows: DataFrame,
    key: str,
    num_groups: int,
    step: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``step`` on each group. ``key`` must be a 0-based integer group ID, and groups must be of bounded size.

    Groups are assigned to partitions round-robin. Spark would size partitions by bytes, and so coalesce
    small but compute-heavy groups into a single task.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(step(group), arrow_schema), arrow_schema
        )

    num_partitions = min(
        max(num_groups, 1),
        TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartitionById(int(num_partitions), key)
        .groupBy(key)
        .applyInArrow(apply, schema)
    )


def meet(
    visitors: DataFrame,
    residents: DataFrame,
    key: str,
    identity: Column,
    step: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    loads: DataFrame | None = None,
    resident_rows: int = 0,
) -> DataFrame:
    """Cogroup ``visitors`` (left) and ``residents`` (right), running ``step(left, right)`` per left-side ``key``.

    The right side must have few rows per key, but the left may be skewed. Hot keys are salted by a hash of
    ``identity`` into groups of about ``GROUP_ROWS`` rows, and the right side is replicated to each group.
    The partition count also accounts for ``resident_rows``, the right side's row count. The left side is
    counted first, so checkpoint it unless passing ``loads``, whose ``load`` column sums to each key's
    effective left-side row count.
    """
    arrow_schema = _prepare_arrow_schema(visitors, schema)
    loads = visitors.select(key, F.lit(1).alias("load")) if loads is None else loads
    key_counts = loads.groupBy(key).agg(F.sum("load").alias("count"))
    num_salts = F.lit(1)
    total_rows, max_rows = (
        value or 0
        for value in key_counts.select(F.sum("count"), F.max("count")).first()
    )
    if max_rows > GROUP_ROWS:
        required_salts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
        hot_keys = checkpoint(
            key_counts.select(key, required_salts.alias("_slices")).where("_slices > 1")
        )
        lookup_bytes = 16 * total_rows // GROUP_ROWS
        visitors, residents = [
            lookup_join(df, hot_keys, [key], "left", lookup_bytes)
            for df in (visitors, residents)
        ]
        num_salts = F.coalesce("_slices", num_salts)
    left_partitions = partitions_for(
        visitors.sparkSession, total_rows, fewest_rows=1000, most_rows=2 * GROUP_ROWS
    )
    num_partitions = max(left_partitions, resident_rows // GROUP_ROWS)

    def group_by_salted_key(df: DataFrame, salt: Column):
        salted = df.withColumn(_SLICE, salt).drop("_slices")
        # Re-alias the columns to avoid ambiguity when both sides derive from the same table.
        return (
            salted.toDF(*salted.columns)
            .repartition(num_partitions, key, _SLICE)
            .groupBy(key, _SLICE)
        )

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(step(left, right) if len(left) else (), arrow_schema),
            arrow_schema,
        )

    left_salt = F.pmod(F.hash(identity), num_salts)
    right_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        group_by_salted_key(visitors, left_salt)
        .cogroup(group_by_salted_key(residents, right_salts))
        .applyInArrow(apply, schema)
    )

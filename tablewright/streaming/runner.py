"""Helpers for running streaming queries that process all available data and then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.workspace import checkpoint
from tablewright.sources.store import StoredTable


def start(
    stream: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` per micro-batch. A replayed batch keeps its label."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # An aggregation commits its state only when the batch is materialised, which a handler may skip on replay.
        handler(
            batch_df if output_mode == "append" else checkpoint(batch_df),
            f"batch-{batch_id}",
        )

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries; if one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def ensure_created(table: StoredTable, template_df: DataFrame) -> StoredTable:
    """Return ``table``, creating it empty with the schema of ``template_df`` if it does not exist."""
    return table if table.exists() else table.create(template_df.schema)


def append_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Append each row of the stream to ``<folder>/table`` exactly once, and return the table's contents."""
    table = StoredTable(stream.sparkSession, f"{folder}/table")
    await_queries(start(stream, f"{folder}/progress", table.append))
    return ensure_created(table, stream).read()

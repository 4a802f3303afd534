"""Generate training requests from a stream of object notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.json_values import extract_raw_json
from tablewright.operators import events
from tablewright.sources.store import KeyedTable, StoredTable, latest_by
from tablewright.streaming.runner import (
    append_stream,
    ensure_created,
    await_queries,
    start,
)

# The downstream consumer of training requests expects this description.
REQUEST_DESCRIPTION = "Started by EventBridge rule"


def append_delivery_requests(
    deliveries: DataFrame, bucket: str, prefix: str, folder: str
) -> DataFrame:
    """Append a request with the event detail for every delivery of an object-created event under the prefix."""
    requests = events.filter_object_created_events(deliveries, bucket, prefix).select(
        "delivery_id",
        "received_at",
        "object_key",
        F.lit(REQUEST_DESCRIPTION).alias("description"),
        extract_raw_json(F.col("payload"), "$.detail").alias("detail"),
    )
    return append_stream(requests, folder)


def route_deliveries(
    deliveries: DataFrame,
    rules: Sequence[events.Rule],
    targets: Sequence[events.Target],
    folder: str,
) -> DataFrame:
    """Append one row per delivery and matching rule."""
    routed_df = events.route(deliveries, rules, targets)
    return append_stream(
        routed_df.select("delivery_id", "rule_name", "object_key", "target_input"),
        folder,
    )


def append_deduplicated_requests(
    deliveries: DataFrame, bucket: str, prefix: str, folder: str
) -> DataFrame:
    """Append one request per event ID to ``<folder>/requests``, and return a summary of each event's deliveries.

    No watermark is used, because redeliveries must be deduplicated however late they arrive. Events
    without an ID cannot be deduplicated and are written to ``<folder>/quarantine``.
    """
    spark = deliveries.sparkSession
    requests = StoredTable(spark, f"{folder}/requests")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    summary_table = KeyedTable(
        spark, f"{folder}/events", latest_by(["event_id"], ["deliveries"])
    )

    created_events = events.filter_object_created_events(
        deliveries, bucket, prefix
    ).select("*", events.event_id())
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    events_with_id = created_events.filter("event_id IS NOT NULL").withColumn(
        "batch_time", F.current_timestamp()
    )
    summaries = events_with_id.groupBy("event_id").agg(
        F.min("object_key").alias("object_key"),
        F.min("received_at").alias("first_received_at"),
        F.count("*").alias("deliveries"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_requests = batch_df.filter("is_new").select(
            "event_id", "object_key", F.lit(REQUEST_DESCRIPTION).alias("description")
        )
        requests.append(new_requests, label)
        summary_table.upsert(batch_df.drop("is_new"), label)

    events_without_id = created_events.filter("event_id IS NULL").select(
        *deliveries.columns
    )
    await_queries(
        start(summaries, f"{folder}/progress/events", write_batch, "update"),
        start(events_without_id, f"{folder}/progress/quarantine", quarantine.append),
    )
    return ensure_created(summary_table, summaries.drop("is_new")).read()

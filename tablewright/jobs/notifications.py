"""Jobs that parse and route object store event notifications and create training requests from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.layout import (
    BUCKET,
    CHANNEL_PREFIXES,
    DELIVERY_SCHEMA,
    TRAINING_PREFIX,
)
from tablewright.operators.events import (
    Rule,
    Target,
    flatten_events,
    object_created_pattern,
    reconcile,
)
from tablewright.plans.workspace import checkpoint, new_folder, spread, state_folder
from tablewright.sources.store import store
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming import triggers

RULES = (
    Rule("training", object_created_pattern(BUCKET, TRAINING_PREFIX)),
    Rule(
        "channels",
        {
            "detail": {
                "bucket": {"name": [BUCKET]},
                "object": {
                    "key": [{"prefix": prefix} for prefix in CHANNEL_PREFIXES.values()]
                },
            }
        },
    ),
    Rule(
        "removed",
        {
            "source": ["aws.s3", "custom.uploader"],
            "detail-type": ["ObjectRemoved:Delete"],
        },
    ),
    Rule("watched", {"detail": {"bucket": {"name": [BUCKET, f"{BUCKET}-dev"]}}}),
    Rule("paused", {"source": ["aws.s3"]}, enabled=False),
)
TARGETS = (
    Target("training", constant=triggers.REQUEST_DESCRIPTION),
    Target("channels", path="$.detail"),
    Target("removed", path="$.detail"),
    Target("watched", path="$.id"),
)

_EVENTS_SQL = """
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
    FROM object_events
), parsed AS (
    SELECT *, {} FROM documents
)
""".format(
    ", ".join(
        f"if(json_type(doc, '{path}') = 'VARCHAR', json_extract_string(doc, '{path}'), NULL) AS {name}"
        for name, path in {
            "event_id": "/id",
            "event_source": "/source",
            "detail_type": "/detail-type",
            "time_text": "/time",
            "bucket_name": "/detail/bucket/name",
            "object_key": "/detail/object/key",
        }.items()
    )
)
_ANNOUNCES_SQL = f"""event_source = 'aws.s3' AND starts_with(detail_type, 'ObjectCreated:')
    AND bucket_name = '{BUCKET}' AND starts_with(object_key, '{TRAINING_PREFIX}')"""


def parse_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivery's JSON payload into typed columns and quarantine malformed payloads."""
    is_malformed = F.col("status") == "malformed"
    flattened_df = flatten_events(
        spread(read_table(spark, data_dir, "object_events")).select(
            "delivery_id", "payload"
        )
    )
    parsed_df = checkpoint(
        flattened_df.withColumn("payload", F.when(is_malformed, F.col("payload")))
    )
    output_dir = new_folder(spark, "events")
    store(
        parsed_df.filter(~is_malformed).drop("payload", "status"), f"{output_dir}/table"
    )
    store(
        parsed_df.filter(is_malformed).select("delivery_id", "payload"),
        f"{output_dir}/quarantine",
    )
    return parsed_df.drop("payload")


PARSE_OBJECT_EVENTS_SQL = f"""{_EVENTS_SQL}
SELECT delivery_id, if(doc IS NULL, 'malformed', 'ok') AS status, event_id, event_source, detail_type,
       if(length(time_text) = 20, try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_time,
       bucket_name, object_key,
       if(json_type(doc, '/detail/object/size') IN ('BIGINT', 'UBIGINT'),
          try_cast(json_extract_string(doc, '/detail/object/size') AS BIGINT), NULL) AS object_size
FROM parsed
"""


def training_trigger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a training request for every delivery of an ObjectCreated event under the training prefix."""
    deliveries_df = stream_table(spark, data_dir, "object_events", DELIVERY_SCHEMA)
    return triggers.append_delivery_requests(
        deliveries_df,
        BUCKET,
        TRAINING_PREFIX,
        state_folder(spark, "requests", data_dir),
    )


def trigger_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one training request per matching event, deduplicating redeliveries no matter how late they arrive."""
    deliveries_df = stream_table(spark, data_dir, "object_events", DELIVERY_SCHEMA)
    return triggers.append_deduplicated_requests(
        deliveries_df, BUCKET, TRAINING_PREFIX, state_folder(spark, "events", data_dir)
    )


TRIGGER_ONCE_STREAM_SQL = f"""{_EVENTS_SQL}
SELECT event_id, min(object_key) AS object_key, min(received_at) AS first_received_at, count(*) AS deliveries
FROM parsed WHERE {_ANNOUNCES_SQL} AND event_id IS NOT NULL GROUP BY event_id
"""


def route_events_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the delivery stream using ``RULES`` and return one row per delivery and matching rule."""
    deliveries_df = stream_table(spark, data_dir, "object_events", DELIVERY_SCHEMA)
    state_dir = state_folder(spark, "routes", data_dir)
    return triggers.route_deliveries(deliveries_df, RULES, TARGETS, state_dir).drop(
        "target_input"
    )


ROUTE_EVENTS_BY_RULES_SQL = f"""{_EVENTS_SQL}
SELECT delivery_id, 'training' AS rule_name, object_key FROM parsed WHERE {_ANNOUNCES_SQL}
UNION ALL
SELECT delivery_id, 'channels', object_key FROM parsed
WHERE bucket_name = '{BUCKET}' AND regexp_matches(object_key, '^ml/channels/(train|validation)/')
UNION ALL
SELECT delivery_id, 'removed', object_key FROM parsed
WHERE event_source IN ('aws.s3', 'custom.uploader') AND detail_type = 'ObjectRemoved:Delete'
UNION ALL
SELECT delivery_id, 'watched', object_key FROM parsed WHERE bucket_name IN ('{BUCKET}', '{BUCKET}-dev')
"""


def reconcile_events_with_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile training files with ObjectCreated events, flagging files with no event and events with no file."""
    deliveries_df = read_table(spark, data_dir, "object_events")
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return reconcile(deliveries_df, objects_df, BUCKET, TRAINING_PREFIX)


RECONCILE_EVENTS_WITH_OBJECTS_SQL = f"""{_EVENTS_SQL}
SELECT object_key, coalesce(announced, 0) AS deliveries, coalesce(stored, 0) AS versions,
       CASE WHEN announced IS NULL THEN 'never_announced'
            WHEN stored IS NULL THEN 'not_stored' ELSE 'both' END AS status
FROM (SELECT object_key, count(*) AS announced FROM parsed WHERE {_ANNOUNCES_SQL} GROUP BY object_key)
FULL JOIN (SELECT object_key, count(*) AS stored FROM bucket_objects
           WHERE bucket_name = '{BUCKET}' AND starts_with(object_key, '{TRAINING_PREFIX}') GROUP BY object_key)
USING (object_key)
"""

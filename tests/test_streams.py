"""Test streaming jobs across micro-batches, failures and replays. The notifications are synthetic test data."""

import json
from contextlib import suppress
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tablewright.jobs.notifications import training_trigger_stream
from tablewright.ml.examples import FeatureLayout
from tablewright.ml.trees.boosting import Booster
from tablewright.operators.changes import ChangeLogSpec
from tablewright.operators.events import Rule, Target, route
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import stream_table
from tablewright.streaming import triggers, upserts
from tablewright.streaming.new_files import load_new_files
from tablewright.streaming.retraining import Retrainer, TrainingFiles
from tests.changes import (
    CHANGE_SCHEMA,
    ROW_SCHEMA,
    generate_random_changes,
    replay_changes,
)
from tests.helpers import OBJECT_SCHEMA, assert_rows_equal

DELIVERY_SCHEMA = "delivery_id long, received_at timestamp_ntz, payload string"


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month)


def build_object_created_event(key, event_id=None, bucket="b") -> str:
    detail = {"bucket": {"name": bucket}, "object": {"key": key, "size": 5}}
    return json.dumps(
        {
            "id": event_id,
            "source": "aws.s3",
            "detail-type": "ObjectCreated:Put",
            "detail": detail,
        }
    )


@pytest.fixture
def arrive(spark, table, tmp_path):
    """Return a helper that appends rows to a source table and reads the table as a stream."""

    def append_rows(schema: str, *rows):
        table(schema, *rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/source.parquet"
        )
        return stream_table(spark, tmp_path, "source", files_per_batch=1)

    return append_rows


@pytest.fixture
def interrupted(monkeypatch):
    """Return a helper that fails a job just after its first append, forcing the next run to replay that batch."""

    def run_until_failure(job) -> None:
        original_append = StoredTable.append

        def append_and_fail(*args):
            original_append(*args)
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "append", append_and_fail)
            job()

    return run_until_failure


def test_requests_are_written_exactly_once(arrive, interrupted, tmp_path):
    unmatched_payloads = [
        None,
        "",
        build_object_created_event("train")[:-1],
        build_object_created_event("Train"),
        build_object_created_event(7),
        build_object_created_event("train", bucket="b "),
    ]
    initial_stream = arrive(
        DELIVERY_SCHEMA,
        (1, day(1), build_object_created_event("train")),
        *[(0, day(1), payload) for payload in unmatched_payloads],
    )
    interrupted(
        lambda: triggers.append_delivery_requests(
            initial_stream, "b", "train", f"{tmp_path}/out"
        )
    )
    resumed_stream = arrive(
        DELIVERY_SCHEMA,
        (
            2,
            day(2),
            build_object_created_event("train/é").replace("train", r"\u0074rain"),
        ),
    )
    requests_df = triggers.append_delivery_requests(
        resumed_stream, "b", "train", f"{tmp_path}/out"
    )
    assert_rows_equal(
        requests_df.select("delivery_id", "object_key"), [(1, "train"), (2, "train/é")]
    )
    for row in requests_df.collect():
        assert (
            json.loads(row.detail)
            == json.loads(build_object_created_event(row.object_key))["detail"]
        )


def test_requests_match_python_reference_implementation(spark, rough_dir):
    expected = {}
    for delivery in pd.read_parquet(f"{rough_dir}/object_events.parquet").itertuples():
        with suppress(ValueError, TypeError, KeyError, AttributeError):
            event = json.loads(delivery.payload)
            detail, is_creation = event["detail"], event["detail-type"].startswith(
                "ObjectCreated:"
            )
            key, origin = detail["object"]["key"], (
                event["source"],
                detail["bucket"]["name"],
            )
            if (
                is_creation
                and origin == ("aws.s3", "casework-lake")
                and key.startswith("ml/training")
            ):
                expected[delivery.delivery_id] = delivery.received_at, key, detail
    requests = training_trigger_stream(spark, rough_dir).collect()
    assert len(requests) == len(expected) > 0
    assert {
        row.delivery_id: (row.received_at, row.object_key, json.loads(row.detail))
        for row in requests
    } == expected


def test_events_are_deduplicated_across_restarts(spark, arrive, interrupted, tmp_path):
    duplicate_event = build_object_created_event("k2", "e")
    initial_stream = arrive(
        DELIVERY_SCHEMA,
        (1, day(9), duplicate_event),
        (2, day(9), duplicate_event),
        (3, day(9), build_object_created_event("k")),
    )
    interrupted(
        lambda: triggers.append_deduplicated_requests(
            initial_stream, "b", "k", f"{tmp_path}/out"
        )
    )
    late_stream = arrive(
        DELIVERY_SCHEMA,
        (4, day(1), build_object_created_event("k1", "e")),
        (5, day(2), build_object_created_event("k1", "f")),
    )
    summary_df = triggers.append_deduplicated_requests(
        late_stream, "b", "k", f"{tmp_path}/out"
    )
    assert_rows_equal(summary_df, [("e", "k1", day(1), 3), ("f", "k1", day(2), 1)])
    assert_rows_equal(
        StoredTable(spark, tmp_path / "out" / "requests").read().select("event_id"),
        [["e"], ["f"]],
    )
    assert_rows_equal(
        StoredTable(spark, tmp_path / "out" / "quarantine")
        .read()
        .select("delivery_id"),
        [[3]],
    )


def test_target_input_comes_from_constant_or_json_path(table):
    deliveries_df = table(
        DELIVERY_SCHEMA,
        (1, day(1), '{"a": "xy", "b": {"c": "1"}}'),
        (2, day(1), '{"b": {"c": 1}}'),
    )
    rules = [
        Rule("start", '{"a": ["z", {"prefix": "x"}]}'),
        Rule("nested", {"b": {"c": ["1"]}}),
        Rule("off", {}, enabled=False),
    ]
    routed_df = route(
        deliveries_df,
        rules,
        [Target("start", constant="go"), Target("nested", path="$.b")],
    )
    assert_rows_equal(
        routed_df.select("delivery_id", "rule_name", "target_input"),
        [(1, "start", "go"), (1, "nested", '{"c":"1"}')],
    )
    with pytest.raises(ValueError, match="not both"):
        Target("start", constant="go", path="$.b")
    with pytest.raises(ValueError, match="unknown rules"):
        route(deliveries_df, rules, [Target("other")])
    with pytest.raises(ValueError, match="alternatives"):
        route(deliveries_df, [Rule("bare", {"a": "xy"})])


def test_late_arriving_version_does_not_overwrite_newer_version(
    arrive, interrupted, tmp_path
):
    initial_stream = arrive(
        OBJECT_SCHEMA, (5, "b", "k", day(2), b"new"), (6, "c", "k", day(1), b"old")
    )
    interrupted(lambda: upserts.mirror_objects(initial_stream, f"{tmp_path}/out"))
    late_stream = arrive(
        OBJECT_SCHEMA, (9, "b", "k", day(1), b"late"), (7, "c", "k", day(1), b"")
    )
    mirror_df = upserts.mirror_objects(late_stream, f"{tmp_path}/out")
    assert_rows_equal(
        mirror_df.select("version_id", "content"), [(5, b"new"), (7, b"")]
    )


def test_out_of_order_changes_are_applied_in_sequence_order(
    table, arrive, interrupted, tmp_path
):
    initial_rows = [(key, key, None) for key in range(0, 40, 2)]
    changes = generate_random_changes(200)

    def apply_changes(stream):
        spec = ChangeLogSpec("id", ["id", "a", "b"], ["time", "turn"])
        return upserts.apply_change_stream(
            table(ROW_SCHEMA, *initial_rows), stream, spec, f"{tmp_path}/out"
        )

    interrupted(lambda: apply_changes(arrive(CHANGE_SCHEMA, *changes[:70])))
    arrive(CHANGE_SCHEMA, *changes[70:150])
    assert_rows_equal(
        apply_changes(arrive(CHANGE_SCHEMA, *changes[150:])),
        replay_changes(initial_rows, changes),
    )


def test_live_metrics_count_each_batch_once(arrive, interrupted, tmp_path):
    schema = "run int, label int, score double"
    initial_stream = arrive(schema, (1, 1, 0.9), (1, 1, 0.5), (1, -1, 0.9), (2, 0, 0.1))
    interrupted(
        lambda: upserts.live_metrics(initial_stream, ["run"], f"{tmp_path}/out")
    )
    metrics_df = upserts.live_metrics(
        arrive(schema, (1, 0, 0.2), (1, 0, float("nan"))), ["run"], f"{tmp_path}/out"
    )
    assert_rows_equal(
        metrics_df, [(1, 3, 2 / 3, 0.5, 1.0, 1.0, 0.5), (2, 1, 1.0, 1.0, 0.0, 1.0, 0.0)]
    )


def test_each_new_file_is_loaded_once(spark, interrupted, tmp_path):
    def load():
        return load_new_files(
            spark,
            f"{tmp_path}/inbox",
            StructType.fromDDL("id long, n int"),
            f"{tmp_path}/out",
        )

    (tmp_path / "inbox" / "deep").mkdir(parents=True)
    (tmp_path / "inbox" / "a.csv").write_text("id,n\n1,1\n1,1\n2,two\n")
    interrupted(load)
    (tmp_path / "inbox" / "deep" / "b.csv").write_text("id,n\n3,3")
    (tmp_path / "inbox" / "notes.txt").write_text("id,n\n4,4")
    valid_df, rejected_df = load()
    assert_rows_equal(
        valid_df.select("object_key", "id"),
        [("a.csv", 1), ("a.csv", 1), ("deep/b.csv", 3)],
    )
    assert_rows_equal(rejected_df.select("line"), [["2,two"]])

    (tmp_path / "inbox" / "_late").mkdir()
    late_files = {"_b.csv": 5, ".c.csv": 6, "_late/d%20.csv": 7, "a.csv": 8}
    for name, key in late_files.items():
        (tmp_path / "inbox" / name).write_text(f'id,n\n{key},0\n9,"1')
    valid_df, rejected_df = load()
    assert_rows_equal(
        valid_df.where("id > 3").select("object_key", "id"), late_files.items()
    )
    assert (
        valid_df.count() == 7
        and rejected_df.where("reason = 'unclosed_quote'").count() == 4
    )


def test_model_is_retrained_only_for_new_files(
    spark, table, arrive, interrupted, tmp_path
):
    versions = [
        (1, "b", "k/a.csv", day(1), b"h\n1,0,0\n1,0,0\n2,0,1\n3,0,\nx"),
        (2, "b", "k/b.csv", day(1), b"h\n4,0,1"),
    ]
    schema = StructType.fromDDL("id long, x double, target int")
    layout = FeatureLayout("id", ("x",))
    source = TrainingFiles(
        lambda: table(OBJECT_SCHEMA, *versions), "b", "k/", schema, layout
    )

    def notify_and_score(key: str):
        retrainer = Retrainer(spark, source, Booster(rounds=1), f"{tmp_path}/out")
        model = retrainer.follow(
            arrive(DELIVERY_SCHEMA, (0, day(1), build_object_created_event(key)))
        )
        return model and round(
            model.score(table("id long, x double", (1, 0.0))).first().probability, 3
        )

    assert notify_and_score("k/gone.csv") is None
    interrupted(lambda: notify_and_score("k/a.csv"))
    assert notify_and_score("k/a.csv") == 0.333
    assert notify_and_score("k/b.csv") == 0.5
    versions.append((3, "b", "k/b.csv", day(2), b"h\n4,0,0"))
    assert notify_and_score("elsewhere") == notify_and_score("k/a.csv") == 0.5
    assert notify_and_score("k/b.csv") == 0.25
    assert len(list((tmp_path / "out" / "model").iterdir())) == 3
    assert_rows_equal(
        StoredTable(spark, tmp_path / "out" / "missing").read(), [["k/gone.csv"]]
    )

"""Test query plans on skewed tables where one hot key accounts for a third of the rows."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.jobs import exploration, ingestion
from tablewright.plans import joins, ordering, quantiles, tasks, workspace
from tablewright.session import temporary_setting
from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 != 1, F.col("id") % 400)
    return spark.range(0, 3000, 1, 4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_join, how):
    lookup_df = spark.range(1, 300, 2).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    assert_rows_equal(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_shuffle_join_spreads_hot_key_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
            joined_df = joins.lookup_join(skewed, spark.range(400).toDF("key"), ["key"])
            key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 1


def test_remove_checkpoint_deletes_files(spark, skewed):
    shared_dir = Path(workspace.shared_folder(spark))
    existing_paths = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(skewed.repartition(3), free_shuffles=True)
    (checkpoint_path,) = set(shared_dir.glob("*/rdd-*")) - existing_paths
    assert checkpointed_df.count() == 3000
    workspace.remove_checkpoint(checkpointed_df)
    assert not checkpoint_path.exists()


def test_measured_size_includes_strings_and_arrays(table):
    df = table(
        "name string, values array<double>", ("x" * 1000, [0.0] * 500), (None, None)
    )
    assert 5000 <= joins.measure_size_bytes(df) <= 5200


def test_running_totals_span_partitions_and_reset_per_group(skewed):
    df = skewed.where("key IS NOT NULL")
    running_sum_df = ordering.with_running_sum(
        df, F.col("id"), ["id"], "total", by=["key"]
    )
    result = (
        ordering.with_running_max(running_sum_df, F.col("key"), ["id"], "peak")
        .toPandas()
        .sort_values("id")
    )
    assert result.total.tolist() == result.groupby("key").id.cumsum().tolist()
    assert result.peak.tolist() == result.key.cummax().tolist()
    assert "SinglePartition" not in get_physical_plan(running_sum_df)


def test_random_positions_depend_on_seed_not_partitioning(skewed):
    def collect_positions(df, seed):
        return dict(
            ordering.with_random_position(df, "id", seed, "place")
            .select("id", "place")
            .collect()
        )

    baseline = collect_positions(skewed, 1)
    assert sorted(baseline.values()) == list(range(3000))
    assert (
        collect_positions(skewed.repartition(7), 1)
        == baseline
        != collect_positions(skewed, 2)
    )


@pytest.mark.parametrize("count", [1, 2, 7, 5000])
def test_exact_quantiles_interpolate_over_finite_values(table, count):
    rng = np.random.default_rng(count)
    lognormal_values = rng.lognormal(size=count)
    mostly_zero = rng.normal(size=count) * (rng.random(count) < 0.45)
    non_finite_rows = [
        (None, float("nan"), None),
        (float("inf"), float("-inf"), float("nan")),
    ]
    df = table(
        "a double, b double, c double",
        *zip(lognormal_values, mostly_zero, [None] * count),
        *non_finite_rows
    )
    result = quantiles.exact_quantiles(df, ["a", "b", "c"], [0.25, 0.5, 0.75])
    assert result["c"] == (0, None)
    for name, values in {"a": lognormal_values, "b": mostly_zero}.items():
        assert result[name] == (
            count,
            pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12),
        )


def test_cogroup_splits_hot_key_into_smaller_groups(skewed, table, monkeypatch):
    monkeypatch.setattr(tasks, "GROUP_ROWS", 100)

    def count_rows(left, right):
        yield [left["key"][:1], [len(left)], [len(right)]]

    left_df = skewed.where("key IS NOT NULL")
    right_df = table("key long", [7], [7], [8], [-1])
    result = tasks.meet(
        left_df,
        right_df,
        "key",
        F.col("id"),
        count_rows,
        "key long, came int, lived int",
    ).toPandas()
    assert result.came.sum() == left_df.count() and result.came.max() < 150
    assert result.groupby("key").lived.unique()[[7, 8, 9]].map(list).tolist() == [
        [2],
        [1],
        [0],
    ]


def test_scratch_directories_are_under_checkpoint_directory(spark):
    assert workspace.new_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(name,Anvorra)" in get_physical_plan(
        exploration.query_text_to_table(spark, small_dir)
    )
    assert "EqualTo(bucket_name,casework-lake)" in get_physical_plan(
        ingestion.list_prefix_objects(spark, small_dir)
    )


def test_preview_avoids_global_sort(spark, small_dir):
    preview_df = exploration.preview_rows(spark, small_dir)
    assert len(
        collect_sorted_rows(preview_df)
    ) == 5 and "TakeOrderedAndProject" in get_physical_plan(preview_df)

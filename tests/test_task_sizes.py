"""Tests that training examples are partitioned evenly across tasks."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.ml import linear
from tablewright.ml.examples import select_usable
from tablewright.plans import workspace
from tests.cases import create_examples_df


def test_solver_partition_count_depends_on_kernel_feature_dimension(spark, monkeypatch):
    partition_counts = []
    original_checkpoint = linear.checkpoint
    monkeypatch.setattr(linear, "PARTITION_VALUES", 1000)
    monkeypatch.setattr(
        linear,
        "checkpoint",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_checkpoint(df),
    )
    examples_df = create_examples_df(
        spark, np.random.default_rng(1).normal(size=(300, 4)), np.arange(300) % 2
    )
    linear.KernelSvm(landmarks=20, max_iterations=1).fit(examples_df)
    assert partition_counts == [6]


def test_examples_are_rebalanced_when_input_has_many_empty_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "EVEN_PARTITION_ROWS", 100)
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    skewed_df = spark.range(800 * num_partitions, numPartitions=num_partitions).filter(
        "id < 800"
    )
    rows_per_file_df = (
        select_usable(skewed_df, F.lit(True))
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert tuple(
        rows_per_file_df.select(F.sum("count"), F.max("count") <= 100).first()
    ) == (800, True)

"""Tests that bin edges are computed from all rows and are independent of partitioning."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.ml.catalogue import create_learner
from tablewright.ml.trees.binning import Binning
from tablewright.plans import tasks


def test_rare_binary_features_remain_splittable_in_large_table(spark):
    flags = F.array(*((F.col("id") == 37_001 * i).cast("double") for i in range(8)))
    examples_df = spark.range(0, 300_000, 1, 4).select(
        "id", flags, F.array_max(flags).cast("int")
    )
    examples_df = examples_df.toDF("row_id", "features", "label")
    assert (
        create_learner("DTC")
        .fit(examples_df)
        .transform(examples_df)
        .filter("prediction != label")
        .isEmpty()
    )


def test_bins_are_balanced_despite_outliers_and_skew(spark, monkeypatch):
    def create_features_df(n_partitions: int):
        clustered = "if(id % 4 = 0, exp(id / 100), 1 + id * 1e-13)"
        sparse = "if(id % 10 = 0, id - 1000, 0)"
        single_null = "nullif(id % 60000, 0) % 2"
        features_expr = f"cast(array({clustered}, {sparse}, {single_null}) AS array<double>) features"
        return spark.range(0, 60_000, 1, n_partitions).selectExpr(features_expr)

    binning = Binning.fit(create_features_df(1), 32, missing_both_ways=True)
    assert binning.sources == [0, 1, 2, 2] and binning.edges[2] == [0.5, 1.0]
    bins = binning.apply(tasks.to_matrix(create_features_df(1).toArrow()["features"]))
    clustered_counts, sparse_counts = (
        np.sort(np.bincount(column)) for column in bins.T[:2]
    )
    assert len(clustered_counts) == 30 and np.ptp(clustered_counts) <= 20
    assert (
        len(sparse_counts) >= 28
        and sparse_counts[-1] == 54_001
        and sparse_counts[-2] <= 220
    )
    monkeypatch.setattr(tasks, "SUMMARIES_PER_TASK", 2)
    assert Binning.fit(create_features_df(7), 32, missing_both_ways=True) == binning

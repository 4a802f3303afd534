"""Tests for splits, scalers, encoders, feature scores and projections, covering constant, missing and unseen values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.ml.features.encoding import (
    FeatureBlocks,
    FeatureUnion,
    OneHotEncoder,
    polynomial_terms,
)
from tablewright.ml.features.projection import FastICA, KernelPCA, PrincipalComponents
from tablewright.ml.features.scaling import RobustScaler, StandardScaler
from tablewright.ml.features.selection import chi_squared_scores
from tablewright.ml.splits import with_folds, with_holdout
from tablewright.sources.store import store
from tests.cases import create_examples_df, to_indexed_pandas
from tests.helpers import assert_rows_equal, collect_sorted_rows

CLASS_SIZES = {"a": 4, "b": 5, "c": 14, "d": 15, "e": 25, "f": 40_005}


@pytest.fixture(scope="module")
def classes(spark):
    offsets = np.cumsum([0, *CLASS_SIZES.values()]).tolist()
    label = F.coalesce(
        *[
            F.when(F.col("row_id") < end, name)
            for name, end in zip(CLASS_SIZES, offsets[1:])
        ]
    )
    return spark.range(offsets[-1]).toDF("row_id").withColumn("label", label)


def test_holdout_rounds_half_up_and_is_independent_of_partitioning(classes):
    holdout_df = with_holdout(classes).where("fold = 'test'")
    assert_rows_equal(
        holdout_df.groupBy("label").count(),
        [("b", 1), ("c", 1), ("d", 2), ("e", 3), ("f", 4001)],
    )
    assert collect_sorted_rows(
        with_holdout(classes.repartition(3)).where("fold = 'test'")
    ) == collect_sorted_rows(holdout_df)
    assert collect_sorted_rows(
        with_holdout(classes, seed=1).where("fold = 'test'")
    ) != collect_sorted_rows(holdout_df)


def test_fold_sizes_differ_by_at_most_one_row(classes):
    sizes = (
        with_folds(classes, folds=4)
        .groupBy("label")
        .pivot("fold")
        .count()
        .drop("label")
        .toPandas()
        .to_numpy()
    )
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(0)) <= 1


@pytest.mark.parametrize(
    ("scaler", "unit"), [(RobustScaler(), 1.0), (StandardScaler(), 1.5**0.5)]
)
def test_scalers_select_float_columns_and_handle_constant_and_missing_values(
    table, scaler, unit
):
    data = [
        (1, 1.0, 0.1, None),
        (2, 2.0, 0.1, None),
        (3, 3.0, 0.1, float("nan")),
        (4, float("inf"), None, None),
    ]
    data = table("id int, `x.y` double, same double, blank float", *data)
    assert_rows_equal(
        scaler.fit(data).transform(data),
        [
            (1, -unit, 0.0, None),
            (2, 0.0, 0.0, None),
            (3, unit, 0.0, None),
            (4, None, None, None),
        ],
    )


def test_one_hot_slots_follow_column_sort_order_with_nulls_last(table, either_join):
    df = table(
        "id int, number int, word string",
        (1, 10, "b"),
        (2, 9, "null"),
        (3, None, None),
        (4, -1, "b"),
    )
    encoded_df = OneHotEncoder(["number", "word"]).fit(df).transform(df)
    assert_rows_equal(
        encoded_df.select("id", "hot_slots"),
        [(1, [2, 4]), (2, [1, 5]), (3, [3, 6]), (4, [0, 4])],
    )


def test_saved_feature_union_encodes_unseen_categories_as_zeros(spark, table, tmp_path):
    schema = "id int, x double, code int, blank int"
    union = FeatureUnion(
        [RobustScaler(), OneHotEncoder(["blank", "code"], encode_null=False)]
    )
    fitted = union.fit(
        table(schema, (1, 0.0, 5, None), (2, 4.0, 7, None), (3, None, None, None))
    )
    saved_df = store(fitted.to_table(spark), str(tmp_path))
    assert [row.feature_name for row in saved_df.orderBy("part", "slot").collect()] == [
        "x",
        "code=5",
        "code=7",
    ]
    for transformer in (fitted, FeatureBlocks.from_table(saved_df)):
        encoded_df = transformer.transform(
            table(schema, (1, 8.0, 7, 1), (2, None, 6, None))
        )
        assert_rows_equal(
            encoded_df.select("id", "features"),
            [(1, [3.0, 0.0, 1.0]), (2, [None, 0.0, 0.0])],
        )


def test_polynomial_terms_are_ordered_by_degree_then_column(table):
    df = table(
        "id int, a double, b int", (1, 2.0, 3), (2, float("nan"), 1), (3, 1.0, None)
    )
    assert_rows_equal(
        df.select("id", polynomial_terms(["a", "b"])),
        [(1, [2, 3, 4, 6, 9]), (2, None), (3, None)],
    )


def test_chi_squared_ranking_is_stable_with_all_zero_features_last(spark):
    scores = chi_squared_scores(
        create_examples_df(spark, [[0, 1, 4, 0], [0, 1, 0, 4]], [0, 1]), "abcd"
    )
    assert scores == [("a", None, 4), ("b", 0.0, 3), ("c", 4.0, 1), ("d", 4.0, 2)]
    with pytest.raises(ValueError, match="negative"):
        chi_squared_scores(create_examples_df(spark, [[-1]], [0]), "a")


def test_pca_projects_collinear_points_onto_one_component(spark):
    collinear_df = create_examples_df(
        spark, [[3 * step + 7, -4 * step] for step in (-1, 0, 1)], [0] * 3
    )
    projected = to_indexed_pandas(
        PrincipalComponents().fit(collinear_df).transform(collinear_df), "row_id"
    )
    np.testing.assert_allclose(
        np.stack(projected.features), [[5], [0], [-5]], atol=1e-12
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_pca_returns_no_components_for_zero_variance_input(spark, count):
    assert (
        PrincipalComponents()
        .fit(create_examples_df(spark, [[0.1, 2]] * count, [0] * count))
        .to_table(spark)
        .isEmpty()
    )


def test_fast_ica_recovers_mixed_sources(spark):
    rng = np.random.default_rng(8)
    sources = np.column_stack(
        [rng.laplace(size=3000), rng.random(3000), rng.exponential(size=3000)]
    )
    mixed_df = create_examples_df(spark, sources @ rng.normal(size=(3, 4)), [0] * 3000)
    recovered = np.stack(
        to_indexed_pandas(
            FastICA().fit(mixed_df).transform(mixed_df), "row_id"
        ).features
    )
    np.testing.assert_allclose(np.cov(recovered.T), np.eye(3), atol=1e-9)
    assert np.abs(np.corrcoef(sources.T, recovered.T)[:3, 3:]).max(1).min() > 0.99


def test_kernel_pca_separates_concentric_circles(spark):
    angles = np.linspace(0, 2 * np.pi, 400)
    is_outer = np.arange(400) % 2
    circles_df = create_examples_df(
        spark,
        np.column_stack([np.cos(angles), np.sin(angles)]) * (0.1 + is_outer[:, None]),
        is_outer,
    )
    projected = np.stack(
        to_indexed_pandas(
            KernelPCA(3, landmarks=40).fit(circles_df).transform(circles_df), "row_id"
        ).features
    )
    assert (
        projected.shape == (400, 3)
        and np.abs(np.corrcoef(is_outer, projected.T)[0, 1:]).max() > 0.99
    )

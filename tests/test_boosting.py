"""Tests for boosted trees against a recursive reference implementation with exhaustive split search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.ml import metrics
from tablewright.ml.channels import train_booster_from_channels
from tablewright.ml.trees import boosting, gradients, teams
from tablewright.ml.trees.adaptive import AdaBoost
from tablewright.ml.trees.boosting import Booster
from tablewright.ml.trees.losses import LogLoss, SquaredError, Tweedie
from tablewright.ml.trees.nodes import Nodes
from tablewright.session import temporary_setting
from tests.cases import create_examples_df
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def rows() -> tuple[np.ndarray, np.ndarray]:
    """Return features and zero-inflated targets. Low values of feature 0 and high values of feature 1 are NaN."""
    rng = np.random.default_rng(11)
    features = rng.integers(0, 20, (300, 3)).astype(float)
    targets = np.maximum(
        0, features[:, 0] + features[:, 1] - 18 + rng.normal(0, 4, 300)
    )
    features[features[:, 0] < 3, 0] = features[features[:, 1] > 16, 1] = np.nan
    return features, targets


@pytest.fixture(scope="module")
def examples(spark, rows):
    return create_examples_df(spark, rows[0], 1 * (rows[1] > 0))


def _compute_numerical_derivatives(
    loss, labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    loss_fn = {
        LogLoss: lambda margin: np.logaddexp(0, margin) - labels * margin,
        Tweedie: lambda margin: labels * np.exp(-0.3 * margin) / 0.3
        + np.exp(0.7 * margin) / 0.7,
        SquaredError: lambda margin: (margin - labels) ** 2 / 2,
    }[type(loss)]
    loss_minus, loss_center, loss_plus = (
        loss_fn(margins + step) for step in (-1e-3, 0, 1e-3)
    )
    return (loss_plus - loss_minus) / 2e-3, (
        loss_plus - 2 * loss_center + loss_minus
    ) / 1e-6


def _reference_tree_predictions(
    booster: Booster, features, grad, hess, node_mask: np.ndarray, depth: int = 0
) -> np.ndarray:
    def score_node(mask: np.ndarray) -> float:
        is_valid = (
            mask.sum() >= booster.min_leaf and hess[mask].sum() >= booster.min_curvature
        )
        return (
            grad[mask].sum() ** 2 / (hess[mask].sum() + booster.l2_penalty)
            if is_valid
            else -np.inf
        )

    imputed = [
        np.nan_to_num(column, nan=fill_value)
        for column in features.T
        for fill_value in (99, -99)
    ]
    splits = [
        (node_mask & (column <= value), node_mask & (column > value))
        for column in imputed
        for value in set(column)
    ]
    best_split = max(splits, key=lambda split: sum(map(score_node, split)))
    if (
        depth < booster.max_depth
        and sum(map(score_node, best_split)) - score_node(node_mask) > booster.min_gain
    ):
        return sum(
            _reference_tree_predictions(booster, features, grad, hess, mask, depth + 1)
            for mask in best_split
        )
    return (
        node_mask
        * -booster.learning_rate
        * grad[node_mask].sum()
        / (hess[node_mask].sum() + booster.l2_penalty)
    )


@pytest.mark.parametrize(
    "booster",
    [
        Booster(rounds=3, max_depth=3, min_gain=0.5, trees_per_round=2),
        Booster(rounds=3, max_depth=3, loss=Tweedie(1.3), min_leaf=16),
        Booster(
            rounds=5, max_depth=2, loss=SquaredError(), l2_penalty=0.0, drop_rate=0.5
        ),
    ],
    ids=["log loss", "tweedie", "dropout"],
)
def test_booster_matches_reference_implementation(spark, rows, booster):
    features = rows[0]
    labels = 1 * (rows[1] > 0) if booster.loss == LogLoss() else rows[1]
    model, outputs = booster.fit(create_examples_df(spark, features, labels)), []
    for reweighting in model.reweightings:
        dropped = [i for i, _ in reweighting[:-1]]
        retained_margin = sum(
            output for i, output in enumerate(outputs) if i not in dropped
        )
        derivatives = _compute_numerical_derivatives(
            booster.loss, labels, np.full(len(labels), model.start) + retained_margin
        )
        scale = 1 / (len(dropped) + booster.learning_rate) if dropped else 1
        outputs = [
            output * (len(dropped) * scale if i in dropped else 1)
            for i, output in enumerate(outputs)
        ]
        outputs.append(
            scale
            * _reference_tree_predictions(
                booster, features, *derivatives, np.ones(len(labels), bool)
            )
        )
    assert model.loss.predict(np.array(model.start)) == pytest.approx(
        labels.mean(), rel=1e-5
    )
    assert any(len(updates) > 1 for updates in model.reweightings) == (
        booster.drop_rate > 0
    )
    np.testing.assert_allclose(
        model.predict(features),
        booster.loss.predict(model.start + sum(outputs)),
        rtol=1e-4,
    )


def test_joint_and_individual_fits_match_regardless_of_partitioning(
    examples, rows, monkeypatch
):
    base = Booster(
        rounds=3,
        max_depth=3,
        row_share=0.7,
        feature_share=0.7,
        trees_per_round=2,
        min_leaf=4,
    )
    variant = replace(
        base,
        max_depth=2,
        min_leaf=1,
        feature_share=1.0,
        l1_penalty=0.5,
        tree_feature_share=0.7,
    )
    boosters = [
        base,
        variant,
        replace(base, seed=1),
        replace(base, rounds=2, positive_weight=3.0),
    ]
    joint_predictions = [
        model.predict(rows[0]) for model in boosting.fit_boosters(boosters, examples)
    ]
    monkeypatch.setattr(gradients, "DIRECT_PARTITIONS", 0)
    for booster, expected in zip(boosters, joint_predictions):
        assert (booster.fit(examples.repartition(5)).predict(rows[0]) == expected).all()
    assert (joint_predictions[0] != joint_predictions[2]).any()


def test_fit_each_shares_data_passes_and_applies_per_model_weights(
    spark, examples, rows, monkeypatch
):
    calls = []
    original_histograms = gradients.Margins.histograms
    monkeypatch.setattr(
        gradients.Margins,
        "histograms",
        lambda *args: calls.append(args) or original_histograms(*args),
    )
    booster = Booster(rounds=3, max_depth=3, base_score=0.5, min_leaf=4)
    weights = 1 + np.arange(300) % 3
    weighted_model, zero_weight_model, *_ = booster.fit_each(
        examples, [1 + F.col("row_id") % 3, F.lit(0), *[F.lit(1)] * 20]
    )
    assert len(calls) == 9 and (zero_weight_model.predict(rows[0]) == 0.5).all()
    oversampled_model = booster.fit(
        create_examples_df(
            spark, rows[0].repeat(weights, axis=0), 1 * (rows[1] > 0).repeat(weights)
        )
    )
    np.testing.assert_allclose(
        weighted_model.predict(rows[0]), oversampled_model.predict(rows[0]), rtol=1e-6
    )


def test_fit_recovers_from_cache_eviction(spark, examples, rows, monkeypatch):
    booster = Booster(rounds=7, max_depth=2, row_share=0.7)
    original_histograms = gradients.Margins.histograms
    expected = booster.fit(examples).predict(rows[0])

    def unpersist_and_compute_histograms(self, request):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_histograms(self, request)

    monkeypatch.setattr(gradients, "CHECKPOINT_EVERY", 3)
    monkeypatch.setattr(
        gradients.Margins, "histograms", unpersist_and_compute_histograms
    )
    assert (booster.fit(examples).predict(rows[0]) == expected).all()


def test_large_histograms_stay_on_executors_without_changing_predictions(
    examples, rows, monkeypatch
):
    booster = Booster(
        rounds=2,
        max_depth=3,
        row_share=0.7,
        feature_share=0.7,
        trees_per_round=2,
        min_leaf=4,
    )
    weights = [1 + F.col("row_id") % 3, F.lit(0), F.col("row_id") % 2]
    expected = [model.predict(rows[0]) for model in booster.fit_each(examples, weights)]
    monkeypatch.setattr(gradients, "DIRECT_BYTES", 0)
    monkeypatch.setattr(teams, "_TASK_HISTOGRAM_BYTES", 25_000)
    monkeypatch.setattr(
        gradients.Margins,
        "histograms",
        lambda *_: pytest.fail("histograms were collected"),
    )
    np.testing.assert_array_equal(
        [model.predict(rows[0]) for model in booster.fit_each(examples, weights)],
        expected,
    )


@pytest.fixture
def boost(spark, tmp_path):
    """Return a helper that writes two-feature train and validation channels and trains a booster on them."""

    def run_training(train_text: str, validation_text: str, **params):
        for channel, text in {
            "train": train_text,
            "validation": validation_text,
        }.items():
            (tmp_path / channel).mkdir()
            (tmp_path / channel / "part").write_text(text)
        return train_booster_from_channels(
            spark,
            f"{tmp_path}/train",
            f"{tmp_path}/validation",
            f"{tmp_path}/model",
            2,
            **params,
        )

    return run_training


def test_channels_support_regression_targets(boost):
    params = {
        "objective": SquaredError(),
        "metric": metrics.root_mean_squared_error,
        "l2_penalty": 0.0,
    }
    history = boost(
        "6.5 1:1\n-1.5\n", "", rounds=1, learning_rate=0.5, **params
    ).history
    assert_rows_equal(history, [(1, "train", 2.0), (1, "validation", None)])


@pytest.mark.parametrize("name", ["a:b", "a b"])
def test_rejects_metric_names_with_colon_or_space(boost, name):
    with pytest.raises(ValueError, match="colon or blank"):
        boost("", "", metric=lambda label, score: [(name, F.avg(score))])


def test_rejects_labels_invalid_for_loss(spark):
    with pytest.raises(ValueError, match="1 labels"):
        Booster().fit(create_examples_df(spark, [[0], [1]], [0, 2]))


def test_adaboost_stops_early_at_zero_or_chance_level_error(spark):
    (perfect_stump,) = (
        AdaBoost()
        .fit(create_examples_df(spark, [[5, 1], [5, 2], [5, 3]], [1, 1, 0]))
        .stumps
    )
    assert perfect_stump == (1, 2.5, 1, 0, 0.0, 1.0)
    assert not AdaBoost().fit(create_examples_df(spark, [[1], [1]], [0, 1])).stumps


def test_grouping_low_cardinality_features_preserves_histograms():
    rng = np.random.default_rng(2)
    bin_counts = np.array([3, 256, 1, 7, 2, 12, 5])
    row_ids = np.arange(999)
    bins = np.asfortranarray(rng.integers(0, bin_counts, (999, 7)), np.uint8)
    block = gradients.Block(row_ids, bins, row_ids % 5, rng.integers(0, 3, (1, 999)))
    block_state = gradients._BlockState(
        np.ones((1, 999)), np.packbits(block.copies > 0, axis=1)
    )
    root = Nodes.leaves(1)
    request = gradients.HistogramRequest(
        lambda labels, margins: labels + 1j * margins, [0], bin_counts, root, root.left
    )
    one_hot_bins = np.column_stack(
        [
            column[:, None] == np.arange(n_bins)
            for column, n_bins in zip(bins.T, bin_counts)
        ]
    )
    expected = [
        (block.labels + 1j) * block.copies @ one_hot_bins,
        block.copies @ one_hot_bins,
    ]
    for tree_rows in (0, 999, 10**6):
        histograms = request._replace(count_rows=True, tree_rows=tree_rows)._counted(
            [(block, block_state)]
        )
        np.testing.assert_array_equal(histograms, expected)
    assert [group.columns for group in gradients._Joint.cover(bin_counts, 4096)] == [
        [1, 5, 2],
        [3, 6, 0, 4],
    ]


def test_fitted_stage_uses_at_most_12_bytes_per_node(examples):
    (stage,) = Booster(rounds=1, max_depth=2).fit(examples).stages
    assert (
        sum(values.nbytes for values in (*stage.nodes, stage.values))
        <= 12 * stage.nodes.size
    )


def test_blockwise_evaluation_of_small_trees_matches_rowwise_traversal(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 20, (15_000, 3)).astype(float)
    examples_df = create_examples_df(
        spark, features, 1 * (features.sum(1) + rng.normal(0, 4, 15_000) > 28)
    )
    booster = Booster(rounds=2, max_depth=4, row_share=0.7, trees_per_round=2)
    block_counts = []
    margins_cls = gradients.Margins
    monkeypatch.setattr(
        boosting,
        "Margins",
        lambda rows: block_counts.append(rows.blocks.count()) or margins_cls(rows),
    )
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        blockwise_model = booster.fit(examples_df)
        assert block_counts == [2]
        monkeypatch.setattr(gradients, "BLOCK_ROWS", 1)
        rowwise_model = booster.fit(examples_df)
    assert block_counts[1] >= 150
    expected = np.concatenate(
        [rowwise_model.predict(batch) for batch in np.split(features, 150)]
    )
    monkeypatch.setattr(
        Nodes, "step", lambda *_: pytest.fail("rows were followed one by one")
    )
    np.testing.assert_array_equal(blockwise_model.predict(features), expected)

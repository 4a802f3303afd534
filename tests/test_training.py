"""Tests for the training entry point, ensembles and hyperparameter search, using small models and datasets."""

import logging
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tablewright.ml import tuning
from tablewright.ml.base import CompactClassifier, Learner
from tablewright.ml.catalogue import MODELS, create_learner
from tablewright.ml.features.projection import PrincipalComponents
from tablewright.ml.training import RandomSearch, Sets, fit_and_evaluate, train
from tablewright.ml.trees.boosting import Booster
from tablewright.ml.trees.forest import RandomForest
from tests.cases import area_under_curve, create_examples_df, to_indexed_pandas


@pytest.fixture(scope="module")
def three_classes(spark):
    labels = np.arange(150) % 3
    features = np.eye(3)[labels] * 6 + np.random.default_rng(2).random((150, 3))
    return create_examples_df(spark, features, labels + 5)


@pytest.fixture(scope="module")
def noisy(spark):
    features = np.random.default_rng(4).random((200, 3))
    return create_examples_df(spark, features[:, :2], 1 * (features.sum(1) > 1.7))


@dataclass(eq=False)
class MemorisingModel(CompactClassifier):
    """Predicts the stored label for rows seen during training and 0.5 for unseen rows."""

    labels: dict[float, int]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [self.labels.get(value, 0.5) for value in features[:, 0]], float
        )


class MemorisingEstimator(Learner):
    def _fit(self, examples_df) -> MemorisingModel:
        return MemorisingModel(
            dict(examples_df.select(F.col("features")[0], "label").collect())
        )


def test_train_rejects_invalid_arguments(table):
    with pytest.raises(ValueError, match="table or examples"):
        train()
    with pytest.raises(ValueError, match="unknown model"):
        train("rfc", table("id long, x double, target int"))
    with pytest.raises(ValueError, match="last column"):
        train("RFC", table("id long, target int, x double"))


@pytest.mark.parametrize(
    "model", ["RFC", "LR", "MNB", "KNC", "MLP", Booster(rounds=2)], ids=str
)
def test_multiclass_examples_take_precedence_over_table(table, three_classes, model):
    result = train(model, table("id long, unusable string"), three_classes)
    assert result.accuracy == {"train": 1.0, "test": 1.0}
    assert (result.sets.train.count(), result.sets.test.count()) == (135, 15)


def test_train_logs_skipped_rows_and_summary_statistics(table, caplog):
    rows = [(key, float(key), key % 2) for key in range(20)] + [
        (20, None, 1),
        (21, 1.0, None),
        (22, 1.0, 2),
    ]
    with caplog.at_level(logging.INFO, "tablewright"):
        train("DTC", table("id long, x double, target int", *rows))
    assert (
        "using 20 rows and skipping 3" in caplog.text
        and "train accuracy 1.0" in caplog.text
    )
    assert (
        "the train set has the shape 18 x 1 and the classes {0: 9, 1: 9}" in caplog.text
    )


@pytest.mark.parametrize("labels", [[], [1, 1, 1]], ids=["no rows", "one class"])
@pytest.mark.parametrize("name", MODELS)
def test_every_model_handles_empty_or_single_class_input(spark, name, labels):
    learner = create_learner(
        name, **{"rounds": 2} if name in ("XGB", "GBC", "CAT") else {}
    )
    examples_df = create_examples_df(
        spark, [[1, i] for i in range(len(labels))], labels
    )
    assert [
        row.prediction
        for row in learner.fit(examples_df).transform(examples_df).collect()
    ] == labels


@pytest.mark.parametrize(
    "model",
    [RandomForest(trees=3), Booster(rounds=2), "SVC"],
    ids=["forest", "booster", "svm"],
)
def test_held_out_rows_do_not_affect_the_model(noisy, model):
    splits = Sets.split(noisy)
    altered_df = splits.examples.withColumn(
        "features", F.expr("if(fold = 'test', array(row_id, -9D), features)")
    )
    baseline_pdf, altered_pdf = (
        to_indexed_pandas(fit_and_evaluate(model, dataset).scored, "row_id")
        for dataset in (splits, Sets(altered_df))
    )
    np.testing.assert_allclose(
        *(pdf.probability[pdf.fold == "train"] for pdf in (baseline_pdf, altered_pdf))
    )


def test_stages_compose_in_a_pipeline(three_classes):
    pipeline = Pipeline(stages=[PrincipalComponents(0.9), RandomForest(trees=2)])
    scored_df = pipeline.fit(three_classes).transform(three_classes)
    assert scored_df.where("prediction != label OR size(features) != 2").isEmpty()


def test_shared_forest_scores_match_independent_cross_validation(noisy):
    param_sets = [
        {"trees": 5, "max_depth": 2},
        {"trees": 2, "max_depth": None},
        {"trees": 3, "min_leaf": 9},
    ]
    for trial in tuning.search_by_folds("RFC", param_sets, noisy, folds=2).trials:
        expected_pdf = tuning.cross_validate(
            RandomForest(**trial.settings), noisy, folds=2
        ).toPandas()
        assert (
            trial.fold_scores
            == expected_pdf.groupby("fold").fold_accuracy.first().tolist()
        )


def test_search_and_oversampling_combine_for_any_learner(noisy):
    result = train(
        "KNC",
        examples=noisy,
        search=RandomSearch({"count": [1, 15]}, folds=2),
        oversample=True,
    )
    assert (
        result.model.count
        == min(result.trials, key=lambda trial: trial.place).settings["count"]
    )
    assert (
        result.model.known.count()
        == result.sets.train.count()
        > result.sets.real_train.count()
    )


def test_search_supports_multiclass_data_with_binary_learner(three_classes):
    result = train(
        Booster(max_depth=1),
        examples=three_classes,
        search=RandomSearch({"rounds": [1]}, folds=2),
    )
    assert result.accuracy["test"] == 1.0


def test_sampled_settings_are_distinct_and_deterministic_per_seed():
    search_space = {"depth": range(3, 6), "kind": ["a", "b"]}
    assert sorted(map(str, tuning.sample_settings(search_space, 100))) == sorted(
        map(str, tuning.grid(search_space))
    )
    first_sample = tuning.sample_settings(search_space, 4, seed=1)
    assert (
        tuning.sample_settings(search_space, 4, seed=1)
        == first_sample
        != tuning.sample_settings(search_space, 4)
    )


def test_rejects_empty_and_reversed_ranges():
    for values in (range(8, 3), []):
        with pytest.raises(ValueError, match="empty or reversed"):
            tuning.sample_settings({"depth": values}, 1)
    with pytest.raises(ValueError, match="empty or reversed"):
        tuning.Interval(0.5, 0.05)


def test_string_columns_must_match_iso_or_explicit_date_format(table):
    rows = [
        (day, f"2024-01-{day:02}", f"{day}.2.2024", int(day > 14))
        for day in range(1, 29)
    ]
    cases_df = table("id long, opened string, closed string, target int", *rows)
    assert (
        train("DTC", cases_df, date_formats={"closed": "d.M.yyyy"}).scored.count() == 28
    )
    for formats in (None, {"closed": "yyyy/MM/dd"}):
        with pytest.raises(ValueError, match=r"\['closed'\] hold text"):
            train("DTC", cases_df, date_formats=formats)


def test_rejects_class_count_above_configured_limit(three_classes):
    with pytest.raises(ValueError, match="at most 2 values"):
        RandomForest(most_classes=2).fit(three_classes)


def test_target_encoding_avoids_label_leakage_and_is_invariant_to_category_codes(spark):
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 12, 600)
    unique_codes = np.arange(600)
    labels = 1 * (rng.random(600) < np.where(codes % 2, 0.8, 0.2))
    learner = create_learner("CAT", rounds=5, max_depth=2).for_features(
        ["cat_team", "cat_unique"]
    )
    original_df, renumbered_df = (
        create_examples_df(spark, np.c_[team_codes, unique_codes], labels)
        for team_codes in (codes, codes * 5 % 12)
    )
    model = learner.fit(original_df)
    scored_pdf = to_indexed_pandas(model.transform(original_df), "row_id")
    assert 0.75 < area_under_curve(labels, scored_pdf.probability) < 0.9
    assert scored_pdf.probability.equals(
        to_indexed_pandas(
            learner.fit(renumbered_df).transform(renumbered_df), "row_id"
        ).probability
    )
    encoded_value = model.shares.where("position = 0 AND code = 3").first().share
    assert encoded_value == pytest.approx(
        (labels[codes == 3].sum() + 10 * labels.mean()) / ((codes == 3).sum() + 10)
    )

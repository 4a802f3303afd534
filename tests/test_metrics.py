"""Test metrics with tied, infinite and invalid scores."""

import math

import pytest
from pyspark.sql import functions as F

from tablewright.ml import metrics
from tests.helpers import assert_rows_equal


@pytest.fixture
def scores(table):
    valid_rows = [
        (1, float("inf")),
        (1, 0.5),
        (1, 0.0),
        (0, -0.0),
        (0, 0.7),
        (0, float("-inf")),
    ]
    invalid_rows = [(None, 0.9), (-1, 0.9), (1, None), (1, float("nan"))]
    rows = [("mixed", *row) for row in valid_rows + invalid_rows] + [
        ("zeros", 0, 0.1),
        ("flat", 0, 3.0),
        ("flat", 1, 3.0),
    ]
    return table("run string, label int, score double", *rows)


def test_both_classes_are_reported_even_if_one_is_absent(scores):
    assert_rows_equal(
        metrics.per_class_metrics(scores.filter("run = 'zeros'")),
        [
            ("precision_0", 1.0),
            ("precision_1", 0.0),
            ("recall_0", 1.0),
            ("recall_1", 0.0),
        ],
    )


def test_class_report_and_accuracy_gap_match_hand_computed_values(table):
    rows = [
        ("train", 1, 0.9),
        ("train", 0, 0.8),
        ("train", 0, 0.2),
        ("train", 0, 0.1),
        ("test", 1, 0.3),
    ]
    scores_df = table("split string, label int, score double", *rows)
    report_rows = [
        ("0", 1.0, 2 / 3, 0.8, 3),
        ("1", 0.5, 1.0, 2 / 3, 1),
        ("accuracy", None, None, 0.75, 4),
    ]
    average_rows = [
        ("macro avg", 0.75, 5 / 6, 11 / 15, 4),
        ("weighted avg", 0.875, 0.75, 23 / 30, 4),
    ]
    assert_rows_equal(
        metrics.class_report(scores_df.filter("split = 'train'")),
        report_rows + average_rows,
    )
    assert_rows_equal(
        metrics.accuracy_gap(scores_df, [], "split"), [(4, 1, 0.75, 0.0, 0.75)]
    )


def test_multiclass_report_includes_classes_seen_only_in_predictions(table):
    predictions_df = table(
        "label string, prediction string", *["aa", "aa", "ab", "bc"], (None, "a")
    )
    report_rows = [
        ("a", 3, [2, 1, 0], 1.0, 2 / 3, 0.8),
        ("b", 1, [0, 0, 1], 0.0, 0.0, 0.0),
        ("c", 0, [0] * 3, 0.0, 0.0, 0.0),
    ]
    average_rows = [
        ("macro avg", 4, None, 1 / 3, 2 / 9, 0.8 / 3),
        ("weighted avg", 4, None, 0.75, 0.5, 0.6),
    ]
    assert_rows_equal(
        metrics.multiclass_report(predictions_df),
        [*report_rows, *average_rows, ("accuracy", 4, None, None, None, 0.5)],
    )


def test_score_at_the_threshold_is_class_zero(scores):
    mixed_df = scores.filter("run = 'mixed'")
    assert_rows_equal(
        metrics.confusion_cells(mixed_df), [(0, 0, 2), (0, 1, 1), (1, 0, 2), (1, 1, 1)]
    )
    assert_rows_equal(
        metrics.confusion_cells(mixed_df, threshold=0.0),
        [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    )


def test_exact_and_approximate_auc_count_ties_as_half(scores):
    expected = {"mixed": 6.5 / 9, "zeros": None, "flat": 0.5}
    assert dict(
        metrics.exact_auc(scores, ["run"]).select("run", "auc").collect()
    ) == pytest.approx(expected)
    approx_df = metrics.approx_auc(scores, ["run"])
    assert dict(approx_df.select("run", "auc").collect()) == pytest.approx(
        expected, abs=0.002
    )


def test_log_loss_and_rmse_average_over_rows(table):
    label, score = F.col("label"), F.col("score")
    named_metrics = metrics.log_loss(label, score) + metrics.root_mean_squared_error(
        label, score
    )
    result_df = table("label int, score double", (1, 0.5), (0, 0.0)).select(
        *[expr for _, expr in named_metrics]
    )
    assert_rows_equal(result_df, [(math.log(2) / 2, math.sqrt(0.125))])


def test_threshold_sweep_breaks_ties_by_lowest_threshold(scores):
    best_df = metrics.sweep_thresholds(scores, ["run"]).filter("is_best")
    assert_rows_equal(
        best_df.select("run", "step", "f1"),
        [("mixed", 1, 2 / 3), ("zeros", 1, 0.0), ("flat", 1, 2 / 3)],
    )

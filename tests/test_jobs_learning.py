"""Test model training jobs for input row selection, numerical correctness and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs import classifiers, preparation
from tablewright.ml.catalogue import FOREST_SEARCH_SPACE
from tests.cases import (
    NUMERIC_FEATURES,
    FEATURES_WITH_DATE,
    area_under_curve,
    assert_stratified_holdout,
    to_indexed_pandas,
    read_cases,
    squared_distances,
    read_usable_cases,
)
from tests.helpers import connect

STRONG_MODELS = ["XGB", "GBC", "RFC", "ETC", "ABC"]


def _validate_scores(
    predictions_df, cases: pd.DataFrame, min_auc: float
) -> pd.DataFrame:
    scored = to_indexed_pandas(predictions_df)
    score, threshold = (
        (scored.margin, 0) if "margin" in scored else (scored.probability, 0.5)
    )
    assert (
        scored.index.equals(cases.index)
        and (scored.target == cases.target).all()
        and score.notna().all()
    )
    assert_stratified_holdout(scored.target, scored.fold)
    assert (
        "prediction" not in scored or (scored.prediction == (score > threshold)).all()
    )
    holdout_mask = scored.fold == "test"
    assert (
        min_auc
        <= area_under_curve(scored.target[holdout_mask], score[holdout_mask])
        <= 0.995
    )
    return scored


@pytest.mark.parametrize(
    ("job", "required", "lowest_auc"),
    [
        (classifiers.random_forest, FEATURES_WITH_DATE, 0.85),
        (classifiers.extra_trees, FEATURES_WITH_DATE, 0.85),
        (classifiers.neural_network, NUMERIC_FEATURES, 0.75),
        (classifiers.kernel_svm, NUMERIC_FEATURES, 0.75),
    ],
)
def test_classifier_meets_min_holdout_auc(spark, rough_dir, job, required, lowest_auc):
    _validate_scores(
        job(spark, rough_dir), read_usable_cases(rough_dir, required), lowest_auc
    )


@pytest.mark.parametrize(
    ("job", "lowest_auc"),
    [(classifiers.gradient_boosting, 0.85), (classifiers.categorical_boosting, 0.88)],
)
def test_booster_meets_min_holdout_auc(spark, medium_dir, in_full, job, lowest_auc):
    _validate_scores(
        job(spark, medium_dir),
        read_usable_cases(medium_dir, FEATURES_WITH_DATE),
        lowest_auc if in_full else 0.8,
    )


def _run_and_validate_ensemble(
    spark, job, data_dir: str, is_full_run: bool
) -> pd.DataFrame:
    return _validate_scores(
        job(spark, data_dir),
        read_usable_cases(data_dir, FEATURES_WITH_DATE),
        0.88 if is_full_run else 0.8,
    )


def test_soft_voting_averages_base_model_probabilities(spark, medium_dir, in_full):
    scored = _run_and_validate_ensemble(
        spark, classifiers.soft_voting, medium_dir, in_full
    )
    np.testing.assert_allclose(
        scored.probability, (scored.boost_probability + scored.forest_probability) / 2
    )
    holdout = scored[scored.fold == "test"]
    assert (
        min(
            area_under_curve(holdout.target, holdout[f"{base}_probability"])
            for base in ("boost", "forest")
        )
        >= 0.85
    )


def test_stacking_is_logistic_function_of_base_model_probabilities(
    spark, medium_dir, in_full
):
    scored = _run_and_validate_ensemble(
        spark, classifiers.stacking, medium_dir, in_full
    )
    inputs = np.column_stack(
        [scored.boost_probability, scored.forest_probability, np.ones(len(scored))]
    )
    weights, residual, *_ = np.linalg.lstsq(
        inputs, np.log(scored.probability / (1 - scored.probability))
    )
    assert residual[0] < 1e-15 and weights[:2].min() > 0


def test_bagging_predictions_vary_across_base_models(spark, medium_dir, in_full):
    scored = _run_and_validate_ensemble(spark, classifiers.bagging, medium_dir, in_full)
    assert set(scored.members) == {100}
    assert (scored.spread > 0).all() and (
        scored.spread**2 <= scored.probability * (1 - scored.probability)
    ).all()


def _compute_labelled_auc(scored: pd.DataFrame) -> float:
    return area_under_curve(
        *scored[scored.target.isin([0, 1])][["target", "probability"]].to_numpy().T
    )


def test_class_weighted_booster_matches_recomputed_counts_and_leaf_values(
    spark, small_dir
):
    nodes = to_indexed_pandas(
        classifiers.class_weighted_booster(spark, small_dir),
        ["boost_round", "node_path"],
    )
    cases = read_usable_cases(small_dir, NUMERIC_FEATURES)
    target = cases.target.to_numpy()
    margins = np.zeros(len(cases))
    weights = np.where(target == 1, (target == 0).sum() / target.sum(), 1)
    for boost_round in range(1, 101):
        tree, probs, masks_by_path = (
            nodes.loc[boost_round],
            1 / (1 + np.exp(-margins)),
            {"T": np.ones(len(cases), bool)},
        )
        assert tree.feature.nunique() <= 18 and tree.index.str.len().max() <= 7
        for path, node in tree.iterrows():
            node_mask = masks_by_path.pop(path)
            assert (node.rows_0, node.rows_1) == (
                (target[node_mask] == 0).sum(),
                target[node_mask].sum(),
            )
            if node.feature:
                left_mask = cases[node.feature].to_numpy() <= node.threshold
                masks_by_path |= {
                    f"{path}L": node_mask & left_mask,
                    f"{path}R": node_mask & ~left_mask,
                }
                continue
            neg_gradient, hessian = (
                (weights * term)[node_mask].sum()
                for term in (target - probs, probs * (1 - probs))
            )
            step = np.sign(neg_gradient) * max(abs(neg_gradient) - 1, 0) / (hessian + 1)
            assert node.leaf_value == pytest.approx(
                0.4 * np.clip(step, -1, 1), abs=1e-8
            )
            margins[node_mask] += node.leaf_value
        assert not masks_by_path
    assert (
        nodes.feature.nunique() > 18
        and pd.Series((margins > 0) == target).groupby(target).mean().min() >= 0.85
    )


def test_kernel_components_capture_nearly_all_variance_of_exact_kernel_pca(
    spark, medium_dir
):
    cases = read_cases(medium_dir)[NUMERIC_FEATURES].dropna()
    scaled = ((cases - cases.mean()) / cases.std(ddof=0)).fillna(0).to_numpy()
    kernel = np.exp(-squared_distances(scaled, scaled) / len(NUMERIC_FEATURES))
    kernel -= kernel.mean(0) + kernel.mean(1, keepdims=True) - kernel.mean()
    basis = np.random.default_rng(0).normal(size=(len(kernel), 60))
    for _ in range(20):
        basis, _ = np.linalg.qr(kernel @ basis)
    exact_variances = np.linalg.eigvalsh(basis.T @ kernel @ basis)[-10:] / len(kernel)
    actual_variances = np.stack(
        to_indexed_pandas(preparation.kernel_components(spark, medium_dir)).projection
    ).var(0)
    assert (
        0.97 * exact_variances.sum() <= actual_variances.sum() <= exact_variances.sum()
    )


def test_independent_components_of_amount_features_are_whitened(spark, medium_dir):
    loadings = np.stack(
        to_indexed_pandas(
            preparation.independent_components(spark, medium_dir), "component"
        ).loadings
    )
    sources = (
        read_cases(medium_dir)[NUMERIC_FEATURES[:6]].dropna().to_numpy() @ loadings.T
    )
    np.testing.assert_allclose(np.cov(sources.T), np.eye(6), atol=1e-6)


def test_decision_tree_rules_match_recomputed_class_counts(spark, rough_dir):
    nodes = to_indexed_pandas(
        classifiers.decision_tree_rules(spark, rough_dir), "node_path"
    )
    rows_by_path = {"T": read_usable_cases(rough_dir, FEATURES_WITH_DATE)}
    for path, node in nodes.iterrows():
        rows = rows_by_path.pop(path)
        assert (node.rows_0, node.rows_1) == (
            (rows.target == 0).sum(),
            rows.target.sum(),
        ) and len(rows)
        assert node.prediction == (node.rows_1 > node.rows_0)
        if node.feature:
            assert node.rows_0 and node.rows_1
            left_mask = rows[node.feature] <= node.threshold
            rows_by_path |= {f"{path}L": rows[left_mask], f"{path}R": rows[~left_mask]}
    leaves = nodes[nodes.threshold.isna()][["rows_0", "rows_1"]]
    assert (
        not rows_by_path and leaves.max(axis=1).sum() >= 0.99 * leaves.to_numpy().sum()
    )


def test_adaboost_stumps_match_recomputed_weighted_errors(spark, rough_dir):
    stumps = to_indexed_pandas(
        classifiers.adaptive_boosting(spark, rough_dir), "boost_round"
    )
    cases = read_usable_cases(rough_dir, FEATURES_WITH_DATE)
    assert stumps.index.tolist() == list(range(1, 51))
    weights = np.ones(len(cases))
    margins = np.zeros(len(cases))
    for stump in stumps.itertuples():
        predictions = np.where(
            cases[stump.feature] <= stump.threshold, stump.left_class, stump.right_class
        )
        error = weights[predictions != cases.target].sum() / weights.sum()
        assert (stump.weighted_error, stump.vote_weight) == pytest.approx(
            (error, np.log(1 / error - 1)), rel=1e-9
        )
        weights[predictions != cases.target] *= 1 / error - 1
        margins += stump.vote_weight * (2 * predictions - 1)
    assert ((margins > 0) == cases.target).mean() >= 0.86


def _minimise_with_newton(
    inputs: np.ndarray, signs: np.ndarray, sharpness_schedule: list[float], shift: float
) -> np.ndarray:
    """Minimise L2-regularised ``softplus(k * (shift - signed margin)) / k``, which approaches hinge loss as k grows."""
    signed_inputs = inputs * signs[:, None]
    weights = np.zeros(inputs.shape[1])
    penalty_mask = np.append(np.ones(len(weights) - 1), 0)
    for k in sharpness_schedule:
        for _ in range(20):
            sigmoid = 1 / (
                1 + np.exp(np.clip(k * (signed_inputs @ weights - shift), -500, 500))
            )
            hessian = signed_inputs.T @ (
                signed_inputs * (k * sigmoid * (1 - sigmoid))[:, None]
            ) + np.diag(penalty_mask)
            weights -= 0.7 * np.linalg.solve(
                hessian, penalty_mask * weights - signed_inputs.T @ sigmoid
            )
    return weights


def test_logistic_regression_coefficients_minimise_objective(spark, rough_dir):
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    inputs = cases[NUMERIC_FEATURES].assign(intercept=1.0)
    signs = 2 * cases.target.to_numpy() - 1

    def objective(weights: np.ndarray) -> float:
        return (
            np.square(weights[:-1]).sum() / 2
            + np.logaddexp(0, -signs * (inputs @ weights)).sum()
        )

    coefficients = to_indexed_pandas(
        classifiers.logistic_regression(spark, rough_dir), "term"
    ).coefficient[inputs.columns]
    assert objective(coefficients.to_numpy()) <= 1.0001 * objective(
        _minimise_with_newton(inputs.to_numpy(), signs, [1], 0)
    )


def test_linear_svm_coefficients_minimise_objective(spark, rough_dir):
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    standardised = ((cases - cases.mean()) / cases.std(ddof=0))[
        NUMERIC_FEATURES
    ].fillna(0)
    inputs = standardised.assign(intercept=1.0)
    signs = 2 * cases.target.to_numpy() - 1

    def objective(weights: np.ndarray) -> float:
        return (
            np.square(weights[:-1]).sum() / 2
            + np.maximum(0, 1 - signs * (inputs @ weights)).sum()
        )

    coefficients = to_indexed_pandas(
        classifiers.linear_svm(spark, rough_dir), "term"
    ).coefficient[inputs.columns]
    reference_coefficients = _minimise_with_newton(
        inputs.to_numpy(), signs, [1.5**step for step in range(16)], 1
    )
    assert objective(coefficients.to_numpy()) == pytest.approx(
        objective(reference_coefficients), rel=0.01
    )


def _assert_ranked(results: pd.DataFrame, score_col: str) -> None:
    ranked = results.sort_values(score_col, ascending=False, kind="stable")
    assert ranked.place.tolist() == list(range(1, len(results) + 1))

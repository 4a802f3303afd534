"""Test the shuffle, split, oversampling and summary jobs against brute-force reference results."""

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs import preparation, sampling, scores
from tablewright.jobs.layout import CASE_KEY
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


def test_shuffle_assigns_contiguous_indexes_regardless_of_layout(
    spark, medium_dir, rough_dir
):
    index = to_indexed_pandas(sampling.shuffle_and_reindex(spark, medium_dir)).row_index
    assert sorted(index) == list(range(len(read_cases(medium_dir))))
    assert abs(np.corrcoef(index, np.arange(len(index)))[0, 1]) < 5 / np.sqrt(
        len(index)
    )
    assert index.equals(
        to_indexed_pandas(sampling.shuffle_and_reindex(spark, rough_dir)).row_index
    )


def test_holdout_randomly_samples_ten_percent_of_each_class(spark, rough_dir):
    split = to_indexed_pandas(sampling.stratified_holdout(spark, rough_dir))
    assert split.index.equals(read_cases(rough_dir).target.dropna().index)
    assert_stratified_holdout(split.target, split.fold)
    ranks = np.flatnonzero(split.fold == "test") / len(split)
    assert abs(ranks.mean() - 0.5) < 2 / np.sqrt(len(ranks))


def test_fold_sizes_are_balanced_per_class_and_overall(spark, rough_dir):
    folds = to_indexed_pandas(sampling.stratified_folds(spark, rough_dir))
    sizes = pd.crosstab(folds.target, folds.fold).to_numpy()
    assert sizes.shape == (2, 3) and sizes.sum() == read_cases(rough_dir).target.count()
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(0)) <= 1


def test_prepare_training_sets_oversamples_only_train_fold(spark, rough_dir):
    report = to_indexed_pandas(
        sampling.prepare_training_sets(spark, rough_dir), ["fold", "target"]
    )
    class_sizes = (
        read_usable_cases(rough_dir, FEATURES_WITH_DATE)
        .target.value_counts()
        .sort_index()
        .to_numpy()
    )
    test_sizes = (class_sizes + 5) // 10
    assert report.real_rows.tolist() == [*test_sizes, *(class_sizes - test_sizes)]
    assert report.synthetic_rows.tolist() == [
        0,
        0,
        *((class_sizes - test_sizes).max() - (class_sizes - test_sizes)),
    ]
    assert set(report.feature_count) == {37}


def _validate_synthetic_rows(
    synthetic: pd.DataFrame,
    cases: pd.DataFrame,
    sq_distances: np.ndarray,
    num_continuous: int,
) -> np.ndarray:
    """Validate synthetic rows against squared minority-class distances and return their base cases' positions in that class."""
    minority = cases[cases.target == 1]
    assert synthetic.index.tolist() == list(
        range(1, len(cases) - 2 * len(minority) + 1)
    ) and set(synthetic.target) == {1}
    base, neighbour = (
        minority.index.get_indexer(synthetic[name])
        for name in ("base_case", "neighbour_case")
    )
    assert min(base.min(), neighbour.min()) >= 0 and (base != neighbour).all()
    assert (
        sq_distances[base, neighbour]
        <= np.sort(sq_distances, axis=1)[base, 5] * (1 + 1e-9)
    ).all()
    values = minority[NUMERIC_FEATURES].to_numpy()
    interpolated = values[base] + synthetic.gap.to_numpy()[:, None] * (
        values[neighbour] - values[base]
    )
    np.testing.assert_allclose(
        np.stack(synthetic.features)[:, :num_continuous],
        interpolated[:, :num_continuous],
    )
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    return base


def test_smote_interpolates_between_exact_neighbours(spark, rough_dir):
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    values = cases[cases.target == 1][NUMERIC_FEATURES].to_numpy()
    synthetic = to_indexed_pandas(
        sampling.oversample_minority(spark, rough_dir), "sample_no"
    )
    base_indices = _validate_synthetic_rows(
        synthetic, cases, squared_distances(values, values), 36
    )
    assert len(set(base_indices)) > 0.85 * len(values)


def test_smote_nc_uses_neighbour_mode_for_categorical_features(spark, rough_dir):
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    continuous, categorical = np.hsplit(
        cases[cases.target == 1][NUMERIC_FEATURES].to_numpy(), [29]
    )
    sq_distances = squared_distances(continuous, continuous) + np.median(
        continuous.std(0)
    ) ** 2 * (categorical[:, None] != categorical).sum(2)
    synthetic = to_indexed_pandas(
        sampling.oversample_mixed_features(spark, rough_dir), "sample_no"
    )
    base_indices = _validate_synthetic_rows(synthetic, cases, sq_distances, 29)
    np.fill_diagonal(sq_distances, np.inf)
    neighbour_categories = categorical[
        np.argsort(sq_distances, axis=1, kind="stable")[base_indices, :5]
    ]
    vote_counts = (
        neighbour_categories == np.stack(synthetic.features)[:, None, 29:]
    ).sum(1)
    assert (
        vote_counts
        == (neighbour_categories[:, :, None] == neighbour_categories[:, None])
        .sum(2)
        .max(1)
    ).all()


def test_borderline_smote_uses_only_borderline_base_cases(spark, rough_dir):
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    values = cases[NUMERIC_FEATURES].to_numpy()
    is_minority = (cases.target == 1).to_numpy()
    sq_distances = squared_distances(values[is_minority], values)
    synthetic = to_indexed_pandas(
        sampling.oversample_borderline(spark, rough_dir), "sample_no"
    )
    base_indices = _validate_synthetic_rows(
        synthetic, cases, sq_distances[:, is_minority], 36
    )
    sq_distances[np.arange(len(sq_distances)), np.flatnonzero(is_minority)] = np.inf
    majority_counts = (~is_minority)[
        np.argsort(sq_distances, axis=1, kind="stable")[:, :10]
    ].sum(1)
    borderline_indices = set(
        np.flatnonzero((majority_counts >= 5) & (majority_counts <= 9))
    )
    assert set(base_indices) <= borderline_indices and len(
        set(base_indices)
    ) > 0.9 * len(borderline_indices)


def test_svm_smote_extrapolates_only_when_most_neighbours_are_minority(
    spark, rough_dir
):
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    synthetic = to_indexed_pandas(
        sampling.oversample_support_vectors(spark, rough_dir), "sample_no"
    )
    base, neighbour = (
        cases.loc[synthetic[name], NUMERIC_FEATURES].to_numpy()
        for name in ("base_case", "neighbour_case")
    )
    np.testing.assert_allclose(
        np.stack(synthetic.features),
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
    sq_distances = squared_distances(base, cases[NUMERIC_FEATURES].to_numpy())
    sq_distances[
        np.arange(len(synthetic)), cases.index.get_indexer(synthetic.base_case)
    ] = np.inf
    majority_counts = (
        (cases.target == 0)
        .to_numpy()[np.argsort(sq_distances, axis=1, kind="stable")[:, :10]]
        .sum(1)
    )
    assert (
        len(synthetic) == len(cases) - 2 * cases.target.sum()
        and synthetic.base_case.nunique() < 0.9 * cases.target.sum()
    )
    assert (
        majority_counts.max() < 10
        and ((synthetic.gap < 0) == (majority_counts < 5)).all()
        and synthetic.gap.between(-0.5, 1).all()
    )


def test_approximate_neighbours_have_high_recall(spark, rough_dir):
    result = to_indexed_pandas(
        sampling.approximate_neighbours(spark, rough_dir), [CASE_KEY, "neighbour_rank"]
    )
    cases = read_usable_cases(rough_dir, NUMERIC_FEATURES)
    assert len(result) == 5 * len(cases)
    for _, class_cases in cases.groupby("target"):
        exact_distances = np.sqrt(
            squared_distances(*[class_cases[NUMERIC_FEATURES].to_numpy()] * 2)
        )
        np.fill_diagonal(exact_distances, np.inf)
        neighbour_indices = class_cases.index.get_indexer(
            result.neighbour_case[class_cases.index]
        ).reshape(-1, 5)
        distances = result.distance[class_cases.index].to_numpy().reshape(-1, 5)
        np.testing.assert_allclose(
            distances, np.take_along_axis(exact_distances, neighbour_indices, axis=1)
        )
        assert (np.diff(distances) >= 0).all() and (
            np.diff(np.sort(neighbour_indices)) > 0
        ).all()
        assert (
            distances <= np.sort(exact_distances, axis=1)[:, 4:5] * (1 + 1e-9)
        ).mean() > 0.95


def test_approximate_quartiles_are_within_error_bound(spark, rough_dir):
    cases = read_cases(rough_dir)
    for name, row in to_indexed_pandas(
        preparation.robust_scale_approximate(spark, rough_dir), "column_name"
    ).iterrows():
        values = cases[name].dropna()
        assert row.value_count == len(values) and row.divisor == (
            (row.q3 - row.q1) or 1
        )
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), row[["q1", "median", "q3"]]
        ):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values > estimate).sum() <= (1.001 - probability) * len(values) + 1


def test_principal_components_are_the_leading_eigenvectors(spark, rough_dir):
    result = to_indexed_pandas(
        preparation.principal_components(spark, rough_dir), "component"
    )
    variances, vectors = np.linalg.eigh(
        np.cov(read_cases(rough_dir)[NUMERIC_FEATURES].dropna().T)
    )
    cumulative_ratios = np.cumsum(variances[::-1]) / variances.sum()
    num_components = (cumulative_ratios <= 0.98).sum() + 1
    expected = [
        vector * np.sign(max(vector, key=abs))
        for vector in vectors.T[::-1][:num_components]
    ]
    np.testing.assert_allclose(result.variance, variances[::-1][:num_components])
    np.testing.assert_allclose(
        result.cumulative_share, cumulative_ratios[:num_components]
    )
    np.testing.assert_allclose(np.stack(result.loadings), expected, atol=1e-8)


def test_approximate_auc_is_within_error_bound(spark, rough_dir):
    result = to_indexed_pandas(scores.roc_auc_approximate(spark, rough_dir), "run_id")
    valid_scores = pd.read_parquet(f"{rough_dir}/model_scores.parquet").query(
        "label in (0, 1) and score == score"
    )
    assert len(result) == valid_scores.run_id.nunique()
    for run_id, rows in valid_scores.groupby("run_id"):
        assert (result.positives[run_id], result.negatives[run_id]) == (
            rows.label.sum(),
            (rows.label == 0).sum(),
        )
        exact_auc = (
            area_under_curve(rows.label, rows.score)
            if rows.label.nunique() == 2
            else np.nan
        )
        assert result.auc[run_id] == pytest.approx(exact_auc, abs=0.002, nan_ok=True)

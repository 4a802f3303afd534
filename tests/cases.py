"""Helpers for testing the ML jobs: pandas loaders for the case table and brute-force reference metrics."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.layout import CASE_DATE, CASE_KEY, CASE_NUMERIC_COLUMNS
from tablewright.sources.tables import literal_table

NUMERIC_FEATURES = list(CASE_NUMERIC_COLUMNS)
FEATURES_WITH_DATE = [CASE_DATE, *CASE_NUMERIC_COLUMNS]


def read_cases(data_dir: str) -> pd.DataFrame:
    """Read all cases as doubles indexed by key, with dates as epoch nanoseconds and invalid values as NaN."""
    cases = (
        pd.read_parquet(f"{data_dir}/service_cases.parquet")
        .set_index(CASE_KEY)
        .sort_index()
    )
    date_text = cases[CASE_DATE].where(
        cases[CASE_DATE].str.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d", na=False)
    )
    opened_at = pd.to_datetime(date_text, format="%Y-%m-%d %H:%M:%S", errors="coerce")
    cases[CASE_DATE] = opened_at.astype("int64").astype(float).where(opened_at.notna())
    return cases.astype(float).replace([np.inf, -np.inf], np.nan)


def read_usable_cases(data_dir: str, required_cols: list[str]) -> pd.DataFrame:
    cases = read_cases(data_dir).dropna(subset=required_cols)
    return cases[cases.target.isin([0, 1])]


def to_indexed_pandas(df: DataFrame, key: str | list[str] = CASE_KEY) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def create_examples_df(spark: SparkSession, features, labels) -> DataFrame:
    """Create an examples DataFrame with row IDs starting at 0. NaN features become null."""
    values = np.where(
        np.isnan(np.array(features, float)), None, np.array(features, float)
    ).tolist()
    labels = np.asarray(labels)
    label_type = "double" if labels.dtype.kind == "f" and len(labels) else "int"
    rows = zip(range(len(labels)), values, labels.tolist())
    return literal_table(
        spark, rows, f"row_id long, features array<double>, label {label_type}"
    )


def area_under_curve(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([np.square(right - row).sum(1) for row in left])


def assert_stratified_holdout(labels: pd.Series, folds: pd.Series) -> None:
    assert set(folds) <= {"train", "test"}
    for _, class_folds in folds.groupby(labels):
        assert (class_folds == "test").sum() == (len(class_folds) + 5) // 10


def assert_fold_accuracy(scored: pd.DataFrame, label_col: str = "target") -> None:
    expected = (
        (scored.prediction == scored[label_col]).groupby(scored.fold).transform("mean")
    )
    np.testing.assert_allclose(scored.fold_accuracy, expected)

"""Chi-squared feature selection based on per-class feature sums."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import array_from_sql
from tablewright.ml.base import MAX_CLASSES


class ClassSums(NamedTuple):
    """Row counts and feature sums for each observed class, in ascending label order."""

    labels: list[int]
    rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, examples: DataFrame, num_features: int, max_classes: int = MAX_CLASSES
    ) -> "ClassSums":
        sums = array_from_sql(
            f"sum(features[{index}])" for index in range(num_features)
        )
        class_stats_df = examples.groupBy("label").agg(
            F.count("*"), sums, F.min(F.array_min("features"))
        )
        class_stats = class_stats_df.orderBy("label").limit(max_classes + 1).collect()
        if len(class_stats) > max_classes or any(
            min_value < 0 for *_, min_value in class_stats
        ):
            raise ValueError(
                f"class sums need features that are never negative, and at most {max_classes} classes"
            )
        labels, class_counts, feature_sums = (
            [row[index] for row in class_stats] for index in range(3)
        )
        return cls(
            labels,
            np.array(class_counts),
            np.reshape(feature_sums, (len(class_stats), num_features)),
        )


class FeatureScore(NamedTuple):
    feature: str
    score: float | None
    place: int


def chi_squared_scores(
    examples: DataFrame, feature_names: Sequence[str]
) -> list[FeatureScore]:
    """Compute each feature's chi-squared statistic, in ``feature_names`` order. Features summing to 0 score None.

    ``place`` is the 1-based rank by descending score, with unscored features last.
    """
    _, class_counts, observed = ClassSums.of(examples, len(feature_names))
    scores = []
    for sums in observed.T:
        expected = sums.sum() * class_counts / max(class_counts.sum(), 1)
        scores.append(
            float((np.square(sums - expected) / expected).sum()) if sums.any() else None
        )
    ranking = sorted(
        range(len(feature_names)),
        key=lambda index: 1 if scores[index] is None else -scores[index],
    )
    return [
        FeatureScore(name, scores[index], ranking.index(index) + 1)
        for index, name in enumerate(feature_names)
    ]

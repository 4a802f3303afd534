"""Multinomial naive Bayes, fitted with a single aggregation and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.ml.base import Census, Fitted, Learner, argmax_class, weighted_sum
from tablewright.ml.examples import is_non_negative
from tablewright.ml.features.selection import ClassSums


@dataclass(eq=False)
class NaiveBayesModel(Fitted):
    """A fitted naive Bayes classifier that also adds ``log_scores``, a map from each fitted class to its log score.

    Returns an empty DataFrame if the model has no classes.
    """

    classes: list[int]
    log_priors: np.ndarray
    log_weights: np.ndarray

    def _transform(self, examples: DataFrame) -> DataFrame:
        scores = F.array(*map(weighted_sum, self.log_weights, self.log_priors)).cast(
            "array<double>"
        )
        scored = examples.filter(F.lit(bool(self.classes))).withColumn(
            "_scores", scores
        )
        scores = F.col("_scores")
        scores_by_class = F.map_from_arrays(
            F.lit(self.classes).cast("array<int>"), scores
        )
        max_score = F.array_max(scores)
        evidence = F.aggregate(
            scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
        probability = F.coalesce(
            F.exp(scores_by_class[1] - max_score) / evidence, F.lit(0.0)
        )
        return scored.withColumns(
            {
                "log_scores": scores_by_class,
                "probability": probability,
                "prediction": argmax_class(self.classes, scores),
            }
        ).drop("_scores")


@dataclass(eq=False)
class NaiveBayes(Learner):
    """Multinomial naive Bayes for count features. ``smoothing`` is added to each per-class feature sum."""

    smoothing: float = 1.0

    def accepts(self) -> Column:
        return is_non_negative()

    def _fit(self, examples: DataFrame) -> NaiveBayesModel:
        labels, class_counts, feature_sums = ClassSums.of(
            examples, Census.of(examples, self.most_classes).width, self.most_classes
        )
        smoothed = feature_sums + self.smoothing
        return NaiveBayesModel(
            labels,
            np.log(class_counts / max(class_counts.sum(), 1)),
            np.log(smoothed / smoothed.sum(1, keepdims=True)),
        )

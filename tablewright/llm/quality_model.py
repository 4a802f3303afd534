"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

The corpus is a mixture of positive (high-quality) and negative (low-quality) text, and trusted documents are the
labelled positives. Given the positive class ``prior``, the loss on negatives can be estimated as
``loss(corpus) - prior * loss(trusted)``, both evaluated against the negative label. The model minimises

    prior * loss(trusted as positive) + max(0, that estimate),

the non-negative risk of Kiryo et al. (2017). Under the logistic loss this is the maximum of two convex functions,
so Newton's method converges in a few passes. Each pass aggregates over all documents, without sampling.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.quality_features import FEATURE_DIM, describe, build_design_matrix
from tablewright.llm.texts import map_texts, sanitize_text
from tablewright.plans.tasks import to_matrix, sum_batches, values_of
from tablewright.plans.workspace import partitions_for, stored

log = logging.getLogger(__name__)

MAX_ITERATIONS = 30
SCORE_BINS = 512

# Computes a batch's partial sums from its design matrix, trusted mask and fold ids (0 or 1).
type Statistic = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _sum_statistic(
    examples: DataFrame, statistic: Statistic, *shape: int
) -> np.ndarray:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return statistic(
            build_design_matrix(to_matrix(batch["described"])),
            values_of(batch["trusted"]),
            values_of(batch["half"]),
        )

    return sum_batches(examples, aggregate_batch, shape)


def _estimate_class_prior(examples: DataFrame, trusted_fraction: float) -> float:
    """Estimate the positive class prior using best-bin estimation (Garg et al., 2021).

    In a score range containing only positives, the fraction of the corpus is ``prior`` times the fraction of the
    trusted documents. A ridge regression, cross-fitted on two folds, ranks documents by how likely they are to be
    trusted, and the ratio is taken at the threshold with the lowest upper confidence bound. Overestimating the prior
    would give negatives high scores, while underestimating only scales all scores down, so one standard error is
    subtracted.
    """

    def compute_moments(
        features: np.ndarray, trusted: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([features, trusted])
        return np.stack(
            [
                features[fold_ids != fold].T @ augmented[fold_ids != fold]
                for fold in (0, 1)
            ]
        )

    ridge = np.diag([1e-6] + [3.0] * (FEATURE_DIM - 1))
    moments = _sum_statistic(examples, compute_moments, 2, FEATURE_DIM, FEATURE_DIM + 1)
    fold_weights = np.linalg.solve(moments[:, :, :-1] + ridge, moments[:, :, -1:])[
        :, :, 0
    ]

    def compute_histograms(
        features: np.ndarray, trusted: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        lift = (
            (features * fold_weights[fold_ids]).sum(axis=1) / trusted_fraction
        ).clip(0)
        bins = ((SCORE_BINS - 1) / (1 + lift)).astype(int)
        return np.stack(
            [
                np.bincount(subset, minlength=SCORE_BINS)
                for subset in (bins, bins[trusted])
            ]
        )

    total_above, trusted_above = _sum_statistic(
        examples, compute_histograms, 2, SCORE_BINS
    ).cumsum(axis=1)
    num_trusted = trusted_above[-1]
    recall = trusted_above.clip(1e-9) / trusted_above[-1]
    ratios = total_above / total_above[-1] / recall
    best_bin = np.argmin(ratios + 2 / np.sqrt(num_trusted) / recall)
    relative_error = np.sqrt(
        (1 - recall[best_bin] + 1 / num_trusted) / trusted_above[best_bin]
    )
    return float(np.clip(ratios[best_bin] * (1 - relative_error), 0.01, 0.99))


def _compute_risks(
    examples: DataFrame, weights: np.ndarray, trusted_weight: float, row_weight: float
) -> np.ndarray:
    """Return the positive risk and the total risk, each as one matrix packing its value, gradient and Hessian."""

    def compute_batch_risks(features: np.ndarray, trusted: np.ndarray, _) -> np.ndarray:
        margins = features @ weights
        risks = np.zeros((2, FEATURE_DIM + 1, FEATURE_DIM + 1))
        scores = _sigmoid(margins)
        negative_losses = np.logaddexp(0, margins)
        positive_weights = trusted_weight * trusted
        for risk, sample_weights in zip(
            risks, (positive_weights, np.full(len(features), row_weight))
        ):
            risk[0, 0] = sample_weights @ negative_losses - positive_weights @ margins
            risk[0, 1:] = (sample_weights * scores - positive_weights) @ features
            scaled = (
                features * np.sqrt(sample_weights * scores * (1 - scores))[:, None]
            )[sample_weights > 0]
            risk[1:, 1:] = scaled.T @ scaled
        return risks

    return _sum_statistic(
        examples, compute_batch_risks, 2, FEATURE_DIM + 1, FEATURE_DIM + 1
    )


def _newton_step(
    risks: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the maximum of the two risks' quadratic approximations.

    This is the Newton step for a convex combination of the risks, whose coefficient is found by bisection.
    """
    low = 0.0
    high = 1.0
    risk_diff = risks[1] - risks[0]
    for _ in range(20):
        alpha = (low + high) / 2
        combined = risks[0] + alpha * risk_diff
        step = -np.linalg.solve(
            combined[1:, 1:] + np.diag(penalty), combined[0, 1:] + penalty * weights
        )
        negative_risk = (
            risk_diff[0, 0]
            + risk_diff[0, 1:] @ step
            + step @ risk_diff[1:, 1:] @ step / 2
        )
        low, high = (alpha, high) if negative_risk > 0 else (low, alpha)
    return step


def _minimise_risk(
    risk_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    best_risk, step = np.inf, np.zeros(FEATURE_DIM)
    for _ in range(MAX_ITERATIONS):
        risks = risk_fn(weights + step)
        risk = risks[:, 0, 0].max() + penalty @ (weights + step) ** 2 / 2
        if risk > best_risk:
            step = step / 2
        else:
            best_risk, weights = risk, weights + step
            step = _newton_step(risks, weights, penalty)
        if np.abs(step).max() < 0.02:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier and the positive class prior used to train it."""

    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: Column,
        prior: float | None = None,
        penalty: float = 0.1,
        text: str = "text",
    ) -> "QualityModel":
        """Fit the model with all ``docs`` as unlabelled examples and the rows matching ``trusted`` as positives.

        Trusted rows should be a representative sample of the positives; null means not trusted. ``prior`` is
        estimated if not provided. The L2 ``penalty`` is divided by the square root of the trusted row count. Texts
        with no words are ignored. If no text is trusted, as with empty input, the model predicts a constant 0.5.
        """
        features = map_texts(
            docs, describe, "words long, described binary", sanitize_text(text)
        )
        fold = F.pmod(F.xxhash64(sanitize_text(text)), F.lit(2)).alias("half")
        examples = docs.select(
            features.alias("text"),
            F.coalesce(trusted, F.lit(False)).alias("trusted"),
            fold,
        )
        examples = stored(
            examples.filter("text.words > 0").select(
                "text.described", "trusted", "half"
            ),
            "descriptions",
        )
        num_rows, num_trusted = examples.select(
            F.count("*"), F.count_if("trusted")
        ).first()
        if not num_trusted:
            return cls(np.zeros(FEATURE_DIM), 0.5)
        examples = examples.coalesce(
            partitions_for(
                docs.sparkSession, num_rows, fewest_rows=10_000, most_rows=1_000_000
            )
        )
        prior = prior or _estimate_class_prior(examples, num_trusted / num_rows)
        log.info(
            "%d of %d texts are trusted, and a share of %.3f is taken to be good",
            num_trusted,
            num_rows,
            prior,
        )
        initial_weights = np.zeros(FEATURE_DIM)
        penalties = np.full(FEATURE_DIM, penalty / np.sqrt(num_trusted))
        initial_weights[0], penalties[0] = np.log(prior / (1 - prior)), 1e-6
        return cls(
            _minimise_risk(
                lambda w: _compute_risks(
                    examples, w, prior / num_trusted, 1 / num_rows
                ),
                initial_weights,
                penalties,
            ),
            prior,
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, or 0 if it is null or has no words.

        Rows are scored independently without a shuffle, so duplicates get equal scores and empty input stays empty.
        """

        def score_batch(texts: pa.Array) -> list:
            word_counts, features = describe(texts)
            return [
                _sigmoid(build_design_matrix(features) @ self.weights).round(6)
                * (word_counts > 0)
            ]

        return docs.withColumn(
            "score",
            map_texts(docs, score_batch, "score double", sanitize_text(text))["score"],
        )

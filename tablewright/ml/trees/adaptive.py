"""AdaBoost with decision stumps."""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.base import Census, CompactClassifier, Learner, logistic
from tablewright.ml.trees.binning import Binning
from tablewright.ml.trees.gradients import (
    BinnedRows,
    CandidateSplits,
    Margins,
    HistogramRequest,
    BoostingRound,
    Stage,
)
from tablewright.ml.trees.nodes import Nodes

_WEIGHT_STEP = 2.0**-46
# Treat an error rate this close to 0.5 as chance level, to allow for floating-point rounding.
_CHANCE_ERROR_RATE = 0.5 - 1e-9


class Stump(NamedTuple):
    """Predicts ``left_class`` where the feature is at most the threshold, else ``right_class``."""

    feature: int
    threshold: float
    left_class: int
    right_class: int
    weighted_error: float
    vote_weight: float


@dataclass(eq=False)
class StumpEnsemble(CompactClassifier):
    stumps: list[Stump]

    def predict(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(features))
        for stump in self.stumps:
            predicted = np.where(
                features[:, stump.feature] <= stump.threshold,
                stump.left_class,
                stump.right_class,
            )
            margins += stump.vote_weight * (2 * predicted - 1)
        return logistic(margins)


def _class_weights(
    log_total: float, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return normalised sample weights, stored in the real part for class 0 and the imaginary part for class 1."""
    weights = (
        np.rint(np.exp((1 - 2 * labels) * margins - log_total) / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )
    return weights * np.where(labels == 1, 1j, 1)


@dataclass(eq=False)
class AdaBoost(Learner):
    """Each round fits a stump by weighted Gini impurity in one pass, then upweights the misclassified rows."""

    rounds: int = 50
    max_bins: int = 256

    two_classes_only = True

    def _fit(self, examples: DataFrame) -> StumpEnsemble:
        row_count = Census.of(examples).two_classes().rows
        stumps = []
        if not row_count:
            return StumpEnsemble(stumps)
        binning = Binning.fit(examples, self.max_bins)
        root = np.arange(1)
        splits = CandidateSplits(binning)
        updates = []
        log_total = math.log(row_count)
        with BinnedRows(examples, row_count, binning, [F.lit(1)]) as rows, Margins(
            rows
        ) as margins:
            for _ in range(self.rounds):
                margins.begin([BoostingRound(updates)])
                request = HistogramRequest(
                    partial(_class_weights, log_total),
                    [0],
                    splits.feature_bins,
                    Nodes.leaves(1),
                    root,
                )
                column, split_bin, classes, error = _find_best_split(
                    splits, margins.histograms(request)[0, 0]
                )
                if error >= _CHANCE_ERROR_RATE:
                    break
                weight = math.log((1 - error) / error) if error else 1.0
                stumps.append(
                    Stump(
                        binning.sources[column],
                        binning.edges[column][split_bin],
                        *classes,
                        error,
                        weight
                    )
                )
                if not error:
                    break
                signs = np.array([0, *(2 * label - 1 for label in classes)])
                updates = [
                    (
                        Stage(1, Nodes.leaves(1).split(root, column, split_bin), signs),
                        weight / 2,
                    )
                ]
                log_total += math.log(2 * math.sqrt(error * (1 - error)))
        return StumpEnsemble(stumps)


def _find_best_split(
    splits: CandidateSplits, histogram: np.ndarray
) -> tuple[int, int, list[int], float]:
    """Return the best split's column and bin, the weighted majority class of each side, and the weighted error."""
    child_weights = np.stack(splits.sides(histogram))
    neg_weights = child_weights.real
    pos_weights = child_weights.imag
    purity = (
        (neg_weights**2 + pos_weights**2)
        / np.maximum(neg_weights + pos_weights, _WEIGHT_STEP)
    ).sum(0)
    best = np.where(
        splits.cut < splits.bin_counts[splits.column] - 1, purity, -1
    ).argmax()
    error = (
        np.minimum(neg_weights, pos_weights)[:, best].sum()
        / (neg_weights + pos_weights)[:, best].sum()
    )
    return (
        splits.column[best],
        splits.cut[best],
        (pos_weights > neg_weights)[:, best].astype(int).tolist(),
        float(error),
    )

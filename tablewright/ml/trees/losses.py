"""Loss functions for boosting. Each converts margins to predictions and provides its gradient and Hessian."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tablewright.ml.base import logistic

_MIN_PRECISION_BITS = 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class LogLoss:
    """Binary classification loss for labels 0 and 1. Predicts the probability of label 1."""

    def allows(self, label: Column) -> Column:
        return label.isin(0, 1)

    def margin(self, prediction: float) -> float:
        return math.log(max(prediction, _EPSILON) / max(1 - prediction, _EPSILON))

    def predict(self, margins: np.ndarray) -> np.ndarray:
        return logistic(margins)

    def derivatives(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probability = logistic(margins)
        return probability - labels, probability * (1 - probability)


@dataclass(frozen=True)
class Tweedie:
    """Regression loss for non-negative labels with many zeros. Predicts the expected value."""

    variance_power: float = 1.5

    def __post_init__(self):
        if not 1 < self.variance_power < 2:
            raise ValueError(
                f"the variance power must lie between 1 and 2, not {self.variance_power}"
            )

    def allows(self, label: Column) -> Column:
        return (label >= 0) & (label < math.inf)

    def margin(self, prediction: float) -> float:
        return math.log(max(prediction, _EPSILON))

    def predict(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(margins, -700, 700))

    def derivatives(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        power = self.variance_power
        observed = labels * np.exp((1 - power) * margins)
        expected = np.exp((2 - power) * margins)
        return expected - observed, (2 - power) * expected + (power - 1) * observed


@dataclass(frozen=True)
class SquaredError:
    """Regression loss for any finite labels. Predicts the mean."""

    def allows(self, label: Column) -> Column:
        return (label > -math.inf) & (label < math.inf)

    def margin(self, prediction: float) -> float:
        return prediction

    def predict(self, margins: np.ndarray) -> np.ndarray:
        return margins

    def derivatives(
        self, labels: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return margins - labels, np.ones_like(margins)


type Loss = LogLoss | Tweedie | SquaredError


class Gradients(NamedTuple):
    """Packs a loss's gradient and Hessian into a complex number, quantized so sums over ``rows`` rows are exact."""

    loss: Loss
    positive_weight: float
    rows: int

    def __call__(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        # Only log loss has bounded derivatives, so only it can use the bits a sum does not need for extra precision.
        spare_bits = (
            48 - int(self.rows * max(1, self.positive_weight)).bit_length()
            if self.loss == LogLoss()
            else 0
        )
        step, (gradient, hessian) = 2.0 ** -max(
            _MIN_PRECISION_BITS, spare_bits
        ), self.loss.derivatives(labels, margins)
        scale = np.where(labels == 1, self.positive_weight, 1) / step
        packed = np.empty(margins.shape, complex)
        packed.real, packed.imag = (
            np.rint(gradient * scale) * step,
            np.ceil(hessian * scale) * step,
        )
        return packed

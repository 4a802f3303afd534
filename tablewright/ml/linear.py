"""MLlib-backed classifiers: logistic regression, support vector machines and a multilayer perceptron.

``penalty`` is the inverse regularisation strength C: the weight of the total loss relative to half the
squared L2 norm of the weights.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.ml.base import (
    Census,
    Fitted,
    Learner,
    argmax_class,
    class_index,
    logistic,
    weighted_sum,
)
from tablewright.ml.features.kernels import GaussianFeatures
from tablewright.ml.features.scaling import Standardised
from tablewright.plans.tasks import map_arrays
from tablewright.plans.workspace import checkpoint, partitions_for

log = logging.getLogger(__name__)

# Approximate limit on the number of values a solver task reads, regardless of row width.
PARTITION_VALUES = 16_000_000


def _to_mllib_instances(
    examples: DataFrame, features: Column, stats: Census, num_features: int = 0
) -> DataFrame:
    """Convert examples to MLlib feature vectors and class indices.

    Rows are partitioned and sorted by key so that MLlib's sums do not depend on the input partitioning or order.
    ``num_features`` is the length of ``features`` when it exceeds the examples' original feature count.
    """
    max_rows = min(500_000, 1 + PARTITION_VALUES // max(1, num_features, stats.width))
    num_partitions = partitions_for(
        examples.sparkSession, stats.rows, fewest_rows=1000, most_rows=max_rows
    )
    label = class_index(stats.classes).alias("label")
    ordered_df = examples.repartition(num_partitions, "row_id").sortWithinPartitions(
        "row_id"
    )
    return checkpoint(
        ordered_df.select(array_to_vector(features).alias("features"), label)
    )


@dataclass(eq=False)
class LinearModel(Fitted):
    """Linear classifier that also outputs ``margin``, the intercept plus the weighted sum of ``inputs``.

    ``probability`` is the sigmoid of the margin. If ``inputs`` is None, the raw features are used. A model fitted
    on fewer than two classes has no weights and always predicts the class seen in training.
    """

    inputs: Standardised | GaussianFeatures | None
    weights: list[float]
    intercept: float
    iterations: int = 0
    converged: bool = True

    def _transform(self, examples: DataFrame) -> DataFrame:
        margin = weighted_sum(self.weights, self.intercept, "_inputs")
        inputs = self.inputs.column(examples) if self.inputs else F.col("features")
        scored_df = (
            examples.withColumn("_inputs", inputs)
            .withColumn("margin", margin)
            .drop("_inputs")
        )
        margin = F.col("margin")
        return scored_df.withColumns(
            {
                "probability": 1 / (1 + F.exp(-margin)),
                "prediction": (margin > 0).cast("int"),
            }
        )


def _one_class_model(stats: Census) -> LinearModel:
    return LinearModel(None, [], 1.0 if stats.classes == [1] else -1.0)


def _build_linear_model(
    feature_map: Standardised | GaussianFeatures | None, fitted, iterations: int
) -> LinearModel:
    converged = iterations < fitted.getMaxIter()
    log.info(
        "the fit %s after %d iterations",
        "converged" if converged else "had not converged",
        iterations,
    )
    return LinearModel(
        feature_map,
        fitted.coefficients.toArray().tolist(),
        fitted.intercept,
        iterations,
        converged,
    )


@dataclass(eq=False)
class LogisticRegression(Learner):
    """L2-regularised logistic regression on unscaled features. The intercept is not penalised."""

    penalty: float = 1.0
    max_iterations: int = 500

    two_classes_only = True

    def _fit(self, examples: DataFrame) -> LinearModel:
        stats = Census.of(examples).two_classes()
        if len(stats.classes) < 2:
            return _one_class_model(stats)
        estimator = classification.LogisticRegression(
            regParam=1 / (self.penalty * stats.rows),
            standardization=False,
            maxIter=self.max_iterations,
        )
        fitted = estimator.fit(_to_mllib_instances(examples, F.col("features"), stats))
        return _build_linear_model(None, fitted, fitted.summary.totalIterations)


@dataclass(eq=False)
class LinearSvm(Learner):
    """Linear SVM with hinge loss. Features are standardised, and the model's weights are on that scale."""

    penalty: float = 1.0
    tolerance: float = 1e-3
    max_iterations: int = 500

    two_classes_only = True

    def _inputs(self, examples: DataFrame) -> Standardised | GaussianFeatures:
        return Standardised.fit(examples)

    def _fit(self, examples: DataFrame) -> LinearModel:
        stats = Census.of(examples).two_classes()
        if len(stats.classes) < 2:
            return _one_class_model(stats)
        feature_map = self._inputs(examples)
        reg_param = 1 / (self.penalty * stats.rows)
        estimator = classification.LinearSVC(
            regParam=reg_param,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
        )
        num_features = (
            feature_map.mixing.shape[1]
            if isinstance(feature_map, GaussianFeatures)
            else stats.width
        )
        fitted = estimator.fit(
            _to_mllib_instances(
                examples, feature_map.column(examples), stats, num_features
            )
        )
        return _build_linear_model(
            feature_map, fitted, fitted.summary().totalIterations
        )


@dataclass(eq=False)
class KernelSvm(LinearSvm):
    """SVM with a Gaussian kernel on standardised features, approximated so that cost is linear in the row count."""

    landmarks: int = 200
    seed: int = 0

    def _inputs(self, examples: DataFrame) -> GaussianFeatures:
        return GaussianFeatures.fit(examples, self.landmarks, self.seed)


@dataclass(eq=False)
class NeuralNetworkModel(Fitted):
    """Fitted multilayer perceptron. Each layer has one row of weights per input and a final row of biases."""

    inputs: Standardised
    classes: list[int]
    hidden: np.ndarray
    output: np.ndarray

    def _chances(self, features: np.ndarray) -> np.ndarray:
        activations = logistic(
            self.inputs.apply(features) @ self.hidden[:-1] + self.hidden[-1]
        )
        logits = activations @ self.output[:-1] + self.output[-1]
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    def _transform(self, examples: DataFrame) -> DataFrame:
        scored_df = examples.withColumn(
            "_chances", map_arrays(examples, self._chances, "array<double>")
        )
        class_probabilities = F.col("_chances")
        probability = (
            class_probabilities[self.classes.index(1)]
            if 1 in self.classes
            else F.lit(0.0)
        )
        outputs = {
            "probability": probability,
            "prediction": argmax_class(self.classes, class_probabilities),
        }
        return scored_df.withColumns(outputs).drop("_chances")


@dataclass(eq=False)
class NeuralNetwork(Learner):
    """Multilayer perceptron with one sigmoid hidden layer, fitted by L-BFGS on standardised features.

    Early stopping is the only protection against overfitting, so the default number of iterations is low.
    """

    hidden_units: int = 100
    iterations: int = 40
    seed: int = 0

    def _fit(self, examples: DataFrame) -> NeuralNetworkModel | LinearModel:
        stats = Census.of(examples, self.most_classes)
        if not stats.rows:
            return _one_class_model(stats)
        scaler = Standardised.fit(examples)
        layers = [stats.width, self.hidden_units, len(stats.classes)]
        estimator = classification.MultilayerPerceptronClassifier(
            layers=layers, maxIter=self.iterations, seed=self.seed
        )
        weights = estimator.fit(
            _to_mllib_instances(examples, scaler.column(examples), stats)
        ).weights.toArray()
        hidden, output = np.split(weights, [(stats.width + 1) * self.hidden_units])
        return NeuralNetworkModel(
            scaler,
            stats.classes,
            hidden.reshape(-1, layers[1]),
            output.reshape(-1, layers[2]),
        )

"""Dimensionality reduction: PCA, kernel PCA and ICA."""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.base import Fitted, Learner
from tablewright.ml.features.kernels import GaussianFeatures
from tablewright.plans.tasks import map_arrays, to_matrix, sum_batches
from tablewright.sources.tables import literal_table

log = logging.getLogger(__name__)

# Just below 1 to allow for rounding error, so that zero-variance components are excluded.
_MAX_VARIANCE_RATIO = 1 - 1e-12
_VARIANCE_TOLERANCE = 1e-9


@dataclass(eq=False)
class LinearProjection(Fitted):
    """Replaces ``features`` with their centred projection onto the rows of ``loadings``."""

    mean: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray
    total_variance: float

    def project(self, features: np.ndarray) -> np.ndarray:
        return (
            (features - self.mean) @ self.loadings.T
            if len(self.loadings)
            else features[:, :0]
        )

    def _transform(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "features", map_arrays(examples, self.project, "array<double>")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        ratios = self.variance_shares
        columns = [
            np.arange(len(ratios)) + 1,
            ratios * self.total_variance,
            ratios,
            np.cumsum(ratios),
            self.loadings,
        ]
        return literal_table(
            spark,
            zip(*[column.tolist() for column in columns]),
            "component int, variance double, variance_share double, cumulative_share double, loadings array<double>",
        )


@dataclass(eq=False)
class PrincipalComponents(Learner):
    """PCA on complete examples, keeping the fewest components that explain over ``variance_share`` of the variance.

    The number of components is capped at ``most``, and is zero if the examples have no variance. Signs are
    normalised so that each component's largest-magnitude loading is positive.
    """

    variance_share: float = 0.98
    most: int | None = None

    def _fit(self, examples: DataFrame) -> LinearProjection:
        empty_projection = LinearProjection(
            np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
        vectors = examples.select(array_to_vector(F.col("features")).alias("vector"))
        if vectors.isEmpty():
            return empty_projection
        mean, variances = vectors.select(
            Summarizer.metrics("mean", "variance").summary(F.col("vector"))
        ).first()[0]
        if not (total_variance := float(variances.toArray().sum())):
            return empty_projection
        pca_model = PCA(k=len(mean), inputCol="vector").fit(vectors)
        ratios = pca_model.explainedVariance.toArray()[: self.most]
        ratios = ratios[
            : np.searchsorted(np.cumsum(ratios), self.variance_share, "right") + 1
        ]
        return LinearProjection(
            mean.toArray(),
            _normalize_signs(pca_model.pc.toArray().T[: len(ratios)]),
            ratios,
            total_variance,
        )


def _normalize_signs(loadings: np.ndarray) -> np.ndarray:
    return loadings * np.sign(
        np.take_along_axis(loadings, np.abs(loadings).argmax(1, keepdims=True), axis=1)
    )


@dataclass(eq=False)
class KernelProjection(Fitted):
    """Replaces ``features`` with their centred kernel projection. Leaves them unchanged if fitted on empty input."""

    projection: GaussianFeatures | None
    mean: np.ndarray

    def _transform(self, examples: DataFrame) -> DataFrame:
        def project(features: np.ndarray) -> np.ndarray:
            return (
                self.projection.apply(features) - self.mean
                if self.projection
                else features
            )

        return examples.withColumn(
            "features", map_arrays(examples, project, "array<double>")
        )


@dataclass(eq=False)
class KernelPCA(Learner):
    """Approximate PCA with a Gaussian kernel, which can capture non-linear structure.

    Exact kernel PCA compares all pairs of rows. This finds the directions of maximum variance over all rows within
    the subspace spanned by ``landmarks`` sampled rows. The variance lost decreases with more landmarks and does not
    grow with table size. On the case table, the default retains at least 97% of the exact components' variance.
    """

    count: int = 10
    landmarks: int = 1000
    seed: int = 0

    def _fit(self, examples: DataFrame) -> KernelProjection:
        if examples.isEmpty():
            return KernelProjection(None, np.zeros(0))
        feature_map = GaussianFeatures.fit(examples, self.landmarks, self.seed)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            values = np.column_stack(
                [
                    np.ones(len(batch)),
                    feature_map.similarities(to_matrix(batch["features"])),
                ]
            )
            return values.T @ values

        gram = sum_batches(
            examples.select("features"),
            compute_gram_matrix,
            (len(feature_map.anchors) + 1,) * 2,
        )
        mean = gram[0, 1:] / gram[0, 0]
        covariance = (
            feature_map.mixing.T
            @ (gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean))
            @ feature_map.mixing
        )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(eigenvalues > _VARIANCE_TOLERANCE)[::-1][
            : self.count
        ]
        components = np.ascontiguousarray(
            _normalize_signs((feature_map.mixing @ eigenvectors[:, top_indices]).T).T
        )
        return KernelProjection(
            feature_map._replace(mixing=components), mean @ components
        )


@dataclass(eq=False)
class FastICA(Learner):
    """Extracts maximally non-Gaussian, unit-variance sources using FastICA (Hyvarinen, 1999).

    Components are ordered by explained variance. Each iteration makes one pass over the examples.
    """

    tolerance: float = 1e-4
    max_iterations: int = 200
    seed: int = 0

    def _fit(self, examples: DataFrame) -> LinearProjection:
        pca_model = PrincipalComponents(_MAX_VARIANCE_RATIO).fit(examples)
        if not (num_components := len(pca_model.loadings)):
            return pca_model
        whitening = (
            pca_model.loadings
            / np.sqrt(pca_model.variance_shares * pca_model.total_variance)[:, None]
        )
        rotation = _orthogonalize(
            np.random.default_rng(self.seed).normal(
                size=(num_components, num_components)
            )
        )
        for _ in range(self.max_iterations):
            update = _orthogonalize(
                _fixed_point_step(
                    examples, replace(pca_model, loadings=rotation @ whitening)
                )
            )
            rotation = update @ rotation
            if 1 - np.abs(np.diag(update)).min() < self.tolerance:
                break
        else:
            log.warning(
                "the independent components had not settled after %d iterations",
                self.max_iterations,
            )
        ratios = np.square(rotation) @ pca_model.variance_shares
        order = np.argsort(-ratios)
        return replace(
            pca_model,
            loadings=_normalize_signs(rotation @ whitening)[order],
            variance_shares=ratios[order],
        )


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix)
    return u @ vt


def _fixed_point_step(examples: DataFrame, projection: LinearProjection) -> np.ndarray:
    """Compute the next unmixing matrix relative to the current ``projection``, up to a scale factor."""

    def compute_partial_sum(batch: pa.RecordBatch) -> np.ndarray:
        sources = projection.project(to_matrix(batch["features"]))
        tanh_sources = np.tanh(sources)
        return tanh_sources.T @ sources - np.diag((1 - np.square(tanh_sources)).sum(0))

    return sum_batches(
        examples.select("features"),
        compute_partial_sum,
        (len(projection.loadings),) * 2,
    )

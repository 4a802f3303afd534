"""Explicit feature map for the Gaussian (RBF) kernel, using the Nystroem method (Williams and Seeger, 2001)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tablewright.functions.draws import random_long
from tablewright.ml.features.scaling import Standardised
from tablewright.plans.tasks import map_arrays, to_matrix


def _rbf_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(1)[:, None] + np.square(right).sum(1) - 2 * left @ right.T
    )
    return np.exp(-squared_distances / left.shape[1])


class GaussianFeatures(NamedTuple):
    """Feature map whose dot products approximate ``exp(-squared distance / num_features)`` on standardised inputs."""

    scaled: Standardised
    anchors: np.ndarray
    mixing: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, num_landmarks: int, seed: int
    ) -> "GaussianFeatures":
        """Fit on ``num_landmarks`` rows sampled from non-empty ``examples``. Inputs are compared only with these."""
        scaler = Standardised.fit(examples)
        sampled_df = examples.orderBy(
            random_long(seed, "landmarks", "row_id"), "row_id"
        ).limit(num_landmarks)
        landmarks = scaler.apply(
            to_matrix(sampled_df.select("features").toArrow()["features"])
        )
        eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks))
        is_nonzero = eigenvalues > 1e-8 * eigenvalues.max()
        return cls(
            scaler,
            landmarks,
            np.ascontiguousarray(
                eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
            ),
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        return _rbf_kernel(self.scaled.apply(features), self.anchors)

    def apply(self, features: np.ndarray) -> np.ndarray:
        return self.similarities(features) @ self.mixing

    def column(self, examples: DataFrame) -> Column:
        return map_arrays(examples, self.apply, "array<double>")

"""Base classes and helpers for learners and fitted models. Both are ``pyspark.ml.Pipeline`` stages."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import double_text
from tablewright.ml.examples import is_complete
from tablewright.ml.metrics import THRESHOLD
from tablewright.plans.tasks import map_arrays
from tablewright.plans.workspace import map_concurrently

MAX_CLASSES = 1000


class Census(NamedTuple):
    """Example counts per label, in ascending label order, and the number of features."""

    sizes: dict[int, int]
    width: int

    @classmethod
    def of(cls, examples: DataFrame, max_classes: int = MAX_CLASSES) -> "Census":
        label_stats = examples.groupBy("label").agg(
            F.count("*"), F.max(F.array_size("features"))
        )
        label_rows = label_stats.orderBy("label").limit(max_classes + 1).collect()
        if len(label_rows) > max_classes or (
            label_rows and label_rows[0].label is None
        ):
            raise ValueError(
                f"a classifier needs labels that are never null and take at most {max_classes} values"
            )
        return cls(
            {label: count for label, count, _ in label_rows},
            max((num_features for *_, num_features in label_rows), default=0),
        )

    @property
    def rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def classes(self) -> list[int]:
        return list(self.sizes)

    def two_classes(self) -> "Census":
        """Validate that all labels are 0 or 1 and return ``self``."""
        if invalid_labels := set(self.sizes) - {0, 1}:
            raise ValueError(
                f"this learner takes the labels 0 and 1, not {sorted(invalid_labels)}; see OneAgainstRest"
            )
        return self


@dataclass(eq=False)
class Fitted(Transformer):
    """A fitted pipeline stage. Classifiers add ``prediction`` and, if available, the ``probability`` of label 1."""

    def __post_init__(self):
        Transformer.__init__(self)


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator that holds hyperparameters and whose ``fit`` returns a ``Fitted``.

    Classifiers reject labels with more than ``most_classes`` distinct values, which are likely continuous or ids.
    """

    most_classes: int = field(default=MAX_CLASSES, kw_only=True, repr=False)

    two_classes_only: ClassVar[bool] = False

    def __post_init__(self):
        Estimator.__init__(self)

    def accepts(self) -> Column:
        """Return a boolean column that is true where an example's features are valid for this learner."""
        return is_complete()

    def for_features(self, feature_names: Sequence[str]) -> "Learner":
        """Return this learner with any settings derived from the feature names applied."""
        return self

    def fit_each(
        self, examples: DataFrame, repeat_counts: Sequence[Column]
    ) -> list[Fitted]:
        """Fit one model per column in ``repeat_counts``, replicating each example that many times."""

        def fit_resampled(repeat_count: Column) -> Fitted:
            replicas = F.posexplode(
                F.array_repeat("row_id", repeat_count.cast("int"))
            ).alias("_copy", "row_id")
            resampled = examples.select("features", "label", replicas)
            replica_id = F.when(F.col("_copy") == 0, F.col("row_id")).otherwise(
                F.xxhash64("row_id", "_copy")
            )
            return self.fit(
                resampled.select(replica_id.alias("row_id"), "features", "label")
            )

        return map_concurrently(examples.sparkSession, fit_resampled, repeat_counts)


@dataclass(eq=False)
class CompactClassifier(Fitted):
    """A classifier whose size depends on hyperparameters rather than the data, so it fits in each task's memory."""

    @abstractmethod
    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""

    def _transform(self, examples: DataFrame) -> DataFrame:
        probability = map_arrays(examples, self.predict, "double")
        return with_prediction(examples, probability)


def with_prediction(examples: DataFrame, probability: Column) -> DataFrame:
    """Add ``probability`` and a ``prediction`` column that is 1 where the probability exceeds ``THRESHOLD``."""
    scored = examples.withColumn("probability", probability)
    return scored.withColumn(
        "prediction", (F.col("probability") > THRESHOLD).cast("int")
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))


def class_index(classes: Sequence[int]) -> Column:
    """Return the zero-based index of each example's label in ``classes``."""
    return F.array_position(F.lit(list(classes)), F.col("label")).cast("int") - 1


def argmax_class(classes: Sequence[int], scores: Column) -> Column:
    """Return the class with the highest score, choosing the first on a tie."""
    return F.get(
        F.lit(list(classes)).cast("array<int>"),
        F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )


def weighted_sum(
    weights: Sequence[float], constant: float, values: str = "features"
) -> Column:
    """Return ``constant`` plus the dot product of ``weights`` and the array column ``values``."""
    terms = [
        double_text(constant),
        *(
            f"{double_text(weight)} * {values}[{index}]"
            for index, weight in enumerate(weights)
        ),
    ]
    # Sum pairwise to keep the expression tree shallow even with many terms.
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return F.expr(terms[0])

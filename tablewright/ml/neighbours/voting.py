"""k-nearest-neighbour classification by majority vote."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import most_frequent, count_occurrences
from tablewright.ml.base import Fitted, Learner
from tablewright.ml.neighbours.search import nearest_neighbours


@dataclass(eq=False)
class KNeighboursModel(Fitted):
    """Fitted k-NN model that also adds each row's ``neighbours``. Returns no rows if the training set is empty."""

    known: DataFrame
    count: int

    def _transform(self, examples: DataFrame) -> DataFrame:
        labels = F.col("neighbours.label")
        return examples.join(
            nearest_neighbours(examples, self.known, self.count), "row_id"
        ).withColumns(
            {
                "probability": count_occurrences(labels, F.lit(1))
                / F.array_size(labels),
                "prediction": most_frequent(labels),
            }
        )


@dataclass(eq=False)
class KNeighboursClassifier(Learner):
    """Predicts the most frequent label among the ``count`` exact nearest neighbours. Ties go to the smallest label."""

    count: int = 5

    def _fit(self, examples: DataFrame) -> KNeighboursModel:
        return KNeighboursModel(examples, self.count)

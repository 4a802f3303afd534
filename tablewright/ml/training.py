"""Training job: split off a test set, optionally oversample and tune, fit a classifier, and score both sets."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.ml.base import MAX_CLASSES, Census, Fitted, Learner
from tablewright.ml.catalogue import DEFAULT_MODEL, as_learner, get_search_space
from tablewright.ml.ensembles import for_classes
from tablewright.ml.examples import (
    FeatureLayout,
    is_complete,
    is_labelled,
    select_usable,
)
from tablewright.ml.metrics import fold_accuracies, with_fold_accuracy
from tablewright.ml.neighbours.oversampling import Smote
from tablewright.ml.splits import SEED, TEST_FRACTION, with_holdout
from tablewright.ml.tuning import (
    Space,
    Trial,
    sample_settings,
    search_by_folds,
    with_settings,
)
from tablewright.plans.workspace import checkpoint
from tablewright.sources.tables import read_csv
from tablewright.sources.untyped import TypedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sets:
    """A train/test split defined by the ``fold`` column. Oversampling uses and affects only the training set."""

    examples: DataFrame
    oversampler: Smote | None = None

    @classmethod
    def split(
        cls,
        examples: DataFrame,
        oversampler: Smote | None = None,
        test_size: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> "Sets":
        return cls(with_holdout(examples, share=test_size, seed=seed), oversampler)

    @property
    def real_train(self) -> DataFrame:
        return self.examples.filter("fold = 'train'").drop("fold")

    @cached_property
    def train(self) -> DataFrame:
        return (
            self.oversampler.balance(self.real_train)
            if self.oversampler
            else self.real_train
        )

    @property
    def test(self) -> DataFrame:
        return self.examples.filter("fold = 'test'").drop("fold")

    def describe(self, max_classes: int = MAX_CLASSES) -> dict[str, Census]:
        """Log and return the shape and class counts of the training and test sets."""
        stats_by_set = {
            "train": Census.of(self.train, max_classes),
            "test": Census.of(self.test, max_classes),
        }
        for name, stats in stats_by_set.items():
            shape = f"{stats.rows} x {stats.width}"
            log.info(
                "the %s set has the shape %s and the classes %s",
                name,
                shape,
                stats.sizes,
            )
        return stats_by_set


class TrainingResult(NamedTuple):
    """``scored`` holds the non-synthetic rows of both sets, with the model outputs and ``fold_accuracy``."""

    model: Fitted
    sets: Sets
    scored: DataFrame
    accuracy: Mapping[str, float]
    trials: Sequence[Trial] = ()


def evaluate(model: Fitted, sets: Sets) -> TrainingResult:
    """Score the training and test sets and log the accuracy of each."""
    scored_df = checkpoint(model.transform(sets.examples).drop("features"))
    accuracy = fold_accuracies(scored_df)
    log.info(
        "train accuracy %s, test accuracy %s",
        accuracy.get("train"),
        accuracy.get("test"),
    )
    return TrainingResult(
        model, sets, with_fold_accuracy(scored_df, accuracy), accuracy
    )


def fit_and_evaluate(model: str | Learner, sets: Sets) -> TrainingResult:
    return evaluate(as_learner(model).fit(sets.train), sets)


@dataclass(frozen=True)
class RandomSearch:
    """Hyperparameter search configuration for ``train``. ``space`` defaults to the model type's search space."""

    space: Space | None = None
    draws: int = 100
    folds: int = 3
    seed: int = SEED


def train(
    model: str | Learner = DEFAULT_MODEL,
    table: DataFrame | None = None,
    examples: DataFrame | None = None,
    search: bool | RandomSearch = False,
    oversample: bool | Smote = False,
    date_formats: Mapping[str, str] | None = None,
) -> TrainingResult:
    """Train on prepared ``examples`` with any number of classes, or on ``table`` if no examples are given.

    The table's first column must be a unique integer key and its last must be ``target`` (0 or 1). The rest
    are features. String features must contain ISO dates or match their pattern in ``date_formats``.
    Unlabelled rows and rows that the model cannot use are skipped.
    """
    learner = as_learner(model)
    oversampler = Smote() if oversample is True else oversample or None
    config = RandomSearch() if search is True else search
    candidates = (
        sample_settings(
            config.space or get_search_space(learner), config.draws, config.seed
        )
        if config
        else []
    )
    # Fail fast on unknown or invalid hyperparameters, before reading any data.
    for params in candidates:
        with_settings(learner, params)
    is_usable = learner.accepts() & is_complete() if oversampler else learner.accepts()
    if examples is not None:
        is_usable &= F.col("label").isNotNull()
    elif table is not None:
        layout = FeatureLayout.of(table, date_formats)
        learner = learner.for_features(layout.features)
        examples = layout.examples(table)
        is_usable &= is_labelled()
    else:
        raise ValueError("training needs a table or examples")

    sets = Sets.split(select_usable(examples, is_usable), oversampler)
    classes = sets.describe(learner.most_classes)["train"].classes
    if not config:
        return fit_and_evaluate(for_classes(learner, classes), sets)
    trials, best_model = search_by_folds(
        learner, candidates, sets.real_train, config.folds, oversampler, config.seed
    )
    return evaluate(best_model, sets)._replace(trials=trials)


def train_on_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    model: str | Learner = DEFAULT_MODEL,
    search: bool | RandomSearch = False,
    oversample: bool | Smote = False,
    date_formats: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> TrainingResult:
    """Run ``train`` on CSV files with a header. Without a ``schema``, types are inferred from all values."""
    df = read_csv(spark, path, schema, multiline)
    if schema is None:
        df = TypedTable.of(df, date_formats).rows
        date_formats = None
    return train(
        model, df, search=search, oversample=oversample, date_formats=date_formats
    )

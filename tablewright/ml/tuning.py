"""Cross-validation and hyperparameter search."""

import logging
import math
import random
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, fields, is_dataclass, replace
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.ml.base import MAX_CLASSES, Census, Fitted, Learner
from tablewright.ml.catalogue import as_learner
from tablewright.ml.ensembles import (
    MEMBERS,
    fit_all,
    for_classes,
    takes_two_classes,
    with_member_probabilities,
)
from tablewright.ml.metrics import (
    THRESHOLD,
    exact_auc,
    fold_accuracies,
    with_fold_accuracy,
)
from tablewright.ml.neighbours.oversampling import Smote
from tablewright.ml.splits import SEED, with_folds
from tablewright.ml.trees.forest import BinnedExamples, RandomForest
from tablewright.ml.trees.forest_model import TreeBatch, with_pruned_predictions
from tablewright.plans.joins import union_all
from tablewright.plans.workspace import checkpoint, map_concurrently, remove_checkpoint

log = logging.getLogger(__name__)

type Settings = dict[str, Any]


@dataclass(frozen=True)
class Interval:
    """A continuous range from ``low`` to ``high``."""

    low: float
    high: float

    def __post_init__(self):
        if not self.low < self.high:
            raise ValueError(
                f"the interval from {self.low} to {self.high} is empty or reversed"
            )


# Maps each hyperparameter to its candidate values: a list, a ``range`` of integers or an ``Interval``.
type Space = Mapping[str, Sequence | Interval]


def _search_space_size(space: Space) -> float:
    if empty_params := [name for name, values in space.items() if not values]:
        raise ValueError(f"the ranges of {empty_params} are empty or reversed")
    return math.prod(
        math.inf if isinstance(values, Interval) else len(set(values))
        for values in space.values()
    )


def grid(space: Mapping[str, Sequence]) -> list[Settings]:
    """Return every hyperparameter combination, with the last parameter varying fastest."""
    _search_space_size(space)
    return [dict(zip(space, values)) for values in product(*space.values())]


def sample_settings(space: Space, num_samples: int, seed: int = SEED) -> list[Settings]:
    """Uniformly sample ``num_samples`` distinct combinations, or all of them if the search space is smaller."""
    rng = random.Random(seed)
    samples = {}
    target_count = min(num_samples, _search_space_size(space))

    def sample_value(values: Sequence | Interval):
        return (
            rng.uniform(values.low, values.high)
            if isinstance(values, Interval)
            else rng.choice(values)
        )

    while len(samples) < target_count:
        settings = {name: sample_value(values) for name, values in space.items()}
        samples.setdefault(tuple(settings.values()), settings)
    return list(samples.values())


def _with_setting(obj: Any, path: Sequence[str], value: Any) -> Any:
    if not path:
        return value
    segment, *rest = path
    if isinstance(obj, Pipeline) and segment == "stages":
        return Pipeline(stages=_with_setting(obj.getStages(), rest, value))
    if is_dataclass(obj) and segment in {field.name for field in fields(obj)}:
        return replace(
            obj, **{segment: _with_setting(getattr(obj, segment), rest, value)}
        )
    if isinstance(obj, list | tuple):
        matches = [
            segment in (str(index), type(item).__name__)
            for index, item in enumerate(obj)
        ]
        if sum(matches) == 1:
            return [
                _with_setting(item, rest, value) if is_match else item
                for item, is_match in zip(obj, matches)
            ]
    raise LookupError(segment)


def with_settings(estimator: Estimator, settings: Settings) -> Estimator:
    """Return a copy with ``settings`` applied by dotted path, e.g. ``stages.SoftVoting.members.Booster.max_depth``.

    Pipeline stages and ensemble members are addressed by index or class name.
    """
    for path, value in settings.items():
        try:
            estimator = _with_setting(estimator, path.split("."), value)
        except LookupError:
            raise ValueError(
                f"{path!r} names no setting of this {type(estimator).__name__}"
            ) from None
    return estimator


class Fold(NamedTuple):
    train: DataFrame
    held_out: DataFrame


def make_folds(
    df: DataFrame, folds: int, oversampler: Smote | None = None, seed: int = SEED
) -> list[Fold]:
    """Create stratified folds. An ``oversampler`` balances each training split using only that split's rows."""
    folds_df = checkpoint(with_folds(df, folds=folds, seed=seed))

    def build_fold(index: int) -> Fold:
        train_df = folds_df.filter(F.col("fold") != index)
        return Fold(
            oversampler.balance(train_df) if oversampler else train_df,
            folds_df.filter(F.col("fold") == index),
        )

    return map_concurrently(df.sparkSession, build_fold, range(folds))


def cross_validate(
    model: str | Learner,
    df: DataFrame,
    folds: int = 3,
    oversampler: Smote | None = None,
) -> DataFrame:
    """Return each example's ``fold``, out-of-fold ``prediction`` and ``fold_accuracy``."""
    learner = as_learner(model)

    def predict(fold: Fold) -> DataFrame:
        return (
            learner.fit(fold.train)
            .transform(fold.held_out)
            .select("row_id", "label", "fold", "prediction")
        )

    cv_folds = make_folds(df, folds, oversampler)
    predictions_df = checkpoint(
        union_all(map_concurrently(df.sparkSession, predict, cv_folds))
    )
    if accuracies := fold_accuracies(predictions_df):
        log.info("mean accuracy over %d folds: %.4f", folds, fmean(accuracies.values()))
    return with_fold_accuracy(predictions_df, accuracies)


def _accuracy(prediction: Column) -> Column:
    return F.avg((prediction == F.col("label")).cast("double"))


def _score_candidates(candidates: Sequence[Learner], fold: Fold) -> list[float | None]:
    if all(isinstance(candidate, RandomForest) for candidate in candidates):
        return _score_forest_candidates(candidates, fold)
    models = fit_all(candidates, fold.train)
    if all(map(takes_two_classes, candidates)):
        scores_df = with_member_probabilities(fold.held_out, models).select(
            "label", F.posexplode(MEMBERS)
        )
        accuracies = dict(
            scores_df.groupBy("pos")
            .agg(_accuracy((F.col("col") > THRESHOLD).cast("int")))
            .collect()
        )
        return [accuracies.get(index) for index in range(len(models))]

    def score_model(model: Fitted) -> float | None:
        return (
            model.transform(fold.held_out)
            .select(_accuracy(F.col("prediction")))
            .first()[0]
        )

    return map_concurrently(fold.train.sparkSession, score_model, models)


def _iter_with_cleanup(batches: Iterator[TreeBatch]) -> Iterator[TreeBatch]:
    for batch in batches:
        yield batch
        remove_checkpoint(batch.bundles)


def _score_forest_candidates(
    candidates: Sequence[RandomForest], fold: Fold
) -> list[float | None]:
    """Score forests, training once and pruning for those that differ only in tree count, depth and split size."""
    max_classes = candidates[0].most_classes
    bin_counts = {forest.max_bins for forest in candidates}
    binned = {
        bins: BinnedExamples.of(fold.train, bins, max_classes) for bins in bin_counts
    }
    groups = defaultdict(list)
    for forest in candidates:
        max_features = forest.candidates(len(binned[forest.max_bins].binning.sources))
        groups[
            max_features,
            astuple(replace(forest, trees=1, max_depth=1, min_split=2, max_features=1)),
        ].append(forest)

    def score_group(group: list[RandomForest]) -> dict[RandomForest, float | None]:
        prunings = [forest.pruning for forest in group]
        tree_counts, depths, split_sizes = zip(*prunings)
        largest_forest = replace(
            group[0],
            trees=max(tree_counts),
            max_depth=max(depths),
            min_split=min(split_sizes),
        )
        examples = binned[largest_forest.max_bins]
        batches = _iter_with_cleanup(largest_forest.grow(examples))
        predictions_df = with_pruned_predictions(
            fold.held_out, examples.binning, examples.classes, batches, prunings
        )
        accuracies_df = predictions_df.select(
            *[_accuracy(F.col("predictions")[index]) for index in range(len(group))]
        )
        return dict(zip(group, accuracies_df.first()))

    # One batch of trees saturates the cluster, so training the groups concurrently would only use more disk.
    accuracies = {
        forest: accuracy
        for group in groups.values()
        for forest, accuracy in score_group(group).items()
    }
    return [accuracies[forest] for forest in candidates]


class Trial(NamedTuple):
    """One candidate's result. ``place`` is its 1-based rank by descending ``score``; earlier trials win ties."""

    settings: Settings
    score: float | None
    place: int
    fold_scores: Sequence[float | None] = ()


class SearchResult(NamedTuple):
    """The trials in input order, and the model fitted with the best hyperparameters."""

    trials: list[Trial]
    model: Fitted

    @property
    def best(self) -> Trial:
        return min(self.trials, key=lambda trial: trial.place)


def _rank_trials(
    settings: Sequence[Settings], fold_scores: Sequence[Sequence[float | None]]
) -> tuple[list[Trial], int]:
    valid_scores = [
        [score for score in scores if score is not None] for scores in fold_scores
    ]
    means = [sum(scores) / len(scores) if scores else None for scores in valid_scores]
    ranked_indices = sorted(
        range(len(settings)), key=lambda index: -(means[index] or 0)
    )
    log.info(
        "the best score is %s, with %s",
        means[ranked_indices[0]],
        settings[ranked_indices[0]],
    )
    ranks = [ranked_indices.index(index) + 1 for index in range(len(settings))]
    return (
        list(map(Trial, settings, means, ranks, map(list, fold_scores))),
        ranked_indices[0],
    )


def search_by_folds(
    model: str | Estimator,
    settings: Sequence[Settings],
    df: DataFrame,
    folds: int = 3,
    oversampler: Smote | None = None,
    seed: int = SEED,
) -> SearchResult:
    """Score each candidate in ``settings`` by mean accuracy over the same folds, then refit the best on all data."""
    candidates = [with_settings(as_learner(model), params) for params in settings]
    classes = Census.of(df, getattr(candidates[0], "most_classes", MAX_CLASSES)).classes
    candidates = [for_classes(candidate, classes) for candidate in candidates]
    cv_folds = make_folds(df, folds, oversampler, seed)
    scores_by_fold = map_concurrently(
        df.sparkSession, lambda fold: _score_candidates(candidates, fold), cv_folds
    )
    trials, best_index = _rank_trials(settings, list(zip(*scores_by_fold)))
    return SearchResult(
        trials,
        candidates[best_index].fit(oversampler.balance(df) if oversampler else df),
    )


def search_by_validation(
    model: str | Estimator,
    settings: Sequence[Settings],
    train_df: DataFrame,
    validation_df: DataFrame,
) -> SearchResult:
    """Fit each candidate in ``settings`` on ``train_df`` and score it by ROC AUC on ``validation_df``."""
    models = fit_all(
        [with_settings(as_learner(model), params) for params in settings], train_df
    )
    probabilities_df = with_member_probabilities(validation_df, models)
    scores_df = probabilities_df.select(
        "label", F.posexplode(MEMBERS).alias("trial", "score")
    )
    auc_by_trial = dict(
        exact_auc(scores_df, ["trial"]).select("trial", "auc").collect()
    )
    trials, best_index = _rank_trials(
        settings, [[auc_by_trial.get(trial)] for trial in range(len(settings))]
    )
    return SearchResult(trials, models[best_index])

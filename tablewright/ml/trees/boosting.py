"""Gradient-boosted trees with second-order gains (Chen and Guestrin, 2016) and dropout (Rashmi et al., 2015)."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of
from tablewright.ml.base import CompactClassifier, Learner
from tablewright.ml.trees.binning import Binning
from tablewright.ml.trees.gradients import BinnedRows, CandidateSplits, Margins, Stage
from tablewright.ml.trees.losses import Gradients, LogLoss, Loss
from tablewright.ml.trees.teams import BoosterState, Reweighting, BoosterGroup
from tablewright.plans.tasks import map_arrays
from tablewright.plans.workspace import MAX_CONCURRENT_JOBS, map_concurrently

# Models are fitted in groups whose histograms use at most this many bytes per pass, regardless of the model count.
TEAM_HISTOGRAM_BYTES = 24 << 20


@dataclass(eq=False)
class BoostedModel(CompactClassifier):
    """A classifier when fitted with log loss, otherwise a regressor with the predicted value in ``prediction``."""

    loss: Loss
    binning: Binning
    start: float
    stages: list[Stage]
    reweightings: list[Reweighting]

    def _margins_by_round(self, features: np.ndarray) -> Iterator[np.ndarray]:
        bins = self.binning.apply(features)
        margins = np.full(len(features), self.start)
        outputs = []
        for stage, reweighting in zip(self.stages, self.reweightings):
            outputs.append(stage.predict(bins))
            margins = sum(
                (
                    weight_delta * outputs[stage_idx]
                    for stage_idx, weight_delta in reweighting
                ),
                margins,
            )
            yield margins

    def predict(self, features: np.ndarray) -> np.ndarray:
        *_, margins = self._margins_by_round(features)
        return self.loss.predict(margins)

    def _transform(self, examples: DataFrame) -> DataFrame:
        if isinstance(self.loss, LogLoss):
            return super()._transform(examples)
        return examples.withColumn(
            "prediction", map_arrays(examples, self.predict, "double")
        )

    def scores_by_round(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and ``boost_round`` (1-based), with the model's ``score`` after that round."""

        def predict_by_round(features: np.ndarray) -> np.ndarray:
            return self.loss.predict(
                np.column_stack(list(self._margins_by_round(features)))
            )

        scores = map_arrays(examples, predict_by_round, "array<double>")
        exploded_df = examples.select(
            "*", F.posexplode(scores).alias("boost_round", "score")
        ).drop("features")
        return exploded_df.withColumn("boost_round", F.col("boost_round") + 1)


@dataclass(eq=False)
class Booster(Learner):
    """Gradient-boosted trees. Each tree level takes one pass over the data, shared by all trees in the round.

    Each tree samples ``row_share`` of the rows and ``tree_feature_share`` of the features, and each split
    considers ``feature_share`` of those. A split requires a gain of ``min_gain``, and each child needs ``min_leaf``
    rows and a hessian sum of ``min_curvature``. Rows with label 1 are weighted by ``positive_weight``. The L1 and
    L2 penalties shrink leaf values, and ``max_step`` clips them before the learning rate is applied.
    ``drop_rate`` is the fraction of earlier rounds dropped in each round. The initial prediction is
    ``base_score``, which defaults to the mean label. The result does not depend on partitioning.
    """

    rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    trees_per_round: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_gain: float = 0.0
    min_leaf: int = 1
    min_curvature: float = 1.0
    l2_penalty: float = 1.0
    drop_rate: float = 0.0
    base_score: float | None = None
    loss: Loss = LogLoss()
    takes_missing: bool = True
    max_bins: int = 64
    seed: int = 0
    positive_weight: float = 1.0
    l1_penalty: float = 0.0
    max_step: float = math.inf
    tree_feature_share: float = 1.0

    two_classes_only = True

    def __post_init__(self):
        super().__post_init__()
        if (
            min(self.rounds, self.max_depth, self.trees_per_round, self.min_leaf) < 1
            or self.learning_rate <= 0
        ):
            raise ValueError(
                f"rounds, depth, trees, leaf size and learning rate must be positive: {self}"
            )
        fractions = self.row_share, self.feature_share, self.tree_feature_share
        if not (0 < min(fractions) <= max(fractions) <= 1 and 0 <= self.drop_rate <= 1):
            raise ValueError(f"shares and rates must lie between 0 and 1: {self}")
        if (
            min(self.positive_weight, self.max_step) <= 0
            or min(self.l1_penalty, self.l2_penalty) < 0
        ):
            raise ValueError(
                f"the class weight and step limit must be positive, and penalties not negative: {self}"
            )

    def accepts(self) -> Column:
        return F.lit(True) if self.takes_missing else super().accepts()

    def _fit(self, examples: DataFrame) -> BoostedModel:
        return fit_boosters([self], examples)[0]

    def fit_each(
        self, examples: DataFrame, copies: Sequence[Column]
    ) -> list[BoostedModel]:
        return fit_boosters([self] * len(copies), examples, copies)


def _group_boosters(
    members: Sequence[BoosterState], splits: CandidateSplits, row_count: int
) -> Iterator[BoosterGroup]:
    by_key = defaultdict(list)
    for state in members:
        params = state.booster
        by_key[
            Gradients(params.loss, params.positive_weight, row_count),
            params.trees_per_round,
            params.rounds,
        ].append(state)
    for (gradients, num_trees, _), states in by_key.items():
        histogram_leaves = num_trees << max(
            0, max(state.booster.max_depth for state in states) - 2
        )
        num_groups = math.ceil(
            len(states) * histogram_leaves * len(splits.cut) * 16 / TEAM_HISTOGRAM_BYTES
        )
        yield from (
            BoosterGroup(batch, splits, gradients)
            for batch in batched(states, math.ceil(len(states) / num_groups))
        )


def fit_boosters(
    boosters: Sequence[Booster],
    examples: DataFrame,
    copies: Sequence[Column] | None = None,
) -> list[BoostedModel]:
    """Fit boosters with the same ``max_bins`` on one binned dataset, in groups that share passes over the data.

    ``copies`` has one column per booster, giving the number of times each example is counted (once by default).
    """
    label, (max_bins,) = F.col("label"), {booster.max_bins for booster in boosters}
    losses = {booster.loss for booster in boosters}
    is_valid_label = all_of(loss.allows(label) for loss in losses)
    row_count, valid_count, mean_label = examples.select(
        F.count("*"), F.count_if(is_valid_label), F.avg(label)
    ).first()
    if valid_count < row_count:
        raise ValueError(f"{row_count - valid_count} labels do not suit {losses}")

    def init_state(index: int, booster: Booster) -> BoosterState:
        base_margin = booster.loss.margin(
            (mean_label or 0.0) if booster.base_score is None else booster.base_score
        )
        # Round so the result does not depend on the floating-point summation order of the mean.
        return BoosterState(
            booster, index if copies else 0, float(f"{base_margin:.6g}")
        )

    binning = Binning.fit(examples, max_bins, missing_both_ways=True)
    states = [init_state(*item) for item in enumerate(boosters)]
    groups = list(_group_boosters(states, CandidateSplits(binning), row_count))
    concurrency = min(len(groups), MAX_CONCURRENT_JOBS)
    with BinnedRows(
        examples, row_count, binning, copies or [F.lit(1)], concurrency, len(states)
    ) as rows:

        def fit_group(group: BoosterGroup) -> None:
            with Margins(rows) as margins:
                group.boost(margins)

        map_concurrently(examples.sparkSession, fit_group, groups)
    return [
        BoostedModel(
            state.booster.loss, binning, state.start, state.stages, state.reweightings
        )
        for state in states
    ]

"""Booster training job: fit on the train channel, evaluate each round on both channels, and save the model."""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.examples import select_usable
from tablewright.ml.metrics import precision_and_recall
from tablewright.ml.saving import SavedModel
from tablewright.ml.trees.boosting import BoostedModel, Booster
from tablewright.ml.trees.losses import LogLoss, Loss
from tablewright.plans.joins import union_all
from tablewright.sources.sparse import read_sparse_folder

log = logging.getLogger(__name__)

# Maps the label and score columns to (name, aggregate expression) pairs.
type Metric = Callable[[Column, Column], Sequence[tuple[str, Column]]]


class BoosterRun(NamedTuple):
    """Training result. ``history`` has one row per ``boost_round`` and ``channel``, and one column per metric."""

    model: BoostedModel
    history: DataFrame


def train_booster_from_channels(
    spark: SparkSession,
    train_dir: str,
    validation_dir: str,
    model_dir: str,
    num_features: int,
    objective: Loss = LogLoss(),
    metric: Metric = precision_and_recall,
    rounds: int = 20,
    seed: int = 0,
    **settings,
) -> BoosterRun:
    """Train and save a booster, and return it with its per-round metrics.

    Both input directories hold sparse text files with ``num_features`` features. Invalid lines are counted and skipped.
    Additional ``settings``, such as ``drop_rate``, are passed to ``Booster``.
    """
    booster = Booster(rounds, loss=objective, seed=seed, **settings)
    named_metrics = metric(F.col("label"), F.col("score"))
    if invalid_names := [
        name for name, _ in named_metrics if re.search(r"[:\s]", name)
    ]:
        raise ValueError(f"metric names may hold no colon or blank: {invalid_names}")
    channel_dirs = {"train": train_dir, "validation": validation_dir}
    lines = union_all(
        read_sparse_folder(
            spark, path, num_features, any_label=objective != LogLoss()
        ).withColumn("channel", F.lit(name))
        for name, path in channel_dirs.items()
    )
    # Duplicate lines within a file share a row_id. The only effect is that trees sample them together.
    examples = lines.select(
        F.xxhash64("file_name", "line").alias("row_id"), "features", "label", "channel"
    )
    valid_df = select_usable(examples, objective.allows(F.col("label")))

    model = booster.fit(valid_df.filter("channel = 'train'"))
    SavedModel(model).save(spark, model_dir)
    aggregates = [expr.alias(name) for name, expr in named_metrics]
    return BoosterRun(
        model,
        union_all(
            _compute_metric_history(model, valid_df, channel, aggregates)
            for channel in channel_dirs
        ),
    )


def _compute_metric_history(
    model: BoostedModel, examples: DataFrame, channel: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute a channel's per-round metrics in one pass. An empty channel reports the aggregates over zero rows."""
    channel_df = examples.filter(F.col("channel") == channel)
    if not channel_df.isEmpty():
        return (
            model.scores_by_round(channel_df)
            .groupBy("boost_round", "channel")
            .agg(*aggregates)
        )
    rounds = F.explode(F.sequence(F.lit(1), F.lit(len(model.stages)))).alias(
        "boost_round"
    )
    return (
        model.scores_by_round(channel_df)
        .agg(*aggregates)
        .select(rounds, F.lit(channel).alias("channel"), "*")
    )

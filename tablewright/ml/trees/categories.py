"""Boosted trees for nominal categorical features, using ordered target statistics (Prokhorenkova et al., 2018)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_long
from tablewright.ml.base import Census, Fitted, Learner
from tablewright.ml.trees.boosting import BoostedModel, Booster
from tablewright.plans.joins import lookup_join
from tablewright.plans.ordering import with_running_sum
from tablewright.plans.workspace import checkpoint, stored

CATEGORY_PREFIX = "cat_"

# Packs two counts into one running sum: every row adds 1, and each positive row also adds this value.
_FIXED_POINT_SCALE = 10**15


def _code(position: Column | int) -> Column:
    """Return the category code, using NaN as the missing category because NaN, unlike null, equals itself in Spark."""
    return F.coalesce(F.get("features", position), F.lit(float("nan")))


def _apply_target_encoding(examples: DataFrame, encoding_map: Column) -> DataFrame:
    encoded = F.transform(
        "features", lambda value, i: F.coalesce(F.col("_shares")[i], value)
    )
    return (
        examples.withColumn("_shares", encoding_map)
        .withColumn("features", encoded)
        .drop("_shares")
    )


@dataclass(eq=False)
class TargetEncodedModel(Fitted):
    """``shares`` is a lookup table of the smoothed positive rate (``share``) by feature ``position`` and ``code``.

    It is kept as a DataFrame because feature cardinality is unbounded. Unseen codes get the ``overall`` rate.
    """

    categories: Sequence[int]
    shares: DataFrame
    overall: float
    trees: BoostedModel

    def _transform(self, examples: DataFrame) -> DataFrame:
        df = examples.withColumn("_codes", F.col("features"))
        lookup_bytes = 32 * self.shares.count()
        entries = []
        for position in self.categories:
            lookup_df = self.shares.filter(F.col("position") == position).select(
                "code", "share"
            )
            keyed_df = df.withColumn("_code", _code(position))
            col_name = f"_share_{position}"
            df = lookup_join(
                keyed_df,
                lookup_df.toDF("_code", col_name),
                ["_code"],
                "left",
                lookup_bytes,
            )
            entries += [F.lit(position), F.coalesce(col_name, F.lit(self.overall))]
        scored_df = self.trees.transform(
            _apply_target_encoding(df, F.create_map(*entries).cast("map<int, double>"))
        )
        output_cols = dict.fromkeys([*examples.columns, "probability", "prediction"])
        return scored_df.withColumn("features", F.col("_codes")).select(*output_cols)


@dataclass(eq=False)
class CategoryBooster(Learner):
    """Target-encodes each category as its positive rate, smoothed with ``smoothing`` pseudo-rows at the overall rate.

    To avoid target leakage, each training row is encoded using only the rows before it in a random permutation.
    ``categories`` lists feature indices and defaults to the features whose name starts with 'cat_'.
    """

    categories: Sequence[int] | None = None
    rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    smoothing: float = 10.0
    seed: int = 0

    two_classes_only = True

    def accepts(self) -> Column:
        return F.lit(True)

    def for_features(self, names: Sequence[str]) -> "CategoryBooster":
        categorical = [
            position
            for position, name in enumerate(names)
            if name.startswith(CATEGORY_PREFIX)
        ]
        return (
            replace(self, categories=categorical) if self.categories is None else self
        )

    def _fit(self, examples: DataFrame) -> TargetEncodedModel:
        stats = Census.of(examples).two_classes()
        categories = list(self.categories or ())
        prior = stats.sizes.get(1, 0) / max(stats.rows, 1)

        def smoothed_rate(positive_count: Column, row_count: Column) -> Column:
            return (
                (positive_count + self.smoothing * prior) / (row_count + self.smoothing)
            ).alias("share")

        exploded_df = examples.withColumn(
            "position", F.explode(F.lit(categories).cast("array<int>"))
        )
        sort_key = random_long(self.seed, "category order", "row_id").alias("turn")
        codes_df = exploded_df.select(
            "row_id",
            sort_key,
            "label",
            "position",
            _code(F.col("position")).alias("code"),
        )
        lookup_df = checkpoint(
            codes_df.groupBy("position", "code").agg(
                smoothed_rate(F.sum("label"), F.count("*"))
            )
        )
        if categories:
            increment = F.col("label").cast("decimal(1, 0)") * _FIXED_POINT_SCALE + 1
            running_df = with_running_sum(
                codes_df,
                increment,
                ["turn", "row_id"],
                "through",
                by=["position", "code"],
            )
            preceding = F.col("through") - increment
            rate = smoothed_rate(
                F.floor(preceding / _FIXED_POINT_SCALE).cast("long"),
                (preceding % _FIXED_POINT_SCALE).cast("long"),
            )
            rates_df = running_df.groupBy("row_id").agg(
                F.collect_list(F.struct("position", rate)).alias("earlier")
            )
            encoded_df = _apply_target_encoding(
                examples.join(rates_df, "row_id"), F.map_from_entries("earlier")
            )
            examples = stored(
                encoded_df.select("row_id", "features", "label"), "category-shares"
            )
        booster = Booster(
            self.rounds, self.max_depth, self.learning_rate, seed=self.seed
        )
        return TargetEncodedModel(categories, lookup_df, prior, booster.fit(examples))

"""Build feature arrays from columns: one-hot encoding, polynomial expansion and feature concatenation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations_with_replacement
from operator import mul

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_finite, named
from tablewright.ml.base import Fitted, Learner
from tablewright.ml.features.scaling import ColumnScales
from tablewright.plans.joins import lookup_join, union_all
from tablewright.plans.ordering import with_row_number
from tablewright.plans.workspace import checkpoint, map_concurrently


def polynomial_terms(columns: Sequence[str], degree: int = 2) -> Column:
    """Return an array of polynomial terms up to ``degree``, lowest degree first, or null if any input is not finite."""
    values = [named(name).cast("double") for name in columns]
    terms = [
        factors
        for size in range(1, degree + 1)
        for factors in combinations_with_replacement(values, size)
    ]
    return F.when(
        all_finite(F.array(*values)),
        F.array(*[reduce(mul, factors) for factors in terms]),
    )


def _join_key(column: str) -> Column:
    """Build a null-safe string join key, so that null values also match their category."""
    return F.concat_ws("=", F.lit(""), named(column).cast("string"))


@dataclass(eq=False)
class Categories(Fitted):
    """Fitted one-hot encoding that maps each ``column_name`` and string ``value`` to a feature index, ``slot``.

    The mapping stays in a DataFrame because column cardinality is unbounded. ``transform`` adds
    ``hot_slots``: one index per column, null for a value that is not in the mapping.
    """

    columns: Sequence[str]
    slots: DataFrame

    @cached_property
    def _extents(self) -> dict[str, Row]:
        size_bytes = F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + 32).alias(
            "bytes"
        )
        slot_ranges = self.slots.groupBy("column_name").agg(
            F.min("slot").alias("first"), F.max("slot").alias("last"), size_bytes
        )
        return {row.column_name: row for row in slot_ranges.collect()}

    @property
    def width(self) -> int:
        return max(
            (slot_range.last + 1 for slot_range in self._extents.values()), default=0
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_df = df
        slot_cols = [f"_slot_{position}" for position in range(len(self.columns))]
        for name, slot_col in zip(self.columns, slot_cols):
            column_slots = self.slots.filter(F.col("column_name") == name)
            lookup_df = column_slots.select(_join_key("value"), "slot").toDF(
                "_key", slot_col
            )
            size_bytes = self._extents[name].bytes if name in self._extents else 0
            encoded_df = lookup_join(
                encoded_df.withColumn("_key", _join_key(name)),
                lookup_df,
                ["_key"],
                "left",
                size_bytes,
            )
        return encoded_df.select(
            *map(named, df.columns), F.array(*slot_cols).alias("hot_slots")
        )

    def with_block(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the one-hot vectors of all encoded columns as a single array column."""
        zero, vectors = F.lit(0.0), []
        for position, column in enumerate(self.columns):
            if slot_range := self._extents.get(column):
                slot = F.col("hot_slots")[position]
                left_pad = F.array_repeat(zero, slot - slot_range.first)
                right_pad = F.array_repeat(zero, slot_range.last - slot)
                one_hot = F.concat(left_pad, F.lit([1.0]), right_pad)
                vectors.append(
                    F.coalesce(
                        one_hot,
                        F.array_repeat(zero, slot_range.last - slot_range.first + 1),
                    )
                )
        return (
            self.transform(df)
            .withColumn(output_col, F.concat(F.array_repeat(zero, 0), *vectors))
            .drop("hot_slots")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        feature_name = F.concat_ws(
            "=", "column_name", F.coalesce("value", F.lit("null"))
        ).alias("feature_name")
        return self.slots.select("slot", feature_name, "column_name", "value")

    @classmethod
    def from_table(cls, df: DataFrame) -> "Categories":
        ordered_df = (
            df.groupBy("column_name").agg(F.min("slot").alias("slot")).orderBy("slot")
        )
        return cls(
            [row.column_name for row in ordered_df.collect()],
            df.select("slot", "column_name", "value"),
        )


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Indexes categories from 0, by column and then ascending value. With ``encode_null``, nulls are indexed last."""

    columns: Sequence[str]
    encode_null: bool = True

    def _fit(self, df: DataFrame) -> Categories:
        value_cols = [f"value_{position}" for position in range(len(self.columns))]
        values_df = df.select(*map(named, self.columns)).toDF(*value_cols)
        position = F.coalesce(
            *[
                F.when(F.grouping(name) == 0, position)
                for position, name in enumerate(value_cols)
            ]
        )
        categories = values_df.groupingSets(
            [[name] for name in value_cols], *value_cols
        ).agg(position.alias("position"))
        value_str = F.coalesce(*[F.col(name).cast("string") for name in value_cols])
        categories = categories.withColumns(
            {"value": value_str, "is_null": value_str.isNull()}
        ).filter(~F.col("is_null") | self.encode_null)
        slots = with_row_number(
            categories, ["position", "is_null", *value_cols], "number"
        ).select(
            (F.col("number") - 1).cast("int").alias("slot"),
            F.lit(list(self.columns))[F.col("position")].alias("column_name"),
            "value",
        )
        return Categories(self.columns, checkpoint(slots))


@dataclass(eq=False)
class FeatureBlocks(Fitted):
    """Concatenates the output arrays of the stages in ``parts`` into a ``features`` column."""

    parts: Sequence[ColumnScales | Categories]

    def _transform(self, df: DataFrame) -> DataFrame:
        block_cols = [f"_block_{index}" for index in range(len(self.parts))]
        for stage, block_col in zip(self.parts, block_cols):
            df = stage.with_block(df, block_col)
        return df.withColumn("features", F.concat(*block_cols)).drop(*block_cols)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per output feature, keyed by ``part`` and ``slot``, with its name and fitted parameters."""
        return union_all(
            stage.to_table(spark).select(
                F.lit(index).alias("part"),
                F.lit(type(stage).__name__).alias("kind"),
                "*",
            )
            for index, stage in enumerate(self.parts)
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeatureBlocks":
        stage_types = {
            stage_type.__name__: stage_type for stage_type in (ColumnScales, Categories)
        }
        stages = sorted(df.select("part", "kind").distinct().collect())
        return cls(
            [
                stage_types[type_name].from_table(df.filter(F.col("part") == index))
                for index, type_name in stages
            ]
        )


@dataclass(eq=False)
class FeatureUnion(Learner):
    """Fits scalers and encoders on the same DataFrame so that their outputs can be concatenated."""

    parts: Sequence[Learner]

    def _fit(self, df: DataFrame) -> FeatureBlocks:
        return FeatureBlocks(
            map_concurrently(
                df.sparkSession, lambda learner: learner.fit(df), self.parts
            )
        )

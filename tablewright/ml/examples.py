"""Examples, the input row format shared by all learners.

An example has a unique 64-bit ``row_id``, an array of doubles ``features`` in which null means
missing, and a ``label``. Additional columns pass through scoring unchanged.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.columns import (
    all_finite,
    array_from_sql,
    finite_or_null,
    named,
    quote_identifier,
)
from tablewright.functions.dates import parse_epoch_nanos
from tablewright.operators.selection import float_columns
from tablewright.plans.workspace import repartition_evenly, stored
from tablewright.sources.untyped import infer_types

log = logging.getLogger(__name__)

TARGET = "target"


@dataclass(frozen=True)
class FeatureLayout:
    """Mapping from a table's columns to the example schema.

    ``dates`` maps each string feature that is parsed to epoch nanoseconds to its date format, or to
    None for ISO dates and timestamps.
    """

    key: str
    features: tuple[str, ...]
    target: str = TARGET
    dates: Mapping[str, str | None] = field(default_factory=dict, hash=False)

    @classmethod
    def of(
        cls, df: DataFrame, date_formats: Mapping[str, str] | None = None
    ) -> "FeatureLayout":
        """Infer the layout of a training table: key first, target last, and features in between.

        String features must hold dates: at least one matching their entry in ``date_formats``, or else mostly ISO ones.
        """
        if df.columns[-1] != TARGET:
            raise ValueError(
                f"the last column must be named {TARGET!r}, not {df.columns[-1]!r}"
            )
        (key, *features, _), formats = df.columns, date_formats or {}
        string_cols = [
            name
            for name in features
            if isinstance(df.schema[name].dataType, StringType)
        ]
        # One value matching an explicit format is enough to accept a column, so only the others need a full scan.
        matched_cols = [
            name
            for name in formats
            if df.filter(
                parse_epoch_nanos(named(name), formats[name]).isNotNull()
            ).take(1)
        ]
        unmatched_df = df.select(
            *(named(name) for name in string_cols if name not in matched_cols)
        )
        inferred_types = infer_types(
            unmatched_df,
            {name: formats[name] for name in formats.keys() - matched_cols},
        )
        if invalid_cols := [
            column.name
            for column in inferred_types
            if column.kind not in ("date", "empty")
        ]:
            raise ValueError(
                f"the features {invalid_cols} hold text and not dates; encode them or state their format"
            )
        return cls(
            key,
            tuple(features),
            dates={name: formats.get(name) for name in string_cols},
        )

    def without(self, *names: str) -> "FeatureLayout":
        if unknown := set(names) - set(self.features):
            raise ValueError(f"there are no features {sorted(unknown)}")
        features = tuple(name for name in self.features if name not in names)
        return replace(
            self,
            features=features,
            dates={name: self.dates[name] for name in self.dates.keys() - names},
        )

    def examples(self, df: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Convert each row to an example and append ``extra_cols``.

        Non-finite values become null. The label is null if there is no target column.
        """
        if missing_cols := {self.key, *self.features} - set(df.columns):
            raise ValueError(f"the table lacks the columns {sorted(missing_cols)}")
        label = (
            named(self.target) if self.target in df.columns else F.lit(None).cast("int")
        )
        converted_df = df.withColumns(
            {
                name: parse_epoch_nanos(named(name), pattern)
                for name, pattern in self.dates.items()
            }
            | {
                name: finite_or_null(named(name))
                for name in float_columns(df)
                if name in self.features
            }
        )
        features = array_from_sql(
            f"double({quote_identifier(name)})" for name in self.features
        )
        row_id = named(self.key).cast("long")
        return converted_df.select(
            row_id.alias("row_id"),
            features.alias("features"),
            label.alias("label"),
            *extra_cols,
        )

    def narrow(self, examples: DataFrame, features_to_drop: Sequence[str]) -> DataFrame:
        """Remove ``features_to_drop`` from the feature arrays of examples in this layout."""
        retained_indices = map(
            self.features.index, self.without(*features_to_drop).features
        )
        return examples.withColumn(
            "features",
            array_from_sql(f"features[{index}]" for index in retained_indices),
        )

    def table(self, examples: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Convert examples back to a table with one double column per feature, and append ``extra_cols``."""
        features = [
            F.expr(f"features[{index}] AS {quote_identifier(name)}")
            for index, name in enumerate(self.features)
        ]
        return examples.select(
            F.col("row_id").alias(self.key),
            *features,
            F.col("label").alias(self.target),
            *extra_cols,
        )

    def results(self, examples: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Select the key and target under their original column names, followed by ``extra_cols``."""
        return examples.select(
            F.col("row_id").alias(self.key),
            F.col("label").alias(self.target),
            *extra_cols,
        )


def examples_from_vectors(
    df: DataFrame, key_col: str, vector_col: str, label_col: str, num_features: int
) -> DataFrame:
    """Build examples from an array column. Null arrays and arrays of the wrong length yield all-null features."""
    values = F.when(
        F.array_size(named(vector_col)) == num_features,
        F.transform(named(vector_col), finite_or_null),
    )
    features = values.otherwise(
        F.array_repeat(F.lit(None).cast("double"), num_features)
    )
    return df.select(
        named(key_col).cast("long").alias("row_id"),
        features.alias("features"),
        named(label_col).alias("label"),
    )


def is_labelled() -> Column:
    """Check that the label is 0 or 1."""
    return F.col("label").isin(0, 1)


def is_complete() -> Column:
    """Check that no feature is missing."""
    return all_finite(F.col("features"))


def is_non_negative() -> Column:
    """Check that no feature is missing or negative."""
    return is_complete() & (F.array_min("features") >= 0)


def select_usable(examples: DataFrame, condition: Column) -> DataFrame:
    """Repartition examples evenly, materialise those matching ``condition``, and log how many were skipped."""
    observation = Observation()
    repartitioned_df = repartition_evenly(examples)
    observed_df = repartitioned_df.observe(
        observation, F.count("*").alias("total"), F.count_if(condition).alias("used")
    )
    valid_df = stored(observed_df.filter(condition), "examples")
    total_count, valid_count = (
        observation.get.get(name, 0) for name in ("total", "used")
    )
    log.info("using %d rows and skipping %d", valid_count, total_count - valid_count)
    return valid_df

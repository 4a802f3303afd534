"""Centring and scaling for DataFrame columns and feature arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    array_from_sql,
    double_text,
    finite_or_null,
    named,
)
from tablewright.ml.base import Fitted, Learner
from tablewright.operators.selection import float_columns
from tablewright.plans.quantiles import Quantiles, exact_quantiles, sketched_quantiles
from tablewright.sources.tables import literal_table

QUARTILES = (0.25, 0.5, 0.75)


@dataclass(eq=False)
class ColumnScales(Fitted):
    """Scales each column as ``(x - centre) / divisor``. Non-finite values become null.

    ``scales`` holds each column's centre and divisor; both are None if it had no values to fit on.
    """

    scales: dict[str, tuple[float | None, float | None]]

    def _scaled(self) -> dict[str, Column]:
        return {
            name: (finite_or_null(named(name)) - centre) / divisor
            for name, (centre, divisor) in self.scales.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._scaled())

    def with_block(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the scaled values as a single array column, leaving the input columns unchanged."""
        return df.withColumn(
            output_col, F.array(*self._scaled().values()).cast("array<double>")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (slot, name, name, *scale)
            for slot, (name, scale) in enumerate(self.scales.items())
        ]
        schema = "slot int, feature_name string, column_name string, centre double, divisor double"
        return literal_table(spark, rows, schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "ColumnScales":
        return cls(
            {
                row.column_name: (row.centre, row.divisor)
                for row in df.orderBy("slot").collect()
            }
        )


@dataclass(eq=False)
class RobustScaler(Learner):
    """Scales ``columns``, by default the floating-point ones, by their median and interquartile range."""

    columns: Sequence[str] | None = None
    exact: bool = True

    def quartiles(self, df: DataFrame) -> dict[str, Quantiles]:
        compute_quantiles = exact_quantiles if self.exact else sketched_quantiles
        return compute_quantiles(df, self.columns or float_columns(df), QUARTILES)

    @staticmethod
    def from_quartiles(quartiles: dict[str, Quantiles]) -> ColumnScales:
        scales = dict.fromkeys(quartiles, (None, None))
        for name, (_, values) in quartiles.items():
            if values:
                scales[name] = values[1], (values[2] - values[0]) or 1.0
        return ColumnScales(scales)

    def _fit(self, df: DataFrame) -> ColumnScales:
        return self.from_quartiles(self.quartiles(df))


def _moments(value: Column) -> Column:
    """Compute the mean and population standard deviation. Constant columns get (value, 1) to avoid rounding error."""
    is_constant = F.min(value) == F.max(value)
    return F.when(is_constant, F.array(F.min(value), F.lit(1.0))).otherwise(
        F.array(F.avg(value), F.stddev_pop(value))
    )


@dataclass(eq=False)
class StandardScaler(Learner):
    """Scales ``columns``, by default the floating-point ones, to mean 0 and population variance 1."""

    columns: Sequence[str] | None = None

    def _fit(self, df: DataFrame) -> ColumnScales:
        columns = self.columns or float_columns(df)
        moments = df.agg(
            F.array(*[_moments(finite_or_null(named(name))) for name in columns])
        ).first()[0]
        return ColumnScales(dict(zip(columns, map(tuple, moments))))


class Standardised(NamedTuple):
    """Standardises ``features`` using the means and population standard deviations of the training examples."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "Standardised":
        moments = (
            examples.select(F.posexplode("features"))
            .groupBy("pos")
            .agg(_moments(F.col("col")))
            .collect()
        )
        scales = [(mean, stddev or 1) for _, (mean, stddev) in sorted(moments)]
        return cls(*np.reshape(scales, (-1, 2)).T)

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features - self.means) / self.deviations

    def column(self, examples: DataFrame) -> Column:
        scaled_exprs = [
            f"(features[{index}] - {double_text(mean)}) / {double_text(stddev)}"
            for index, (mean, stddev) in enumerate(zip(*self))
        ]
        return array_from_sql(scaled_exprs).cast("array<double>")

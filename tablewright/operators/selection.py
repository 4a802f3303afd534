"""Row filters and column selectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tablewright.functions.columns import named


def first_rows(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``, so the result does not depend on file layout."""
    return df.orderBy(named(key)).limit(num_rows)


def filter_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value of ``column``. Nulls never match."""
    return df.filter(named(column) == df.select(F.max(named(column))).scalar())


def drop_extremes(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or equal to its minimum or maximum."""
    value = named(column)
    return df.filter(
        (value != df.select(F.max(value)).scalar())
        & (value != df.select(F.min(value)).scalar())
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]

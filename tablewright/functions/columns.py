"""Helpers for column naming and for handling null, NaN and infinite values."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def double_text(value: float) -> str:
    """Format a number as a SQL expression of type double."""
    return f"double('{float(value)!r}')"


def array_from_sql(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions. For wide arrays, parsing SQL is much faster than per-element API calls."""
    return F.expr(f"array({', '.join(expressions)})")


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return array_from_sql(map(double_text, values)).cast("array<double>")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Cast to double, returning null for infinities and for NaN, which Spark orders above infinity."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def all_finite(values: Column) -> Column:
    """Check that a non-empty array of doubles contains no null, NaN or infinite elements."""
    no_nulls = F.array_contains(values, float("inf")).isNotNull()
    return (
        no_nulls
        & (F.array_max(values) < float("inf"))
        & (F.array_min(values) > float("-inf"))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, which would repeat an expensive parse in every predicate."""
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for many array elements."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_occurrences(values: Column, value: Column) -> Column:
    """Count the occurrences of ``value`` in an array."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def most_frequent(values: Column) -> Column:
    """Return the mode of a short array, breaking ties by the smallest value."""
    sort_keys = F.transform(
        values,
        lambda value: F.struct(-count_occurrences(values, value), value.alias("value")),
    )
    return F.array_min(sort_keys)["value"]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

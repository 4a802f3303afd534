"""Counts, histograms and table profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    array_from_sql,
    double_array,
    finite_or_null,
    named,
    quote_identifier,
)
from tablewright.functions.text import contains_pattern
from tablewright.operators.selection import numeric_columns
from tablewright.plans.ordering import with_row_number
from tablewright.sources.tables import literal_table


def count_pattern_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Count rows by whether they contain the pattern (``cat``), ranked by descending count with false first on ties."""
    is_match = contains_pattern(named(column), pattern)
    outcomes = [
        F.struct(
            (-F.count_if(is_match == flag)).alias("negated_count"),
            F.lit(flag).alias("cat"),
        )
        for flag in (False, True)
    ]
    ranked = df.select(F.sort_array(F.array(*outcomes)).alias("outcomes")).select(
        F.posexplode("outcomes")
    )
    return ranked.select(
        "col.cat",
        (-F.col("col.negated_count")).alias("row_count"),
        (F.col("pos") + 1).alias("place"),
    ).filter("row_count > 0")


def count_by_group(df: DataFrame, key_column: str, value_column: str) -> DataFrame:
    """Count non-null values for each non-null key. ``place`` is the key's rank in ascending order."""
    counts = df.groupBy(named(key_column).alias("_key")).agg(
        F.count(named(value_column)).alias("value_count")
    )
    ranked = with_row_number(counts.filter("_key IS NOT NULL"), ["_key"], "place")
    return ranked.select(
        F.col("_key").alias(key_column), "value_count", F.col("place").cast("int")
    )


def histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of the finite values in ``columns`` (default: all numeric) in two passes.

    The last bin includes the maximum, empty bins are included, and a constant column is centred in a range of width 1.
    """
    names = columns or numeric_columns(df)
    value = F.col("value")
    values = array_from_sql(f"double({quote_identifier(name)})" for name in names).cast(
        "array<double>"
    )
    unpivoted = df.select(F.posexplode(values).alias("column", "value")).filter(
        finite_or_null(value).isNotNull()
    )
    ranges = {
        column: (low, high) if low < high else (low - 0.5, high + 0.5)
        for column, low, high in unpivoted.groupBy("column")
        .agg(F.min(value), F.max(value))
        .collect()
    }
    bin_edges = literal_table(
        df.sparkSession,
        [
            (
                column,
                names[column],
                index,
                low + index * (high - low) / bins,
                low + (index + 1) * (high - low) / bins,
            )
            for column, (low, high) in ranges.items()
            for index in range(bins)
        ],
        "column int, column_name string, bin int, bin_start double, bin_end double",
    )
    bounds = [ranges.get(column, (0, 1)) for column in range(len(names))]
    low, high = (
        double_array(pair[side] for pair in bounds)[F.col("column")] for side in (0, 1)
    )
    bin_number = F.least(
        F.floor(F.try_divide(bins * (value - low), high - low)), F.lit(bins - 1)
    )
    counts = unpivoted.groupBy("column", bin_number.cast("int").alias("bin")).count()
    return bin_edges.join(counts, ["column", "bin"], "left").select(
        "column_name",
        "bin",
        "bin_start",
        "bin_end",
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row with the table's column, row, distinct row and null cell counts."""
    columns = [named(name) for name in df.columns]
    nulls_in_row = sum(column.isNull().cast("long") for column in columns)
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .select(
            F.lit(len(columns)).alias("column_count"),
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.coalesce(F.sum(nulls_in_row * F.col("_copies")), F.lit(0)).alias(
                "null_cells"
            ),
        )
    )

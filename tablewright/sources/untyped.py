"""Schema inference for CSV files: infer each column's type from all its values, then cast the column."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.dates import parse_epoch_nanos
from tablewright.sources.tables import literal_table

_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
_NUMBER_PATTERN = (
    r"(?i)\A(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)|nan)\z"
)
_REPORT_SCHEMA = (
    "column_name string, inferred_type string, filled_values long, unconvertible long, "
    "min_epoch_nanos long, max_epoch_nanos long, mean_epoch_nanos double"
)


class ColumnType(NamedTuple):
    """Inferred type and statistics of a string column. The last four fields are None except for date columns."""

    name: str
    kind: str = "empty"
    filled: int = 0
    unconvertible: int | None = None
    earliest: int | None = None
    latest: int | None = None
    mean: float | None = None


def infer_types(
    df: DataFrame, date_formats: Mapping[str, str] | None = None
) -> list[ColumnType]:
    """Infer the type of each string column in one pass over all rows. Only null and '' count as missing.

    The type is 'empty' if there are no values, 'integer' or 'double' if all values parse as such, 'date' if more than
    half are ISO dates, and otherwise 'text'. A column in ``date_formats`` is a 'date' if any value matches its format.
    """
    formats = date_formats or {}
    value = F.col("value")
    position = F.col("place")
    if unknown_cols := set(formats) - set(df.columns):
        raise ValueError(f"there are no text columns {sorted(unknown_cols)}")
    if not df.columns:
        return []
    nanos = parse_epoch_nanos(value)
    for name, pattern in formats.items():
        nanos = F.when(
            position == df.columns.index(name), parse_epoch_nanos(value, pattern)
        ).otherwise(nanos)
    cells = df.select(
        F.posexplode(F.array(*map(named, df.columns))).alias("place", "value")
    ).filter(value != "")
    is_integer = value.rlike(_INTEGER_PATTERN) & value.try_cast("long").isNotNull()
    count_aggs = [
        F.count("*"),
        F.count_if(is_integer),
        F.count_if(value.rlike(_NUMBER_PATTERN)),
        F.count("nanos"),
    ]
    date_aggs = [
        F.min("nanos"),
        F.max("nanos"),
        F.avg(F.col("nanos").cast("decimal(24, 0)")).cast("double"),
    ]
    column_stats = (
        cells.withColumn("nanos", nanos)
        .groupBy("place")
        .agg(*count_aggs, *date_aggs)
        .collect()
    )

    types = [ColumnType(name) for name in df.columns]
    for (
        index,
        value_count,
        integer_count,
        numeric_count,
        date_count,
        *date_stats,
    ) in column_stats:
        name = df.columns[index]
        if date_count if name in formats else 2 * date_count > value_count:
            types[index] = ColumnType(
                name, "date", value_count, value_count - date_count, *date_stats
            )
        elif numeric_count < value_count or name in formats:
            types[index] = ColumnType(name, "text", value_count)
        else:
            types[index] = ColumnType(
                name,
                "integer" if integer_count == value_count else "double",
                value_count,
            )
    return types


class TypedTable(NamedTuple):
    """A table with ``rows`` cast to their inferred types. Dates are epoch nanoseconds, or null if unparseable."""

    rows: DataFrame
    columns: list[ColumnType]

    @classmethod
    def of(
        cls, df: DataFrame, date_formats: Mapping[str, str] | None = None
    ) -> "TypedTable":
        def cast_column(column: ColumnType) -> Column:
            value = F.nullif(named(column.name), F.lit(""))
            if column.kind == "date":
                return parse_epoch_nanos(value, (date_formats or {}).get(column.name))
            return value.cast(
                {"integer": "long", "text": "string"}.get(column.kind, "double")
            )

        columns = infer_types(df, date_formats)
        return cls(
            df.select(*(cast_column(column).alias(column.name) for column in columns)),
            columns,
        )

    def report(self) -> DataFrame:
        return literal_table(self.rows.sparkSession, self.columns, _REPORT_SCHEMA)

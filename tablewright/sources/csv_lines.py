"""Load CSV files from an object store line by line, so that a malformed line does not affect the others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tablewright.functions.columns import (
    any_of,
    with_pushdown_barrier,
    named,
    quote_identifier,
)
from tablewright.plans.workspace import checkpoint
from tablewright.sources.objects import VERSION_ORDER, explode_object_lines
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import CSV_DIALECT

LINEAGE_COLUMNS = ("object_key", "version_id", "line_number")

_CORRUPT_RECORD = "_unreadable"
# Validate floats as strings, since Spark would also accept Java literals such as '2d' and '0x1p3'.
_FLOAT_PATTERN = r"(?i)\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+|(?<![+-])nan) *+\z"
# Detect lines that end inside a quoted field, which Spark would parse as if the field were complete.
_QUOTED_START_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_START_PATTERN}"|[^",])[^,]*+,|,)*+{_QUOTED_START_PATTERN}\z'
)


def filter_csv_objects(objects: DataFrame) -> DataFrame:
    return objects.filter(F.col("object_key").endswith(".csv"))


def _field_count(line: Column) -> Column:
    return F.regexp_count(F.regexp_replace(line, '"[^"]*"', ""), F.lit(",")) + 1


def parse_csv_objects(objects: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty line after a file's header into a row with lineage columns and ``last_modified``.

    A valid line has a typed ``record``. An invalid line instead has its raw text in ``line`` and a
    rejection ``reason``: a wrong field count, a type mismatch, an unclosed quote, or a missing key
    in the first field.
    """
    lines = explode_object_lines(objects).filter(
        (F.col("line_number") > 1) & (F.col("line") != "")
    )
    float_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]
    fields = [
        StructField(
            field.name, StringType() if field.name in float_columns else field.dataType
        )
        for field in schema
    ]
    permissive_schema = StructType(
        [*fields, StructField(_CORRUPT_RECORD, StringType())]
    )
    record = F.from_csv(
        "line",
        permissive_schema.toDDL(),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD, **CSV_DIALECT},
    )
    parsed = lines.select("*", with_pushdown_barrier(record).alias("record"))
    is_corrupt = F.col("record")[_CORRUPT_RECORD].isNotNull()
    casts_sql = ", ".join(
        f"cast(record.{quote_identifier(field.name)} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    reason = (
        F.when(
            is_corrupt & (_field_count(F.col("line")) != len(schema)),
            "wrong_field_count",
        )
        .when(
            is_corrupt
            | any_of(
                ~F.col("record")[name].rlike(_FLOAT_PATTERN) for name in float_columns
            ),
            "value_does_not_fit_type",
        )
        .when(
            F.col("line").contains('"') & F.col("line").rlike(_UNCLOSED_QUOTE_PATTERN),
            "unclosed_quote",
        )
        .when(F.col("record")[schema.names[0]].isNull(), "missing_key")
    )
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        *LINEAGE_COLUMNS,
        "last_modified",
        "reason",
        F.when(is_valid, F.expr(f"struct({casts_sql})")).alias("record"),
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").select(*LINEAGE_COLUMNS, "record.*")


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "reason", "line"
    )


def ingest_csv_objects(
    objects: DataFrame, schema: StructType, table: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Overwrite ``table`` with the valid lines and ``quarantine`` with the invalid ones. Return all parsed lines."""
    parsed = checkpoint(parse_csv_objects(objects, schema))
    quarantine.replace(bad_lines(parsed))
    table.replace(good_lines(parsed))
    return parsed


def upsert_csv_objects(
    objects: DataFrame, table: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Upsert the files into a table keyed by its first column, using each key's last valid line in its latest file.

    Returns the merged rows with ``action`` ('kept', 'replaced' or 'added') and the source object's ``source_key``.
    """
    target = table.read()
    key = target.columns[0]
    parsed = checkpoint(parse_csv_objects(objects, target.schema))
    quarantine.replace(bad_lines(parsed))
    latest_record = F.max_by(
        F.struct("object_key", "record"), F.struct(*VERSION_ORDER, "line_number")
    )
    updates = (
        parsed.filter("reason IS NULL")
        .groupBy(F.col("record")[key].alias("key"))
        .agg(latest_record.alias("new"))
    )
    joined = target.select(named(key).alias("key"), F.struct("*").alias("old")).join(
        updates, "key", "full"
    )
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "added")
        .otherwise("replaced")
    )
    merged = checkpoint(
        joined.select(
            F.coalesce("new.record", "old").alias("record"),
            action.alias("action"),
            F.col("new.object_key").alias("source_key"),
        )
    )
    table.replace(merged.select("record.*"))
    return merged.select("record.*", "action", "source_key")

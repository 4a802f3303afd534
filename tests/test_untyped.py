"""Tests for reading CSV files without a schema and inferring their column types."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_epoch_nanos
from tablewright.jobs.ingestion import import_untyped_csv
from tablewright.ml.training import train_on_csv
from tablewright.session import temporary_setting
from tablewright.sources.tables import read_csv
from tablewright.sources.untyped import TypedTable
from tests.cases import to_indexed_pandas
from tests.helpers import assert_rows_equal

ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
)
NANOS_PER_DAY = 86_400 * 10**9


def test_parse_epoch_nanos_parses_iso_formats_and_returns_null_for_invalid_input(table):
    cases = {
        "1970-01-02": NANOS_PER_DAY,
        "1970-01-02 00:00:00.5": NANOS_PER_DAY + 5 * 10**8,
        "1970-01-02T12:00:00+12:00": NANOS_PER_DAY,
    }
    cases |= {"1969-12-31T00:00:00.000001Z": 1000 - NANOS_PER_DAY, "9999-01-01": None}
    cases |= dict.fromkeys(
        [" 1970-01-02", "1970-02-30", "1970-1-2", "1970-01-02Z", "1970-01-02 24:00:00"]
    )
    assert_rows_equal(
        table("text string", *zip(cases)).select(
            "text", parse_epoch_nanos(F.col("text"))
        ),
        cases.items(),
    )


def test_infers_first_matching_type_for_each_column(table):
    columns = {
        "nothing": ["", None, ""],
        "whole": ["-1", "+2", ""],
        "huge": ["1", "9223372036854775808", "NaN"],
        "mostly": ["1970-01-01", "1970-01-03", "soon"],
        "half": ["1970-01-01", "1", None],
        "stated": ["19700102", "1", "2"],
    }
    raw_df = table(
        ", ".join(f"{name} string" for name in columns), *zip(*columns.values())
    )
    typed_table = TypedTable.of(raw_df, {"stated": "yyyyMMdd"})
    assert [column.kind for column in typed_table.columns] == [
        "empty",
        "integer",
        "double",
        "date",
        "text",
        "date",
    ]
    assert typed_table.columns[3] == (
        "mostly",
        "date",
        3,
        1,
        0,
        2 * NANOS_PER_DAY,
        NANOS_PER_DAY,
    )
    assert typed_table.rows.first() == (None, -1, 1.0, 0, "1970-01-01", NANOS_PER_DAY)


def test_import_infers_column_types_from_exported_values(spark, rough_dir):
    report = {row[:2]: row for row in import_untyped_csv(spark, rough_dir).collect()}
    assert len(report) == 39 + 14
    for table_name in ("service_cases", "company_changes"):
        for column, values in pd.read_parquet(
            f"{rough_dir}/{table_name}.parquet", dtype_backend="pyarrow"
        ).items():
            strings = pd.Series(
                [str(value) for value in values.dropna() if value != ""], dtype=str
            )
            iso_strings = strings[strings.str.fullmatch(ISO_TIMESTAMP_PATTERN)]
            dates = (
                pd.to_datetime(iso_strings, format="ISO8601", errors="coerce", utc=True)
                .dropna()
                .astype("int64")
            )
            expected = (
                {"i": "integer", "f": "double"}.get(values.dtype.kind, "text"),
                len(strings),
                None,
                None,
                None,
            )
            if 2 * len(dates) > len(strings):
                expected = (
                    "date",
                    len(strings),
                    len(strings) - len(dates),
                    dates.min(),
                    dates.max(),
                )
                assert report[table_name, column].mean_epoch_nanos == pytest.approx(
                    dates.mean()
                )
            assert report[table_name, column][2:7] == expected


def test_single_csv_is_split_into_partitions_and_supports_training_without_schema(
    spark, tmp_path
):
    lines = [
        f"{key},2024-01-{1 + key % 28:02}T08:00:00Z,{int(key % 28 > 13)}"
        for key in range(200)
    ]
    (tmp_path / "cases.csv").write_text("\n".join(["id,opened,target", *lines]))
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        assert read_csv(spark, str(tmp_path)).rdd.getNumPartitions() > 1
        scored_pdf = to_indexed_pandas(
            train_on_csv(spark, str(tmp_path), model="DTC").scored, "row_id"
        )
    assert len(scored_pdf) == 200 and (scored_pdf.prediction == scored_pdf.label).all()

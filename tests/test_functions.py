"""Test column functions on edge cases. The malformed dates and JSON are synthetic test data."""

import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions import columns, dates, draws, json_values, text
from tablewright.jobs.exploration import reverse_and_rotate_text


@pytest.fixture
def apply(table):
    def evaluate(function, values, data_type="string") -> list:
        df = table(f"place int, value {data_type}", *enumerate(values))
        return [
            result
            for _, result in sorted(
                df.select("place", function(F.col("value"))).collect()
            )
        ]

    return evaluate


def test_collapse_whitespace_matches_python_split_and_join(apply):
    whitespace_chars = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ]
    values = [
        "",
        " ",
        "a  b",
        " a b ",
        "a​b﻿",
        *(f"{char}a {char}b{char} c{char}" for char in whitespace_chars),
    ]
    assert apply(text.collapse_whitespace, [*values, None]) == [
        *(" ".join(value.split()) for value in values),
        None,
    ]


def test_rotate_right_shifts_by_one_code_point(apply):
    values = ["hello world", "", "x", "ab\U0001f600", "é", " a\n"]
    assert apply(text.rotate_right, [*values, None]) == [
        *(value[-1:] + value[:-1] for value in values),
        None,
    ]


def test_contains_pattern_is_case_sensitive_and_false_for_null(apply):
    actual = apply(
        lambda name: text.contains_pattern(name, "An"),
        ["Angola", "Iran", "x\nAn", "", None],
    )
    assert actual == [True, False, True, False, False]


def test_epoch_nanos_parses_strictly_in_utc(apply):
    expected = {
        "1970-01-01 00:00:01": ("ok", 10**9),
        "2024-03-10 02:30:00": ("ok", 1710037800 * 10**9),
        "1677-09-21 00:12:44": ("ok", -9223372036 * 10**9),
        "2262-04-11 23:47:16": ("ok", 9223372036 * 10**9),
        "1677-09-21 00:12:43": ("out_of_range", None),
        "0001-01-01 00:00:00": ("out_of_range", None),
        "9999-12-31 23:59:59": ("out_of_range", None),
        "": ("missing", None),
        None: ("missing", None),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
    ]
    invalid += [
        "2023-01-01",
        " 2023-01-01 00:00:00",
        "2023-01-01 00:00:00\n",
        "2023-01-01T00:00:00",
    ]
    expected |= dict.fromkeys(invalid, ("invalid", None))
    actual = apply(
        lambda value: F.struct(
            dates.epoch_nanos_status(value), dates.epoch_nanos(value)
        ),
        expected,
    )
    assert actual == list(expected.values())


def test_parse_json_object_requires_single_well_formed_object(apply):
    valid = ["{}", ' {"a": 1}\n', '{"a": "\\u00e9", "b": [1, {}]}']
    invalid = [
        None,
        "",
        "[]",
        "1",
        '"a"',
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    actual = apply(
        lambda value: json_values.parse_json_object(value).isNotNull(), valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_json_extraction_does_not_coerce_types(apply):
    def extract_string_and_integer(value):
        document = json_values.parse_json_object(value)
        return F.struct(
            json_values.extract_string(document, "a.b"),
            json_values.extract_integer(document, "a.b"),
        )

    values = ['"7"', "7", "7.0", "true", "null", "[7]", str(2**63), '"\\u0041"']
    actual = apply(
        extract_string_and_integer,
        [f'{{"a.b": {value}, "A.B": 1}}' for value in values],
    )
    assert actual == [("7", None), (None, 7), *[(None, None)] * 5, ("A", None)]


def test_extract_raw_json_preserves_numeric_literals(apply):
    numbers = ["1e999", "-1E-999", "9" * 43, "0.10", "-0"]
    strings = ['"7"', r'"a\\\"-1\\"', '"' + r"1\n" * 50_000 + '"']
    values = [
        *numbers,
        *strings,
        "true",
        "null",
        f"[{','.join(numbers + strings)}]",
        '{"1":{"-2":3.0e+400}}',
    ]
    documents = [
        f'{{"before": -1.5e3, "part": {value} , "after": "2"}}' for value in values
    ]
    assert apply(
        lambda col: json_values.extract_raw_json(col, "$.part"),
        [*documents, "{}", None],
    ) == [*values, None, None]


def test_all_finite_is_false_for_null_nan_or_infinity(apply):
    values = [
        [1.0, -2.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
        [0.0, float("-inf")],
    ]
    assert apply(columns.all_finite, values, "array<double>") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_most_frequent_breaks_ties_by_smallest_value(apply):
    assert apply(
        columns.most_frequent, [[3, 1, 3], [2, 1, 2, 1], [5]], "array<int>"
    ) == [3, 1, 5]


def test_bootstrap_counts_have_unit_mean_and_variance(spark):
    spark_counts = (
        spark.range(50_000)
        .select(draws.random_bootstrap_count(1, "test", "id"))
        .toArrow()[0]
        .to_numpy()
    )
    for counts in (spark_counts, draws.scrambled_copies(1, np.arange(50_000))):
        assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.03)


def test_names_are_reversed_by_code_point(spark, table, tmp_path):
    names = [(1, "a\U0001f600e\u0301"), (2, ""), (3, None)]
    table("client_id long, client_name string", *names).write.parquet(
        f"{tmp_path}/branch_client.parquet"
    )
    expected = [
        (1, "\u0301e\U0001f600a", "\u0301a\U0001f600e"),
        (2, "", ""),
        (3, None, None),
    ]
    assert sorted(reverse_and_rotate_text(spark, str(tmp_path)).collect()) == expected

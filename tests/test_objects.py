"""Test object copying and parsing. The malicious keys and malformed files are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tablewright.sources import csv_lines, objects
from tablewright.sources.sparse import parse_sparse_lines
from tablewright.sources.store import StoredTable
from tests.helpers import OBJECT_SCHEMA, assert_rows_equal

BASE_DATE = datetime(2024, 3, 1)
RECORD_SCHEMA = "id long, note string, amount double, count int"


@pytest.fixture
def bucket(table):
    """Return a factory that builds bucket 'b' from (key, content) pairs; later pairs are newer versions."""
    return lambda *pairs: table(
        OBJECT_SCHEMA,
        *[
            (version_id, "b", key, BASE_DATE, body)
            for version_id, (key, body) in enumerate(pairs)
        ]
    )


def test_copy_writes_only_safe_keys_and_preserves_content(bucket, tmp_path):
    safe_objects = {"p/a b%20é.gz": b"\x00\xff", "p/_x/.y": b"", "p2": b"new"}
    skipped_statuses = {
        "p/": "folder",
        "p//a": "unsafe",
        "p/../../out": "unsafe",
        "p/./a": "unsafe",
    }
    objects_df = bucket(
        ("p2", b"old"),
        *safe_objects.items(),
        *[(key, b"x") for key in skipped_statuses],
        ("P/a", b"x")
    )
    destination = tmp_path / "to 100%"
    for _ in range(2):
        report_df = objects.copy_prefix(objects_df, "b", "p", str(destination))
    assert_rows_equal(
        report_df.select("object_key", "status"),
        (skipped_statuses | dict.fromkeys(safe_objects, "copied")).items(),
    )
    written_files = {
        str(path.relative_to(destination)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written_files == safe_objects


def test_copy_raises_on_write_failure(bucket, tmp_path):
    (tmp_path / "p").write_text("a file where a folder is needed")
    with pytest.raises(Exception, match="directory"):
        objects.copy_prefix(bucket(("p/a", b"x")), "b", "p", str(tmp_path))


def test_import_overwrites_file_and_logs_missing_object(bucket, tmp_path, caplog):
    destination = tmp_path / "settings"
    destination.write_text("a longer old text")
    assert (
        objects.import_object(bucket(("k", b"new")), "b", "k", str(destination))
        .first()
        .size_bytes
        == 3
    )
    assert objects.import_object(
        bucket(("k", b"other")), "b", "K", str(destination)
    ).isEmpty()
    assert destination.read_text() == "new" and "has no object" in caplog.text


def test_reads_local_directory_as_bucket(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "100%é+.txt").write_bytes(b"xyz")
    listing_df = objects.list_objects(
        objects.read_folder_objects(spark, str(tmp_path), "local"), "local", "a "
    )
    assert_rows_equal(
        listing_df.select("object_key", "size_bytes"), [("a b/100%é+.txt", 3)]
    )


def test_csv_lines_are_validated_independently(bucket):
    expected_by_line = {
        '1,"a,""b""",2.5,"3"': (None, (1, 'a,"b"', 2.5, 3)),
        '2,"",,': (None, (2, None, None, None)),
        "3, x\\ ,1e3,-4": (None, (3, " x\\ ", 1000.0, -4)),
        "4,a,-inf,": (None, (4, "a", float("-inf"), None)),
        "4,a,NaN,": (None, (4, "a", float("nan"), None)),
        "4,a,1": ("wrong_field_count", None),
        "5,a,1,2,": ("wrong_field_count", None),
        " ": ("wrong_field_count", None),
        "6,a,many,2": ("value_does_not_fit_type", None),
        "6,a,2d,2": ("value_does_not_fit_type", None),
        "7,a,1,2.5": ("value_does_not_fit_type", None),
        "8,a,1,3000000000": ("value_does_not_fit_type", None),
        ",a,1,2": ("missing_key", None),
    }
    content = "\r\n".join(["﻿id,note,amount,count", "", *expected_by_line]).encode()
    parsed_df = csv_lines.parse_csv_objects(
        bucket(("a.csv", content), ("b.csv", b"")), StructType.fromDDL(RECORD_SCHEMA)
    )
    expected = [
        (line_number, *outcome)
        for line_number, outcome in enumerate(expected_by_line.values(), 3)
    ]
    assert_rows_equal(parsed_df.select("line_number", "reason", "record"), expected)


def test_upsert_uses_last_valid_line_of_latest_file(spark, table, bucket, tmp_path):
    target_table = StoredTable(spark, tmp_path / "table").replace(
        table(RECORD_SCHEMA, (1, "old", 1.0, 1), (2, "old", 1.0, 1))
    )
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    objects_df = bucket(
        ("z.csv", b"h\n1,first,,\n3,first,,"),
        ("a.csv", b"h\n1,second,,\n1,last,,\n3,bad"),
    )
    merged_df = csv_lines.upsert_csv_objects(
        objects_df, target_table, quarantine
    ).select("id", "action", "source_key")
    assert_rows_equal(
        merged_df, [(1, "replaced", "a.csv"), (2, "kept", None), (3, "added", "z.csv")]
    )
    csv_lines.upsert_csv_objects(objects_df, target_table, quarantine)
    assert_rows_equal(
        target_table.read(),
        [(1, "last", None, None), (2, "old", 1.0, 1), (3, "first", None, None)],
    )
    assert_rows_equal(quarantine.read().select("line"), [["3,bad"]])


def test_sparse_lines_require_ascending_indexes_and_finite_values(table):
    valid_lines = {
        "1": (1, [0.0, 0.0, 0.0]),
        "  0  0:1.5   2:-2e1 ": (0, [1.5, 0.0, -20.0]),
    }
    invalid_lines = [
        "2 0:1",
        "1.0",
        "1 3:1",
        "1 1:1 0:1",
        "1 1:1 1:2",
        "1 1:",
        "1 -1:1",
        "1 0:nan",
        "1 0:1e999",
        "1\t0:1",
    ]
    parsed_df = parse_sparse_lines(
        table(
            "line string",
            *[[line] for line in [*valid_lines, *invalid_lines, "", "  "]]
        ),
        3,
    )
    assert_rows_equal(
        parsed_df,
        [
            (line, *valid_lines.get(line, (None, None)))
            for line in [*valid_lines, *invalid_lines]
        ],
    )

"""Test stored tables and catalog operations."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import Constraints
from tablewright.sources import catalog
from tablewright.sources.store import KeyedTable, StoredTable, latest_by
from tablewright.sources.tables import has_line_breaks, read_csv, write_csv
from tests.helpers import assert_rows_equal

PEOPLE_SCHEMA = "id long, name string"


@pytest.fixture
def people(spark, table, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "people [*]").replace(
        table(PEOPLE_SCHEMA, (1, "Ada"), (2, None))
    )


def test_failed_write_leaves_table_unchanged(spark, people):
    with pytest.raises(Exception, match="stopped halfway"):
        people.replace(
            spark.range(0, 4, 1, 1).filter(
                F.assert_true(F.col("id") < 3, "stopped halfway").isNull()
            )
        )
    reopened = StoredTable(spark, people.path)
    assert_rows_equal(reopened.read(), [(1, "Ada"), (2, None)])
    assert_rows_equal(
        reopened.replace(reopened.read().filter("id = 1")).read(), [(1, "Ada")]
    )


def test_labelled_append_is_idempotent_and_matches_columns_by_name(
    spark, table, people
):
    for _ in range(2):
        StoredTable(spark, people.path).append(
            table("name string, id int", ("Bo", 3)), "third"
        )
    assert_rows_equal(
        people.append(table("id long", [4])).read(),
        [(1, "Ada"), (2, None), (3, "Bo"), (4, None)],
    )
    with pytest.raises(ValueError, match="age"):
        people.append(table("age int", [1]))


def test_recreating_dropped_column_does_not_restore_values(table, people):
    people.add_column("gpa", "decimal(3,2)").append(
        table("id long, gpa decimal(3,2)", (3, Decimal("3.25")))
    )
    assert_rows_equal(
        people.read().select("id", "gpa"), [(1, None), (2, None), (3, Decimal("3.25"))]
    )
    with pytest.raises(ValueError, match="already exists"):
        people.add_column("GPA", "int")
    assert (
        people.drop_column("gpa")
        .add_column("gpa", "int")
        .read()
        .filter("gpa IS NOT NULL")
        .isEmpty()
    )


def test_keyed_table_keeps_latest_row_after_compaction(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, tmp_path, latest_by(["key"], ["version"]), compact_every=2
    )
    for batch_id, row in enumerate([("a", 2), ("b", 1), ("a", 1), ("b", 3)]):
        keyed_table.upsert(table("key string, version int", row), f"batch-{batch_id}")
    keyed_table.upsert(table("key string, version int", ("c", 1)), "batch-0")
    assert_rows_equal(keyed_table.read(), [("a", 2), ("b", 3)])


def test_csv_round_trip_preserves_special_values(spark, table, tmp_path):
    rows = [
        (' a,"b"\nc ', float("inf")),
        ("\\", float("-inf")),
        ("x", float("nan")),
        (None, 0.1),
    ]
    df = table("text string, number double", *rows)
    write_csv(df, f"{tmp_path}/export")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/export", df.schema, has_line_breaks(df)), rows
    )


def test_catalog_lists_describes_and_exports_only_tables(spark, people, tmp_path):
    catalog.create_database(spark, "club", str(tmp_path / "club"))
    for _ in range(2):
        catalog.store_table(
            people.read(),
            "club",
            "members",
            str(tmp_path),
            Constraints({"members": ("id",)}),
        )
    spark.sql("CREATE OR REPLACE VIEW club.names AS SELECT name FROM club.members")
    people.read().createOrReplaceTempView("visitors")
    assert_rows_equal(catalog.table_sizes(spark, ["Club"]), [("club", "members", 2, 2)])
    assert_rows_equal(
        catalog.describe_table(spark, "club", "members"),
        [("members", "id", 0, "bigint", 1), ("members", "name", 1, "string", 0)],
    )
    for _ in range(2):
        exports = catalog.export_database(spark, "club", str(tmp_path / "exports"))
    assert list(exports) == ["members"]
    assert_rows_equal(exports["members"], people.read().collect())


@pytest.mark.parametrize("name", ["absent", "x` UNION SELECT 1 --"])
def test_describe_unknown_table_raises(spark, name):
    with pytest.raises(ValueError, match="no table"):
        catalog.describe_table(spark, "default", name)


def test_query_parameters_are_bound_as_literals(spark, table):
    names = ["a  b", "a b", "' OR 1=1 --"]
    tables = {"places": table(PEOPLE_SCHEMA, *enumerate(names))}
    for row_id, name in enumerate(names):
        result_df = catalog.run_query(
            spark,
            "SELECT id\n  FROM places\n\tWHERE name = :name",
            tables,
            {"name": name},
        )
        assert_rows_equal(result_df, [(row_id,)])

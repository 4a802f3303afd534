"""Test key constraints and referential actions on a small synthetic database."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablewright.jobs.layout import (
    COMPANY_CONSTRAINTS,
    COMPANY_TABLES,
    SALES_CONSTRAINTS,
    SALES_TABLES,
)
from tablewright.operators import audits
from tablewright.operators.constraints import Constraints, ForeignKey, OnDelete
from tablewright.operators.deletes import DeletePlan
from tablewright.operators.hierarchy import assign_load_levels
from tablewright.operators.loading import Backfill, load_database
from tablewright.plans import joins
from tablewright.sources.store import StoredTable
from tablewright.sources.tables import read_tables
from tests.helpers import assert_rows_equal, get_physical_plan

KEY_CONSTRAINTS = Constraints(
    {"staff": ("id",), "office": ("id",), "visit": ("staff", "office")},
    (
        ForeignKey("visit", "staff", "staff", OnDelete.CASCADE),
        ForeignKey("visit", "office", "office", OnDelete.CASCADE),
        ForeignKey("staff", "boss", "staff", OnDelete.SET_NULL),
        ForeignKey("office", "head", "staff", OnDelete.SET_NULL),
    ),
).with_foreign_key(ForeignKey("staff", "office", "office", OnDelete.SET_NULL))


@pytest.fixture
def tables(table):
    visits = [
        (1, 10, 5),
        (1, 10, 5),
        (2, 10, 1),
        (2, 10, 2),
        (3, 11, None),
        (None, 10, 1),
        (9, 11, 1),
    ]
    return {
        "staff": table(
            "id long, boss long, office long",
            (1, None, None),
            (2, 1, 10),
            (3, 2, 99),
            (4, 9, 11),
        ),
        "office": table("id long, head long", (10, 1), (11, 3), (12, 1)),
        "visit": table("staff long, office long, hours int", *visits),
    }


def test_audits_find_duplicates_nulls_and_orphans(tables):
    assert_rows_equal(
        audits.find_key_violations(tables, KEY_CONSTRAINTS).drop("table_name", "id"),
        [
            (1, 10, "repeated_key", 2, 1),
            (2, 10, "repeated_key", 2, 2),
            (None, 10, "null_key", 1, 1),
        ],
    )
    assert_rows_equal(
        audits.count_nulls(tables, KEY_CONSTRAINTS).filter("violated"),
        [("visit", "staff", 7, 1, True, True)],
    )
    assert_rows_equal(
        audits.find_orphans(tables, KEY_CONSTRAINTS),
        [
            ("visit", "staff", 9, "staff", 1),
            ("staff", "boss", 9, "staff", 1),
            ("staff", "office", 99, "office", 1),
        ],
    )


def _find_key_violations(df, *key_cols: str):
    return audits.find_key_violations({"t": df}, Constraints({"t": key_cols})).drop(
        "table_name"
    )


@pytest.mark.parametrize("width", [2, 3, 5])
def test_key_audit_counts_rare_frequent_and_null_keys_exactly(table, width):
    rng = random.Random(width)
    names = [None, "", "a", "A", "a ", "\u00e9", "e\u0301"]
    keys = [(rng.randrange(900), rng.choice(names)) for _ in range(6000)]
    keys += [(None, "a"), (None, "b"), (None, "b"), *[(None, None), (7, "a")] * 1500]
    rows = [
        (*key, rng.choice([None, 0.0, -0.0, 1.5]), rng.choice(names), 1) for key in keys
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[:2]].append(row[:width])
    expected = [
        (
            *key,
            "null_key" if None in key else "repeated_key",
            len(group),
            len(set(group)),
        )
        for key, group in groups.items()
        if None in key or len(group) > 1
    ]
    df = table("id long, name string, `a.b` double, row_count string, last int", *rows)
    assert_rows_equal(
        _find_key_violations(df.drop(*df.columns[width:]), "id", "name"), expected
    )


def test_key_audit_shuffles_junction_table_once(table):
    df = table(
        "staff long, office long, hours long", *((i % 4999, 1, i) for i in range(5000))
    )
    violations_df = _find_key_violations(df, "staff", "office")
    assert get_physical_plan(violations_df).count("Exchange") == 1
    assert_rows_equal(violations_df, [(0, 1, "repeated_key", 2, 2)])


def test_key_audit_does_not_shuffle_full_rows_of_valid_wide_table(tables):
    violations_df = _find_key_violations(tables["staff"], "id")
    assert (
        "Exchange" not in get_physical_plan(violations_df) and violations_df.isEmpty()
    )
    assert (
        violations_df.schema.simpleString()
        == "struct<id:bigint,problem:string,row_count:bigint,distinct_rows:bigint>"
    )


@pytest.mark.parametrize(
    ("key", "violation"),
    [("NULL", (None, "null_key", 1, 1)), ("3", (3, "repeated_key", 2, 2))],
)
def test_key_audit_finds_single_violation_in_wide_table(spark, key, violation):
    df = spark.range(5000).selectExpr(
        f"if(id = 4999, {key}, id) staff", "string(id) name", "id % 7 office"
    )
    assert_rows_equal(_find_key_violations(df, "staff"), [violation])


def test_key_audit_does_not_send_skewed_key_to_single_task(spark, monkeypatch):
    input_row_counts = []
    ranked_counts = audits._ranked_counts

    def spy_ranked_counts(df, key):
        input_row_counts.append(df.count())
        return ranked_counts(df, key)

    monkeypatch.setattr(audits, "_ranked_counts", spy_ranked_counts)
    df = spark.range(100_000).selectExpr("if(id % 5 = 0, NULL, id) staff", "id hours")
    assert_rows_equal(
        _find_key_violations(df, "staff"), [(None, "null_key", 20_000, 20_000)]
    )
    assert input_row_counts == [80_000]


@pytest.mark.parametrize(
    ("key", "value"),
    [
        ("id % 2999", "double('NaN')"),
        ("id % 2999", "if(id = 0, map(1, 2, 3, 4), map(3, 4, 1, 2))"),
        ("id % 2999", "make_interval(1, 2)"),
        ("collate(if(id = 0, 'A', 'a') || id % 2999, 'UTF8_LCASE')", "1"),
    ],
)
def test_key_audit_finds_duplicates_with_edge_case_types(spark, key, value):
    df = spark.range(3000).selectExpr(f"{key} AS staff", f"{value} AS value")
    assert_rows_equal(
        _find_key_violations(df, "staff").drop("staff"), [("repeated_key", 2, 1)]
    )


def test_key_audit_of_empty_tables_is_empty(tables):
    assert_rows_equal(
        audits.find_key_violations(
            {name: df.limit(0) for name, df in tables.items()}, KEY_CONSTRAINTS
        ),
        [],
    )


def test_type_audit_checks_code_point_length_and_calendar_dates(table):
    rows = [
        ("\U0001f600", "2024-02-29"),
        ("a ", "2023-02-29"),
        ("", ""),
        (None, "0000-01-01"),
        (None, "2024-1-01"),
    ]
    constraints = Constraints(
        {}, declared_types={"t": {"letter": "varchar(1)", "day": "date"}}
    )
    assert_rows_equal(
        audits.count_type_violations(
            {"t": table("letter string, day string", *rows)}, constraints
        ),
        [("t", "letter", "varchar(1)", 3, 1, 2), ("t", "day", "date", 5, 4, 10)],
    )


def test_loaded_database_passes_its_audits(spark, tables, tmp_path, either_join):
    report = load_database(
        tables,
        KEY_CONSTRAINTS,
        "firm",
        str(tmp_path),
        [Backfill("staff", "office", "office", "head")],
    )
    assert_rows_equal(
        report,
        [
            ("staff", 4, 0, 0, 4, 2, 2),
            ("office", 3, 0, 0, 3, 0, 0),
            ("visit", 7, 1, 4, 2, 0, 0),
        ],
    )
    loaded = {name: spark.table(f"firm.{name}") for name in tables}
    assert_rows_equal(
        loaded["staff"], [(1, None, 10), (2, 1, 10), (3, 2, 11), (4, None, 11)]
    )
    assert (
        audits.find_key_violations(loaded, KEY_CONSTRAINTS).isEmpty()
        and audits.find_orphans(loaded, KEY_CONSTRAINTS).isEmpty()
    )
    reason_counts_df = (
        StoredTable(spark, tmp_path / "rejected" / "visit")
        .read()
        .groupBy("reason")
        .count()
    )
    assert_rows_equal(
        reason_counts_df,
        [("conflicting_key", 2), ("null_key", 1), ("missing_staff", 1)],
    )


def test_deletes_set_null_and_cascade_but_preserve_existing_orphans(
    spark, table, tables, tmp_path, either_join
):
    delete_requests = {
        "staff": table("id long", [1], [1], [9], [None]),
        "office": F.col("id") == 10,
    }
    output_tables = {name: StoredTable(spark, tmp_path / name) for name in tables}
    report = DeletePlan(tables, KEY_CONSTRAINTS, delete_requests).store(output_tables)
    assert_rows_equal(
        report, [("staff", 4, 1, 3, 1), ("office", 3, 1, 2, 1), ("visit", 7, 5, 2, 0)]
    )
    assert_rows_equal(
        output_tables["staff"].read(), [(2, None, None), (3, 2, 99), (4, 9, 11)]
    )
    assert_rows_equal(output_tables["visit"].read(), [(3, 11, None), (9, 11, 1)])


def test_tables_are_created_from_declared_schema(spark, table, tmp_path):
    constraints = replace(COMPANY_CONSTRAINTS, foreign_keys=())
    load_database(
        {"branch": table("branch_name double, branch_id int", (1.5, 7))},
        constraints,
        "typed",
        str(tmp_path),
    )
    assert_rows_equal(spark.table("typed.branch"), [(7, "1.5", None, None)])
    assert (
        "varchar(40)"
        in spark.sql("SHOW TBLPROPERTIES typed.branch (declared_types)").first().value
    )
    with pytest.raises(ValueError, match="junk"):
        load_database(
            {"branch": table("branch_id long, junk int")},
            constraints,
            "typed",
            str(tmp_path),
        )


def test_row_on_two_cascade_paths_is_deleted_once(spark, table, tmp_path):
    tables = {
        "region": table("r_regionkey long", [1], [2]),
        "nation": table("n_nationkey long, n_regionkey long", (10, 1), (20, 2)),
        "customer": table("c_custkey long, c_nationkey long", (1, 10), (2, 20)),
        "supplier": table("s_suppkey long, s_nationkey long", (1, 10), (2, 20)),
        "orders": table("o_orderkey long, o_custkey long", (1, 1), (2, 2)),
        "lineitem": table(
            "l_orderkey long, l_suppkey long", (1, 1), (1, 2), (2, 1), (2, 2), (2, None)
        ),
    }
    lineitem_table = StoredTable(spark, tmp_path)
    report = DeletePlan(
        tables, SALES_CONSTRAINTS, {"region": F.col("r_regionkey") == 1}
    ).store({"lineitem": lineitem_table})
    assert_rows_equal(report, [("lineitem", 5, 3, 2, 0)])
    assert_rows_equal(lineitem_table.read(), [(2, 2), (2, None)])


@pytest.mark.parametrize(
    ("keys", "names", "large"),
    [
        (COMPANY_CONSTRAINTS, COMPANY_TABLES, ["employee", "works_with"]),
        (SALES_CONSTRAINTS, SALES_TABLES, ["lineitem"]),
    ],
)
def test_deletes_too_large_to_broadcast_still_scan_each_table_once(
    spark, small_dir, monkeypatch, keys, names, large
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    delete_plan = DeletePlan(
        read_tables(spark, small_dir, names), keys, {names[0]: F.lit(True)}
    )
    assert [
        get_physical_plan(delete_plan.marked(name)).count("FileScan") for name in large
    ] == [1] * len(large)


def test_rejects_unsupported_constraints():
    with pytest.raises(ValueError, match="single-column"):
        KEY_CONSTRAINTS.with_foreign_key(
            ForeignKey("staff", "id", "visit", OnDelete.CASCADE)
        )
    with pytest.raises(ValueError, match="cycle"):
        KEY_CONSTRAINTS.with_foreign_key(
            ForeignKey("staff", "boss", "staff", OnDelete.CASCADE)
        ).cascade_levels(["staff"])


def test_load_levels_handle_deep_hierarchies_and_cycles(table, either_join):
    rng = random.Random(5)
    parents = {0: None, 200: -1, 300: 300, 301: 302, 302: 303, 303: 301} | {
        key: key - 1 for key in range(1, 70)
    }
    parents |= {
        key: rng.choice([0, 0, 0, 69, 200, 300, 303]) for key in range(400, 500)
    }

    def traverse_to_root(key: int) -> tuple:
        for level in range(len(parents)):
            if parents[key] not in parents:
                return level, key, False
            key = parents[key]
        return None, None, True

    levels_df = assign_load_levels(
        table("id long, boss long", *parents.items()), "id", "boss"
    )
    assert_rows_equal(levels_df, [(key, *traverse_to_root(key)) for key in parents])

"""Test inserts, updates and merges against sequential execution of the same statements."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.changes import ChangeLogSpec, merge_changes
from tablewright.operators.inserts import insert_rows
from tablewright.operators.updates import fill_by_key, update_rows
from tablewright.sources.store import StoredTable
from tests.changes import (
    CHANGE_SCHEMA,
    ROW_SCHEMA,
    generate_random_changes,
    replay_changes,
)
from tests.helpers import assert_rows_equal


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture
def rejected(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "rejected")


@pytest.mark.parametrize(
    ("present", "opening"),
    [([], [None, -5]), ([], [-9, None, -8]), ([3, 40], [None, 3])],
)
def test_auto_increment_keys_match_sequential_inserts(
    table, stored, rejected, present, opening
):
    rng = random.Random(len(opening))
    input_keys = opening + [
        rng.choice([None, None, rng.randrange(seq * 2 + 1)]) for seq in range(300)
    ]
    expected = dict.fromkeys(present)
    for seq, key in enumerate(input_keys):
        expected.setdefault(max(expected, default=0) + 1 if key is None else key, seq)

    stored.replace(table("id long, turn long", *[(key, None) for key in present]))
    inserts_df = table(
        "turn long, id long", *rng.sample(list(enumerate(input_keys)), len(input_keys))
    )
    insert_rows(stored, inserts_df, "id", ["turn"], rejected, "batch", auto_key=True)
    assert_rows_equal(stored.read(), expected.items())
    assert rejected.read().count() == len(input_keys) + len(present) - len(expected)


def test_auto_increment_key_overflow_is_rejected(table, stored, rejected):
    inserts_df = table("turn int, id long", (1, 2**63 - 1), (2, None))
    result_df = insert_rows(
        stored.create("id long"),
        inserts_df,
        "id",
        ["turn"],
        rejected,
        "batch",
        auto_key=True,
    )
    assert_rows_equal(result_df, [(1, 2**63 - 1, "inserted"), (2, None, "null_key")])


def test_inserts_are_idempotent(table, stored, rejected, either_join):
    stored.replace(table("id long, name string", (1, "old")))
    inserts_df = table("turn int, id long", (1, 1), (3, 2), (2, 2), (4, None))
    for _ in range(2):
        insert_rows(stored, inserts_df, "id", ["turn"], rejected, "batch")
    assert_rows_equal(stored.read(), [(1, "old"), (2, None)])
    assert_rows_equal(
        rejected.read(),
        [(1, 1, "duplicate_key"), (3, 2, "duplicate_key"), (4, None, "null_key")],
    )


def test_update_counts_changed_rows_and_skips_null_conditions(table, stored):
    stored.replace(
        table(
            "major string", ["Biology"], ["Biology"], ["biology"], ["Biology "], [None]
        )
    )
    counts = [
        update_rows(stored, F.col("major") == "Biology", {"major": "Bio"})
        for _ in range(2)
    ]
    assert counts == [2, 0]
    assert_rows_equal(
        stored.read(), [["Bio"], ["Bio"], ["biology"], ["Biology "], [None]]
    )


def test_update_assignments_use_pre_update_values(table, stored):
    stored.replace(table("a int, b int", (1, 2), (5, 3)))
    update_rows(stored, F.col("a") < F.col("b"), {"a": F.col("b"), "b": F.col("a")})
    assert_rows_equal(stored.read(), [(2, 1), (5, 3)])


def test_fill_by_key_fills_only_nulls_with_minimum_lookup_value(table, either_join):
    staff_df = table("id long, office long", (1, None), (2, 9), (3, None))
    lookup_df = table(
        "manager long, office long", (1, 5), (1, 4), (2, 1), (None, 2), (8, 3)
    )
    assert_rows_equal(
        fill_by_key(staff_df, "id", "office", lookup_df),
        [(1, 4, True), (2, 9, False), (3, None, False)],
    )


def test_merge_matches_sequential_replay_and_is_idempotent(table, stored, rejected):
    initial_rows = [(key, key, None) for key in range(0, 40, 2)]
    changes = generate_random_changes(300)
    stored.replace(table(ROW_SCHEMA, *initial_rows))
    for _ in range(2):
        merge_changes(
            stored,
            table(CHANGE_SCHEMA, *changes),
            ChangeLogSpec("id", ["id", "a", "b"], ["time", "turn"]),
            rejected,
        )
        assert_rows_equal(stored.read(), replay_changes(initial_rows, changes))
    assert {row.reason for row in rejected.read().collect()} == {
        "null_key",
        "unknown_op",
    }

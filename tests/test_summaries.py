"""Test selections, counts and histograms with ties, nulls and constant columns."""

from tablewright.operators import selection, summaries
from tests.helpers import assert_rows_equal


def test_extremes_include_ties_and_exclude_nulls(table):
    df = table("id int, size long", (1, 9), (2, 9), (3, 5), (4, 0), (5, 0), (6, None))
    assert_rows_equal(selection.filter_max_rows(df, "size"), [(1, 9), (2, 9)])
    assert_rows_equal(selection.drop_extremes(df, "size"), [(3, 5)])
    assert selection.filter_max_rows(df.filter("size IS NULL"), "size").isEmpty()


def test_pattern_counts_rank_false_first_on_tie(table):
    df = table("`a.b` string", ["An"], ["xAn"], [None], ["an"])
    assert_rows_equal(
        summaries.count_pattern_matches(df, "a.b", "An"), [(False, 2, 1), (True, 2, 2)]
    )
    assert_rows_equal(summaries.count_pattern_matches(df, "a.b", "Z"), [(False, 4, 1)])


def test_groups_are_ordered_by_code_point(table):
    rows = [
        ("10", 1),
        ("10", 1),
        ("010", None),
        ("10 ", 2),
        ("", 3),
        (None, 4),
        ("\U0001f600", 5),
        ("￮", 6),
    ]
    assert_rows_equal(
        summaries.count_by_group(table("key string, value int", *rows), "key", "value"),
        [
            ("", 1, 1),
            ("010", 0, 2),
            ("10", 2, 3),
            ("10 ", 1, 4),
            ("￮", 1, 5),
            ("\U0001f600", 1, 6),
        ],
    )


def test_histograms_include_last_bin_edge_and_widen_constant_ranges(table):
    rows = [
        (0.0, 3, None, "a"),
        (4.0, 3, None, "b"),
        (float("nan"), None, None, "c"),
        (float("inf"), 3, None, "d"),
    ]
    result_df = summaries.histograms(
        table("`x/y` double, same int, blank double, name string", *rows), bins=2
    )
    assert_rows_equal(
        result_df,
        [
            ("x/y", 0, 0.0, 2.0, 1),
            ("x/y", 1, 2.0, 4.0, 1),
            ("same", 0, 2.5, 3.0, 0),
            ("same", 1, 3.0, 3.5, 3),
        ],
    )


def test_profile_counts_duplicates_and_null_values(table):
    df = table(
        "a string, b double",
        ("", float("nan")),
        ("", float("nan")),
        (None, None),
        (None, None),
        ("x", None),
    )
    assert_rows_equal(summaries.profile(df), [(2, 5, 3, 5)])
    assert_rows_equal(summaries.profile(df.limit(0)), [(2, 0, 0, 0)])

"""Tests for every column-adding operator on edge-case rows, conflicting column names and empty input."""

import pytest
from pyspark.sql import functions as F

from tablewright.llm.contamination import Decontaminator
from tablewright.llm.extraction import extract_main_text
from tablewright.llm.language import LanguageTagger
from tablewright.llm.personal_data import find_personal_data
from tablewright.llm.pieces import encode_pieces
from tablewright.llm.quality_model import QualityModel
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.urls import apply_url_rules
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_ROWS

CONFLICTING_COLUMN_NAMES = "_fields _key _found _rule _page digest SCORE kept ids spans rule contaminated kind key row a.b".split()

# Each operator, paired with its expected output column values for null or empty text.
OPERATORS = {
    "pieces": (encode_pieces, {"ids": [], "n_tokens": 0, "round_trip": True}),
    "personal data": (find_personal_data, {"spans": []}),
    "quality model": (
        lambda df: QualityModel.fit(df, F.col("doc_id") == 6).score(df),
        {"score": 0.0},
    ),
    "language": (
        lambda df: LanguageTagger.fit(df, label="kind").predict(df),
        {"lang_pred": "und", "score": 0.0},
    ),
    "urls": (
        lambda df: apply_url_rules(
            df, df.selectExpr("'org' host", "'/' path", "'block' verdict"), url="text"
        ),
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
    ),
    "extraction": (
        lambda df: extract_main_text(
            df.selectExpr("*", "text html", "'http://a/' || doc_id url")
        ),
        {"text": "", "n_shared_lines": 0},
    ),
    "quality rules": (
        apply_quality_rules,
        {"n_words": 0, "n_repeat_words": 0, "n_lines": 0, "kept": False},
    ),
    "contamination": (
        lambda df: Decontaminator().flag(df, df.selectExpr("doc_id item_id", "text")),
        {"contaminated": False, "n_items": 0, "item_id": None},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_conflicting_columns(table, name):
    operator, defaults = OPERATORS[name]
    docs_df = (
        table(DOC_SCHEMA, *EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
    )
    result_df = operator(docs_df)
    rows = [row.asDict() for row in result_df.collect()]
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        row[column] == "mine"
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if column.lower() not in defaults
    )
    assert [
        defaults.items() <= row.items() for row in rows if row["doc_id"] in (1, 2)
    ] == [True, True]
    first, second = (row for row in rows if row["doc_id"] == 6)
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_no_rows(table, name):
    operator, defaults = OPERATORS[name]
    result_df = operator(table(f"{DOC_SCHEMA}, kind string"))
    assert set(defaults) <= set(result_df.columns) and not result_df.collect()

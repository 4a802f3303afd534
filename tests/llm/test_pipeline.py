"""Tests that each pipeline stage is applied and clean documents are retained. The email address is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.pieces import decode_pieces
from tablewright.plans.workspace import stored
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables_dir(table, tmp_path) -> str:
    stage_cases = [
        (20, "12345 !!!"),
        (21, generate_text(21, 200)),
        (22, generate_text(21, 200) + " more"),
        (23, f"{generate_text(23)} {generate_text(99, 30)}"),
        (24, f"{generate_text(24)} kim@example.com"),
    ]
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, len(text or ""))
        for doc_id, text in EDGE_CASE_ROWS + stage_cases
    ]
    colliding_columns = dict.fromkeys(
        ["score", "_verdict", "_row", "_digest", "_spans", "_length", "ids"],
        F.lit("mine"),
    )
    table(DOCUMENT_SCHEMA, *rows).withColumns(colliding_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table("item_id long, text string", (1, generate_text(99, 30))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tables_dir):
    docs_df = input_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, tables_dir), name)
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage[:2] == [
        [0, 4, 5, 6, 6, 7, 7, 21, 22, 23, 24],
        [0, 4, 5, 6, 7, 21, 23, 24],
    ]
    assert ids_by_stage[2:] == [[0, 4, 5, 6, 7, 21, 24]] * 3
    decoded = {row.doc_id: row for row in decode_pieces(docs_df).collect()}
    assert (decoded[21].text, decoded[24].text) == (
        generate_text(21, 200),
        f"{generate_text(24)} [EMAIL]",
    )
    assert all(
        row.round_trip and row.n_chars == len(row.text) and row.score == "mine"
        for row in decoded.values()
    )


def test_empty_input_returns_no_rows_with_expected_columns(spark, empty_dir):
    result_df = corpus_pipeline.run(spark, empty_dir)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
        "round_trip",
    ]
    assert not result_df.collect()

"""Tests for forward-backward against brute-force enumeration, and for language identification on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import chain, jobs
from tablewright.llm.language import LanguageTagger
from tablewright.sources.tables import read_table
from tests.llm.corpus import DOC_SCHEMA, collect_by_id, read_parquet_rows


@pytest.fixture(scope="module")
def tagger(spark, small_dir) -> LanguageTagger:
    return LanguageTagger.fit(read_table(spark, small_dir, "documents"))


@pytest.mark.parametrize("lane_steps", [2, 64])
def test_marginals_match_brute_force_enumeration(monkeypatch, lane_steps):
    monkeypatch.setattr(chain, "LANE_STEPS", lane_steps)
    rng = np.random.default_rng(0)
    bounds = [0, 1, 8, 13]
    scores = rng.normal(size=(3, 13))
    transitions = rng.normal(size=(3, 3)) + 4 * np.eye(3)
    marginals = np.zeros_like(scores)
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        np.add.at(marginals, (paths, positions), weights[:, None] / weights.sum())
        np.add.at(
            expected_transitions,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    batch = chain.LinearChainBatch(scores, np.isin(np.arange(13), bounds), transitions)
    np.testing.assert_allclose(batch.marginals(), marginals, rtol=1e-3)
    np.testing.assert_allclose(
        batch.expected_transitions(), expected_transitions, rtol=1e-3
    )


def test_predicts_language_of_held_out_documents(spark, rough_dir):
    predictions = collect_by_id(jobs.document_languages(spark, rough_dir))
    documents = read_parquet_rows(rough_dir, "documents")
    pairs = [(document, predictions[document["doc_id"]]) for document in documents]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for _, row in pairs
    )
    assert all(
        (row.lang_pred == "und") == (not document["text"]) and 0 <= row.score <= 1
        for document, row in pairs
    )
    eval_pairs = [
        (document, row)
        for document, row in pairs
        if row.held_out and document["text"] and document["lang"]
    ]
    assert (
        np.mean([document["lang"] == row.lang_pred for document, row in eval_pairs])
        >= 0.98
    )


def test_segments_code_switched_text_at_language_boundaries(table, tagger):
    text_by_lang = {
        "en": "the of and with that this",
        "de": "und nicht für das sich mit",
        "fr": "pour avec dans une qui est",
    }
    docs_df = table(
        DOC_SCHEMA,
        (1, "\U0001f600 " + ", ".join(text_by_lang.values())),
        (2, "42"),
        (3, None),
    )
    mixed_row, numeric_row, null_row = tagger.segment(docs_df).collect()
    assert {
        segment.lang: mixed_row.text[segment.start : segment.end]
        for segment in mixed_row.segments
    } == text_by_lang
    assert numeric_row.segments == null_row.segments == []
    assert (tagger.transitions.argmax(axis=1) == np.arange(4)).all()
    assert not tagger.keep_identified(docs_df).collect()


def test_words_in_unknown_script_do_not_contribute_to_language_score(table, tagger):
    docs_df = table(
        DOC_SCHEMA, (1, "это совсем другой язык"), (2, "the words другой язык")
    )
    unknown_row, mixed_row = tagger.segment(tagger.predict(docs_df)).collect()
    assert (
        unknown_row.lang_pred in tagger.languages
        and unknown_row.score == 0
        and 0.25 < mixed_row.score <= 0.5
    )
    assert [segment.lang for segment in mixed_row.segments] == ["en", "und"]


def test_model_is_unaffected_by_partitioning_and_unlabelled_rows(
    spark, small_dir, tagger
):
    docs_df = read_table(spark, small_dir, "documents")
    unlabelled_df = docs_df.withColumns(
        {"lang": F.lit(None), "text": F.reverse("text")}
    )
    assert (
        LanguageTagger.fit(docs_df.union(unlabelled_df).repartition(5)).weights
        == tagger.weights
    ).all()


def test_untrained_tagger_predicts_und_and_drops_only_text_without_letters(table):
    docs_df = table(
        f"{DOC_SCHEMA}, lang string", (1, "word", None), (2, "\u0301 42", "en")
    )
    untrained_tagger = LanguageTagger.fit(docs_df)
    assert [
        (row.lang_pred, row.score)
        for row in untrained_tagger.predict(docs_df).collect()
    ] == [("und", 0.0)] * 2
    assert [
        row.doc_id for row in untrained_tagger.keep_identified(docs_df).collect()
    ] == [1]
    with pytest.raises(ValueError, match="more than 0"):
        LanguageTagger.fit(docs_df, most_languages=0)

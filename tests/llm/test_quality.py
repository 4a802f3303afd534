"""Tests for the quality classifier on held-out labels and for quality rules against a pure-Python reference."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.quality_features import describe, build_design_matrix
from tablewright.llm.quality_model import QualityModel
from tablewright.llm.quality_rules import QualityRule, apply_quality_rules
from tests.cases import area_under_curve
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpus import DOC_SCHEMA, collect_by_id, generate_text, read_parquet_rows

# Synthetic documents, 30% of them deliberately corrupted. A third of the rest are trusted (labeled positive).
MIXED_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id).replace(" ", " ### " if doc_id % 10 < 3 else " "))
    for doc_id in range(900)
]
TRUSTED_PREDICATE = "doc_id % 10 >= 3 AND doc_id % 3 = 0"


def test_classifier_meets_holdout_auc_and_accuracy_thresholds(spark, medium_dir):
    scored = collect_by_id(jobs.quality_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored.values()
    )
    labeled_rows = [
        (row["quality"], scored[row["doc_id"]])
        for row in read_parquet_rows(medium_dir, "labels")
    ]
    labels, holdout_rows = zip(
        *((label, row) for label, row in labeled_rows if row.held_out)
    )
    assert area_under_curve(labels, [row.score for row in holdout_rows]) >= 0.98
    assert (
        np.mean([row.predicted == label for label, row in zip(labels, holdout_rows)])
        >= 0.95
    )


def test_estimates_prior_and_detects_low_quality_without_negative_labels(table):
    docs_df = table(DOC_SCHEMA, *MIXED_QUALITY_DOCS)
    model = QualityModel.fit(docs_df, F.expr(TRUSTED_PREDICATE))
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert model.score(docs_df).filter("(score >= 0.7) != (doc_id % 10 >= 3)").isEmpty()


@pytest.mark.parametrize(
    "prior",
    [0.6, 0.8],
    ids=["risk on bad text positive", "risk on bad text held at zero"],
)
def test_weights_minimize_non_negative_pu_risk(table, prior):
    weights = QualityModel.fit(
        table(DOC_SCHEMA, *MIXED_QUALITY_DOCS), F.expr(TRUSTED_PREDICATE), prior
    ).weights
    design_matrix = build_design_matrix(
        describe(pa.array([text for _, text in MIXED_QUALITY_DOCS]))[1]
    )
    is_trusted = np.array(
        [doc_id % 10 >= 3 and doc_id % 3 == 0 for doc_id, _ in MIXED_QUALITY_DOCS]
    )

    def compute_risk(coefs: np.ndarray) -> float:
        positive_loss = np.logaddexp(0, -design_matrix @ coefs)
        negative_loss = np.logaddexp(0, design_matrix @ coefs)
        negative_risk = max(
            0, negative_loss.mean() - prior * negative_loss[is_trusted].mean()
        )
        return (
            prior * positive_loss[is_trusted].mean()
            + negative_risk
            + 0.05 * coefs[1:] @ coefs[1:] / np.sqrt(is_trusted.sum())
        )

    perturbed_weights = weights + np.random.default_rng(0).normal(
        0, 0.03, (300, len(weights))
    )
    assert (
        compute_risk(weights)
        <= min(map(compute_risk, [*perturbed_weights, 0.9 * weights, 1.1 * weights]))
        + 1e-4
    )


def _reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_matches_python_reference(spark, rough_dir):
    report = collect_by_id(jobs.quality_rule_report(spark, rough_dir))
    documents = read_parquet_rows(rough_dir, "documents")
    assert len(report) == len(documents)
    for document in documents:
        row, counts = report[document["doc_id"]], _reference_counts(document["text"])
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.kept and row.base_failed)
    labeled_rows = [
        (row["quality"], report[row["doc_id"]])
        for row in read_parquet_rows(rough_dir, "labels")
    ]
    assert (
        np.mean(
            [row.kept == label for label, row in labeled_rows if not row.base_failed]
        )
        >= 0.98
    )


def test_report_matches_sql_reference(spark, rough_dir):
    assert_matches_sql(
        jobs.quality_rule_report(spark, rough_dir),
        jobs.QUALITY_RULE_REPORT_SQL,
        rough_dir,
    )


def test_counts_match_reference_for_repetitive_text_and_unusual_whitespace(table):
    rng, alphabet = random.Random(3), [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "\U0001f600#",
    ]
    texts = ["".join(rng.choices(alphabet, k=size)) for size in range(200)] + [
        "a " * 8,
        "a " * 9,
        "a " * 30_000,
    ]
    result_df = apply_quality_rules(table(DOC_SCHEMA, *enumerate(texts)))
    columns = [
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert all(
        row[1:] == _reference_counts(row.text)
        for row in result_df.select(columns).collect()
    )


def test_custom_thresholds_are_inclusive_and_avoid_udfs_and_shuffles(table):
    rules = [
        QualityRule("short", "n_words", lowest=2),
        QualityRule("listy", "n_bullet_lines", "n_lines", highest=0.5),
    ]
    result_df = apply_quality_rules(
        table(DOC_SCHEMA, (1, "a b"), (2, "- a\nb"), (3, " • a"), (4, "*")), rules
    )
    assert [row.failed_rules for row in result_df.collect()] == [
        [],
        [],
        ["listy"],
        ["short", "listy"],
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))

"""Predefined corpus jobs for a directory with the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each job takes ``(spark, data_dir)`` and applies one operator with default settings to a whole table. Constants
ending in ``_SQL`` hold the equivalent DuckDB SQL for the corresponding job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import count_occurrences
from tablewright.llm.contamination import Decontaminator
from tablewright.llm.extraction import extract_main_text
from tablewright.llm.language import LanguageTagger
from tablewright.llm.near_duplicates import NearDuplicateDetector
from tablewright.llm.personal_data import PII_FORMATS, find_personal_data
from tablewright.llm.pieces import encode_pieces
from tablewright.llm.quality_model import QualityModel
from tablewright.llm.quality_rules import RULES, STOP_WORDS, apply_quality_rules
from tablewright.llm.urls import ALLOW, BLOCK, apply_url_rules
from tablewright.plans.joins import flag_members
from tablewright.plans.workspace import spread
from tablewright.sources.tables import read_table

GOOD_SCORE = 0.7
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode_pieces(_read_documents(spark, data_dir)).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of personal data in each document, with counts and a digest of those that their format gives away."""
    kinds = F.array(*map(F.lit, PII_FORMATS))

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return F.struct(F.array_position(kinds, span["kind"]), span["start"], label)

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    format_matches = F.filter("spans", lambda span: span["origin"] == "format")
    counts = [
        count_occurrences(format_matches["kind"], F.lit(kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in PII_FORMATS
    ]
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(format_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.array_size("spans") - F.array_size(format_matches))
        .cast("long")
        .alias("n_discovered"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on positive and unlabelled documents, holding out 25%."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    positives = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    model = QualityModel.fit(
        flag_members(docs.filter("NOT held_out"), ["doc_id"], positives, "trusted"),
        F.col("trusted"),
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents' own labels, holding out 20%."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(0, 5)
    )
    return (
        LanguageTagger.fit(docs.filter("NOT held_out"))
        .predict(docs)
        .drop("text", "lang")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules.toDF("verdict", "host", "path")).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(rule_host) DESC) = 1
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return NearDuplicateDetector().groups(_read_documents(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        spread(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and failed quality rules. ``base_failed`` marks those too short or too repetitive."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.array(F.lit("length"), F.lit("repeated_words"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(_read_documents(spark, data_dir))
    return results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


_FAILED_RULES_SQL = ", ".join(
    f"if(coalesce({rule.count} / nullif({rule.per or 1}, 0), 0) BETWEEN '{rule.lowest}' AND '{rule.highest}',"
    f" NULL, '{rule.name}')"
    for rule in RULES
)

QUALITY_RULE_REPORT_SQL = rf"""
WITH split AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM split),
repeats AS (SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeats) GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF lower(word[1]) || word[2:] IN {sorted(STOP_WORDS)}]) AS n_stop_words,
           coalesce(places, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[•‣◦*-]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_cut_off_lines
    FROM split LEFT JOIN covered USING (doc_id)),
judged AS (SELECT *, [name FOR name IN [{_FAILED_RULES_SQL}] IF name IS NOT NULL] AS failed_rules FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted numbers, names and units."""
    return (
        Decontaminator()
        .flag(
            _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
        )
        .drop("text")
    )

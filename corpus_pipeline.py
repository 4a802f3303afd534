"""Corpus preprocessing pipeline: language ID, near-deduplication, decontamination, PII redaction and tokenization.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///tables hdfs:///tokens

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the ``documents`` schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import unique_column_name
from tablewright.llm.contamination import Decontaminator
from tablewright.llm.language import LanguageTagger
from tablewright.llm.near_duplicates import NearDuplicateDetector
from tablewright.llm.personal_data import redact_personal_data
from tablewright.llm.pieces import encode_pieces
from tablewright.plans.workspace import spread, stored
from tablewright.session import build_session
from tablewright.sources.tables import read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no dominant language among the labelled languages."""
    return LanguageTagger.fit(docs).keep_identified(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return NearDuplicateDetector().drop(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return Decontaminator().drop(spread(docs), read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters of the changed texts anew."""
    original_length_col = unique_column_name("length", docs)
    masked_df = redact_personal_data(
        spread(docs).withColumn(original_length_col, F.length("text"))
    )
    n_chars = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_length_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether they decode back to the original."""
    return encode_pieces(spread(docs)).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)

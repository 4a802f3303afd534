"""Synthetic documents for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOC_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate deterministic text that mixes pseudo-words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudo_word = "".join(
            rng.choices(
                ["an", "er", "th", "on", "ing", "st", "ble", "ou", "re", "ly"], k=3
            )
        )
        return (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else pseudo_word
        )

    return " ".join(generate_word() for _ in range(num_words))


# Covers null, empty, blank and very long texts, ties, duplicate rows, a null ID, and an ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4, 60_000)),
    (5, "x" * 200_000),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(6)),
    (7, "\U0001f600 日本語 e\u0301 \0"),
    (None, generate_text(8)),
]


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()

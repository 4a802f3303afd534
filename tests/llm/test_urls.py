"""Tests for URL rules against SQL and brute-force references. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tablewright.llm import jobs, urls
from tablewright.llm.bloom import BloomCascade
from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan

RULE_SCHEMA = "verdict string, host string, path string"


def test_verdicts_match_sql_without_joins_shuffles_or_udfs(spark, rough_dir):
    verdicts_df = jobs.url_verdicts(spark, rough_dir)
    assert_matches_sql(verdicts_df, jobs.URL_VERDICTS_SQL, rough_dir)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts_df))


def test_bloom_cascade_is_exact_despite_high_false_positive_rate(spark):
    universe_df = spark.range(0, 20_000, 1, 2).select(
        (F.col("id") % 10_000).cast("string").alias("key")
    )
    is_member = F.col("key").cast("int") % 7 == 0
    cascade = BloomCascade.of(
        universe_df.filter(is_member).distinct(),
        universe_df,
        universe_size=1,
        error_rate=0.25,
    )
    assert len(cascade.levels) > 5
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()


def test_host_and_path_matching_and_tie_breaking(table):
    rules = [
        ("block", "A.org", "/x"),
        ("allow", "a.org", "/x"),
        ("allow", "org", "/xyz"),
        ("block", "b.net", None),
    ]
    ignored_rules = [
        (None, "c.org", "/"),
        ("block", None, "/"),
        ("block", "a.or", "g/"),
    ]
    cases = [
        ("HTTP://W.A.ORG/xyz?a://b/#c", "w.a.org", "/xyz", "a.org/x", "block"),
        ("http://ba.org/xyz", "ba.org", "/xyz", "org/xyz", "allow"),
        ("http://a.org/X", "a.org", "/X", None, "review"),
        ("http://a.org:80/x", "a.org:80", "/x", None, "review"),
        ("http://É.b.net?/x", "É.b.net", "", "b.net", "block"),
        ("://c.org/\n", "c.org", "/\n", None, "review"),
        ("a.org/x", "", "", None, "review"),
    ]
    pages_df = table("url string", *[case[:1] for case in cases])
    assert_rows_equal(
        urls.apply_url_rules(
            pages_df, table(RULE_SCHEMA, *rules, *ignored_rules), otherwise="review"
        ),
        cases,
    )
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        urls.apply_url_rules(pages_df, table(RULE_SCHEMA, ("deny", "org", "/")))


def test_large_rule_sets_are_applied_in_multiple_passes(table, monkeypatch):
    monkeypatch.setattr(urls, "RULES_PER_PASS", 60)
    rng = random.Random(2)

    def generate_host_path(n_labels: int, path_length: int) -> tuple[str, str]:
        return ".".join(rng.choices("abc", k=n_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = {
        generate_host_path(rng.randint(2, 3), rng.randint(1, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(120)
    }
    pages = [
        generate_host_path(rng.randint(1, 4), rng.randint(0, 5)) for _ in range(2000)
    ]

    def build_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )

    rules_df = table(
        RULE_SCHEMA, *[(verdict, *rule) for rule, verdict in rules.items()]
    )
    verdicts_df = urls.apply_url_rules(
        table("url string", *[[f"s://{host}{path}"] for host, path in pages]), rules_df
    )
    assert_rows_equal(
        verdicts_df.drop("url"), [build_expected_row(*page) for page in pages]
    )

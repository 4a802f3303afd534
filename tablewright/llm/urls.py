"""URL allowlist and blocklist matching by host and path, using only DataFrame functions and no joins.

A URL's lookup keys combine each host suffix with each path prefix. One Bloom filter cascade, built over the
keys of all URLs, identifies exactly which keys match a rule; a second identifies which rules block.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import bind_once, unique_column_name
from tablewright.llm.bloom import BloomCascade
from tablewright.llm.texts import sanitize_text
from tablewright.plans.workspace import stored

ALLOW, BLOCK = "allow", "block"
# A cascade is embedded in every task's plan and uses at most 8 bytes per rule, even against 10^15 keys.
RULES_PER_PASS = 2_000_000


def _ascii_lower(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' up to '/', '?' or '#'. Empty if there is no '://'."""
    return _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _build_lookup_keys(url: Column, shapes: Sequence[Sequence[int]]) -> Column:
    """Build the URL's distinct lookup keys for the rule ``shapes``, each a (host label count, path length) pair."""
    shapes_array = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )

    def build_keys(url_parts: Column) -> Column:
        def build_key(shape: Column) -> Column:
            host_suffix = F.call_function(
                "substring_index", url_parts["host"], F.lit("."), -shape[0]
            )
            return F.concat(host_suffix, F.left(url_parts["path"], shape[1]))

        return F.array_distinct(F.transform(shapes_array, build_key))

    return bind_once(
        F.struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
        build_keys,
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = sanitize_text("path")
    verdict = F.col("verdict")
    is_valid = (
        host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z") & verdict.isNotNull()
    )
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule must allow or block, not "), verdict)
    )
    is_blocking = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        verdict_error
    )
    shape = F.array(F.array_size(F.split(host, r"\.")), F.length(path))
    grouped = rules.filter(is_valid).groupBy(
        F.concat(host, path).alias("key"), shape.alias("shape")
    )
    return stored(grouped.agg(F.max(is_blocking).alias("blocks")), "url-rules")


def _longest_matching_rule(pages: DataFrame, url: Column, rules: DataFrame) -> Column:
    """Return the longest matching rule for each page, as a struct that sorts by precedence."""
    shapes = sorted(row.shape for row in rules.select("shape").distinct().collect())
    rule_keys = rules.select("key")
    url_keys = pages.select(F.explode(_build_lookup_keys(url, shapes)).alias("key"))
    rule_filter = BloomCascade.of(rule_keys, url_keys, pages.count() * len(shapes))
    block_filter = BloomCascade.of(
        rules.filter("blocks").select("key"), rule_keys, rule_keys.count()
    )

    def build_match(key: Column) -> Column:
        lengths = F.length(key).alias("length"), F.length(
            F.substring_index(key, "/", 1)
        ).alias("host_length")
        return F.struct(
            *lengths, key.alias("rule"), block_filter.contains(key).alias("blocks")
        )

    return F.array_max(
        F.transform(
            F.filter(_build_lookup_keys(url, shapes), rule_filter.contains), build_match
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` (if any) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host. A rule
    listed as both allow and block blocks. Rules with a null host or verdict are ignored, and a null path is empty.
    A URL that is null or has no '://' gets an empty host and path and, like any unmatched URL, defaults to
    ``otherwise``. Pages are never shuffled, so duplicate rows and host skew have no effect. They are scanned twice
    per ``RULES_PER_PASS`` rules and must not change between scans.
    """
    rules = _prepare_rules(rules)
    best_match_col = unique_column_name("rule", pages)
    clean_url = sanitize_text(url)
    num_passes = max(1, -(-rules.count() // RULES_PER_PASS))
    result = pages.withColumn(best_match_col, F.lit(None))
    for pass_index in range(num_passes):
        match = _longest_matching_rule(
            pages,
            clean_url,
            rules.filter(F.pmod(F.hash("key"), F.lit(num_passes)) == pass_index),
        )
        result = (stored(result, "judged-urls") if pass_index else result).withColumn(
            best_match_col, F.greatest(best_match_col, match)
        )
    verdict = (
        F.when(F.col(best_match_col).isNull(), otherwise)
        .when(F.col(best_match_col)["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    output_cols = {
        "host": extract_host(clean_url),
        "path": extract_path(clean_url),
        "rule": F.col(best_match_col)["rule"],
        "verdict": verdict,
    }
    return result.withColumns(output_cols).drop(best_match_col)

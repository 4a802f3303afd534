"""Flatten object store event notifications and match them against routing rules.

All functions support batch and streaming DataFrames of deliveries with a JSON ``payload`` column.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of, any_of, with_pushdown_barrier
from tablewright.functions.dates import parse_utc_timestamp
from tablewright.functions.json_values import (
    extract_integer,
    extract_raw_json,
    parse_json_object,
    extract_string,
)
from tablewright.sources.objects import filter_by_prefix

EVENT = "event"


@dataclass(frozen=True)
class Rule:
    """A named event pattern, specified as a JSON string or an equivalent mapping.

    The pattern mirrors the event structure. Each leaf is a list of matchers: exact strings or ``{"prefix": ...}``.
    An event matches if, for every leaf, the corresponding field is a string that satisfies at least one matcher.
    """

    name: str
    pattern: str | Mapping
    enabled: bool = True


@dataclass(frozen=True)
class Target:
    """A rule target whose input is a ``constant`` string, the JSON at ``path``, or by default the full event."""

    rule: str
    constant: str | None = None
    path: str | None = None

    def __post_init__(self):
        if self.constant is not None and self.path is not None:
            raise ValueError(
                f"the target of rule {self.rule!r} takes a constant or a path, not both"
            )

    def input(self) -> Column:
        return (
            extract_raw_json(F.col("payload"), self.path or "$")
            if self.constant is None
            else F.lit(self.constant)
        )


def object_created_pattern(bucket: str, prefix: str) -> dict:
    """Build an event pattern matching S3 ObjectCreated notifications for a bucket and key prefix."""
    return {
        "source": ["aws.s3"],
        "detail-type": [{"prefix": "ObjectCreated:"}],
        "detail": {
            "bucket": {"name": [bucket]},
            "object": {"key": [{"prefix": prefix}]},
        },
    }


def with_event(deliveries: DataFrame) -> DataFrame:
    """Add the parsed payload as the ``EVENT`` column, null unless the payload is a single valid JSON object."""
    # JSON allows duplicate keys, and this session config is the only way to make Spark accept them.
    deliveries.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return deliveries.select(
        "*", with_pushdown_barrier(parse_json_object(F.col("payload"))).alias(EVENT)
    )


def object_key() -> Column:
    return extract_string(F.col(EVENT), "detail", "object", "key").alias("object_key")


def event_id() -> Column:
    return extract_string(F.col(EVENT), "id").alias("event_id")


def flatten_events(deliveries: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'malformed') and the event fields as columns; missing or wrongly typed fields are null."""
    event = F.col(EVENT)
    return with_event(deliveries).select(
        *deliveries.columns,
        F.when(event.isNull(), "malformed").otherwise("ok").alias("status"),
        event_id(),
        extract_string(event, "source").alias("event_source"),
        extract_string(event, "detail-type").alias("detail_type"),
        parse_utc_timestamp(extract_string(event, "time")).alias("event_time"),
        extract_string(event, "detail", "bucket", "name").alias("bucket_name"),
        object_key(),
        extract_integer(event, "detail", "object", "size").alias("object_size"),
    )


def _parse_alternative(matcher: object) -> tuple[str, bool]:
    """Parse an exact or prefix matcher into ``(text, is_prefix)``."""
    match matcher:
        case str():
            return matcher, False
        case {"prefix": str(prefix), **others} if not others:
            return prefix, True
    raise ValueError(f"an alternative is a string or a prefix, not {matcher!r}")


def _iter_pattern_leaves(
    pattern: str | Mapping, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], list]]:
    """Yield the field path and parsed matchers for each leaf of a pattern."""
    for name, expected in (
        json.loads(pattern) if isinstance(pattern, str) else pattern
    ).items():
        if isinstance(expected, Mapping):
            yield from _iter_pattern_leaves(expected, (*path, name))
        elif isinstance(expected, list) and expected:
            yield (*path, name), [_parse_alternative(matcher) for matcher in expected]
        else:
            raise ValueError(
                f"field {name!r} of a pattern needs nested fields or a list of alternatives"
            )


def matches_pattern(pattern: str | Mapping) -> Column:
    """Build a predicate that checks whether the ``EVENT`` column matches a ``Rule`` pattern."""
    conditions = [F.col(EVENT).isNotNull()]
    for path, matchers in _iter_pattern_leaves(pattern):
        value = extract_string(F.col(EVENT), *path)
        conditions.append(
            any_of(
                value.startswith(text) if is_prefix else value == text
                for text, is_prefix in matchers
            )
        )
    return all_of(conditions)


def _prefilter_deliveries(
    deliveries: DataFrame, patterns: Sequence[str | Mapping]
) -> DataFrame:
    """Use substring checks to drop deliveries that cannot match any pattern before parsing their JSON.

    A payload without escape sequences can match only if it contains the pattern's strings verbatim.
    Payloads with escape sequences are always kept.
    """
    payload = F.col("payload")
    substring_checks = [
        all_of(
            any_of(payload.contains(text) for text, _ in matchers)
            for _, matchers in _iter_pattern_leaves(pattern)
        )
        for pattern in patterns
    ]
    return deliveries.filter(any_of([*substring_checks, payload.contains("\\")]))


def filter_object_created_events(
    deliveries: DataFrame, bucket: str, prefix: str
) -> DataFrame:
    """Return ObjectCreated deliveries for the bucket and prefix, with ``EVENT`` and ``object_key`` columns added."""
    pattern = object_created_pattern(bucket, prefix)
    return (
        with_event(_prefilter_deliveries(deliveries, [pattern]))
        .filter(matches_pattern(pattern))
        .select("*", object_key())
    )


def route(
    deliveries: DataFrame, rules: Sequence[Rule], targets: Sequence[Target] = ()
) -> DataFrame:
    """Return one row per delivery and target of each matching enabled rule, with ``rule_name`` and ``target_input``.

    A rule with no targets forwards the full event. Each payload is parsed once for all rules.
    """
    rule_names = [rule.name for rule in rules]
    if len(set(rule_names)) < len(rule_names):
        raise ValueError("rule names must differ")
    if unknown_rules := {target.rule for target in targets} - set(rule_names):
        raise ValueError(f"targets name unknown rules: {sorted(unknown_rules)}")
    enabled_rules = [rule for rule in rules if rule.enabled]
    match_exprs = [
        F.when(
            matches_pattern(rule.pattern), F.struct(F.lit(rule.name), target.input())
        )
        for rule in enabled_rules
        for target in [target for target in targets if target.rule == rule.name]
        or [Target(rule.name)]
    ]
    match_array = F.array(*match_exprs).cast(
        "array<struct<rule_name: string, target_input: string>>"
    )
    events = with_event(
        _prefilter_deliveries(deliveries, [rule.pattern for rule in enabled_rules])
    ).select("*", object_key())
    return events.select(
        *deliveries.columns, "object_key", F.inline(match_array)
    ).filter("rule_name IS NOT NULL")


def reconcile(
    deliveries: DataFrame, objects: DataFrame, bucket: str, prefix: str
) -> DataFrame:
    """Reconcile ObjectCreated notifications with stored objects under the prefix.

    Return one row per object key with its delivery count, version count and a status
    indicating which side, if any, is missing.
    """
    notified_keys = filter_object_created_events(deliveries, bucket, prefix).select(
        "object_key", F.lit(True).alias("announced")
    )
    stored_keys = filter_by_prefix(objects, bucket, prefix).select(
        "object_key", F.lit(False).alias("announced")
    )
    counts = (
        notified_keys.unionByName(stored_keys)
        .groupBy("object_key")
        .agg(
            F.count_if("announced").alias("deliveries"),
            F.count_if(~F.col("announced")).alias("versions"),
        )
    )
    status = (
        F.when(F.col("deliveries") == 0, "never_announced")
        .when(F.col("versions") == 0, "not_stored")
        .otherwise("both")
    )
    return counts.withColumn("status", status)

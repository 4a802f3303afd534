"""Strict parsing of date and timestamp strings, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"
_NANOS_PER_SECOND = 1_000_000_000
_MAX_SECONDS = (2**63 - 1) // _NANOS_PER_SECOND


def _cast_if_matches(
    text: Column, pattern: str, value: Column, data_type: str
) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), value.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, text, "date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ssZ string to a ``timestamp_ntz`` in UTC, returning null if invalid."""
    return _cast_if_matches(
        text,
        f"{_DATE_PATTERN}T{_TIME_PATTERN}Z",
        F.rtrim(text, F.lit("Z")),
        "timestamp_ntz",
    )


def epoch_seconds(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss UTC string to epoch seconds, returning null if invalid."""
    return F.unix_seconds(
        _cast_if_matches(
            text,
            f"{_DATE_PATTERN} {_TIME_PATTERN}",
            F.concat(text, F.lit("Z")),
            "timestamp",
        )
    )


def epoch_nanos(text: Column) -> Column:
    """Parse like ``epoch_seconds`` but return nanoseconds, or null on 64-bit overflow."""
    return F.try_multiply(epoch_seconds(text), F.lit(_NANOS_PER_SECOND))


def parse_epoch_nanos(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp to epoch nanoseconds using a Spark datetime pattern, or ISO format by default.

    The ISO format is yyyy-MM-dd, optionally followed by 'T' or a space, HH:mm:ss, up to six fractional digits, and
    a time zone. Timestamps without a zone are treated as UTC. Malformed input, invalid dates and 64-bit overflow
    return null.
    """
    if pattern == TIMESTAMP_FORMAT:
        return epoch_nanos(text)
    if pattern is None:
        suffix = (
            F.when(F.length(text) == 10, "T00:00:00Z")
            .when(text.rlike(rf"{_TIMEZONE_PATTERN}\z"), "")
            .otherwise("Z")
        )
        timestamp = _cast_if_matches(
            text,
            rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?{_TIMEZONE_PATTERN}?)?",
            F.concat(text, suffix),
            "timestamp",
        )
    elif re.search("[VOXxZz]", re.sub("'[^']*'", "", pattern)):
        timestamp = F.try_to_timestamp(text, F.lit(pattern))
    else:
        timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
        )
    return F.try_multiply(F.unix_micros(timestamp), F.lit(1000))


def epoch_nanos_status(text: Column) -> Column:
    """Return the parse status of ``epoch_nanos``: 'ok', 'missing', 'invalid' or 'out_of_range'."""
    in_range = F.abs(epoch_seconds(text)) <= _MAX_SECONDS
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(in_range, "ok")
        .when(~in_range, "out_of_range")
        .otherwise("invalid")
    )

"""Text batches as flat NumPy arrays, for operators that do word-level processing within a task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.functions.columns import named, unique_column_name
from tablewright.plans.joins import lookup_join
from tablewright.plans.tasks import (
    release_unused_memory,
    prepare_worker,
    ship_package,
    to_arrow,
)

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
CHUNK_BYTES = 1 << 19

_NUM_CODE_POINTS = 0x110000
_LONG_SPAN_THRESHOLD = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(named(column).cast("string")), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return a 16-byte content hash. Results keyed by it apply to all duplicates of the text, regardless of id."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name("fields", df)
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_findings(
    df: DataFrame,
    join_key: Column,
    findings: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Look up ``join_key`` in the first column of ``findings`` and add the fields returned by ``build_fields``.

    ``build_fields`` receives the other ``findings`` columns as a struct, null for unmatched rows, and returns a struct.
    """
    key_col = unique_column_name("key", df)
    match_col = unique_column_name("found", df)
    lookup = findings.select(
        F.col(findings.columns[0]).alias(key_col),
        F.struct(*findings.columns[1:]).alias(match_col),
    )
    joined = lookup_join(df.withColumn(key_col, join_key), lookup, [key_col])
    return with_struct_fields(joined, build_fields(F.col(match_col))).drop(
        key_col, match_col
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``chunk_bytes`` to bound memory use. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` in an Arrow UDF and return the result as a struct column.

    ``func`` receives a chunk of ``text`` and of each of ``extra_cols``, and returns one array per ``schema`` field.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        prepare_worker()
        for columns in batches:
            for chunk in chunks(columns[0]):
                outputs = zip(
                    func(*(column[chunk] for column in columns)), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [to_arrow(values, field.type) for values, field in outputs],
                    fields=fields,
                )
        release_unused_memory()

    def process_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return process_batches(zip(batches))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(
        process_batches if extra_cols else process_text_batches, return_type
    ).asNondeterministic()(text, *extra_cols)


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for the regex character class ``pattern``."""
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(_NUM_CODE_POINTS, bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        table[match.start() : match.end()] = True
    return table


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    for code_point in np.flatnonzero(character_class(r"\p{Changes_When_Casefolded}")):
        casefolded = chr(code_point).casefold()
        table[code_point] = ord(
            casefolded if len(casefolded) == 1 else chr(code_point).lower()[0]
        )
    return table


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` element-wise into incremental 64-bit hashes and return the new state."""
    state = (state ^ values) * _HASH_MULTIPLIER
    state ^= state >> np.uint64(32)
    state *= _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def hash_ranges(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty range. Ranges must not include the last element of ``code_points``."""
    pairs = np.ndarray(len(code_points) - 1, "<u8", code_points, strides=4)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    for index in np.flatnonzero(lengths > _LONG_SPAN_THRESHOLD):
        hashes[index] = xxhash.xxh3_64_intdigest(
            code_points[starts[index] : starts[index] + lengths[index]]
        )
    active = np.flatnonzero(lengths <= _LONG_SPAN_THRESHOLD)
    positions = starts[active]
    remaining = lengths[active]
    while len(active):
        hashes[active] = update_hash(
            hashes[active],
            np.where(remaining > 1, pairs[positions], code_points[positions]),
        )
        still_active = np.flatnonzero(remaining > 2)
        active = active[still_active]
        positions = positions[still_active] + 2
        remaining = remaining[still_active] - 2
    return hashes


@dataclass
class Spans:
    """Ordered word or line spans in a batch. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of spans from each span to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def hashes(self, code_points: np.ndarray) -> np.ndarray:
        return hash_ranges(code_points, self.starts, self.lengths)

    def windows(self, hashes: np.ndarray, window_size: int) -> np.ndarray:
        """Hash the sliding window of ``window_size`` spans starting at each span, truncated at the end of its text."""
        padded = np.append(hashes, np.zeros(window_size, np.uint64))
        state = np.zeros_like(hashes)
        for offset in range(window_size):
            state = update_hash(
                state, padded[offset : offset + len(hashes)] * (self.remaining > offset)
            )
        return state


class CodePointBatch:
    """A batch of texts stored as one array of code points, with a newline before and after each text."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def lower_cased(self) -> np.ndarray:
        return _lowercase_table().take(self.points)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the characters that match a regex character class."""
        return character_class(pattern).take(self.points)

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray, alone: np.ndarray | None = None) -> Spans:
        """Return the maximal runs of characters selected by ``mask``, which must exclude newlines.

        Selected characters that are also flagged in ``alone`` each form a single-character run.
        """
        mergeable = mask if alone is None else mask & ~alone
        is_boundary = ~(mergeable[1:] & mergeable[:-1])
        starts = np.flatnonzero(mask[1:] & is_boundary) + 1
        ends = np.flatnonzero(mask[:-1] & is_boundary) + 1
        return Spans(starts, ends - starts, np.searchsorted(starts, self.offsets))

"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and benchmark items are normalised to templates: lowercase words without punctuation, with a typed
placeholder for each number, name and unit. Sliding windows (n-grams) of the templates are joined on their hashes.
Matches with the same relative offset form a passage, and a passage whose slot values differ from the item's
counts only if the names and units were substituted one-to-one.

A name is a word that never appears in lowercase in the benchmark and is capitalised in the benchmark or the
document. This rule also works at the start of a sentence, and gives a copy the same template as the item
regardless of casing. Each text is split into slots twice: with one slot per word, and with multi-word names merged
into one slot, so that 'Mary Ann' can match 'Tom'. The merged variant alone would miss items whose leading or
trailing name merges with the surrounding text.
"""

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import unique_column_name
from tablewright.llm.bloom import HashSieve
from tablewright.llm.texts import (
    CodePointBatch,
    Spans,
    chunks,
    text_digest,
    sanitize_text,
    with_findings,
)
from tablewright.plans.joins import lookup_join
from tablewright.plans.tasks import Columns, map_batches
from tablewright.plans.workspace import checkpoint, stored

# English number words and common units. A unit is only recognised directly after a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    kilometre kilometres mg g kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days
    week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kph
"""

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_NAME_JOINERS = [ord(character) for character in " -'’"]
_WINDOW_SCHEMA = """digest binary, n_words int, whole_names boolean, start int, first_word int, last_word int,
    template long, words array<long>, kinds array<byte>"""


class _SlotBatch(NamedTuple):
    """A batch of texts split into template slots. Slot ``spans`` are measured in words, token spans in characters."""

    whole_names: bool
    spans: Spans
    hashes: np.ndarray
    kinds: np.ndarray

    def templates(self, width: int) -> np.ndarray:
        return self.spans.windows(
            np.where(self.kinds == _WORD, self.hashes, self.kinds.astype(np.uint64)),
            width,
        )


class _TokenBatch:
    """A batch of texts tokenised into words and numbers."""

    def __init__(self, texts: list[str]):
        characters = CodePointBatch([text.replace("ß", "ss") for text in texts])
        points = characters.points
        in_token = characters.matching(r"[\p{L}\p{M}\p{N}]")
        is_digit = points - np.uint32(ord("0")) < 10
        in_token[1:-1] |= (
            is_digit[:-2]
            & is_digit[2:]
            & ((points[1:-1] == ord(".")) | (points[1:-1] == ord(",")))
        )
        self.spans = characters.runs(
            in_token, alone=characters.matching(_UNSPACED_SCRIPT_PATTERN)
        )
        lower_cased = characters.lower_cased()
        starts = self.spans.starts
        self.hashes = self.spans.hashes(lower_cased)
        self.is_numeral = is_digit[starts]
        self.is_capitalised = lower_cased[starts] != points[starts]
        self.is_joined = (
            np.isin(points[starts - 1], _NAME_JOINERS) & in_token[starts - 2]
        )

    def kinds(self, lowercase: HashSieve, capitalised: HashSieve) -> np.ndarray:
        is_number = self.is_numeral | np.isin(self.hashes, _hash_lexicon(NUMBER_WORDS))
        is_name = (
            self.is_capitalised | capitalised.passes(self.hashes)
        ) & ~lowercase.passes(self.hashes)
        kinds = np.where(is_number, _NUMBER, np.where(is_name, _NAME, _WORD)).astype(
            np.int8
        )
        after_number = np.flatnonzero(is_number & (self.spans.remaining > 1)) + 1
        kinds[
            after_number[np.isin(self.hashes[after_number], _hash_lexicon(UNITS))]
        ] = _UNIT
        return kinds

    def word_by_word(self, kinds: np.ndarray) -> _SlotBatch:
        positions = np.arange(len(kinds))
        return _SlotBatch(
            False,
            Spans(positions, np.ones_like(positions), self.spans.offsets),
            self.hashes,
            kinds,
        )

    def with_whole_names(self, kinds: np.ndarray) -> _SlotBatch:
        is_name = kinds == _NAME
        starts = np.flatnonzero(~(self.is_joined & is_name & np.roll(is_name, 1)))
        slots = Spans(
            starts,
            np.diff(starts, append=len(kinds)),
            np.searchsorted(starts, self.spans.offsets),
        )
        return _SlotBatch(
            True, slots, np.add.reduceat(self.hashes, starts), kinds[starts]
        )


@cache
def _hash_lexicon(words: str) -> np.ndarray:
    return _TokenBatch([words]).hashes


def _extract_spellings(batch: pa.RecordBatch) -> Columns:
    for chunk in chunks(batch["text"]):
        tokens = _TokenBatch(batch["text"][chunk].to_pylist())
        word_counts = np.repeat(tokens.spans.counts, tokens.spans.counts)
        yield [tokens.hashes.view(np.int64), tokens.is_capitalised, word_counts]


@dataclass(frozen=True)
class _TemplateExtractor:
    """Extracts template windows from texts, using up to three bounded-size Bloom filters and the window widths."""

    everyday: HashSieve
    capitalised: HashSieve
    widths: tuple[int, ...]
    wanted: HashSieve | None = None

    def _chosen(
        self, slot_batch: _SlotBatch, templates: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the start indices of windows that pass ``wanted``, or of each text's widest windows if it is unset."""
        slots = slot_batch.spans
        if self.wanted:
            is_selected = self.wanted.passes(templates)
        else:
            is_selected = np.repeat(
                np.minimum(slots.counts, max(self.widths)) == width, slots.counts
            )
        return np.flatnonzero(is_selected & (slots.remaining >= width))

    def windows(self, batch: pa.RecordBatch) -> Columns:
        for chunk in chunks(batch["text"]):
            tokens = _TokenBatch(batch["text"][chunk].to_pylist())
            words = tokens.spans
            kinds = tokens.kinds(self.everyday, self.capitalised)
            per_word, merged = tokens.word_by_word(kinds), tokens.with_whole_names(
                kinds
            )
            for slot_batch, width in [
                *((per_word, width) for width in self.widths),
                (merged, max(self.widths)),
            ]:
                slots = slot_batch.spans
                templates = slot_batch.templates(width)
                starts = self._chosen(slot_batch, templates, width)
                rows = np.searchsorted(slots.offsets, starts, "right") - 1
                indices = starts[:, None] + np.arange(width)
                first_word = slots.starts[starts] - words.offsets[rows]
                yield [
                    batch["digest"][chunk].take(rows),
                    words.counts[rows],
                    np.full(len(starts), slot_batch.whole_names),
                    starts - slots.offsets[rows],
                    first_word,
                    first_word + slots.lengths[indices].sum(axis=1) - 1,
                    templates[starts].view(np.int64),
                    slot_batch.hashes[indices].view(np.int64),
                    slot_batch.kinds[indices],
                ]

    def of(self, texts: DataFrame) -> DataFrame:
        extractor = texts.sparkSession.sparkContext.broadcast(self)
        return map_batches(
            texts.select("digest", "text"),
            lambda batch: extractor.value.windows(batch),
            _WINDOW_SCHEMA,
        )


def _matched_word_positions(matches: DataFrame) -> DataFrame:
    """Return each item's word positions covered by a document's exact or consistently substituted windows."""
    kinds = F.col("kinds")
    is_exact = F.col("words") == F.col("item_words")
    slots = F.arrays_zip(F.col("item_words").alias("old"), F.col("words").alias("new"))
    slots = F.filter(slots, lambda _, i: kinds[i].isin(_NAME, _UNIT))
    positions = F.sequence("first_word", "last_word")
    # A window that is mostly placeholders would match any list of names or numbers.
    is_specific = is_exact | (
        2 * F.array_size(F.array_remove(kinds, F.lit(_WORD).cast("byte")))
        <= F.array_size(kinds)
    )
    window = F.struct(
        positions.alias("places"), is_exact.alias("literal"), slots.alias("slots")
    )
    offset = (F.col("start") - F.col("item_start")).alias("shift")
    aligned = matches.filter(is_specific).groupBy(
        "digest", "item", "whole_names", offset
    )
    passages = aligned.agg(F.collect_set(window).alias("windows"))

    # Numbers in an item often repeat by coincidence, so only names and units must be substituted consistently.
    pairs = F.flatten(F.col("windows.slots"))
    arrays = (
        pairs["old"],
        pairs["new"],
        F.transform(pairs, lambda pair: F.xxhash64(pair)),
    )
    n_old, n_new, n_pairs = (
        F.array_size(F.array_distinct(values)) for values in arrays
    )
    passages = passages.withColumn(
        "consistent", (n_old == n_pairs) & (n_new == n_pairs)
    )
    valid_windows = passages.select(
        "digest", "item", "consistent", F.inline("windows")
    ).filter("consistent OR literal")
    return valid_windows.select(
        "digest", "item", "literal", F.explode("places").alias("place")
    )


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents whose matching windows cover ``fewest_words`` of an item, or ``lowest_share`` of a shorter item.

    An item shorter than ``window`` must match in full, and substituted names must have the same number of words.
    Null items and items with fewer than ``shortest_item`` words, which could match by chance, are ignored. Items are
    deduplicated by text, keeping the smallest id. Null and empty documents are never flagged, long documents are not
    truncated, duplicates get identical results, and either table may be empty.
    The benchmark can be any size: only its Bloom filters are broadcast, and only windows that pass them are shuffled.
    """

    window: int = 8
    fewest_words: int = 12
    lowest_share: float = 0.6
    shortest_item: int = 5
    text: str = "text"

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        items = stored(
            items.withColumn("digest", text_digest(F.col("text"))), "benchmark"
        )
        words = checkpoint(
            map_batches(
                items,
                _extract_spellings,
                "word long, is_capitalised boolean, n_words int",
            )
        )
        count, widths = words.select(
            F.count("*"), F.collect_set(F.least("n_words", F.lit(self.window)))
        ).first()
        widths = tuple(
            sorted(
                {
                    self.window,
                    *(width for width in widths if width >= self.shortest_item),
                }
            )
        )
        filters = [
            HashSieve.of(words.filter(F.col("is_capitalised") == case), "word", count)
            for case in (False, True)
        ]

        item = F.struct("item_id", "digest", "n_words").alias("item")
        item_windows = lookup_join(
            _TemplateExtractor(*filters, widths).of(items),
            items.drop("text"),
            ["digest"],
        )
        item_windows = item_windows.select(
            "template", "whole_names", item, "start", "words", "first_word", "last_word"
        )
        item_windows = checkpoint(
            item_windows.withColumnsRenamed(
                {"start": "item_start", "words": "item_words"}
            )
        )
        texts = docs.select(
            text_digest(sanitize_text(self.text)).alias("digest"),
            sanitize_text(self.text).alias("text"),
        )
        doc_windows = stored(
            _TemplateExtractor(
                *filters, widths, HashSieve.of(item_windows, "template", count)
            ).of(texts),
            "windows",
        )
        return lookup_join(
            doc_windows.drop("first_word", "last_word"),
            item_windows,
            ["template", "whole_names"],
            "inner",
        )

    def _findings(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        coverage = _matched_word_positions(self._matches(docs, benchmark)).groupBy(
            "digest", "item"
        )
        matched = F.collect_set("place")
        exact = F.collect_set(F.when(F.col("literal"), F.col("place")))
        coverage = coverage.agg(
            F.size(matched).alias("words"),
            (F.size(exact) < F.size(matched)).alias("changed"),
        )
        overlap_ratio = (F.col("words") / F.col("item.n_words")).alias("share")
        contaminated = coverage.filter(
            (F.col("words") >= self.fewest_words) | (overlap_ratio >= self.lowest_share)
        )
        best_match = F.min(
            F.struct(-F.col("words"), "item.item_id", "words", overlap_ratio, "changed")
        ).alias("best")
        return checkpoint(
            contaminated.groupBy("digest").agg(F.count("*").alias("items"), best_match)
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items`` and details of the longest match, breaking ties by smallest ``item_id``.

        The details are ``item_id``, ``matched_words``, ``item_share`` and ``reparameterised`` (whether any slot values
        were substituted). ``benchmark`` must have the columns ``item_id`` and ``text``.
        """

        def build_fields(finding: Column) -> Column:
            return F.struct(
                finding.isNotNull().alias("contaminated"),
                F.coalesce(finding["items"], F.lit(0)).alias("n_items"),
                finding["best"]["item_id"].alias("item_id"),
                F.coalesce(finding["best"]["words"], F.lit(0))
                .cast("long")
                .alias("matched_words"),
                F.coalesce(finding["best"]["share"], F.lit(0.0)).alias("item_share"),
                F.coalesce(finding["best"]["changed"], F.lit(False)).alias(
                    "reparameterised"
                ),
            )

        return with_findings(
            docs,
            text_digest(sanitize_text(self.text)),
            self._findings(docs, benchmark),
            build_fields,
        )

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that ``flag`` would mark as contaminated, leaving the rest unchanged."""
        digest_col = unique_column_name("digest", docs)
        contaminated = self._findings(docs, benchmark).select(
            F.col("digest").alias(digest_col)
        )
        keyed_docs = docs.withColumn(digest_col, text_digest(sanitize_text(self.text)))
        return lookup_join(keyed_docs, contaminated, [digest_col], "left_anti").drop(
            digest_col
        )

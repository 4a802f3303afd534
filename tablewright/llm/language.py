"""Word-level and document-level language identification with a linear-chain conditional random field (CRF).

A word is a run of letters and combining marks. Its features are its prefixes, suffixes, character n-grams
and the whole word, all hashed into a single weight table. Learned transition weights model dependencies between
adjacent words, and the forward-backward algorithm computes each word's marginal probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named, unique_column_name
from tablewright.functions.draws import random_int_below, random_uniform
from tablewright.llm.chain import LinearChainBatch
from tablewright.llm.texts import (
    CodePointBatch,
    Spans,
    hash_ranges,
    map_texts,
    concat_ranges,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 17
AFFIX_LENGTHS = (3, 4)
LEARNING_RATE = 0.05
# Training sequences are concatenated word chunks: words per chunk (a range), chunks per sequence, max chunks per batch.
RUN_WORDS = (2, 40)
CHAIN_RUNS = 4
BATCH_RUNS = 256

# Odd multipliers that mix the current, previous and next characters into a 32-bit hash.
_NGRAM_HASH_MULTIPLIERS = {0: 0x9E3779B1, -1: 0x85EBCA6B, 1: 0xC2B2AE35}


class _WordFeatures:
    """The words in a batch of texts, with hashed features computed once per distinct word."""

    def __init__(self, texts: Sequence[str]):
        self.characters = CodePointBatch(texts)
        in_word = self.characters.matching(r"[\p{L}\p{M}]")
        self.spans: Spans = self.characters.runs(in_word)
        points = self.characters.lower_cased() * in_word
        encoded = pa.array(self.spans.hashes(points)).dictionary_encode()
        self.entries = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[self.entries] = np.arange(len(self.entries))
        starts = self.spans.starts[unique_indices]
        self.lengths = self.spans.lengths[unique_indices]
        self.initials = points[starts]

        hashes = [encoded.dictionary.to_numpy()]
        for size in (
            np.minimum(self.lengths, affix_length) for affix_length in AFFIX_LENGTHS
        ):
            hashes += [
                hash_ranges(points, starts, size),
                hash_ranges(points, starts + self.lengths - size, size),
            ]
        salts = 2 * np.arange(len(hashes), dtype=np.uint64)[:, None] + 1
        self.word_features = (np.stack(hashes) * salts >> (64 - FEATURE_BITS)).astype(
            np.intp
        )

        positions = concat_ranges(starts, self.lengths)
        ngram_hash = np.uint32(0)
        self.gram_features = []
        for offset, multiplier in _NGRAM_HASH_MULTIPLIERS.items():
            ngram_hash = (ngram_hash + points[positions + offset]) * np.uint32(
                multiplier
            )
            self.gram_features.append(
                (ngram_hash >> (32 - FEATURE_BITS)).astype(np.intp)
            )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's emission score for one label: the sum of its feature weights."""
        char_scores = sum(weights.take(features) for features in self.gram_features)
        ngram_totals = np.add.reduceat(
            char_scores, np.cumsum(self.lengths) - self.lengths
        )
        return (ngram_totals + weights.take(self.word_features).sum(axis=0)).take(
            self.entries
        )

    def within(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose first character is in ``alphabet``."""
        return np.isin(self.initials, alphabet).take(self.entries)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the weight gradient for one label by summing the per-word errors for each feature."""
        word_errors = np.bincount(self.entries, errors)
        ngram_errors = np.repeat(word_errors, self.lengths)
        values = [word_errors] * len(self.word_features) + [ngram_errors] * len(
            self.gram_features
        )
        features = np.concatenate([*self.word_features, *self.gram_features])
        return np.bincount(features, np.concatenate(values), 1 << FEATURE_BITS).astype(
            np.float32
        )


def _sample_passages(
    examples: DataFrame,
    counts: dict[str, int],
    max_rows: int,
    max_chars: int,
    seed: int,
) -> list[tuple[str, str]]:
    """Sample up to ``max_rows`` rows per language and take one passage from each at a random offset.

    The per-language row ``counts`` set the sampling thresholds, so rows are filtered before the shuffle.
    """
    count = F.create_map(*map(F.lit, chain.from_iterable(counts.items()))).cast(
        "map<string, long>"
    )[F.col("lang")]
    sampled = examples.withColumn(
        "draw", random_uniform(seed, "language sample", "key", "text")
    )
    sampled = sampled.filter(
        (F.col("draw") * count < 2 * max_rows) & F.col("text").rlike(r"\p{L}")
    )
    start = random_int_below(
        F.greatest(F.length("text") - max_chars + 1, F.lit(1)), seed, "passage", "draw"
    ).cast("int")
    passages = sampled.select(
        "lang",
        "draw",
        F.col("text").substr(start + 1, F.lit(max_chars)).alias("passage"),
    ).distinct()
    ranked = passages.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return sorted(
        {
            (row.passage, row.lang)
            for row in ranked.filter(F.col("rank") <= max_rows).collect()
        }
    )


def _split_word_chunks(passage: str, rng: np.random.Generator) -> Iterator[str]:
    words = passage.split()
    while words:
        size = rng.integers(*RUN_WORDS)
        yield " ".join(words[:size])
        words = words[size:]


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted language identification model. It uses about 0.5 MB per language, regardless of corpus size.

    Words whose first letter is not in the training sample's ``alphabet`` do not count towards any language.
    """

    languages: tuple[str, ...]
    alphabet: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        passages_per_language: int = 1000,
        passage_chars: int = 400,
        epochs: int = 3,
        most_languages: int = 256,
        seed: int = 0,
        key: str = "doc_id",
        text: str = "text",
        label: str = "lang",
    ) -> "LanguageTagger":
        """Train on a sample of the labelled rows that contain at least one letter.

        Samples at most ``passages_per_language`` passages of up to ``passage_chars`` characters per language, and
        raises ``ValueError`` if there are more than ``most_languages`` languages. ``key`` is only used for sampling.
        Each document has a single label, so code-switched sequences with word-level labels are generated by
        concatenating word chunks from different passages.
        """
        examples = docs.select(
            named(key).alias("key"),
            sanitize_text(text).alias("text"),
            named(label).alias("lang"),
        )
        examples = examples.withColumn("lang", F.col("lang").cast("string")).filter(
            F.col("lang").isNotNull()
        )
        counts = dict(examples.groupBy("lang").count().take(most_languages + 1))
        if len(counts) > most_languages:
            raise ValueError(f"{label} has more than {most_languages} values")
        passages = _sample_passages(
            examples, counts, passages_per_language, passage_chars, seed
        )
        languages = tuple(sorted({language for _, language in passages}))
        n_labels = len(languages)
        rng = np.random.default_rng(seed)
        alphabet = np.unique(
            CodePointBatch(
                sorted(set().union(*(passage for passage, _ in passages)))
            ).lower_cased()
        )
        tagger = cls(
            languages,
            alphabet,
            *(
                np.zeros((n_labels, size), np.float32)
                for size in (1 << FEATURE_BITS, n_labels)
            ),
        )
        chunks = [
            (chunk, languages.index(language))
            for passage, language in passages
            for chunk in _split_word_chunks(passage, rng)
        ]
        tagger._climb(chunks, epochs, rng)
        return tagger

    def _chains(
        self, words: _WordFeatures, sequence_ids: np.ndarray
    ) -> LinearChainBatch:
        scores = np.stack([words.scores(weights) for weights in self.weights])
        return LinearChainBatch(
            scores, np.diff(sequence_ids, prepend=-1) > 0, self.transitions
        )

    def _climb(
        self, chunks: list[tuple[str, int]], epochs: int, rng: np.random.Generator
    ) -> None:
        """Maximise the label likelihood with AdaGrad, reshuffling the chunks into new sequences every epoch."""
        sums_sq = [np.ones_like(self.weights), np.ones_like(self.transitions)]
        batch_size = int(np.clip(len(chunks) // 32, CHAIN_RUNS, BATCH_RUNS))
        orders = [rng.permutation(len(chunks)) for _ in range(epochs)]
        for batch in (
            order[i : i + batch_size]
            for order in orders
            for i in range(0, len(chunks), batch_size)
        ):
            texts, labels = zip(*(chunks[index] for index in batch))
            words = _WordFeatures(texts)
            if not len(words.entries):
                continue
            y_true, chains = np.array(labels)[words.spans.owners], self._chains(
                words, words.spans.owners // CHAIN_RUNS
            )
            observed = np.zeros_like(self.transitions)
            np.add.at(observed, (y_true[:-1], y_true[1:]), ~chains.starts[1:])
            errors = [
                (y_true == label) - marginal
                for label, marginal in enumerate(chains.marginals())
            ]
            gradients = (
                np.stack([words.gradient(error) for error in errors]),
                observed - chains.expected_transitions(),
            )
            # Each word sums dozens of feature weights but only one transition, so transitions get a higher learning rate.
            for params, gradient, sum_sq, scale in zip(
                (self.weights, self.transitions), gradients, sums_sq, (1, 10)
            ):
                sum_sq += gradient**2
                params += scale * LEARNING_RATE * gradient / np.sqrt(sum_sq)

    def _marginals(self, words: _WordFeatures) -> np.ndarray:
        if not self.languages or not len(words.entries):
            return np.zeros((1, len(words.entries)))
        return self._chains(words, words.spans.owners).marginals() * words.within(
            self.alphabet
        )

    def _verdicts(self, texts: pa.Array) -> list:
        words = _WordFeatures(texts.to_pylist())
        scores = np.stack(
            [words.spans.totals(probs) for probs in self._marginals(words)]
        ) / words.spans.counts.clip(1)
        has_letter = words.characters.counts(words.characters.matching(r"\p{L}")) > 0
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        labels = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        return [names.take(labels), scores.max(axis=0).round(4).clip(0, 1) * has_letter]

    def _segments(self, texts: pa.Array) -> list:
        words = _WordFeatures(texts.to_pylist())
        spans = words.spans
        marginals = self._marginals(words)
        labels = np.where(
            marginals.any(axis=0), marginals.argmax(axis=0), len(self.languages)
        )
        is_segment_start = (np.diff(labels, prepend=-1) != 0) | (
            np.diff(spans.owners, prepend=-1) != 0
        )
        first_word = np.flatnonzero(is_segment_start)
        last_word = np.flatnonzero(np.roll(is_segment_start, -1))
        starts = spans.starts - words.characters.offsets[spans.owners]
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
            labels[first_word]
        )
        fields = {
            "start": starts[first_word],
            "end": (starts + spans.lengths)[last_word],
            "lang": names,
        }
        segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(first_word, spans.offsets), segments
            )
        ]

    def _applied(self, docs: DataFrame, predict_fn, schema: str, text: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs,
            lambda texts: predict_fn(broadcast_model.value, texts),
            schema,
            sanitize_text(text),
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, the language with the highest expected fraction of words, and that fraction as ``score``.

        Ties are broken by language name. Null texts and texts without letters get 'und' with score 0, as do all texts
        if the model is untrained. Rows are scored independently without a shuffle, so duplicates get identical results.
        """
        return with_struct_fields(
            docs,
            self._applied(
                docs, LanguageTagger._verdicts, "lang_pred string, score double", text
            ),
        )

    def segment(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``segments``: spans of consecutive words with the same predicted language, as code point offsets."""
        schema = "segments array<struct<start: long, end: long, lang: string>>"
        return with_struct_fields(
            docs, self._applied(docs, LanguageTagger._segments, schema, text)
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.4, text: str = "text"
    ) -> DataFrame:
        """Filter to rows with a language score of at least ``min_score``, or to rows with a letter if untrained."""
        if not self.languages:
            return docs.filter(sanitize_text(text).rlike(r"\p{L}"))
        pred_col = unique_column_name("verdict", docs)
        scored = docs.withColumn(
            pred_col,
            self._applied(
                docs, LanguageTagger._verdicts, "lang string, score double", text
            ),
        )
        return scored.filter(
            (F.col(pred_col)["lang"] != UNDETERMINED_LANGUAGE)
            & (F.col(pred_col)["score"] >= min_score)
        ).drop(pred_col)

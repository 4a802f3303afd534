"""Feature extraction for the quality classifier: a few dozen ratios over the full text, quantized to one byte each."""

import numpy as np
import pyarrow as pa

from tablewright.llm.texts import (
    WORD_CHAR_PATTERN,
    CodePointBatch,
    Spans,
    update_hash,
    character_class,
)

NUM_STYLE_FEATURES = 12
WORD_BUCKETS = 64

# Ratios are stored as square roots for better resolution near zero. The model's linear spline knots use that scale.
_KNOTS = np.linspace(0, 1, 7, dtype=np.float32)
FEATURE_DIM = 1 + NUM_STYLE_FEATURES * (len(_KNOTS) - 1) + WORD_BUCKETS


def _count_duplicate_hashes(spans: Spans, hashes: np.ndarray) -> np.ndarray:
    """Count the hashes in each text that repeat an earlier one. The text index is packed into the high bits."""
    shift = np.uint64(len(spans.counts).bit_length())
    sorted_keys = np.sort(
        spans.owners.astype(np.uint64) << (np.uint64(64) - shift) | hashes >> shift
    )
    return np.bincount(
        spans.owners[1:][sorted_keys[1:] == sorted_keys[:-1]],
        minlength=len(spans.counts),
    )


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and a uint8 feature vector of character, word and line ratios."""
    characters = CodePointBatch(texts.to_pylist())
    is_visible = characters.matching(WORD_CHAR_PATTERN)
    is_letter = characters.matching(r"[\p{L}\p{M}]")
    words = characters.runs(is_visible)
    lines = characters.runs(characters.points != ord("\n"))
    hashes = words.hashes(characters.lower_cased())
    n_visible, n_words, n_lines = (
        count.clip(1)
        for count in (characters.counts(is_visible), words.counts, lines.counts)
    )
    ends_sentence = character_class(r"\p{Sentence_Terminal}")[
        characters.points[lines.starts + lines.lengths - 1]
    ]
    style_features = [
        characters.counts(characters.matching(r"\p{Lu}")) / n_visible,
        characters.counts(characters.matching(r"\p{N}")) / n_visible,
        characters.counts(characters.matching(r"[.,]")) / n_visible,
        characters.counts(characters.matching(r"[^\p{L}\p{M}\p{N}\s.,]")) / n_visible,
        words.totals(~is_letter[words.starts]) / n_words,
        words.totals((words.lengths <= 3) & is_letter[words.starts]) / n_words,
        words.totals(words.lengths > 15) / n_words,
        words.totals((hashes == np.roll(hashes, -1)) & (words.remaining > 1)) / n_words,
        _count_duplicate_hashes(
            words,
            update_hash(
                hashes * np.uint64(3), np.roll(hashes, -1) * (words.remaining > 1)
            ),
        )
        / n_words,
        _count_duplicate_hashes(lines, lines.hashes(characters.points)) / n_lines,
        lines.totals(~ends_sentence) / n_lines,
        1 / np.sqrt(n_words),
    ]
    buckets = words.owners * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(
        np.int64
    )
    term_frequencies = (
        np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
            len(texts), -1
        )
        / n_words[:, None]
    )
    return words.counts, np.rint(
        255 * np.sqrt(np.column_stack([*style_features, term_frequencies]))
    ).astype(np.uint8)


def build_design_matrix(features: np.ndarray) -> np.ndarray:
    """Build the model inputs: an intercept, a linear spline basis per style feature, and hashed term frequencies."""
    sqrt_ratios = features.astype(np.float32) / 255
    spline_basis = (
        ((sqrt_ratios[:, :NUM_STYLE_FEATURES, None] - _KNOTS[:-1]) / np.diff(_KNOTS))
        .clip(0, 1)
        .reshape(len(sqrt_ratios), -1)
    )
    return np.column_stack(
        [np.ones(len(sqrt_ratios)), spline_basis, sqrt_ratios[:, NUM_STYLE_FEATURES:]]
    )

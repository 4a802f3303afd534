"""Word shingle sets, MinHash signatures, and exact similarity checks for both."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tablewright.functions.draws import random_uint64_array
from tablewright.llm.texts import WORD_CHAR_PATTERN, CodePointBatch, concat_ranges


def shingle_sets(texts: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    batch = CodePointBatch(texts)
    words = batch.runs(batch.matching(WORD_CHAR_PATTERN))
    code_points = batch.points
    lowercased = code_points | (code_points - np.uint32(ord("A")) < 26) * np.uint32(32)
    shingles = words.windows(words.hashes(lowercased), shingle_size)
    ends = words.offsets[:-1] + np.maximum(
        words.counts - shingle_size + 1, words.counts > 0
    )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(words.offsets.tolist(), ends.tolist())
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def build_jaccard_predicate(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a predicate that checks whether two sets' exact Jaccard similarity is at least ``threshold_percent``.

    Each set is indexed by its symmetric difference from the shingles found in a majority of sets. This preserves
    pairwise distances, and means near-duplicates and shared boilerplate need very few index lookups.
    """
    num_sets = len(sets)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(num_sets), sizes)
    is_majority = 2 * doc_freqs > num_sets
    majority_mask = is_majority[shingle_ids]
    is_missing = np.ones((num_sets, is_majority.sum()), bool)
    is_missing[
        set_ids[majority_mask], np.cumsum(is_majority)[shingle_ids[majority_mask]] - 1
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.append(set_ids[~majority_mask], missing_rows)
    shingle_ids = np.append(
        shingle_ids[~majority_mask], np.flatnonzero(is_majority)[missing_cols]
    )

    diff_sizes = np.bincount(set_ids, minlength=num_sets)
    posting_sizes = np.bincount(shingle_ids)
    diffs = shingle_ids[np.argsort(set_ids, kind="stable")]
    diff_ends = np.cumsum(diff_sizes)
    postings = set_ids[np.argsort(shingle_ids)]
    posting_starts = np.cumsum(posting_sizes) - posting_sizes

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        query_diff = diffs[diff_ends[query] - diff_sizes[query] : diff_ends[query]]
        overlap = np.bincount(
            postings[
                concat_ranges(posting_starts[query_diff], posting_sizes[query_diff])
            ],
            minlength=num_sets,
        )
        distance = diff_sizes[query] + diff_sizes[candidates] - 2 * overlap[candidates]
        total_size = sizes[query] + sizes[candidates]
        return 100 * (total_size - distance) >= threshold_percent * (
            total_size + distance
        )

    return is_similar


@dataclass(frozen=True)
class SignatureIndex:
    """A b-bit MinHash scheme with ``chunks`` chunks per signature, each of ``chunk_size`` values of ``bits`` bits.

    By the pigeonhole principle, two signatures within Hamming distance ``radius`` have a chunk in which at most
    ``chunk_errors`` values differ. The default radius is 39 of 80 values. Two sets with Jaccard similarity 0.75
    exceed it with probability below 2e-6, and the probability drops sharply as similarity increases.
    """

    chunks: int = 20
    chunk_size: int = 4
    chunk_errors: int = 1
    bits: int = 16
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits > 32
            or self.bits * self.chunk_size > 64
            or not 0 <= self.chunk_errors < self.chunk_size
        ):
            raise ValueError(
                "a value must fit 32 bits and a chunk 64, and a chunk must have more values than errors"
            )

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """Signed bitmasks over a chunk, one for each way to exclude ``chunk_errors`` of its values."""
        value_masks = [
            ((1 << self.bits) - 1) << (self.bits * index)
            for index in range(self.chunk_size)
        ]
        masks = map(sum, combinations(value_masks, self.chunk_size - self.chunk_errors))
        return np.array(list(masks), np.uint64).view(np.int64).tolist()

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_size, dtype=np.uint64) * np.uint64(self.bits)

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature as a row of bit-packed chunks. Empty sets get all zeros."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = np.concatenate(sets).astype(np.uint32)
        minhashes = np.zeros((len(sets), self.chunks * self.chunk_size), np.uint64)
        permuted = np.empty_like(shingles)
        for index, hash_seed in enumerate(
            random_uint64_array(self.seed, np.arange(minhashes.shape[1])).tolist()
        ):
            np.bitwise_xor(shingles, np.uint32(hash_seed >> 32), out=permuted)
            permuted *= np.uint32(hash_seed & 0xFFFFFFFF | 1)
            minhashes[sizes > 0, index] = np.minimum.reduceat(permuted, starts)
        minhashes &= np.uint64((1 << self.bits) - 1)
        return (
            (minhashes.reshape(len(sets), self.chunks, -1) << self._shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def within_radius(
        self, signatures: Sequence[Sequence[int]]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact predicate that checks whether two signatures differ in at most ``radius`` values."""
        minhashes = (
            np.array(signatures, np.int64).view(np.uint64)[:, :, None] >> self._shifts
        )
        value_mask = (1 << self.bits) - 1
        minhashes = (
            (minhashes & np.uint64(value_mask))
            .astype(np.min_scalar_type(value_mask))
            .reshape(len(signatures), -1)
        )
        return (
            lambda query, candidates: (minhashes[candidates] != minhashes[query]).sum(
                axis=1
            )
            <= self.radius
        )

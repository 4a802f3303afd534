"""Streaming Viterbi segmentation of text into subword pieces, in bounded memory.

The best path to each character boundary is stored as a backpointer. No piece is longer than ``longest``,
so only the most recent boundaries can still be extended. Once the paths to all of them converge on one
boundary, the pieces before it are final and are emitted and dropped from the window.

A unigram model scores a piece by its log probability. A byte-pair encoding (BPE) model has no probabilities,
but its segmentation is the only one in which every adjacent pair, encoded in isolation, yields the same two
pieces. Scoring those transitions 0 and all others -inf makes the best path exactly the BPE segmentation.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf
from sys import intern

UNKNOWN_PENALTY = 10.0
MOST_REMEMBERED = 1_000_000

# The score of the best path to a boundary, and the text, length and token ids of that path's last piece.
type Boundary = tuple[float, str, int, tuple[int, ...]]

_START: Boundary = (0.0, "", 0, ())
# Most cached scores are -inf, so share one instance; each negation would allocate a new float.
_NEVER = -inf


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class _PartialMemoDict(dict):
    """Like ``_MemoDict``, but with a fixed ``first`` argument so thousands of instances can share one function."""

    __slots__ = ("compute", "first")

    def __init__(self, compute: Callable, first: str):
        self.compute, self.first = compute, first

    def __missing__(self, key: str):
        value = self[intern(key)] = self.compute(self.first, key)
        return value


def _find_convergence_point(window: list[Boundary], num_active: int) -> int:
    """Return the index of the latest boundary shared by the paths to the last ``num_active`` boundaries."""
    path_mask = ((1 << num_active) - 1) << (len(window) - num_active)
    while path_mask & (path_mask - 1):
        last = path_mask.bit_length() - 1
        path_mask = path_mask ^ (1 << last) | 1 << (last - window[last][2])
    return path_mask.bit_length() - 1


def _backtrack(window: list[Boundary], end: int) -> list[int]:
    reversed_ids = []
    while end:
        _, _, length, ids = window[end]
        reversed_ids += ids[::-1]
        end -= length
    return reversed_ids[::-1]


class ViterbiSegmenter:
    """Segments text into the pieces in ``ids`` and ``scores``. ``encode_unknown`` maps other characters to ids."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        encode_unknown: Callable[[str], tuple],
        byte_pair: bool,
    ):
        self.ids = ids
        self.scores = scores
        self.spell = encode_unknown
        self.byte_pair = byte_pair
        self.longest = max(map(len, ids), default=1)
        self._beginnings = {
            intern(piece[:length])
            for piece in ids
            for length in range(1, len(piece) + 1)
        }
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._merges = _MemoDict(self._merges_of)
        self._forget()

    def _forget(self) -> None:
        self._remembered = 0
        next_state = self._next_state
        step_score = self._step_score
        self._states = _MemoDict(
            lambda suffix: (
                _PartialMemoDict(next_state, suffix),
                self._endings_of(suffix),
                len(suffix),
            )
        )
        self._endings = _MemoDict(
            lambda piece: (
                intern(piece),
                len(piece),
                self._ids_of(piece),
                _PartialMemoDict(step_score, piece),
            )
        )

    def _ids_of(self, piece: str) -> tuple[int, ...]:
        return (self.ids[piece],) if piece in self.ids else self.spell(piece)

    def _endings_of(self, suffix: str) -> tuple[tuple, ...]:
        """Return the candidate pieces that ``suffix`` ends with. All states share one cached entry per piece."""
        pieces = (suffix[start:] for start in range(len(suffix)))
        return tuple(
            self._endings[intern(piece)]
            for piece in pieces
            if piece in self.ids or len(piece) == 1
        )

    def _next_state(self, suffix: str, character: str) -> tuple:
        self._remembered += 1
        suffix += character
        while len(suffix) > 1 and suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._states[suffix]

    def _merges_of(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per BPE stage, or [] if ``piece`` is unreachable."""
        symbols, stages = list(map(intern, piece)), []
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -inf:
                return []
            stages.append((symbols[0], symbols[-1], scores[best_index]))
            symbols[best_index : best_index + 2] = [
                intern(symbols[best_index] + symbols[best_index + 1])
            ]
        return [*stages, (piece, piece, _NEVER)]

    def _step_score(self, piece: str, previous: str) -> float:
        self._remembered += 1
        if not self.byte_pair:
            return self.scores.get(piece, self._unknown_score)
        left = self._merges[previous]
        right = self._merges[piece]
        while left and right:
            (_, last, left_score), (first, _, right_score) = left[0], right[0]
            boundary_score = self.scores.get(last + first, -inf) if previous else -inf
            # Break ties in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                break
            if left_score == right_score == -inf:
                return 0.0
            left, right = (
                (left[1:], right) if left_score >= right_score else (left, right[1:])
            )
        return _NEVER

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the best segmentation incrementally as ``characters`` is consumed."""
        if self._remembered > MOST_REMEMBERED:
            self._forget()
        window = [_START]
        capacity = self.longest
        transitions = self._states[""][0]
        for character in characters:
            transitions, candidates, suffix_length = transitions[character]
            best = None
            for piece, length, ids, step_scores in candidates:
                predecessor = window[-length]
                score = predecessor[0] + step_scores[predecessor[1]]
                if best is None or score > best[0]:
                    best = (score, piece, length, ids)
                    if score == 0.0:
                        break
            window.append(best)
            if len(window) > capacity:
                convergence_point = _find_convergence_point(window, suffix_length + 1)
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point]
                # Back off exponentially while paths have not converged, to keep the search linear overall.
                capacity = max(self.longest, 2 * len(window) - self.longest)
        yield from _backtrack(window, len(window) - 1)

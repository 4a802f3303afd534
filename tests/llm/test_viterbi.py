"""Tests for the Viterbi segmenter's state cache."""

from tablewright.llm.viterbi import ViterbiSegmenter


def test_cached_states_share_one_entry_per_piece():
    vocab = {"a": 0, "b": 1, "ab": 2, "bb": 3}
    segmenter = ViterbiSegmenter(
        vocab, {piece: -1.0 for piece in vocab}, lambda _: (9,), byte_pair=False
    )
    assert list(segmenter.stream("abbb?")) == [2, 3, 9]
    entries = [
        entry
        for _, suffixes, _ in segmenter._states.values()
        for entry in suffixes
        if entry[0] == "b"
    ]
    assert len(entries) > 1 and all(entry is entries[0] for entry in entries)

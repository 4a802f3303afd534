import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.texts import WORD_CHAR_PATTERN, CodePointBatch, chunks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab \n\0é\U0001f600", max_size=30)
        | st.text("ab", min_size=30, max_size=40),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = CodePointBatch(texts)
    spans = batch.runs(batch.matching(WORD_CHAR_PATTERN))
    expected = [regex.findall(f"{WORD_CHAR_PATTERN}+", text) for text in texts]
    words = sum(expected, [])
    hashes = spans.hashes(batch.points).tolist()
    assert spans.counts.tolist() == list(map(len, expected))
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_windows_do_not_cross_text_boundaries():
    batch = CodePointBatch(["a b", "c a b", "a b c"])
    spans = batch.runs(batch.matching(WORD_CHAR_PATTERN))
    window_hashes = spans.windows(spans.hashes(batch.points), 3)
    assert (
        window_hashes[0] == window_hashes[3] != window_hashes[5]
        and len(np.unique(window_hashes)) == 6
    )


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["a" * 30, None, "", "b" * 500, "c" * 30, "d" * 30])
    text_chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunks(texts, 64)]
    assert len(text_chunks) > 1 and sum(text_chunks, []) == texts.to_pylist()

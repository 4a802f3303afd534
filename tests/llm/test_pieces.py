"""Tests for streaming tokenization: parity with SentencePiece and lossless round trips."""

import os
import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablewright.llm import jobs, viterbi
from tablewright.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def byte_pair() -> tuple[PieceModel, SentencePieceProcessor]:
    model_proto = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


def _build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize the given pieces and scores as a minimal SentencePiece unigram model protobuf."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        utf8 = piece.encode()
        payload = (
            bytes([0x0A, len(utf8)])
            + utf8
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )
        return bytes([0x0A, len(payload)]) + payload

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


def test_document_token_ids_match_sentencepiece(spark, rough_dir, byte_pair):
    encoded = collect_by_id(jobs.tokenize_documents(spark, rough_dir))
    documents = read_parquet_rows(rough_dir, "documents")
    assert len(encoded) == len(documents)
    for document in documents:
        expected_ids = byte_pair[1].encode(document["text"] or "")
        assert encoded[document["doc_id"]][1:] == (
            expected_ids,
            len(expected_ids),
            True,
        )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.text(" =-*aeinst\r\n", max_size=120)
)
def test_arbitrary_text_token_ids_match_sentencepiece(byte_pair, text):
    assert byte_pair[0].encode(pa.array([text])).to_pylist() == [
        byte_pair[1].encode(text)
    ]


def test_unigram_token_ids_match_sentencepiece():
    rng = random.Random(1)
    pieces = [
        "a",
        "b",
        "▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(40)),
    ]
    model_proto = _build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aaabbb ?", k=rng.randint(0, 200))) for _ in range(300)
    ]
    # Permutations of the same pieces tie on score, so ignore token order when comparing.
    actual_ids = PieceModel(model_proto).encode(pa.array(texts)).to_pylist()
    assert list(map(sorted, actual_ids)) == list(map(sorted, reference.encode(texts)))
    assert reference.decode(actual_ids) == reference.decode(reference.encode(texts))


def test_stream_emits_tokens_incrementally_on_unbounded_input(byte_pair):
    segmenter, consumed = byte_pair[0].search, []
    char_stream = (
        consumed.append(char) or char for char in cycle("internationalisation")
    )
    decoded = "".join(
        map(byte_pair[1].id_to_piece, islice(segmenter.stream(char_stream), 5000))
    )
    assert (
        "".join(consumed).startswith(decoded)
        and len(consumed) - len(decoded) <= 2 * segmenter.longest
    )


def test_cache_eviction_does_not_change_token_ids(byte_pair, monkeypatch):
    monkeypatch.setattr(viterbi, "MOST_REMEMBERED", 5)
    assert list(byte_pair[0].search.stream(" unforgettably")) == byte_pair[1].encode(
        "unforgettably"
    )


def test_encode_decode_round_trips_without_shuffle(table):
    rows = [*EDGE_CASE_ROWS, (9, "  ▁ <s> <0x41> </s>\r\n")]
    decoded_df = decode_pieces(
        encode_pieces(table(DOC_SCHEMA, *rows).coalesce(1)), text="again"
    )
    assert all(
        row.again == (row.text or "") and row.round_trip for row in decoded_df.collect()
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decode_skips_control_ids_and_replaces_invalid_ids(table):
    token_ids = [None, [], [1, 2], [-1, 99_999, None], [3 + 0xFF]]
    decoded = decode_pieces(
        table("ids array<int>", *zip(token_ids)).coalesce(1)
    ).collect()
    assert [row.text for row in decoded] == ["", "", "", "���", "�"]


def test_missing_model_file_raises(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        encode_pieces(table(DOC_SCHEMA), str(tmp_path / "none.model"))

"""Encode text as SentencePiece token ids, and decode token ids back to text."""

import os
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.texts import map_texts, sanitize_text, with_struct_fields
from tablewright.llm.viterbi import ViterbiSegmenter
from tablewright.plans.tasks import get_stage_cached, ship_package
from tablewright.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_CACHE_SIZE = 400_000
MAX_CACHED_WORD_BYTES = 48

# Field numbers and constants of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _BLANK_AS_SUFFIX, _ADDS_BLANK, _TRIMS_BLANKS = 3, 3, 24, 3, 4
_NORMAL_PIECE, _UNIGRAM, _BYTE_PAIR = 1, 1, 2
_SPACE_MARKER = "▁"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]


def _get_arrow_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) string or binary array."""
    offsets = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)
    return offsets, np.frombuffer(values.buffers()[2], np.uint8, offsets[-1])


class PieceModel:
    """A unigram or BPE tokenizer loaded from a serialized SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        fields = list(_fields(model_bytes))
        trainer_spec, normaliser_spec = (
            dict(_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALISER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or trainer_spec.get(
            _BLANK_AS_SUFFIX
        ):
            raise ValueError(
                "only unigram and byte-pair models that put the blank before a word are supported"
            )
        self.adds_blank = bool(normaliser_spec.get(_ADDS_BLANK, True))
        self.normaliser = sentencepiece.SentencePieceNormalizer(
            model_proto=model_bytes,
            add_dummy_prefix=self.adds_blank,
            escape_whitespaces=False,
            remove_extra_whitespaces=bool(normaliser_spec.get(_TRIMS_BLANKS, True)),
        )

        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = [
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            for token_id in range(len(processor))
        ]
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL_PIECE)
            for field, value in fields
            if field == _PIECES
        ]
        piece_to_id = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if piece_types[token_id] == _NORMAL_PIECE
        }
        self.unknown = processor.unk_id()
        self.byte_ids = {
            int(piece[1:-1], 16): token_id
            for token_id, piece in enumerate(pieces)
            if processor.is_byte(token_id)
        }
        surfaces = [
            b"" if processor.is_control(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        ]
        surfaces[self.unknown] = "�".encode()
        for byte, token_id in self.byte_ids.items():
            surfaces[token_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())

        scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in piece_to_id.items()
        }
        self.search = ViterbiSegmenter(
            piece_to_id, scores, self._spell, byte_pair=model_type == _BYTE_PAIR
        )
        self.splits_at_blanks = not any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        )
        self._recent_words = pa.array([], pa.string())
        self._recent_ids = pa.array([], pa.binary())

    def _spell(self, character: str) -> tuple[int, ...]:
        return (
            tuple(self.byte_ids[byte] for byte in character.encode())
            if self.byte_ids
            else (self.unknown,)
        )

    def _packed_ids(self, word: str) -> bytes:
        ids = self.search.stream(word)
        if not self.byte_ids:
            ids = (
                output_id
                for token_id, run in groupby(ids)
                for output_id in ([token_id] if token_id == self.unknown else run)
            )
        return array("i", ids).tobytes()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words. Recent words are cached in Arrow arrays to save memory."""
        positions = pc.index_in(self._recent_words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        computed_ids = pa.array(
            [self._packed_ids(word) for word in words.take(miss_indices).to_pylist()],
            pa.binary(),
        )
        ids = pa.concat_arrays(
            [self._recent_ids.filter(positions.is_valid()), computed_ids]
        )
        ids = ids.take(np.argsort(np.append(hit_indices, miss_indices)))
        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        self._recent_words, self._recent_ids = (
            pa.concat_arrays(
                [current.filter(is_cacheable), cached.filter(positions.is_null())]
            )[:WORD_CACHE_SIZE]
            for current, cached in (
                (words, self._recent_words),
                (ids, self._recent_ids),
            )
        )
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = _get_arrow_buffers(
            pa.array(self.normaliser.normalize(texts.to_pylist()), pa.string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_blanks:
            # Every segmentation splits before a word's leading space, so each distinct word is tokenized only once.
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        word_offsets, ids = _get_arrow_buffers(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            word_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            np.where(
                (0 <= flat_ids) & (flat_ids < len(self.surfaces)),
                flat_ids,
                self.unknown,
            )
        )
        offsets, data = _get_arrow_buffers(surfaces)
        end_offsets = offsets[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        texts = [
            str(text, "utf-8", "replace") for text in np.split(data, end_offsets)[:-1]
        ]
        return [text.removeprefix(" ") for text in texts] if self.adds_blank else texts


def _read_model_file(spark: SparkSession, path: str | None) -> bytes:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = (
        path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    model_bytes = files.read_bytes(spark, path)
    if model_bytes is None:
        raise FileNotFoundError(path)
    return model_bytes


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    The ids match the SentencePiece library's, except in two cases where the input is treated as literal text:
    U+2581 is encoded as bytes instead of as a space, and user-defined symbols are never emitted.
    Null or empty text has no ids. Ties between segmentations go to the one that ends in the longer piece.
    Rows are encoded independently without a shuffle, so duplicate rows and empty input need no special handling.
    ``model_path`` defaults to ``DEFAULT_MODEL`` in the local directory ``TOKENIZER_DIR``.
    """
    model_bytes = _read_model_file(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> list:
        model = get_stage_cached(PieceModel, model_bytes)
        ids = model.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            pc.equal(texts, pa.array(model.decode(ids), texts.type)),
        ]

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs, map_texts(docs, encode, schema, sanitize_text(text))
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each row's token ``ids`` into a ``text`` column.

    A null or empty array decodes to an empty string, and control symbols are skipped. Null ids,
    out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    model_bytes = _read_model_file(df.sparkSession, model_path)
    ship_package(df.sparkSession)

    def decode(column: pa.Array) -> pa.Array:
        return pa.array(
            get_stage_cached(PieceModel, model_bytes).decode(column), pa.string()
        )

    return df.withColumn(text, F.arrow_udf(decode, "string")(named(ids)))

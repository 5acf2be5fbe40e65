"""SentencePiece encoding and decoding of whole texts, for unigram and byte-pair models."""

import re
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from innledger.llm.viterbi import ViterbiSegmenter
from innledger.llm.workers import BoundedCache, cache_per_worker, make_text_udf

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_LETTER_PATTERN = r"[^\W\d_]"
_WORD_CACHE_SIZE = 600_000

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BYTE_PAIR = 1, 2


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Tokenise ``text`` into ``ids``, and add a ``lossless`` flag for whether they round-trip.

    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback if the model
    supports it, and the unknown id otherwise. No rows are dropped, and existing ``ids`` and
    ``lossless`` columns are overwritten.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, SentencePieceCodec, Path(model_path).read_bytes()
    )

    def encode_and_verify(content: bytes) -> tuple[np.ndarray, bool]:
        ids = get_codec().encode(content.decode(errors="replace"))
        return ids, get_codec().decode(ids).encode() == content

    encoded = make_text_udf(
        encode_and_verify, "struct<ids: array<int>, lossless: boolean>"
    )("text")
    return docs.withColumns({"ids": encoded["ids"], "lossless": encoded["lossless"]})


def decode(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing column of that name.

    A null array decodes to an empty string, control ids are skipped, and a null or out-of-range id
    decodes as the unknown piece.
    """
    get_codec = cache_per_worker(
        df.sparkSession, SentencePieceCodec, Path(model_path).read_bytes()
    )

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        id_arrays = (ids.values.fill_null(-1).to_numpy() for ids in id_lists)
        return pa.array(map(get_codec().decode, id_arrays), pa.string())

    return df.withColumn(
        "text", decode_batch(coalesce("ids", array().cast("array<int>")))
    )


class SentencePieceCodec:
    """Wraps a ``ViterbiSegmenter`` with a serialised model's vocabulary and normalisation rules."""

    def __init__(self, model: bytes):
        fields = list(_iter_protobuf_fields(model))
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normaliser_spec = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALISER, b""))
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIR):
            raise ValueError("Only unigram and byte-pair models are supported")
        self._prefix = " " if normaliser_spec.get(_DUMMY_PREFIX, True) else ""
        rewrites_text = normaliser_spec.get(_CHARACTER_MAP) or normaliser_spec.get(
            _SQUEEZE_SPACES, True
        )
        needs_normaliser = rewrites_text or trainer_spec.get(_SPACE_AS_SUFFIX)
        self._normaliser = (
            SentencePieceProcessor(model_proto=model) if needs_normaliser else None
        )

        self._ids = {}
        self._byte_ids = {}
        self._unknown_id = 0
        scores, user_defined_pieces, surfaces = {}, [], []
        entries = (
            dict(_iter_protobuf_fields(value))
            for field, value in fields
            if field == _PIECE
        )
        for piece_id, entry in enumerate(entries):
            piece = entry[_TEXT].decode().replace(_SPACE_MARK, " ")
            kind = entry.get(_KIND, _NORMAL)
            surface = {_UNKNOWN: _UNKNOWN_TEXT, _CONTROL: ""}.get(kind, piece).encode()
            if kind == _NORMAL:
                self._ids[piece] = _pack_uint32(piece_id)
                scores[piece] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0]
            elif kind == _USER_DEFINED:
                self._ids[piece] = _pack_uint32(piece_id)
                user_defined_pieces.append(piece)
            elif kind == _BYTE:
                surface = bytes.fromhex(piece[3:5])
                self._byte_ids[surface[0]] = _pack_uint32(piece_id)
            elif kind == _UNKNOWN:
                self._unknown_id = piece_id
            surfaces.append(surface)

        self._surfaces = np.array(surfaces, object)
        self._segmenter = ViterbiSegmenter(scores, byte_pair=model_type == _BYTE_PAIR)
        self._words = BoundedCache(self._word_ids, _WORD_CACHE_SIZE)
        self._word = _build_word_pattern(scores)
        user_defined_pattern = "|".join(
            map(re.escape, sorted(user_defined_pieces, key=len, reverse=True))
        )
        self._reserved = (
            re.compile(f"({user_defined_pattern})") if user_defined_pieces else None
        )

    def encode(self, text: str) -> np.ndarray:
        if self._normaliser is not None:
            text = self._normaliser.normalize(text)
        elif text:
            text = self._prefix + text
        text = text.replace(_SPACE_MARK, " ")
        packed_ids = []
        for i, part in enumerate(
            self._reserved.split(text) if self._reserved else [text]
        ):
            if i % 2:
                packed_ids.append(self._ids[part])
            else:
                packed_ids += map(self._words.__getitem__, self._word.findall(part))
        ids = np.frombuffer(b"".join(packed_ids), "<i4")
        if self._byte_ids:
            return ids
        is_unknown = ids == self._unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = np.where(
            (ids >= 0) & (ids < self._surfaces.size), ids, self._unknown_id
        )
        text = b"".join(self._surfaces.take(valid_ids).tolist()).decode(
            errors="replace"
        )
        # The unknown piece's leading space is part of its surface form, not the dummy prefix.
        first_id = next(
            (piece_id for piece_id in valid_ids if self._surfaces[piece_id]), None
        )
        return text if first_id == self._unknown_id else text.removeprefix(self._prefix)

    def _word_ids(self, word: str) -> bytes:
        ids = self._ids
        return b"".join(
            [ids.get(p) or self._spelled_out(p) for p in self._segmenter.pieces(word)]
        )

    def _spelled_out(self, character: str) -> bytes:
        if self._byte_ids:
            return b"".join([self._byte_ids[byte] for byte in character.encode()])
        return _pack_uint32(self._unknown_id)


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text into words at boundaries that no piece can span.

    Every segmentation path passes through these boundaries, so words can be encoded independently.
    """
    bigrams = {pair for piece in pieces for pair in pairwise(piece)}
    if any(right == " " != left for left, right in bigrams):
        return re.compile("(?s).+")
    chars_after_letters = {
        right for left, right in bigrams if re.match(_LETTER_PATTERN, left)
    }
    delimiters = re.escape(
        "".join(sorted(set(f" \n{punctuation}") - chars_after_letters))
    )
    word_char = "[^ ]" if any("\n" in pair for pair in bigrams) else r"[^ \n]"
    return re.compile(
        rf" *+{_LETTER_PATTERN}++(?=[{delimiters}])| +{word_char}*|{word_char}+|\n"
    )


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]

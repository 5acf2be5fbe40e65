"""Vectorized parsing of well-formed rows of SQL literals, such as ``(1, 'it''s'), (2, NULL)``."""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_ESCAPE_PATTERN = re.compile(r"['\\](.)")
_CONTROL_CHARACTERS = {"n": "\n", "r": "\r", "t": "\t", "0": "\0"}
_UNQUOTED_VALUE_MASK = bytes(byte not in b"(), \t\n\v\f\r" for byte in range(256))

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules["innledger"])


def explode_rows(parts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode ``body`` into one row per tuple, with the other columns, ``value_count`` and values.

    ``places`` holds the 1-based position of each of ``names`` in the tuple. Values are returned as
    unescaped strings, or null if the literal is NULL or the tuple has no such position.
    """
    passthrough_schema = parts.drop("body", "places").schema
    schema = StructType(list(passthrough_schema)).add("value_count", "long")
    for name in names:
        schema.add(name, "string")

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _chunk_batch(batch)):
            places = chunk["places"].flatten().to_numpy().reshape(len(chunk), -1)
            body_indices, columns = _parse_row_values(
                chunk["body"].cast(pa.binary()).to_pylist(), places
            )
            passthrough = chunk.select(passthrough_schema.names).take(body_indices)
            yield pa.record_batch([*passthrough.columns, *columns], names=schema.names)

    return parts.mapInArrow(explode_batches, schema)


def _chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = pc.binary_length(batch["body"]).to_numpy().cumsum() // CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)]))


def _parse_row_values(
    bodies: list[bytes], places: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return each row's index into ``bodies``, and columns holding its value count and values."""
    text = b"".join(bodies)
    # With backslash escapes masked, every quote opens or closes a string literal.
    masked_text = re.sub(rb"\\.", b"__", text)
    characters = np.frombuffer(masked_text, np.uint8)
    in_string = np.logical_xor.accumulate(characters == ord("'"))
    in_value = in_string | np.frombuffer(
        masked_text.translate(_UNQUOTED_VALUE_MASK), bool
    )
    starts, ends = np.flatnonzero(np.diff(in_value, prepend=False)).reshape(-1, 2).T

    first_chars = characters[starts]
    is_quoted = first_chars == ord("'")
    is_null = np.isin(first_chars, list(b"Nn"))
    offsets = (
        np.column_stack([starts + is_quoted, ends - is_quoted]).ravel().astype(np.int32)
    )
    # Even slices are values; odd slices are the separators between them.
    slices = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text)
    )

    row_starts = np.flatnonzero((characters == ord("(")) & ~in_string)
    body_indices = np.cumsum([len(body) for body in bodies]).searchsorted(
        row_starts, "right"
    )
    first_value_indices = starts.searchsorted(row_starts)
    value_counts = np.diff(first_value_indices, append=len(starts))
    columns = []
    for positions in places[body_indices].T:
        is_missing = (positions == 0) | (positions > value_counts)
        value_indices = np.where(is_missing, 0, first_value_indices + positions - 1)
        columns.append(
            slices.take(
                pa.array(value_indices * 2, mask=is_missing | is_null[value_indices])
            )
        )
    if b"\\" in text or b"''" in text:
        columns = map(_unescape_strings, columns)
    return body_indices, [pa.array(value_counts), *columns]


def _unescape_strings(texts: pa.Array) -> pa.Array:
    has_escapes = pc.or_(
        *(pc.match_substring(texts, escape_char) for escape_char in "'\\")
    ).fill_null(False)
    unescaped = [
        _ESCAPE_PATTERN.sub(
            lambda match: _CONTROL_CHARACTERS.get(match[1], match[1]), text
        )
        for text in texts.filter(has_escapes).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, has_escapes, pa.array(unescaped, pa.string()))
        if unescaped
        else texts
    )

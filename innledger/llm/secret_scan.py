"""Detect and redact credentials, including those under nested encoding or compression."""

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from innledger.llm.layers import Layer, decode_layer
from innledger.llm.workers import make_text_udf

REDACTION_MASK = "[REDACTED]"

# Each rule maps a kind to a pattern that captures the secret and the secret's minimum length.
_ASSIGNMENT_PREFIX = (
    rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_DETECTION_RULES = {
    "assign": (re.compile(_ASSIGNMENT_PREFIX + rb"([A-Za-z0-9+/_.=-]+)"), 6),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}
PLAINTEXT_KINDS = tuple(_DETECTION_RULES)
SECRET_KINDS = (
    *PLAINTEXT_KINDS,
    *(f"decoded_{kind}" for kind in PLAINTEXT_KINDS),
    "unscanned",
)

_WHOLE_MATCH, _VALUE = 0, 1
_DECODE_BUDGET_FACTOR = 16
_DECODE_BUDGET_BASE_BYTES = 1 << 20


def find_secret_spans(text: str = "text") -> Column:
    """Return all secrets in a text as (kind, start, end) code point spans, by start and then kind.

    Matches are leftmost and don't overlap within a kind. A plaintext span covers the whole match,
    so an assignment starts at its keyword. A secret found only after decoding has kind
    ``decoded_<kind>`` and spans the characters that encode its value. Decoded output is limited to
    16 times the text's size plus 16 MiB; content over that budget, such as a decompression bomb, is
    reported as ``unscanned``. A null or empty text has no spans.
    """
    return make_text_udf(
        find_secrets, "array<struct<kind: string, start: long, end: long>>"
    )(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` with ``REDACTION_MASK``, and update ``n_chars`` if present.

    Assignments keep their keyword, and adjacent or overlapping secrets share a single mask. No rows
    are dropped, and rows without secrets are unchanged.
    """
    redacted = make_text_udf(_redact_text, "string")("text")
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(redacted), "n_chars")
    return docs.withColumns(updates)


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    spans = _find_byte_spans(text, _WHOLE_MATCH)
    if not spans or text.isascii():
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return [
        (kind, *(span - continuation_offsets.searchsorted(span)).tolist())
        for kind, *span in spans
    ]


def _redact_text(text: bytes) -> str | None:
    parts, cursor = [], 0
    for _, start, end in _find_byte_spans(text, _VALUE):
        if start > cursor or not parts:
            parts += [text[cursor:start], REDACTION_MASK.encode()]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]]).decode(errors="replace") if parts else None


def _find_byte_spans(text: bytes, group: int) -> list[tuple[str, int, int]]:
    """Decode and scan layers breadth-first. Plaintext matches span the regex group ``group``.

    Layers are deduplicated by content and source span. This stops no-op and cyclic decodings, while
    identical blobs at different offsets are each reported.
    """
    plaintext_spans = {
        (kind, *match.span(_VALUE)): match.span(group)
        for kind, match in _iter_rule_matches(text)
    }
    spans = {(kind, *span) for (kind, *_), span in plaintext_spans.items()}
    worklist, seen = deque([Layer(text)]), set()
    remaining_bytes = _DECODE_BUDGET_FACTOR * (len(text) + _DECODE_BUDGET_BASE_BYTES)
    while worklist:
        for layer in decode_layer(worklist.popleft(), limit=remaining_bytes + 1):
            if not layer.content:
                continue
            layer_span = layer.origin(0, len(layer.content))
            layer_key = layer_span, hashlib.sha256(layer.content).digest()
            if layer_key in seen:
                continue
            seen.add(layer_key)
            if len(layer.content) > remaining_bytes:
                spans.add(("unscanned", *layer_span))
                continue
            remaining_bytes -= len(layer.content)
            worklist.append(layer)
            for kind, match in _iter_rule_matches(layer.content):
                source_span = layer.origin(*match.span(_VALUE))
                if (kind, *source_span) not in plaintext_spans:
                    spans.add((f"decoded_{kind}", *source_span))
    return sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )


def _iter_rule_matches(content: bytes) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in _DETECTION_RULES.items():
        if kind != "assign" or b"=" in content or b":" in content:
            matches = pattern.finditer(content)
            yield from (
                (kind, match) for match in matches if len(match[_VALUE]) >= min_length
            )

"""Decode nested encodings in text and map decoded spans back to their source offsets."""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

_ESCAPE = re.compile(
    rb"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}"
    rb"|%u[0-9A-Fa-f]{4}|\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}"
    rb"""|\\["'/nr]|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"""
    # Form-encoded spaces next to an escaped ":" or "=". Elsewhere, "+" is a base64 character.
    rb"|\+(?:(?=%3[ADad])|(?<=%3[ADad]\+))"
    # UTF-8 sequences for full-width ASCII, followed by those for _INVISIBLE_CHARS.
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
    rb"|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_SHORT_ESCAPES = {b"+": b" ", rb"\n": b"\n", rb"\r": b"\r"}
# ASCII encoded as UTF-16 or UTF-32 (either byte order), at least as long as the shortest secret.
_WIDE_TEXT = re.compile(
    rb"[\t-~](?:(?P<utf16>(?:\0[\t-~]){11,}+)|(?:\0\0\0[\t-~]){11,}+)"
)
_LINE_BREAK = re.compile(rb"\r?\n")
# The shortest secret encodes to 16 characters. Long lines may be wrapped, as in MIME and PEM.
_BASE64 = re.compile(rb"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*")
_URL_SAFE_TRANSLATION = bytes.maketrans(b"-_", b"+/")
# Magic numbers of the supported compression formats.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<deflate>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)|(?P<zip>PK\x03\x04)"
)
# A ZIP local header ends with the lengths of the file name and extra field, which precede the data.
_ZIP_HEADER_FORMAT = "<26xHH"
_DECOMPRESSOR_MEMORY_LIMIT = 1 << 27


class Layer(NamedTuple):
    """Bytes decoded from part of ``parent``; ``locate`` maps a decoded span to parent offsets."""

    content: bytes
    parent: "Layer | None" = None
    locate: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> Span:
        """Map a span in this layer to its byte offsets in the root layer."""
        layer = self
        while layer.parent:
            (start, end), layer = layer.locate(start, end), layer.parent
        return start, end


def decode_layer(layer: Layer, limit: int) -> Iterator[Layer]:
    """Yield the child layers from one decoding step. Decompression stops at ``limit`` bytes."""
    yield from _unescape_lines(layer)
    yield from _decode_wide_runs(layer)
    yield from _decode_base64_runs(layer)
    if layer.parent:
        yield from _decompress_streams(layer, limit)


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    content, end = layer.content, 0
    while match := _ESCAPE.search(content, end):
        start = content.rfind(b"\n", 0, match.start()) + 1
        end = content.find(b"\n", match.end())
        end = len(content) if end < 0 else end
        yield _substitute_matches(layer, start, end, _ESCAPE, _unescape)


def _unescape(escape: bytes) -> bytes:
    if escape in _SHORT_ESCAPES:
        return _SHORT_ESCAPES[escape]
    text = escape.decode()
    if text[0] == "&":
        return html.unescape(text).encode()
    if text[0] not in "%\\":
        return (
            b""
            if text in _INVISIBLE_CHARS
            else unicodedata.normalize("NFKC", text).encode()
        )
    if text[1] in "uU":
        return chr(int(text[2:].strip("{}"), 16)).encode(errors="replace")
    return escape[1:] if len(text) == 2 else bytes.fromhex(text[-2:])


def _substitute_matches(
    layer: Layer,
    start: int,
    end: int,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
) -> Layer:
    """Replace every match in a span of ``layer``. Even segments are copied, odd ones replaced."""
    bounds = array("q", [start])
    for match in pattern.finditer(layer.content, start, end):
        bounds.extend(match.span())
    bounds.append(end)
    content, output_offsets = bytearray(), array("q")
    for i in range(len(bounds) - 1):
        segment = layer.content[bounds[i] : bounds[i + 1]]
        output_offsets.append(len(content))
        content += replace(segment) if i % 2 else segment

    def map_offset(offset: int) -> Span:
        i = bisect_right(output_offsets, offset) - 1
        source_offset = bounds[i] + offset - output_offsets[i]
        return (
            (bounds[i], bounds[i + 1]) if i % 2 else (source_offset, source_offset + 1)
        )

    return Layer(
        bytes(content), layer, lambda lo, hi: (map_offset(lo)[0], map_offset(hi - 1)[1])
    )


def _decode_wide_runs(layer: Layer) -> Iterator[Layer]:
    if b"\0" in layer.content:
        for match in _WIDE_TEXT.finditer(layer.content):
            yield _decode_wide_span(
                layer, *match.span(), width=2 if match["utf16"] else 4
            )


def _decode_wide_span(layer: Layer, start: int, end: int, width: int) -> Layer:
    def locate(lo: int, hi: int) -> Span:
        return start + lo * width, start + (hi - 1) * width + 1

    return Layer(layer.content[start:end:width], layer, locate)


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.content):
        run = match[0]
        if b"\n" in run:
            yield _substitute_matches(layer, *match.span(), _LINE_BREAK, lambda _: b"")
        elif not (run.isalpha() and (run[1:].islower() or run.isupper())):
            # The run may start with a prefix or a path, so try all four alignments.
            for offset in range(4):
                yield _decode_base64_span(layer, match.start() + offset, match.end())


def _decode_base64_span(layer: Layer, start: int, end: int) -> Layer:
    encoded = layer.content[start : end - ((end - start) % 4 == 1)].translate(
        _URL_SAFE_TRANSLATION
    )

    def locate(lo: int, hi: int) -> Span:
        return start + lo * 4 // 3, start + (hi * 4 + 2) // 3

    return Layer(
        binascii.a2b_base64(encoded + b"=" * (-len(encoded) % 4)), layer, locate
    )


def _decompress_streams(layer: Layer, limit: int) -> Iterator[Layer]:
    for match in _COMPRESSION_MAGIC.finditer(layer.content):
        try:
            content = _inflate(
                match.lastgroup, memoryview(layer.content)[match.start() :], limit
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, struct.error, OSError):
            continue
        yield Layer(
            content, layer, lambda *_, start=match.start(): (start, len(layer.content))
        )


def _inflate(kind: str, stream: memoryview, limit: int) -> bytes:
    if kind == "zstd":
        decompressor = zstandard.ZstdDecompressor(
            max_window_size=_DECOMPRESSOR_MEMORY_LIMIT
        )
        return decompressor.stream_reader(stream).read(limit)
    if kind == "xz":
        return lzma.LZMADecompressor(memlimit=_DECOMPRESSOR_MEMORY_LIMIT).decompress(
            stream, limit
        )
    if kind == "zip":
        data = stream[
            struct.calcsize(_ZIP_HEADER_FORMAT)
            + sum(struct.unpack_from(_ZIP_HEADER_FORMAT, stream)) :
        ]
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(data, limit)
    if kind == "bzip2":
        return bz2.BZ2Decompressor().decompress(stream, limit)
    return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(stream, limit)

"""Serialize and parse WARC records (ISO 28500), and recover records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from innledger.llm.file_bytes import LazyFileBytes

Archive = bytes | LazyFileBytes

MAX_MEMBER_BYTES = 1 << 30

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 4
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 22
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(_BLANK_LINE)
_VERSION_PATTERN = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_MAX_MARKER_BYTES = len(b"WARC/0.18\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"([\w.-]+):(.*)")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class ArchiveEntry(NamedTuple):
    """A byte range of an archive: a record, or a gap whose ``damage`` is the error at its start."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the usual format in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the given headers."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    all_headers = {**headers, **integrity_headers}
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in all_headers.items()
    )
    return b"".join(
        [b"WARC/1.1", header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def member(content: bytes) -> bytes:
    """Compress ``content`` as a gzip member. One member per record lets reads start at any record."""
    return zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)


def recover_records(
    archive: Archive,
    range_start: int = 0,
    range_end: int | None = None,
    members: bool = True,
) -> Iterator[ArchiveEntry]:
    """Yield the valid records of an archive and the corrupt gaps between them.

    After a failed check, the parser resynchronizes by trying each later gzip member or version line
    until one is valid. The contents of a valid member are recovered the same way and reported with
    the member's byte range.

    Reading runs from the first valid record at or after ``range_start`` up to the first one at or
    after ``range_end``, so adjacent ranges never share a record or split a gap.
    """
    size = len(archive)
    offset, gap, is_synced, range_end = (
        range_start,
        None,
        range_start == 0,
        size if range_end is None else range_end,
    )
    while offset < size:
        try:
            if members and _has_marker_at(archive, offset, _GZIP_MAGIC):
                content, end = _inflate(archive, offset)
                entries = recover_records(content, members=False)
            else:
                entries = [_parse_record(archive, offset)]
                end = entries[0].end
        except _CorruptRecordError as error:
            if is_synced:
                gap = gap or ArchiveEntry(offset, size, damage=str(error))
            offset = _find_marker(
                _RECORD_START_PATTERN,
                archive,
                offset + 1,
                size if is_synced else range_end,
            )
            continue
        if gap:
            yield gap._replace(end=offset)
        if offset >= range_end:
            return
        yield from (entry._replace(start=offset, end=end) for entry in entries)
        offset, gap, is_synced = end, None, True
    if gap:
        yield gap


def _has_marker_at(archive: Archive, offset: int, marker: bytes) -> bool:
    return archive[offset : offset + len(marker)] == marker


def _find_marker(pattern: re.Pattern, archive: Archive, start: int, stop: int) -> int:
    """Return the offset of the first match in [start, stop), or the archive length if none."""
    for offset in range(start, min(stop, len(archive)), _READ_CHUNK_BYTES):
        match = pattern.search(
            archive[offset : offset + _READ_CHUNK_BYTES + _MAX_MARKER_BYTES]
        )
        if match and offset + match.start() < stop:
            return offset + match.start()
    return len(archive)


def _inflate(archive: Archive, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = archive[offset : offset + _READ_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("corrupt_member") from None
        if len(content) > MAX_MEMBER_BYTES:
            raise _CorruptRecordError("oversized_member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(archive: Archive, start: int) -> ArchiveEntry:
    if not (
        version := _VERSION_PATTERN.match(archive[start : start + _MAX_MARKER_BYTES])
    ):
        raise _CorruptRecordError("no_version_line")
    header_end = _find_marker(
        _HEADER_END_PATTERN, archive, start, start + _MAX_HEADER_BYTES
    )
    if header_end == len(archive):
        raise _CorruptRecordError("truncated_header")
    headers = _parse_headers(
        archive[start + version.end() : header_end].decode(errors="replace")
    )

    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    if not _has_marker_at(archive, block_end, _BLANK_LINE):
        raise _CorruptRecordError("wrong_length")
    payload = archive[block_start:block_end]
    if not _digest_matches(headers.get("warc-block-digest", ""), payload):
        raise _CorruptRecordError("wrong_block_digest")
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    needs_payload_check = (
        headers["warc-type"] == "response" and "warc-block-digest" not in headers
    )
    if needs_payload_check and not _digest_matches(
        headers.get("warc-payload-digest", ""), payload
    ):
        raise _CorruptRecordError("wrong_payload_digest")
    return ArchiveEntry(start, block_end + len(_BLANK_LINE), headers, payload)


def _parse_headers(text: str) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name.

    Duplicate required fields are rejected, since they indicate a truncated header that runs into
    the next record.
    """
    headers = {}
    for line in _LINE_FOLD_PATTERN.sub(" ", text).split("\r\n"):
        field = _HEADER_FIELD_PATTERN.fullmatch(line)
        name = field and field[1].lower()
        if not field or name in headers and name in _REQUIRED_HEADERS:
            raise _CorruptRecordError("bad_header")
        headers[name] = field[2].strip()
    has_required = all(name in headers for name in _REQUIRED_HEADERS)
    if not has_required or not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("bad_header")
    return headers


def _digest_matches(expected: str, content: bytes) -> bool:
    """Check ``content`` against a Base32 or hex digest. Unknown algorithms always pass."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual_base32.rstrip("="), actual.hex())

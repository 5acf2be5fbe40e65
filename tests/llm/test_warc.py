"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import gzip
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from innledger.llm import queries, warc
from innledger.llm.file_bytes import LazyFileBytes
from innledger.llm.warc_records import digest, member, build_record, recover_records
from tests.llm.support import generate_text, table
from tests.support import tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(record_number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_number}>",
        "WARC-Date": "2026",
    }
    return build_record(
        headers, generate_text(record_number, 40).encode() if block is None else block
    )


def get_record_numbers(entries):
    return [
        int(entry.headers["warc-record-id"][7:-1])
        for entry in entries
        if not entry.damage
    ]


@pytest.mark.parametrize("wrap", [bytes, member])
@pytest.mark.parametrize("harm", ["flip", "cut", "insert"])
def test_skips_only_corrupt_record_and_reports_exact_byte_range(wrap, harm):
    for seed in range(60):
        rng = random.Random(seed)
        parts = [wrap(make_resource_record(number)) for number in range(6)]
        corrupt_index = rng.randrange(6)
        part = bytearray(parts[corrupt_index])
        offset = rng.randrange(len(part) - 100, len(part) - 12)
        if harm == "flip":
            part[offset] ^= 0x55
        elif harm == "cut":
            del part[rng.randrange(1, len(part) - 4) :]
        else:
            part[offset:offset] = b"\x1f\x8b\x08 noise WARC/1.0\r\n"
        parts[corrupt_index] = bytes(part)
        entries, boundaries = list(recover_records(b"".join(parts))), list(
            accumulate(map(len, parts), initial=0)
        )
        assert get_record_numbers(entries) == [
            number for number in range(6) if number != corrupt_index
        ]
        assert [(entry.start, entry.end) for entry in entries] == list(
            zip(boundaries, boundaries[1:])
        )


def test_treats_archive_nested_in_valid_record_as_payload():
    nested_archive = make_resource_record(8) + member(make_resource_record(9))
    (entry,) = recover_records(make_resource_record(1, nested_archive))
    assert entry.payload == nested_archive


def test_recovers_multiple_records_from_single_gzip_member():
    entries = list(
        recover_records(
            gzip.compress(make_resource_record(1) + b"noise" + make_resource_record(2))
        )
    )
    assert get_record_numbers(entries) == [1, 2]
    assert [entry.damage for entry in entries] == [None, "no_version_line", None]


def make_corrupted_warc(seed, blocks=(None,)):
    """Build an archive of plain and gzipped records, some truncated or followed by random bytes."""
    rng, parts = random.Random(seed), []
    for number in range(25):
        part = rng.choice([bytes, member])(
            make_resource_record(number, rng.choice(blocks))
        )
        noise = rng.randbytes(rng.choice([1, 700, 20_000]))
        parts.append(
            rng.choice([part, part, part + member(b""), part[:-20], part + noise])
        )
    return b"".join(parts)


@pytest.mark.parametrize("size", [7, 500, 16_385])
def test_byte_range_reads_match_full_archive_read(size):
    for seed in range(8):
        content = make_corrupted_warc(seed)
        archive = LazyFileBytes(pa.BufferReader(content), block_bytes=30_000)
        range_results = (
            recover_records(archive, start, start + size)
            for start in range(0, len(content), size)
        )
        assert [entry for entries in range_results for entry in entries] == list(
            recover_records(content)
        )


def test_splitting_large_files_into_ranges_gives_same_result(
    spark, tmp_path, configure
):
    nested_archive = b"".join(
        make_resource_record(90 + number) + member(make_resource_record(80))
        for number in range(60)
    )
    (tmp_path / "a 100%.warc").write_bytes(
        make_corrupted_warc(1, [None, nested_archive])
    )
    (tmp_path / "small.warc.gz").write_bytes(member(make_resource_record(50)))
    full_read = warc.read_archives(spark, str(tmp_path), range_bytes=None)
    configure({"spark.sql.sources.binaryFile.maxLength": "20000"})
    ranged_read = warc.read_archives(spark, str(tmp_path), range_bytes=20_000)
    columns = "archive", "start", "end", "record_id", "payload"
    assert tuples(ranged_read.records, *columns) == tuples(full_read.records, *columns)
    assert tuples(ranged_read.gaps) == tuples(full_read.gaps) != []


def test_write_read_round_trip_preserves_pages(spark, tmp_path):
    large_html = "é" * 9_000_000
    html_with_delimiters = "a\r\n\r\nWARC/1.1\r\n\0"
    html_by_page_id = {
        1: "same",
        7: "same",
        -3: "same",
        4: None,
        5: "",
        6: html_with_delimiters,
        8: large_html,
    }
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in html_by_page_id.items()
    ]
    rows += [
        rows[0],
        (None, None, "same"),
        (9, "http://a.example/x y\r\nWARC-Type: z", "nine"),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS content", "2 AS original"
    )
    warc.write_archives(pages_df, f"{tmp_path}/out", archive_bytes=600)
    archive_paths = sorted(tmp_path.glob("out/*.warc.gz"))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_paths
    )
    assert len(archive_paths) > 1 and decompressed.count(b"WARC-Record-ID") == len(rows)

    records_df, gaps_df = warc.read_archives(spark, f"{tmp_path}/out")
    actual = tuples(
        records_df, warc.page_id("record_id"), warc.page_id("refers_to"), "payload"
    )
    assert gaps_df.count() == 0
    assert [
        (page_id, original_id, payload.decode())
        for page_id, original_id, payload in actual
    ] == [
        (None, None, "same"),
        (-3, 7, "same"),
        *[(1, 7, "same")] * 2,
        (4, 5, ""),
        (5, None, ""),
        (6, None, html_with_delimiters),
        (7, None, "same"),
        (8, None, large_html),
        (9, None, "nine"),
    ]


def test_keeps_revisit_of_corrupt_response_and_reports_gap(spark, tmp_path):
    original_response, revisit, other_response = (
        member(
            warc._build_page_record(
                page_id, b"http://a.example", html, original_id, "2026"
            )
        )
        for page_id, html, original_id in [
            (2, b"x", None),
            (1, b"x", 2),
            (3, b"y", None),
        ]
    )
    (tmp_path / "a.warc.gz").write_bytes(
        other_response + original_response[:-9] + revisit
    )
    records_df, gaps_df = warc.read_archives(spark, str(tmp_path))
    assert tuples(records_df, warc.page_id("record_id"), "payload_bytes") == [
        (1, None),
        (3, 1),
    ]
    gap_end = len(other_response) + len(original_response) - 9
    assert tuples(gaps_df, "start", "end", "damage") == [
        (len(other_response), gap_end, "corrupt_member")
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "é"), (2, "u", "é"), (3, "u", None)]])
def test_report_has_size_and_digest_of_full_payloads(spark, tmp_path, rows):
    table(spark, PAGES_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (1, 2, digest("é".encode()), "revisit", 2),
        (2, 2, digest("é".encode()), "response", None),
        (3, 0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", "response", None),
    ]
    assert tuples(queries.archived_pages(spark, str(tmp_path))) == expected[: len(rows)]

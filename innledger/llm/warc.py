"""Write pages to WARC archives and read archives back, skipping corrupt records.

I/O uses Spark's own readers and writers, so any Spark-supported storage works and a lost executor
leaves no partially written archive. Only archives too large for a single task are read with Arrow,
in byte ranges.
"""

from collections.abc import Iterator
from contextlib import nullcontext
from datetime import UTC, datetime
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innledger.llm.copies import broadcast_if_small, salted_left_join, sha256
from innledger.llm.file_bytes import ARROW_SCHEMES, open_bytes
from innledger.llm.warc_records import (
    ArchiveEntry,
    digest,
    member,
    build_record,
    recover_records,
)
from innledger.llm.workers import iter_chunks, iter_arrow_rows, to_utf8_bytes
from innledger.operators.joins import lookup_join, union_by_name
from innledger.session import map_concurrently
from innledger.sources import files
from innledger.sources.scratch import written

ARCHIVE_BYTES = 32 << 20
RANGE_BYTES = 64 << 20

_PAGE_URN_PREFIX = "urn:innledger:page:"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = """archive string, first bigint, start bigint, end bigint, damage string,
    headers map<string, string>, payload_bytes bigint, payload_digest string, payload binary"""


class ArchiveReadResult(NamedTuple):
    """The valid ``records`` read from archives and the quarantined byte ranges (``gaps``)."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write each row of ``pages`` (page_id, url, html) to .warc.gz files in a new directory.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest page_id becomes a response record and the
    rest become revisit records. A page with no id is always a response, and a page with no url uses
    its record id as the target URI. Duplicate rows are not dropped. A file is closed once it
    reaches ``archive_bytes``; empty input produces an empty archive.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encoded_cols = (to_utf8_bytes(column).alias(column) for column in ("url", "html"))
    hashed_pages = pages.select(
        "page_id", *encoded_cols, sha256("html").alias("content")
    )
    joined = lookup_join(
        hashed_pages,
        _find_revisits(hashed_pages, min_revisit_bytes),
        ["page_id", "content"],
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_arrow_rows(batch.columns))
        members = (member(_build_page_record(*row, warc_date)) for row in rows)
        for chunk in iter_chunks(members, len, archive_bytes):
            # The text writer appends a NUL separator, which replaces the trailing zero byte of the
            # last gzip member's size field. If the record is too large for that byte to be zero,
            # append an empty member.
            last_member = chunk.pop() if chunk[-1][-1] == 0 else member(b"")
            yield pa.record_batch({"value": [b"".join([*chunk, last_member[:-1]])]})

    rows = joined.select("page_id", "url", "html", "original")
    archives = rows.mapInArrow(build_archives, "value binary").select(
        col("value").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )

    def rename_part_file(name: str) -> None:
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )

    map_concurrently(
        spark, rename_part_file, files.list_file_names(spark, output_dir, "part-*.txt")
    )


def read_archives(
    spark: SparkSession,
    path: str,
    keep_payloads: bool = True,
    range_bytes: int | None = RANGE_BYTES,
) -> ArchiveReadResult:
    """Read plain or gzipped archives in a single pass.

    Records have the columns archive, start, end, headers, record_id, record_type, url, refers_to,
    payload_bytes, payload_digest and payload (null unless ``keep_payloads`` is set). A revisit
    record takes the last three from the response it refers to, or nulls if that is missing. Gaps
    have archive, start, end and damage (the first failed check). An empty file produces no rows.

    Files larger than ``range_bytes`` are split into ranges of that size, which are read in
    parallel, one record at a time. If it is None, or the URI scheme is not in ``ARROW_SCHEMES``,
    each file must fit in a single task.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def to_row(entry: ArchiveEntry) -> tuple:
        start, end, headers, payload, error = entry
        payload_metadata = (None, None) if error else (len(payload), digest(payload))
        return (
            start,
            end,
            error,
            headers,
            *payload_metadata,
            payload if keep_payloads else None,
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (row for batch in batches for row in iter_arrow_rows(batch.columns))
        for file_path, range_start, range_end, content in splits:
            with (
                open_bytes(file_path) if content is None else nullcontext(content)
            ) as archive:
                split_entries = recover_records(archive, range_start, range_end)
                for chunk in iter_chunks(
                    split_entries, lambda entry: 1024 + len(entry.payload or b"")
                ):
                    columns = zip(
                        *((file_path, range_start, *to_row(entry)) for entry in chunk)
                    )
                    yield pa.record_batch(list(map(list, columns)), schema=arrow_schema)

    whole_files, ranges = _plan_file_splits(spark, path, range_bytes)
    entries = written(whole_files.mapInArrow(read_splits, schema))
    if ranges is not None:
        entries = union_by_name(
            [
                entries,
                _drop_nested_entries(written(ranges.mapInArrow(read_splits, schema))),
            ]
        )
    gaps = entries.where("damage IS NOT NULL").select(
        "archive", "start", "end", "damage"
    )
    header_cols = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    valid_entries = entries.where("damage IS NULL").drop("first", "damage")
    records = valid_entries.withColumns(
        {name: col("headers")[key] for name, key in header_cols.items()}
    )
    return ArchiveReadResult(_resolve_revisits(records), gaps)


def page_id(record_id: str) -> Column:
    """Extract the page id from a ``write_archives`` record id; return null for any other id."""
    return regexp_extract(record_id, f"^<{_PAGE_URN_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _plan_file_splits(
    spark: SparkSession, path: str, range_bytes: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files to read whole and the byte ranges of the rest (path, first, stop, content)."""
    files_df = spark.read.format("binaryFile").load(path)
    ranges = None
    if (
        range_bytes
        and files.qualify_path(spark, path).partition(":")[0] in ARROW_SCHEMES
    ):
        is_large = col("length") > range_bytes
        offsets = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
        splits = files_df.where(is_large).select("path", offsets.alias("first"))
        if num_splits := splits.count():
            extra_cols = (
                f"first + {range_bytes} AS stop",
                "CAST(NULL AS BINARY) AS content",
            )
            files_df = files_df.where(~is_large)
            ranges = splits.repartition(num_splits).selectExpr("*", *extra_cols)
    return (
        files_df.selectExpr("path", "0L AS first", "length AS stop", "content"),
        ranges,
    )


def _drop_nested_entries(entries: DataFrame) -> DataFrame:
    """Drop entries inside an earlier range's last record, i.e. an archive nested in a payload."""
    window = Window.partitionBy("archive").orderBy("first")
    prev_max_end = F.max(F.max("end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = entries.groupBy("archive", "first").agg(
        zeroifnull(prev_max_end).alias("covered")
    )
    top_level = lookup_join(entries, boundaries, ["archive", "first"], "inner").where(
        "start >= covered"
    )
    return top_level.drop("covered")


def _find_revisits(hashed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate an ``original`` page's payload. Shuffles digests, not payloads."""
    eligible = hashed_pages.where(isnotnull("page_id") & (length("html") >= min_bytes))
    digests = written(eligible.select("page_id", "content").distinct())
    groups = digests.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    matched = salted_left_join(
        digests, groups.where("n > 1").drop("n"), "content", "page_id"
    )
    revisits = written(matched.where("page_id < original"))
    return broadcast_if_small(revisits, revisits.count())


def _build_page_record(
    page_id: int | None,
    url: bytes,
    html: bytes,
    original_id: int | None,
    warc_date: str,
) -> bytes:
    urn = (
        f"urn:sha1:{digest(url + html)}"
        if page_id is None
        else f"{_PAGE_URN_PREFIX}{page_id}"
    )
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, safe=punctuation) or urn,
        "WARC-Payload-Digest": f"sha1:{digest(html)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return build_record(headers, _HTTP_HEADER_TEMPLATE % len(html) + html)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{original_id}>",
    }
    return build_record(headers, _HTTP_HEADER_TEMPLATE % len(html))


def _resolve_revisits(records: DataFrame) -> DataFrame:
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    non_revisits = records.where("record_type <> 'revisit'")
    referenced_ids = revisits.select("refers_to").distinct()
    referenced = non_revisits.selectExpr("record_id AS refers_to", *payload_cols).join(
        referenced_ids, "refers_to"
    )
    originals = referenced.dropDuplicates(["refers_to"])
    return non_revisits.unionByName(
        salted_left_join(revisits, originals, "refers_to", "start")
    )

"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into chunks following the binary decomposition of its token count, and chunks
are bucketed by length. Each chunk is one sequence, so sequences never cross document boundaries or
need padding.
"""

import struct
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, desc, inline, lit

from innledger.llm.token_ids import TOKEN_ID_BYTES, TextEncoder
from innledger.llm.workers import cache_per_worker, make_text_udf
from innledger.operators.ordering import with_row_index
from innledger.sources.scratch import written

MAX_LENGTH = 2048

_CHUNKS_SCHEMA = (
    "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize and chunk ``docs`` (doc_id, text) into doc_id, start, length, doc_tokens and ids.

    ``end_id`` is appended to every document, so null or empty text yields a single one-token chunk.
    ``ids`` holds packed little-endian uint32 values. Rows are chunked independently, including
    duplicates and rows with a null id. Empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, tokenizer_json)
    eos_bytes = struct.pack("<I", end_id)

    def chunk_text(text: bytes) -> list[tuple]:
        ids = get_encoder().encode(text) + eos_bytes
        num_tokens = len(ids) // TOKEN_ID_BYTES
        return [
            (
                start,
                length,
                num_tokens,
                ids[start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES],
            )
            for start, length in split_power_of_two_chunks(num_tokens, max_length)
        ]

    return docs.select(
        "doc_id", inline(make_text_udf(chunk_text, _CHUNKS_SCHEMA)("text"))
    )


def split_power_of_two_chunks(
    num_tokens: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, length) of each chunk, longest first."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << (num_tokens - start).bit_length() - 1)
        yield start, length
        start += length


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Add each chunk's bucket (log2 of its length), sequence_id and offset within the sequence.

    Sequence ids are consecutive from 0, ordered by descending length, then doc_id and start, so
    each bucket is a contiguous id range. A large bucket can span multiple partitions.
    """
    sort_cols = [desc("length"), "doc_id", "start"]
    indexed = with_row_index(written(chunks), "sequence_id", sort_cols)
    bucket = bit_count(col("length") - 1)
    return indexed.withColumns({"offset": lit(0).cast("long"), "bucket": bucket})


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by bucket, for reading fixed-length batches."""
    sequences.write.partitionBy("bucket").parquet(output_dir)

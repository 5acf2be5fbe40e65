import random
import struct
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from innledger.llm import packing, queries
from innledger.llm.token_ids import TextEncoder
from innledger.llm.workers import BoundedCache, get_tokenizer_path
from tests.llm.support import make_documents, generate_text
from tests.support import tuples


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_reference_tokenizer(name):
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    fragments = [
        *"aEstÉßªµΣİ漢😀.,!?'-7\n\t\x1c\x85\xa0\0",
        "é",
        "́",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices([*fragments, "the", *" " * 8], k=rng.randint(0, 25)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == pack_token_ids(expected), text


def test_cache_size_is_bounded():
    cache = BoundedCache(len, capacity=10)
    assert [cache["x" * size] for size in range(200)] == list(range(200))
    assert len(cache) <= 10


def test_chunk_lengths_follow_binary_decomposition():
    assert list(packing.split_power_of_two_chunks(21, 8)) == [
        (0, 8),
        (8, 8),
        (16, 4),
        (20, 1),
    ]
    assert list(packing.split_power_of_two_chunks(8, 8)) == [(0, 8)]


def test_each_token_is_in_exactly_one_single_document_sequence(spark):
    tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(queries.PACKING_TOKENIZER_FILE))
    )
    texts = [
        None,
        "",
        "a " * 2047,
        "a " * 2048,
        generate_text(1, 40_000),
        generate_text(2, 77),
        generate_text(2, 77),
    ]
    docs = make_documents(spark, enumerate(texts), ["length", "ids"])
    chunks = queries.build_sequence_manifest(docs).orderBy("sequence_id").collect()
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert chunks == sorted(
        chunks, key=lambda chunk: (-chunk.length, chunk.doc_id, chunk.start)
    )
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        position = 0
        for chunk in (chunk for chunk in chunks if chunk.doc_id == doc_id):
            assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
                position,
                len(ids),
                0,
            )
            assert chunk.length == 2**chunk.bucket <= 2048
            assert chunk.ids_crc32 == crc32(
                pack_token_ids(ids[position : position + chunk.length])
            )
            position += chunk.length
        assert position == len(ids)


def test_output_is_partitioned_by_bucket_and_keeps_duplicates_and_null_ids(
    spark, tmp_path
):
    docs = make_documents(spark, [(1, "a b"), (1, "a b"), (None, "")])
    chunks = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER_FILE), end_id=9
    )
    packing.write_buckets(packing.bucket_sequences(chunks), f"{tmp_path}/out")
    single_token_sequences = spark.read.parquet(f"{tmp_path}/out/bucket=0")
    assert tuples(single_token_sequences, "sequence_id", "ids") == [
        (sequence_id, pack_token_ids([9])) for sequence_id in (2, 3, 4)
    ]


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert queries.build_sequence_manifest(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.tokenize_and_chunk(
            make_documents(spark, []), "unused", end_id=1, max_length=100
        )

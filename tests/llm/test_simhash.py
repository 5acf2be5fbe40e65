import random
import re
from itertools import combinations

import pytest
import xxhash

from innledger.llm import queries, simhash
from tests.llm.support import make_documents, generate_text, table
from tests.support import tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(x, y):
    return ((x ^ y) % 2**64).bit_count()


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 1), (2, 1000), (2, 12), (3, 40)]
)
def test_blocking_finds_each_near_duplicate_pair_once_despite_skew(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for flippable_bits in (range(0, 64, 7), range(64)):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    nodes = list(enumerate(sorted(fingerprints)))
    pairs = combinations(nodes, 2)
    expected = [
        (a, b) for (a, x), (b, y) in pairs if hamming_distance(x, y) <= max_distance
    ]
    nodes_df = table(spark, "node long, fingerprint long", nodes)
    assert (
        tuples(simhash.find_near_duplicate_pairs(nodes_df, max_distance, bucket_rows))
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    words = generate_text(0, 900).split()
    texts = [None, "", " \t\n", "One", "oNE", "É b", "é b", "a\xa0b c"]
    for step in range(40):
        words[step * 20] = f"changed{step}"
        texts.append(" ".join(words))
    texts += [
        generate_text(1, 70_000),
        *[generate_text(2, 50)] * 30,
        *(generate_text(seed, 30) for seed in range(3, 20)),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    assert len(set(group_ids)) < len(set(fingerprints)) - 10

    docs_df = make_documents(
        spark, enumerate(texts), clashing=["fingerprint", "node", "_salt"]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(n, f"{fingerprints[n]:016x}", group_ids[n]) for n in range(len(texts))]
    assert tuples(queries.near_duplicates(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], []),
        (
            [
                (2, "A b"),
                (2, "A b"),
                (3, "a  B"),
                (None, "a b"),
                (None, "c"),
                (5, None),
                (6, ""),
            ],
            [(None, "c"), (2, "A b"), (5, None)],
        ),
    ],
)
def test_deduplication_keeps_one_document_per_group(spark, rows, kept):
    docs_df = make_documents(spark, rows, clashing=["digest"])
    assert tuples(simhash.drop_near_duplicates(docs_df)) == [
        (*row, "extra") for row in kept
    ]

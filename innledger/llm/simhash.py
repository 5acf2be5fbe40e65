"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most k bits match on at least one of any k + 1 blocks, so an
equi-join on blocks finds every near-duplicate pair (Manku, Jain and Das Sarma, WWW 2007). The bits
outside that block can be split in the same way. All fingerprints are split twice, which for k = 2
gives nine join keys of about 36 bits. Buckets that are still oversized are split further, so they
are never self-joined in full or truncated.
"""

from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
)

from innledger.llm.copies import apply_dedup_decisions, salted_left_join, sha256
from innledger.llm.workers import make_text_udf
from innledger.operators.components import connected_components
from innledger.operators.joins import lookup_join, union_by_name
from innledger.sources.scratch import written

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MAX_BUCKET_ROWS = 1024

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_BUCKET_KEYS = ["choice", "block"]


class _BlockCombination(NamedTuple):
    """One block from each split so far: their combined bitmask and the masks of earlier blocks."""

    mask: int
    passed_over: tuple[int, ...]


def simhash_fingerprint(
    text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a whole text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, duplicates
    included. Only A-Z is lower-cased and only ASCII whitespace separates words. A text shorter
    than a shingle is treated as one shingle; a null or blank text has fingerprint zero.
    """
    return make_text_udf(partial(_compute_simhash, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return doc_id, digest, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest doc_id. Blank texts form one component. Rows that share an id are
    treated as one document. A row with a null id takes the component of its exact fingerprint and
    adds no edges; its component is null if no row with an id has that fingerprint. Empty input
    gives an empty result.
    """
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = written(
        docs.select("doc_id", sha256("text").alias("digest"), fingerprint)
    )
    nodes = written(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_near_duplicate_pairs(nodes, max_distance))
    component_lookup = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    labelled_docs = salted_left_join(
        hashed_docs, component_lookup, "fingerprint", "doc_id"
    )
    return labelled_docs.select(*hashed_docs.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, unmodified and deduplicated."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return apply_dedup_decisions(
        docs, groups.withColumn("kept", expr("doc_id <=> component_id"))
    )


def find_near_duplicate_pairs(
    nodes: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each near-duplicate pair (a, b) in ``nodes`` (node, fingerprint) exactly once.

    Fingerprints must be distinct. Only buckets of at most ``max_bucket_rows`` rows are self-joined;
    this limit doesn't affect the result.
    """
    num_blocks = max_distance + 1
    # A bucket with fewer than num_blocks free bits can't be split, but has <= 2**max_distance rows.
    max_bucket_rows = max(max_bucket_rows, 2**max_distance)
    combinations = _split_combinations(
        _split_combinations([_BlockCombination(0, ())], num_blocks), num_blocks
    )
    entries = nodes.select(
        "node", "fingerprint", _explode_combination_ids(lit(0), len(combinations))
    )
    pair_dfs = []
    while True:
        mask = expr(
            f"{_masks_to_sql_array(combination.mask for combination in combinations)}[choice]"
        )
        keyed_entries = entries.withColumn("block", mask.bitwiseAND(col("fingerprint")))
        bucket_sizes = keyed_entries.groupBy(*_BUCKET_KEYS).count()
        oversized_buckets = written(
            bucket_sizes.filter(col("count") > max_bucket_rows).select(*_BUCKET_KEYS)
        )
        # This collects at most one id per combination to the driver.
        ids_to_split = sorted(oversized_buckets.agg(collect_set("choice")).first()[0])
        if not ids_to_split:
            return union_by_name(
                [
                    *pair_dfs,
                    _verify_candidate_pairs(keyed_entries, combinations, max_distance),
                ]
            )

        pair_dfs.append(
            _verify_candidate_pairs(
                lookup_join(
                    keyed_entries, oversized_buckets, _BUCKET_KEYS, "left_anti"
                ),
                combinations,
                max_distance,
            )
        )
        combinations = _split_combinations(
            [combinations[i] for i in ids_to_split], num_blocks
        )
        split_index = array_position(lit(ids_to_split), col("choice")).cast("int") - 1
        remaining_entries = lookup_join(
            keyed_entries, oversized_buckets, _BUCKET_KEYS, "left_semi"
        )
        entries = written(
            remaining_entries.select(
                "node",
                "fingerprint",
                _explode_combination_ids(split_index * num_blocks, num_blocks),
            )
        )


def _verify_candidate_pairs(
    keyed_entries: DataFrame, combinations: list[_BlockCombination], max_distance: int
) -> DataFrame:
    """Self-join each bucket, emitting near-duplicate pairs only for their first matching key."""
    earlier_masks = f"array({', '.join(_masks_to_sql_array(combination.passed_over) for combination in combinations)})[choice]"
    left = keyed_entries.selectExpr(*_BUCKET_KEYS, "node AS a", "fingerprint AS x")
    right = keyed_entries.selectExpr(*_BUCKET_KEYS, "node AS b", "fingerprint AS y")
    is_first_match = f"forall({earlier_masks}, mask -> (x ^ y) & mask <> 0)"
    pair_filter = (
        f"IF(x < y AND bit_count(x ^ y) <= {max_distance}, {is_first_match}, false)"
    )
    return (
        left.join(right.hint("merge"), _BUCKET_KEYS)
        .filter(pair_filter)
        .select("a", "b")
    )


def _split_combinations(
    combinations: list[_BlockCombination], num_blocks: int
) -> list[_BlockCombination]:
    refined = []
    for mask, earlier_masks in combinations:
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
        refined += [
            _BlockCombination(mask | blocks[n], (*earlier_masks, *blocks[:n]))
            for n in range(num_blocks)
        ]
    return refined


def _explode_combination_ids(first_id: Column, count: int) -> Column:
    return explode(sequence(first_id, first_id + count - 1)).alias("choice")


def _masks_to_sql_array(masks) -> str:
    signed_literals = ", ".join(f"{mask - (mask >> 63 << 64)}L" for mask in masks)
    return f"CAST(array({signed_literals}) AS array<bigint>)"


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")).size:
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        num_shingles += batch.size
    majority_bits = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)

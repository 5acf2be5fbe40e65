"""Bloom-style join prefilter that avoids shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from innledger.operators.joins import union_by_name
from innledger.sources.scratch import written

# Maximum number of 64-bit words in a bitmap. Bounds the broadcast size regardless of key count.
BITMAP_WORDS = 1 << 20


def split_candidate_matches(
    df: DataFrame, key_sets: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key set on all its columns, and definite non-matches.

    Key columns must have the same types as in ``df``; matching is null-safe. Keys are hashed into a
    bitmap, so the candidates can include false positives and still require an exact join.
    """
    hashes = [
        xxhash64(lit(index), *keys.columns) for index, keys in enumerate(key_sets)
    ]
    bits = union_by_name(
        keys.select(_word(key_hash), _bit(key_hash))
        for keys, key_hash in zip(key_sets, hashes)
    )
    bitmap = written(bits.groupBy("_word").agg(bit_or("_bit").alias("_bits")))

    probed = df.withColumn("_suspect", lit(False))
    for key_hash in hashes:
        probed = (
            probed.select("*", _word(key_hash), _bit(key_hash))
            .join(broadcast(bitmap), "_word", "left")
            .withColumn(
                "_suspect", expr("_suspect OR (coalesce(_bits, 0) & _bit) <> 0")
            )
            .drop("_word", "_bit", "_bits")
        )
    return probed.filter("_suspect").drop("_suspect"), probed.filter(
        "NOT _suspect"
    ).drop("_suspect")


def _word(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)).alias("_word")


def _bit(key_hash: Column) -> Column:
    bit_offset = key_hash.bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset).alias("_bit")

"""Skew-tolerant joins for corpora where one duplicate group may hold a large share of the rows."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from innledger.llm.workers import to_utf8_bytes
from innledger.operators.joins import lookup_join, union_by_name
from innledger.session import get_shuffle_partitions
from innledger.sources.scratch import written

# Broadcast up to this many rows of ids and digests to avoid shuffling the document text.
BROADCAST_ROWS = 200_000


def sha256(column: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column, treating null as empty."""
    return unhex(sha2(to_utf8_bytes(column), 256))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting to spread skewed keys over partitions.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add no cost.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_column), lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return lookup_join(salted, salted_lookup, [key, "_salt"]).drop("_salt")


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    return broadcast(keys) if row_count <= BROADCAST_ROWS else keys


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions`` (doc_id, digest, kept), deduplicating repeated rows."""
    key = f"key_{uuid4().hex}"
    decision_counts = decisions.groupBy(
        struct("doc_id", "digest").alias(key), "kept"
    ).count()
    duplicate_keys = written(
        decision_counts.filter("NOT kept OR count > 1").drop("count")
    )
    num_duplicate_keys, num_repeated_keys = duplicate_keys.agg(
        count("*"), count_if("kept")
    ).first()

    keyed_docs = docs.withColumn(key, struct("doc_id", sha256("text").alias("digest")))
    parts = [
        keyed_docs.join(
            broadcast_if_small(duplicate_keys, num_duplicate_keys), key, "left_anti"
        )
    ]
    if num_repeated_keys:
        repeated_keys = broadcast_if_small(
            duplicate_keys.filter("kept"), num_repeated_keys
        )
        parts.append(
            keyed_docs.join(repeated_keys, key, "left_semi").dropDuplicates([key])
        )
    return union_by_name(parts).drop(key)

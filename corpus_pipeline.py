"""Pipeline from raw documents to training sequences: filter, deduplicate, redact secrets and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and all but
the last preserve the input columns. Null text is treated as empty, deduplication keeps one copy of
a repeated row, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from innledger.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from innledger.llm.quality import drop_low_quality
from innledger.llm.queries import (
    train_quality_model,
    read_table,
    build_sequence_manifest,
)
from innledger.llm.secret_scan import redact_secrets
from innledger.llm.simhash import drop_near_duplicates
from innledger.sources.scratch import new_scratch_path, written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop documents scoring below 0.5."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digests"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences with power-of-two lengths and return the manifest."""
    return build_sequence_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

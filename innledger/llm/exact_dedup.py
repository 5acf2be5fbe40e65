"""Incremental exact deduplication of document batches against a persistent digest index."""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from innledger.llm.copies import apply_dedup_decisions, salted_left_join, sha256
from innledger.session import get_shuffle_partitions
from innledger.sources import files
from innledger.sources.scratch import written


class DigestIndex:
    """An index from the SHA-256 of every text seen so far to the id of its canonical document.

    It is a Parquet table at ``path``, bucketed and sorted by digest, so a join shuffles only the
    new digests and never the index. The number of ``buckets`` (by default, the session's shuffle
    partitions) is stored on creation, so any later session can open it. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        path = files.qualify_path(spark, path)
        layout_path = f"{path}/_layout.json"
        if not files.exists(spark, layout_path):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            files.write_text_atomically(spark, layout_path, json.dumps(layout))
        self.spark = spark
        self.buckets = int(json.loads(files.read_text(spark, layout_path))["buckets"])
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_path}'"""
        )

    def entries(self) -> DataFrame:
        """Return the current contents of the index (digest, keep_id)."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose digest isn't indexed, using a bucketed sort-merge anti-join."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in ``docs`` (doc_id, text) and return a dedup decision for each row.

        The result has doc_id, keep_id, group_size (rows with the same text in this batch), kept and
        digest. Texts must match exactly, and null equals empty. A text from an earlier batch keeps
        its canonical document; otherwise the largest doc_id is kept, with null sorting lowest.
        Repeated rows are each counted and get the same decision. Adding a batch is idempotent, so
        an interrupted run can safely be retried. Empty input gives empty output.
        """
        digests = written(
            docs.select(col("doc_id").cast("long"), sha256("text").alias("digest"))
        )
        groups = written(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        )
        self.unseen(groups.select("digest", "keep_id")).write.insertInto(self.table)

        canonical_ids = self._merge(groups.drop("keep_id"), "inner")
        is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
        return salted_left_join(digests, canonical_ids, "digest", "doc_id").select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``path`` with one sorted file per bucket, leaving this one as is.

        Every batch adds a file to each bucket, and each bucket is joined by a single task, so a
        growing index should be compacted periodically into more ``buckets``. An interrupted
        compaction can safely be retried.
        """
        new_index = DigestIndex(self.spark, path, buckets or self.buckets)
        new_index.unseen(self.entries()).write.insertInto(new_index.table)
        return new_index

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the canonical documents, unchanged and once each."""
    return apply_dedup_decisions(docs, index.add(docs))

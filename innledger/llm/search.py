"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Documents are partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and runs one block of queries against it; Spark then merges the per-shard results.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from innledger.sources.scratch import written

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096

_FIRST_SEGMENT_ROWS = 512
_SEGMENT_GROWTH_FACTOR = 8
_INT64_MAX = 2**63 - 1
_HITS_SCHEMA = pa.schema([(name, pa.int64()) for name in ("query_id", "id", "score")])


def quantise_embedding(embedding_col: str, scale: int = 256) -> Column:
    """Quantise a dense vector to a map from index to floor(scale * x).

    The result is null if the vector is null or has a null or non-finite component.
    """
    values = col(embedding_col).cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    entries = transform(values, lambda x, i: struct(i.cast("long"), floor(x * scale)))
    return when(all_finite, map_from_entries(entries))


def search_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` documents per query as query_id, rank (1-based), id and score.

    Both inputs have an ``id`` and a ``vector``, a map from integer term to integer weight. Weights
    may be negative; missing or null weights count as zero. Ties are broken by ascending id. Rows
    with a null id or vector are ignored, and rows are deduplicated by id, keeping the greatest
    vector. Scores are clamped to the 64-bit range. The result is empty if either input is empty.
    """
    queries = _deduplicate_by_id(queries)
    documents = _deduplicate_by_id(documents)
    num_shards = max(1, math.ceil(documents.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    doc_shards = documents.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_blocks = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = list(_search_shard(shard.sort_by("id"), block, k, skip_own_id))
        return (
            pa.table(list(map(list, zip(*hits))), _HITS_SCHEMA)
            if hits
            else _HITS_SCHEMA.empty_table()
        )

    cogrouped = doc_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        search_cogroup, "query_id bigint, id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    weights = transform(
        map_values("vector"), lambda weight: zeroifnull(weight).cast("long")
    )
    vector = struct(map_keys("vector").alias("terms"), weights.alias("weights"))
    valid_df = df.filter("id IS NOT NULL AND vector IS NOT NULL")
    deduplicated_df = valid_df.groupBy("id").agg(F.max(vector).alias("vector"))
    return written(deduplicated_df.select("id", "vector.*"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


class _PostingList:
    """Sorted row indices and weights for one term within a segment."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, segment_rows: int):
        self._rows, self._weights = rows, weights
        self._in_every_row = rows.size == segment_rows
        self._lowest = int(weights.min())
        self._highest = int(weights.max())

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on the term's contribution to a score."""
        return max(0, query_weight * self._lowest, query_weight * self._highest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        scores[slice(None) if self._in_every_row else self._rows] += (
            query_weight * self._weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self._in_every_row:
            return self._weights[rows]
        positions = np.searchsorted(self._rows[:-1], rows)
        return np.where(self._rows[positions] == rows, self._weights[positions], 0)


class _IndexSegment:
    """An inverted index over consecutive documents, restricted to ``query_terms``."""

    def __init__(self, documents: pa.Table, query_terms: np.ndarray, dtype: type):
        self._ids = documents["id"].to_numpy()
        self._number_type = dtype
        terms = _flatten_to_numpy(documents, "terms")
        order = np.argsort(terms, kind="stable")
        rows = (
            documents["terms"].combine_chunks().value_parent_indices().to_numpy()[order]
        )
        weights = _flatten_to_numpy(documents, "weights")[order].astype(dtype)
        starts, ends = (
            np.searchsorted(terms[order], query_terms, side)
            for side in ("left", "right")
        )
        self._postings = {
            term: _PostingList(rows[start:end], weights[start:end], self._ids.size)
            for term, start, end in zip(query_terms.tolist(), starts, ends)
            if start < end
        }

    def beating(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all documents that score above the threshold."""
        lookups = (
            (self._postings.get(term), weight)
            for term, weight in query.items()
            if weight
        )
        posting_lists = [
            (postings.bound(weight), weight, postings)
            for postings, weight in lookups
            if postings
        ]
        posting_lists.sort(key=lambda entry: entry[0])
        cumulative_bounds = list(accumulate(bound for bound, _, _ in posting_lists))
        # Earlier terms are non-essential: their combined upper bound doesn't exceed the threshold.
        first_essential = bisect_right(cumulative_bounds, threshold)

        rows = np.arange(self._ids.size)
        scores = np.zeros(self._ids.size, self._number_type)
        for _, weight, postings in posting_lists[first_essential:]:
            postings.traverse(weight, scores)
        for i in reversed(range(first_essential)):
            competitive = (scores > threshold - cumulative_bounds[i]).nonzero()
            rows = rows[competitive]
            scores = scores[competitive]
            if not rows.size:
                break
            _, weight, postings = posting_lists[i]
            scores += weight * postings.probe(rows)
        above_threshold = scores > threshold
        return self._ids[rows[above_threshold]], scores[above_threshold].clip(
            -_INT64_MAX, _INT64_MAX
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield (query_id, id, score) for each query's top ``k`` documents in the shard.

    Segments grow geometrically, so the small early ones set the threshold that prunes the rest.
    """
    if not shard.num_rows or not block.num_rows or k < 1:
        return
    query_terms = np.unique(_flatten_to_numpy(block, "terms"))
    weight_arrays = (
        _flatten_to_numpy(table, "weights").astype(float) for table in (shard, block)
    )
    max_abs_weights = (np.abs(weights).max(initial=0) for weights in weight_arrays)
    dtype = (
        np.int64
        if math.prod(max_abs_weights) * query_terms.size < _INT64_MAX / 2
        else object
    )
    segments, start, end = [], 0, _FIRST_SEGMENT_ROWS
    while start < shard.num_rows:
        segments.append(_IndexSegment(shard[start:end], query_terms, dtype))
        start, end = end, end * _SEGMENT_GROWTH_FACTOR

    for row in block.to_pylist():
        query = dict(zip(row["terms"], row["weights"]))
        ids, scores = np.empty(0, np.int64), np.empty(0, dtype)
        for segment in segments:
            # Ids are ascending, so a later document loses ties and must exceed the k-th score.
            threshold = int(scores[-1]) if scores.size == k else -math.inf
            new_ids, new_scores = segment.beating(query, threshold)
            eligible = new_ids != row["id"] if skip_own_id else slice(None)
            ids, scores = np.append(ids, new_ids[eligible]), np.append(
                scores, new_scores[eligible]
            )
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        yield from ((row["id"], *hit) for hit in zip(ids.tolist(), scores.tolist()))


def _flatten_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from innledger.llm import queries, search
from tests.llm.support import assert_matches_sql_definition, table
from tests.support import tuples

VECTORS_SCHEMA = "id long, vector map<long, long>"


def brute_force_top_k(query_vectors, vectors, k):
    results = []
    for query_id, query in query_vectors:
        scores = {
            doc_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for doc_id, vector in vectors
            if doc_id != query_id
        }
        top_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k]
        results += [
            (query_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "terms, lowest, highest", [(8, -3, 3), (200, 1, 50), (12, -9, -1)]
)
def test_pruned_search_matches_brute_force(spark, terms, lowest, highest):
    rng = random.Random(terms)
    vectors = [
        (
            doc_id,
            {
                term: rng.randint(lowest, highest)
                for term in rng.sample(range(terms), 8)
            },
        )
        for doc_id in range(-50, 2500)
    ]
    query_vectors = [
        (doc_id, {t: abs(w) for t, w in vector.items()})
        for doc_id, vector in vectors[::90]
    ]
    query_vectors += [*vectors[1::300], (9000, {}), (9001, {999: 5})]
    input_dfs = (
        table(spark, VECTORS_SCHEMA, rows) for rows in (query_vectors, vectors)
    )
    result_df = search.search_top_k(
        *input_dfs, 5, skip_own_id=True, shard_rows=1500, block_queries=20
    )
    assert tuples(result_df) == brute_force_top_k(query_vectors, vectors, 5)


def test_non_essential_terms_are_only_probed_for_competitive_documents(monkeypatch):
    terms = [[1]] * 98 + [[1, 2]] * 2
    weights = [[1]] * 98 + [[1, 50], [1, 2]]
    documents = pa.table({"id": list(range(100)), "terms": terms, "weights": weights})
    probed_rows = []
    original_probe = search._PostingList.probe
    monkeypatch.setattr(
        search._PostingList,
        "probe",
        lambda self, rows: probed_rows.extend(rows) or original_probe(self, rows),
    )
    ids, scores = search._IndexSegment(documents, np.array([1, 2]), np.int64).beating(
        {1: 1, 2: 1}, 10
    )
    assert (list(ids), list(scores), probed_rows) == ([98], [51], [98])


def test_handles_invalid_duplicate_and_overflowing_vectors(spark):
    rows = [
        *[(0, [1.0, -0.001])] * 2,
        *[(1, [0.5])] * 2,
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        (4, [3e38, 0.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, "id long, embedding array<float>", rows).selectExpr(
        "*", "1 AS shard"
    )
    vectors_df = vectors_df.withColumn("vector", search.quantise_embedding("embedding"))
    assert tuples(
        search.search_top_k(
            vectors_df.filter("id = 0"), vectors_df, 5, skip_own_id=True
        )
    ) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


def test_empty_queries_or_documents_return_no_results(spark):
    non_empty_df = table(spark, VECTORS_SCHEMA, [(1, {1: None})])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        search.search_top_k(non_empty_df, empty_df, 3).count()
        == search.search_top_k(empty_df, non_empty_df, 3).count()
        == 0
    )


def test_nearest_vectors_match_sql_definition(spark, sample_folder):
    result_df = queries.nearest_vectors(spark, sample_folder)
    assert_matches_sql_definition(result_df, sample_folder, "nearest_vectors")

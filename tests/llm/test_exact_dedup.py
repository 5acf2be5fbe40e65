import pyarrow.parquet as pq
import pytest

from innledger.llm import copies, queries
from innledger.llm.copies import salted_left_join, sha256
from innledger.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.support import (
    assert_matches_sql_definition,
    make_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import tuples

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_incremental_batch_is_deduplicated_against_stored_index_idempotently(
    spark, tmp_path
):
    index = DigestIndex(spark, f"{tmp_path}/it's here", buckets=3)
    first_decisions = index.add(make_documents(spark, [(1, "a"), (2, "a"), (3, "b")]))
    assert tuples(first_decisions, *DECISION_COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]

    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark.newSession(), f"{tmp_path}/it's here", buckets=5)
    second_batch = make_documents(reopened.spark, [(7, "a"), (8, "A"), (9, "b ")])
    for _ in range(2):
        decisions = tuples(reopened.add(second_batch), *DECISION_COLUMNS)
        assert decisions == [(7, 2, 1, False), (8, 8, 1, True), (9, 9, 1, True)]
        assert tuples(reopened.entries(), "keep_id") == [(2,), (3,), (8,), (9,)]
    assert reopened.buckets == 3


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    docs = make_documents(spark, [(doc_id, str(doc_id)) for doc_id in range(100)])
    index.add(docs)
    buckets = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(bucket == sorted(bucket) for bucket in buckets)
    plan = get_physical_plan(index.unseen(docs.select(sha256("text").alias("digest"))))
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket(spark, tmp_path, buckets):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for start_id in (0, 50):
        index.add(
            make_documents(
                spark,
                [(doc_id, str(doc_id)) for doc_id in range(start_id, start_id + 50)],
            )
        )
    for _ in range(2):
        compacted = index.compacted(f"{tmp_path}/new", buckets)
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("new/*.parquet")
    ]
    assert [digests == sorted(digests) for digests in file_digests if digests] == [
        True
    ] * (buckets or 2)
    assert tuples(compacted.entries()) == tuples(index.entries())
    decisions = compacted.add(make_documents(spark, [(200, "7"), (201, "new")]))
    assert tuples(decisions, *DECISION_COLUMNS) == [
        (200, 7, 1, False),
        (201, 201, 1, True),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_handles_edge_case_rows(
    spark, tmp_path, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(copies, "BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = DigestIndex(spark, str(tmp_path))
    long_text = generate_text(1, 200_000)
    assert drop_exact_duplicates(make_documents(spark, []), index).count() == 0
    expected_rows = [
        (None, "alone"),
        (2, None),
        (3, "x"),
        (3, "y"),
        (4, long_text),
        (5, long_text + "."),
    ]
    rows = [*expected_rows, (1, ""), (3, "x"), (None, "x")]
    deduplicated = drop_exact_duplicates(
        make_documents(spark, rows, ["digest", "kept"]), index
    )
    assert tuples(deduplicated) == [(*row, "extra", "extra") for row in expected_rows]


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed = spark.range(1600).selectExpr("id", "id DIV 1600 AS key")
    joined = salted_left_join(
        skewed, spark.range(2).selectExpr("id AS key", "7 AS value"), "key", "id"
    )
    by_partition = joined.selectExpr("spark_partition_id() AS task", "value").groupBy(
        "task", "value"
    )
    sizes = [size for _, value, size in tuples(by_partition.count()) if value == 7]
    assert sum(sizes) == 1600 and max(sizes) < 600


def test_exact_duplicates_match_sql_definition(spark, sample_folder):
    result = queries.exact_duplicates(spark, sample_folder)
    assert_matches_sql_definition(result, sample_folder, "exact_duplicates")

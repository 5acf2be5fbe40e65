"""A batch's keys are merged into a few ranges, which lookups push down to prune scans."""

import random

import pytest

from innledger import Hotel, Store
from innledger.operators.stretches import MAX_KEY_RANGES, compute_key_ranges
from innledger.schema import TABLES
from innledger.sources.hotel import Changes
from innledger.sources.stored import Stored
from tests.support import tuples


def ids(spark, values):
    sql_literals = ", ".join(
        "NULL" if value is None else str(value) for value in values
    )
    return spark.sql(
        f"SELECT explode(CAST(array({sql_literals}) AS array<bigint>)) AS invoice_id"
    )


@pytest.mark.parametrize(
    "values, margin, expected",
    [
        ([], 0, []),
        ([None], 0, []),
        ([5, 5, None, 6, 7], 0, [(5, 7)]),
        (
            [-(2**63), 8, 9, 10, 2**63 - 1],
            0,
            [(-(2**63),) * 2, (8, 10), (2**63 - 1,) * 2],
        ),
        ([100, 115, 900], 10, [(90, 125), (890, 910)]),
    ],
)
def test_outlier_keys_get_separate_ranges(spark, values, margin, expected):
    assert compute_key_ranges(ids(spark, values), "invoice_id", margin) == expected


def test_ranges_cover_all_sparse_keys(spark):
    rng = random.Random(1)
    values = [rng.randint(-(2**bits), 2**bits) for bits in range(62) for _ in range(3)]
    key_ranges = compute_key_ranges(ids(spark, values), "invoice_id", margin=3)
    assert len(key_ranges) == MAX_KEY_RANGES
    assert all(
        any(low + 3 <= value <= high - 3 for low, high in key_ranges)
        for value in values
    )


def test_outlier_invoice_ids_do_not_cause_full_table_scan(spark, tmp_path):
    payments_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id AS payment_id",
        "IF(id % 400 = 7, 90000000 + id, id) AS invoice_id",
        "TIMESTAMP_NTZ '2026-08-01' AS payment_date",
        "CAST(1 AS DECIMAL(10,2)) AS amount",
        "'Cash' AS method",
    )
    empty_hotel = Hotel(spark, {"payment": Stored(TABLES["payment"].struct)})
    store = Store(spark, str(tmp_path))
    hotel = store.run(
        None, empty_hotel, lambda _: Changes(appended={"payment": payments_df})
    ).hotel
    lookup_ids = [3, 49_001, 49_002, 90_000_007]
    pruned_df = hotel.within(ids(spark, lookup_ids), "invoice_id", "payment")["payment"]
    assert sorted(row.invoice_id for row in pruned_df.collect()) == lookup_ids
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 3_000


def test_range_filter_is_pushed_down_to_every_scan_of_patched_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table_keys = {"note": ("invoice_id",)}
    note_batches = [
        ids(spark, range(n, 9)).selectExpr("*", f"{n} AS version") for n in range(3)
    ]
    hotel = Hotel(spark, {"note": Stored(note_batches[0].schema)})
    for batch_df in note_batches:
        hotel = store.run(
            None, hotel, lambda _: Changes(upserted={"note": batch_df}, keys=table_keys)
        ).hotel
    pruned_df = hotel.within(ids(spark, [1, 2]), "invoice_id", "note")["note"]
    plan_lines = pruned_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [line for line in plan_lines if "FileScan" in line]
    assert scans and all("LessThanOrEqual(invoice_id,2)" in scan for scan in scans)
    assert tuples(pruned_df) == [(1, 1), (2, 2)]

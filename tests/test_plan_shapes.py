"""Tests for sort orders and for physical plan properties that matter on large tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from innledger import Hotel, defaults
from innledger.cli import discover_queries
from innledger.jobs.publishing import report_pack
from innledger.operators.joins import lookup_join
from innledger.plans import queries
from innledger.plans.receivables import invoice_balances
from innledger.session import map_concurrently
from innledger.sources.scratch import get_scratch_folder
from tests.support import get_physical_plan

QUERIES = discover_queries(queries)

# Sort column for each sorted query; a leading minus sign means descending order.
SORT_ORDERS = {
    "above_average_spenders": "-total_spent",
    "collections_worklist": "-balance_due",
    "customer_lifetime_value": "-lifetime_value",
    "daily_occupancy": "stay_date",
    "hall_revenue_rank": "revenue_rank",
    "monthly_revenue_trend": "billing_month",
    "never_booked_rooms": "-base_rate",
    "rating_breakdown": "-avg_rating",
    "revenue_by_stream": "-amount",
    "stays_without_dining": "-total_nights",
    "zero_dining_bills": "reservation_id",
}


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "999"})


def assert_sorted(rows, sort_order):
    values = [row[sort_order.lstrip("-")] for row in rows]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=sort_order[0] == "-"
    )
    assert values == sorted_non_null + [None] * values.count(None)


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_sort_order(spark, sample_folder, with_other_cases, name):
    with_other_cases(
        lambda name: assert_sorted(
            QUERIES[name](spark, sample_folder).collect(), SORT_ORDERS[name]
        )
    )


def test_reports_are_written_in_their_sort_order(
    spark, sample_folder, tmp_path, tiny_tasks
):
    hotel = Hotel.from_folder(spark, sample_folder)
    version = report_pack(
        hotel, str(tmp_path), *defaults.get_month_bounds(defaults.TODAY)
    )
    for name in version.outputs.keys() & SORT_ORDERS.keys():
        files = sorted(version.output(name).inputFiles())
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert_sorted(rows, SORT_ORDERS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_queries_use_only_equi_joins_and_no_python_udfs(
    spark, messy_folder, no_broadcasts, with_other_cases, name
):
    def check_plan(name):
        plan = get_physical_plan(QUERIES[name](spark, messy_folder))
        assert "CartesianProduct" not in plan
        assert "NestedLoop" not in plan
        assert "BatchEvalPython" not in plan

    with_other_cases(check_plan)


def test_guest_bill_pushes_reservation_filter_down_to_scans(
    spark, sample_folder, no_broadcasts
):
    plan = get_physical_plan(
        queries.guest_bill(spark, sample_folder).filter("reservation_id = 5")
    )
    assert plan.count("EqualTo(reservation_id,5)") == 3
    assert "struct<customer_id:bigint,full_name:string>" in plan


def test_date_filters_are_pushed_down_to_reservation_scan(
    spark, sample_folder, no_broadcasts
):
    occupancy_plan = get_physical_plan(queries.daily_occupancy(spark, sample_folder))
    assert "LessThanOrEqual(check_in_date,2026-08-31)" in occupancy_plan
    assert "GreaterThan(check_out_date,2026-08-01)" in occupancy_plan
    availability_plan = get_physical_plan(
        queries.room_is_available(spark, sample_folder)
    )
    assert re.search(r"DataFilters: .*check_out_date#\d+ > Subquery", availability_plan)


def test_reservation_total_scans_request_log_once(spark, sample_folder, no_broadcasts):
    plan = get_physical_plan(queries.reservation_total(spark, sample_folder))
    assert plan.count("desk_request.parquet") == 1


def test_payments_are_filtered_before_aggregation(spark, sample_folder, no_broadcasts):
    batch_df = spark.range(5, 9).toDF("invoice_id")
    pruned_hotel = Hotel.from_folder(spark, sample_folder).within(
        batch_df, "invoice_id", "payment"
    )
    plan_lines = get_physical_plan(
        invoice_balances(pruned_hotel, batch_df)
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "payment.parquet" in line
    )
    assert (
        "GreaterThanOrEqual(invoice_id,5), LessThanOrEqual(invoice_id,8)"
        in plan_lines[scan_index]
    )
    assert "LeftSemi" in next(
        line for line in plan_lines[scan_index::-1] if re.search("Join|Aggregate", line)
    )


def test_read_only_queries_leave_no_scratch_tables(spark, messy_folder):
    scratch_dir = Path(get_scratch_folder(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.glob("**/table-*"))
    map_concurrently(spark, lambda query: query(spark, messy_folder), QUERIES.values())
    assert set(scratch_dir.glob("**/table-*")) == tables_before


def test_lookup_join_splits_skewed_partition(spark, configure, no_broadcasts):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(F.min("value").alias("lowest")), "key"
    )
    result_df = joined_df.selectExpr("count_if(value = lowest)")
    assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in get_physical_plan(result_df)

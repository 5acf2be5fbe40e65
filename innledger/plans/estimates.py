"""Approximate dashboard metrics from mergeable sketches whose size is independent of table size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from innledger.functions.dates import format_month, truncate_to_month
from innledger.functions.statuses import is_not_cancelled
from innledger.sources.hotel import Hotel

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_SKETCH_ACCURACY = 2_000
# Tracking this many rooms keeps each count's error within 0.03% of the total request count.
_MAX_ROOMS_TRACKED = 10_000


def approx_monthly_guests(hotel: Hotel) -> DataFrame:
    """Count non-cancelled arrivals per month and estimate monthly and cumulative distinct guests."""
    monthly_sketches = (
        hotel["reservation"]
        .filter(is_not_cancelled())
        .groupBy(truncate_to_month("check_in_date").alias("month"))
        .agg(
            count("*").alias("stays"),
            hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    # One sketch per calendar month is small enough for an unpartitioned window.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        format_month("month").alias("arrival_month"),
        "stays",
        hll_sketch_estimate("sketch").alias("guests"),
        hll_sketch_estimate(cumulative_sketch).alias("guests_to_date"),
    )


def approx_invoice_quantiles(hotel: Hotel) -> DataFrame:
    """Estimate the median and upper percentiles of invoice totals per month."""
    cents = expr("CAST(total_amount * 100 AS BIGINT)")
    quantiles = percentile_approx(
        cents, list(QUANTILES.values()), _QUANTILE_SKETCH_ACCURACY
    )
    quantile_columns = (
        expr(f"CAST(cents[{index}] * 0.01 AS DECIMAL(10,2)) AS {name}")
        for index, name in enumerate(QUANTILES)
    )
    return (
        hotel["invoice"]
        .groupBy(truncate_to_month("issue_date").alias("month"))
        .agg(count("*").alias("invoices"), quantiles.alias("cents"))
        .select(
            format_month("month").alias("billing_month"), "invoices", *quantile_columns
        )
    )


def approx_most_wanted_rooms(
    requests: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return estimated counts for rooms with at least ``min_share`` of all searches and bookings.

    The threshold is set 10% below ``min_share`` so that sketch error never drops a qualifying room.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(_MAX_ROOMS_TRACKED, 40 * top_k)
    return (
        requests.filter("kind IN ('probe', 'book') AND room_id IS NOT NULL")
        .select("seq", "room_id")
        .distinct()
        .selectExpr(
            f"approx_top_k(room_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS all_requests",
        )
        .selectExpr("inline(top) AS (room_id, requests)", "all_requests")
        .filter(col("requests") >= threshold * col("all_requests"))
    )

"""Revenue reports by month, revenue stream, hall and menu item."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, lag, lit, lower

from innledger.functions.dates import format_month, truncate_to_month, nights
from innledger.functions.money import TOTAL_TYPE, count_or_zero, total_or_zero
from innledger.functions.statuses import is_not_cancelled
from innledger.operators.joins import union_by_name
from innledger.operators.ordering import with_rank
from innledger.plans.availability import holds
from innledger.plans.billing import event_bill
from innledger.sources.hotel import Hotel


def monthly_revenue_trend(hotel: Hotel) -> DataFrame:
    """Return monthly invoiced revenue, its running total and change from the prior billed month."""
    monthly_df = (
        hotel["invoice"]
        .groupBy(truncate_to_month("issue_date").alias("month"))
        .agg(count("*").alias("invoices"), F.sum("total_amount").alias("revenue"))
    )
    # One row per calendar month is small enough for an unpartitioned window.
    window = Window.orderBy("month")
    return monthly_df.select(
        format_month("month").alias("billing_month"),
        "invoices",
        "revenue",
        F.sum("revenue").over(window).cast(TOTAL_TYPE).alias("running_total"),
        (col("revenue") - lag("revenue").over(window))
        .cast(TOTAL_TYPE)
        .alias("change_on_month"),
    ).orderBy("billing_month")


def revenue_by_stream(hotel: Hotel) -> DataFrame:
    """Return revenue from uncancelled stays, all dining and uncancelled events, largest first."""

    def sum_revenue(stream_name: str, df: DataFrame, amount: Column) -> DataFrame:
        return df.select(
            lit(stream_name).alias("revenue_stream"),
            F.sum(amount).cast(TOTAL_TYPE).alias("amount"),
        )

    revenue_dfs = [
        sum_revenue(
            "Rooms", holds(hotel), col("rate_applied") * nights("check_in", "check_out")
        ),
        sum_revenue("Dining", hotel["order_item"], col("price_charged")),
        sum_revenue(
            "Events", event_bill(hotel).filter(is_not_cancelled()), col("hall_charge")
        ),
    ]
    return union_by_name(revenue_dfs).orderBy(desc_nulls_last("amount"))


def hall_revenue_rank(hotel: Hotel) -> DataFrame:
    """Rank halls by total charges across all events, grouping hall names case-insensitively."""
    hall_totals_df = (
        event_bill(hotel)
        .groupBy(lower("hall_name").alias("folded_name"))
        .agg(
            F.min("hall_name").alias("hall_name"),
            count("*").alias("events_hosted"),
            F.sum("booked_hours").alias("total_hours"),
            F.sum("hall_charge").cast(TOTAL_TYPE).alias("hall_revenue"),
        )
        .drop("folded_name")
    )
    return with_rank(hall_totals_df, [], "hall_revenue", "revenue_rank").orderBy(
        "revenue_rank"
    )


def menu_sales(hotel: Hotel) -> DataFrame:
    """Return each menu item's sales, discount from current list price and rank in its category."""
    sales_df = (
        hotel["order_item"]
        .groupBy("item_id")
        .agg(
            count("*").alias("order_lines"),
            F.sum("quantity").alias("units"),
            F.sum("price_charged").alias("revenue"),
        )
    )
    items_df = hotel.menu_items.join(sales_df, "item_id", "left").select(
        "item_id",
        "item_name",
        "category",
        count_or_zero("order_lines").alias("order_lines"),
        count_or_zero("units").alias("units"),
        total_or_zero("revenue").alias("revenue"),
        total_or_zero(expr("units * unit_price - revenue")).alias("below_list"),
    )
    return with_rank(items_df, ["category"], "revenue", "category_rank")

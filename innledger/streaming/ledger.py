"""Streaming jobs for payment and order line events, which may arrive out of order.

These streams have no watermark, because late-arriving amounts must still be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from innledger.functions.money import TOTAL_TYPE, count_or_zero
from innledger.functions.statuses import status_in
from innledger.jobs.payments import recompute_invoices
from innledger.operators.joins import lookup_join, semi_join
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.stored import Stored
from innledger.streaming.runner import (
    start_incremental_aggregation,
    start_versioned_stream,
    deduplicate_stream,
)

TAKINGS_TABLE = "daily_takings"
TAB_TABLE = "dining_tab"
ORPHAN_LINE_TABLE = "orphan_order_item"


def stream_invoice_status(
    hotel: Hotel, feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming payments to the ledger of ``hotel`` and recompute the affected invoices.

    Payments are deduplicated against the ledger, so the stream keeps no state of its own.
    """

    def process_batch(hotel: Hotel, batch: DataFrame) -> Changes:
        hotel = hotel.within(batch, "invoice_id", "invoice", "payment")
        existing_payments = written(semi_join(hotel["payment"], batch, "invoice_id"))
        new_payments = batch.distinct().join(
            existing_payments, "payment_id", "left_anti"
        )
        # recompute_invoices counts each payment once, so it need not wait for deduplication.
        with_batch = hotel.with_tables(payment=existing_payments.unionByName(batch))
        return Changes(
            appended={"payment": new_payments},
            upserted={"invoice": recompute_invoices(with_batch, batch)},
        )

    return start_versioned_stream(feed, hotel, output, process_batch, interval)


def invoices_with_payment_counts(hotel: Hotel) -> DataFrame:
    """Return each invoice's stored balance and status, with its payment count from the ledger."""
    counts = hotel.distinct("payment", "invoice_id").groupBy("invoice_id").count()
    return (
        hotel["invoice"]
        .join(counts, "invoice_id", "left")
        .select(
            "invoice_id",
            "total_amount",
            count_or_zero("count").alias("payments_made"),
            col("amount_paid").cast(TOTAL_TYPE),
            "status",
        )
    )


def stream_daily_takings(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate receipts and refunds by day and method. Late payments update their original day."""
    payments = feed.select("payment_id", "payment_date", "method", "amount")
    entries = deduplicate_stream(payments, "payment_id").selectExpr(
        "to_date(payment_date) AS payment_day",
        "coalesce(lower(method), 'unknown') AS method",
        "1 AS payments",
        "greatest(amount, 0) AS received",
        "greatest(-amount, 0) AS refunded",
    )
    measures = {"payments": F.sum("payments")}
    measures |= {
        name: F.sum(name).cast(TOTAL_TYPE) for name in ("received", "refunded")
    }
    return start_incremental_aggregation(
        entries, TAKINGS_TABLE, ["payment_day", "method"], measures, output, interval
    )


def stream_dining_tabs(
    hotel: Hotel, feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update each reservation's dining tab from incoming order lines; quarantine orphan lines."""

    def process_batch(hotel: Hotel, batch: DataFrame) -> Changes:
        orders = semi_join(hotel["dining_order"], batch, "order_id")
        new_entries = _build_tab_entries(orders, batch)
        existing_tabs = semi_join(hotel[TAB_TABLE], orders, "reservation_id")
        return Changes(
            appended={
                ORPHAN_LINE_TABLE: lookup_join(batch, orders, "order_id", "left_anti")
            },
            upserted={
                TAB_TABLE: _aggregate_tabs(existing_tabs.unionByName(new_entries))
            },
            keys={TAB_TABLE: ("reservation_id",)},
        )

    empty_lines = Stored(TABLES["order_item"].struct)
    empty_tabs = Stored(
        _aggregate_tabs(
            _build_tab_entries(hotel["dining_order"], empty_lines.read(hotel.spark))
        ).schema
    )
    initial_state = hotel.with_tables(
        **{TAB_TABLE: empty_tabs, ORPHAN_LINE_TABLE: empty_lines}
    )
    return start_versioned_stream(feed, initial_state, output, process_batch, interval)


def _build_tab_entries(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one unaggregated tab row for each order line that matches an order."""
    price = col("price_charged")
    return lookup_join(order_lines, orders, "order_id", "inner").select(
        "reservation_id",
        lit(1).alias("order_lines"),
        price.alias("dining_charge"),
        when(status_in("order_status", "Open"), price)
        .otherwise(0)
        .alias("open_charge"),
        col("order_time").alias("last_order_time"),
    )


def _aggregate_tabs(entries: DataFrame) -> DataFrame:
    return entries.groupBy("reservation_id").agg(
        F.sum("order_lines").alias("order_lines"),
        F.sum("dining_charge").cast(TOTAL_TYPE).alias("dining_charge"),
        F.sum("open_charge").cast(TOTAL_TYPE).alias("open_charge"),
        F.max("last_order_time").alias("last_order_time"),
    )

"""A materialized table of guest bills, maintained incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from innledger.functions.money import TOTAL_TYPE, total_or_zero
from innledger.plans.billing import dining_charges, guest_bill
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

BILL_TABLE = "stored_bill"
# Tracks the orders already included in the stored bills.
BILLED_ORDER_TABLE = "billed_order"


def store_guest_bills(hotel: Hotel) -> Changes:
    """Recompute all bills as a full refresh."""
    bills_df = guest_bill(hotel).selectExpr(
        "*", "total_charge AS previous_total", "0L AS new_orders"
    )
    return Changes(
        replaced={BILL_TABLE: bills_df, BILLED_ORDER_TABLE: hotel.ids("dining_order")}
    )


def merge_dining_orders(hotel: Hotel, orders_df: DataFrame) -> Changes:
    """Merge a batch of orders, whose line items are in order_item, into the stored bills.

    Already billed orders are skipped, so batches may overlap or be replayed. Each updated bill
    records its ``previous_total`` and its count of ``new_orders``.
    """
    new_orders_df = written(
        orders_df.join(hotel[BILLED_ORDER_TABLE], "order_id", "left_anti")
    )
    order_items_df = hotel.narrowed(new_orders_df, "order_id", "order_item")[
        "order_item"
    ]
    charges_df = dining_charges(new_orders_df, order_items_df).withColumnRenamed(
        "dining_charge", "extra"
    )
    increments_df = (
        new_orders_df.groupBy("reservation_id")
        .count()
        .join(charges_df, "reservation_id", "left")
    )
    added_charge = total_or_zero("extra")
    updated_bills_df = (
        hotel[BILL_TABLE]
        .join(increments_df, "reservation_id")
        .withColumns(
            {
                "previous_total": col("total_charge"),
                "new_orders": col("count"),
                "dining_charge": (col("dining_charge") + added_charge).cast(TOTAL_TYPE),
                "total_charge": (col("total_charge") + added_charge).cast(TOTAL_TYPE),
            }
        )
    )
    return Changes(
        appended={BILLED_ORDER_TABLE: new_orders_df.select("order_id")},
        upserted={BILL_TABLE: updated_bills_df},
        keys={BILL_TABLE: ("reservation_id",)},
    )

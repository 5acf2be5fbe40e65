"""Charges for stays and hall events, and their reconciliation against invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from innledger.functions.dates import nights, whole_hours
from innledger.functions.money import TOTAL_TYPE, total_or_zero
from innledger.functions.statuses import status_in
from innledger.operators.joins import lookup_join
from innledger.schema import MONEY
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written

# Tables whose rows are billed to a stay through reservation_id.
STAY_TABLES = ("reservation", "reservation_room", "dining_order")


def dining_charges(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sum the ``dining_charge`` per stay with order items. price_charged is already a line total."""
    order_totals = order_items.groupBy("order_id").agg(
        F.sum("price_charged").alias("charge")
    )
    return (
        orders.join(order_totals, "order_id")
        .groupBy("reservation_id")
        .agg(F.sum("charge").alias("dining_charge"))
    )


def stay_charges(hotel: Hotel) -> DataFrame:
    """Return every reservation with its nights, charges and a ``has_rooms`` flag.

    Room and dining charges are aggregated separately before the join to avoid fan-out.
    """
    nightly_rates = (
        hotel["reservation_room"]
        .groupBy("reservation_id")
        .agg(F.sum("rate_applied").alias("nightly_rate"))
    )
    dining_totals = dining_charges(hotel["dining_order"], hotel["order_item"])
    room_charge = total_or_zero(col("nightly_rate") * nights())
    dining_charge = total_or_zero("dining_charge")
    return (
        hotel["reservation"]
        .join(nightly_rates, "reservation_id", "left")
        .join(dining_totals, "reservation_id", "left")
        .withColumns(
            {
                "num_nights": nights(),
                "has_rooms": isnotnull("nightly_rate"),
                "room_charge": room_charge,
                "dining_charge": dining_charge,
                "total_charge": (room_charge + dining_charge).cast(TOTAL_TYPE),
            }
        )
    )


def stay_totals(hotel: Hotel) -> DataFrame:
    """Return each reservation's ``total`` cast to the invoice amount type, or null on overflow."""
    total = col("total_charge").try_cast(MONEY).alias("total")
    return stay_charges(hotel).select("reservation_id", "customer_id", "status", total)


def stay_totals_for(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Return ``stay_totals`` for only the stays referenced by a job's batch of requests.

    The ids are materialized once so that their size is known and a small batch filters every scan.
    """
    reservation_ids = written(requests.select("reservation_id").distinct())
    stay_tables = {
        name: hotel[name].join(reservation_ids, "reservation_id", "left_semi")
        for name in STAY_TABLES
    }
    order_items = hotel["order_item"].join(
        stay_tables["dining_order"], "order_id", "left_semi"
    )
    return stay_totals(hotel.with_tables(order_item=order_items, **stay_tables))


def guest_bill(hotel: Hotel) -> DataFrame:
    """Return the bill for each stay with a known guest and a room, regardless of status."""
    guest_names = hotel["guest"].select("customer_id", "full_name")
    return (
        stay_charges(hotel)
        .filter("has_rooms")
        .join(guest_names, "customer_id")
        .select(
            "reservation_id",
            "customer_id",
            "full_name",
            "check_in_date",
            "check_out_date",
            "num_nights",
            "status",
            "room_charge",
            "dining_charge",
            "total_charge",
        )
    )


def event_bill(hotel: Hotel) -> DataFrame:
    """Return the bill for each event with a known guest and hall. Only whole hours are charged."""
    booked_hours = whole_hours("start_time", "end_time")
    return (
        hotel["hall_event"]
        .join(hotel.halls, "hall_id")
        .join(hotel["guest"].select("customer_id", "full_name"), "customer_id")
        .select(
            "event_id",
            "customer_id",
            "full_name",
            "event_name",
            "event_type",
            "hall_name",
            "capacity",
            "expected_guests",
            "start_time",
            "end_time",
            booked_hours.alias("booked_hours"),
            "hourly_rate",
            (col("hourly_rate") * booked_hours).cast(TOTAL_TYPE).alias("hall_charge"),
            "status",
        )
    )


def reservation_total(hotel: Hotel, enquiries: DataFrame) -> DataFrame:
    """Add the reservation's ``total`` to each enquiry, or null if its reservation_id is unknown."""
    totals = stay_totals(hotel).select("reservation_id", "total")
    return lookup_join(enquiries, totals, "reservation_id").select(
        *enquiries.columns, "total"
    )


def zero_dining_bills(hotel: Hotel) -> DataFrame:
    """Return the bills with no dining charge, including stays whose orders are empty or free."""
    return (
        guest_bill(hotel)
        .filter("dining_charge = 0")
        .select("reservation_id", "full_name", "dining_charge")
        .orderBy("reservation_id")
    )


def invoice_reconciliation(hotel: Hotel) -> DataFrame:
    """Return each invoice's total and the amount ``calculated`` from its stay and event bills."""
    stay_bills = guest_bill(hotel).select("reservation_id", "total_charge")
    event_bills = event_bill(hotel).select("event_id", "hall_charge")
    invoice_charges = lookup_join(
        lookup_join(hotel["invoice"], event_bills, "event_id"),
        stay_bills,
        "reservation_id",
    )
    calculated_total = total_or_zero("total_charge") + total_or_zero("hall_charge")
    return invoice_charges.select(
        "invoice_id",
        "total_amount",
        calculated_total.cast(TOTAL_TYPE).alias("calculated"),
    )


def uninvoiced_business(hotel: Hotel) -> DataFrame:
    """Return the completed stays and events that have no invoice."""

    def find_uninvoiced(table: str, join_key: str, end_column: str) -> DataFrame:
        completed = hotel[table].filter(status_in("status", "Completed"))
        invoiced_ids = hotel["invoice"].select(join_key).distinct()
        return completed.join(invoiced_ids, join_key, "left_anti").selectExpr(
            f"'{table}' AS table_name",
            f"{join_key} AS row_id",
            "customer_id",
            f"CAST({end_column} AS DATE) AS ended_on",
        )

    uninvoiced_stays = find_uninvoiced(
        "reservation", "reservation_id", "check_out_date"
    )
    return uninvoiced_stays.unionByName(
        find_uninvoiced("hall_event", "event_id", "end_time")
    )

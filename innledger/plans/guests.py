"""Guest analytics: spending, stay history, and duplicate record detection."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    lower,
    posexplode,
    trim,
    try_divide,
)

from innledger.functions.dates import nights
from innledger.functions.money import (
    TOTAL_TYPE,
    count_or_zero,
    safe_divide,
    total_or_zero,
)
from innledger.functions.statuses import is_not_cancelled
from innledger.operators.components import connected_components
from innledger.operators.joins import lookup_join, union_by_name
from innledger.plans.receivables import invoice_balances
from innledger.sources.hotel import Hotel

VALUED_CUSTOMER_THRESHOLD = Decimal(2000)
CONTACT_COLUMNS = ("email", "phone", "id_number")


def customer_lifetime_value(
    hotel: Hotel, threshold: Decimal = VALUED_CUSTOMER_THRESHOLD
) -> DataFrame:
    """Return the guests whose invoiced total exceeds ``threshold``, highest total first."""
    return (
        _aggregate_customer_spend(hotel)
        .filter(col("spent") > threshold)
        .join(hotel["guest"], "customer_id")
        .select(
            "customer_id",
            "full_name",
            "nationality",
            col("invoices").alias("invoices_raised"),
            col("spent").alias("lifetime_value"),
            safe_divide(col("spent"), col("invoices")).alias("average_invoice"),
        )
        .orderBy(desc("lifetime_value"))
    )


def above_average_spenders(hotel: Hotel) -> DataFrame:
    """Return the guests whose invoiced total exceeds the mean invoice, highest total first."""
    # The quotient keeps 20 decimal places, which avoids double rounding when it is rounded to cents.
    mean_invoice = (
        hotel["invoice"].agg(try_divide(F.sum("total_amount"), count("*"))).scalar()
    )
    return (
        _aggregate_customer_spend(hotel)
        .withColumn("mean", mean_invoice)
        .filter("spent > mean")
        .join(hotel["guest"], "customer_id")
        .selectExpr(
            "customer_id",
            "full_name",
            "spent AS total_spent",
            f"CAST(round(mean, 2) AS {TOTAL_TYPE}) AS average_invoice",
            f"CAST(round(spent - mean, 2) AS {TOTAL_TYPE}) AS above_average_by",
        )
        .orderBy(desc("total_spent"))
    )


def stays_without_dining(hotel: Hotel) -> DataFrame:
    """Count each guest's stays with no dining order and their nights, most nights first."""
    stays_with_orders = hotel["dining_order"].select("reservation_id").distinct()
    per_guest = (
        hotel["reservation"]
        .join(stays_with_orders, "reservation_id", "left_anti")
        .groupBy("customer_id")
        .agg(count("*").alias("stays"), F.sum(nights()).alias("total_nights"))
    )
    guest_names = hotel["guest"].select("customer_id", "full_name")
    return guest_names.join(per_guest, "customer_id").orderBy(desc("total_nights"))


def guest_profile(hotel: Hotel) -> DataFrame:
    """Summarize each guest's non-cancelled stays and events, invoices, payments and reviews."""
    stays = hotel["reservation"].filter(is_not_cancelled())
    events = hotel["hall_event"].filter(is_not_cancelled())
    reviews = hotel.distinct("guest_feedback", "customer_id", "rating")
    activity = union_by_name(
        [
            hotel["guest"].selectExpr("customer_id", "true AS is_guest"),
            stays.select("customer_id", "check_in_date", nights().alias("nights")),
            events.select("customer_id", "event_id"),
            invoice_balances(hotel).select(
                "customer_id", "total_amount", "amount_received"
            ),
            reviews.filter("rating BETWEEN 1 AND 5").select("customer_id", "rating"),
        ]
    )
    profiles = activity.groupBy("customer_id").agg(
        bool_or("is_guest").alias("is_guest"),
        count("check_in_date").alias("stays"),
        count_or_zero(F.sum("nights")).alias("nights"),
        F.max("check_in_date").alias("last_check_in"),
        count("event_id").alias("hall_events"),
        total_or_zero(F.sum("total_amount")).alias("invoiced"),
        total_or_zero(F.sum("amount_received")).alias("received"),
        count("rating").alias("reviews"),
        safe_divide(F.sum("rating"), count("rating")).alias("avg_rating"),
    )
    return profiles.filter("is_guest").drop("is_guest")


def duplicate_guest_groups(hotel: Hotel) -> DataFrame:
    """Group duplicate guest records that share an email, phone or identity document.

    Matching is transitive, and the lowest id in a group is its ``master_id``. Guests who share a
    value each get one edge to the lowest customer_id with that value, instead of pairwise edges.
    """
    normalized_contacts = array(*(lower(trim(name)) for name in CONTACT_COLUMNS))
    contacts = (
        hotel["guest"]
        .select("customer_id", posexplode(normalized_contacts).alias("column", "value"))
        .filter("value <> ''")
    )
    shared_contacts = (
        contacts.groupBy("column", "value")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(contacts, shared_contacts, ["column", "value"], "inner")
    components = connected_components(
        edges.selectExpr("customer_id AS a", "first_holder AS b")
    )
    return (
        hotel.ids("guest")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS master_id",
            "coalesce(component_size, 1) AS group_size",
        )
    )


def _aggregate_customer_spend(hotel: Hotel) -> DataFrame:
    return (
        hotel["invoice"]
        .groupBy("customer_id")
        .agg(count("*").alias("invoices"), F.sum("total_amount").alias("spent"))
    )

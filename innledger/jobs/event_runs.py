"""Scheduled jobs that advance hall event statuses and invoice completed events."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from innledger.functions.dates import timestamp_ntz_literal, whole_hours
from innledger.functions.money import count_or_zero, total_or_zero
from innledger.functions.statuses import first_failure_reason, status_in
from innledger.jobs.desk import IS_ACCEPTED
from innledger.operators.joins import flag_known, lookup_join, semi_join, anti_join
from innledger.operators.mutations import build_insert_rows, update_from
from innledger.operators.ordering import with_new_ids
from innledger.plans.receivables import invoice_balances
from innledger.schema import MONEY, TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written


def advance_hall_events(hotel: Hotel, now: datetime) -> Changes:
    """Confirm events with a deposit, complete ended ones, and unassign staff from cancelled ones.

    Any positive total received on an event's invoices counts as its deposit. The job is idempotent
    for a given ``now``.
    """
    deposits = (
        invoice_balances(hotel, hotel["invoice"].filter("event_id IS NOT NULL"))
        .groupBy("event_id")
        .agg(F.sum("amount_received").alias("received"))
    )
    staff_counts = hotel["staff_event"].groupBy("event_id").count()
    should_confirm = status_in("status", "Pending_Deposit") & (
        total_or_zero("received") > 0
    )
    should_complete = (should_confirm | status_in("status", "Confirmed")) & (
        col("end_time") <= timestamp_ntz_literal(now)
    )
    new_status = (
        when(should_complete, "Completed")
        .when(should_confirm, "Confirmed")
        .otherwise(col("status"))
    )
    staff_count = count_or_zero("count")
    removed_count = when(status_in("status", "Cancelled"), staff_count).otherwise(0)
    events = (
        hotel["hall_event"]
        .join(deposits, "event_id", "left")
        .join(staff_counts, "event_id", "left")
    )
    results = written(
        events.select(
            "event_id",
            col("status").alias("old_status"),
            new_status.alias("status"),
            total_or_zero("received").alias("received"),
            removed_count.alias("crew_removed"),
            (staff_count - removed_count).alias("crew_left"),
        )
    )
    removed_assignments = semi_join(
        hotel["staff_event"], results.filter("crew_removed > 0"), "event_id"
    )
    updated_events = update_from(
        hotel["hall_event"], results.filter("status <> old_status"), "event_id"
    )
    return Changes(
        outputs={"results": results},
        deleted={"staff_event": removed_assignments},
        upserted={"hall_event": updated_events},
    )


def invoice_hall_events(hotel: Hotel, now: datetime) -> Changes:
    """Create an unpaid invoice for each completed event that has none, in event id order."""
    completed = hotel["hall_event"].filter(status_in("status", "Completed"))
    uninvoiced = anti_join(completed, hotel["invoice"], "event_id")
    candidates = flag_known(uninvoiced, hotel.ids("guest"), "known")
    charge = (col("hourly_rate") * whole_hours("start_time", "end_time")).try_cast(
        MONEY
    )
    reason = first_failure_reason(
        unknown_guest=~col("known"),
        unknown_hall=isnull("hourly_rate"),
        invalid_times=expr("end_time <= start_time"),
        too_large=charge.isNull(),
    )
    validated = lookup_join(candidates, hotel.halls, "hall_id").select(
        col("event_id").alias("seq"),
        "event_id",
        "customer_id",
        reason.alias("reason"),
        when(reason.isNull(), timestamp_ntz_literal(now)).alias("issue_date"),
        when(reason.isNull(), charge).alias("total_amount"),
    )
    results = with_new_ids(
        validated, "invoice_id", hotel["invoice"], expr(IS_ACCEPTED)
    ).selectExpr(
        "event_id",
        "customer_id",
        f"{IS_ACCEPTED} AS accepted",
        "reason",
        "invoice_id",
        "issue_date",
        "total_amount",
    )
    rejected = results.filter("NOT accepted").select(
        "event_id", "customer_id", "reason"
    )
    return Changes(
        outputs={"results": results, "refused": rejected},
        appended={
            "invoice": build_insert_rows(TABLES["invoice"], results.filter("accepted"))
        },
    )

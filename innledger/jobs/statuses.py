"""Keep stored statuses consistent through incremental updates and a nightly repair."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lower,
    max_by,
    struct,
    when,
)

from innledger.functions.statuses import (
    normalize_choice,
    first_failure_reason,
    status_in,
)
from innledger.jobs.desk import (
    IS_ACCEPTED,
    select_requests,
    handles,
    get_rejected_requests,
)
from innledger.operators.joins import lookup_join, union_by_name
from innledger.operators.mutations import update_from
from innledger.operators.ordering import preceding_max, with_running
from innledger.plans.availability import live_room_statuses, sellable_rooms
from innledger.plans.receivables import invoice_balances
from innledger.schema import STAY_STATUSES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written


def derive_room_status(old_status: Column, new_status: Column) -> Column:
    """Return the room status implied by a stay's status change, or null if rooms are unaffected."""
    room_status = when(status_in(new_status, "Checked_In"), "Occupied").when(
        status_in(new_status, "Completed", "Cancelled"), "Available"
    )
    return when(lower(old_status) != lower(new_status), room_status)


@handles("status")
def sync_room_status(hotel: Hotel, requests: DataFrame) -> Changes:
    """Update stay statuses, and switch their rooms between Occupied and Available.

    Rooms under maintenance or with a null status are not updated. The latest change wins, so a
    room is freed even if another guest occupies it.
    """
    validated = validate_status_changes(hotel, requests)
    stay_updates = get_latest_status_changes(validated)
    room_updates = written(get_room_status_updates(hotel, stay_updates))
    return Changes(
        outputs={
            "results": apply_room_status_updates(hotel["room"], room_updates),
            "refused": get_rejected_requests(validated, "status"),
        },
        upserted={
            "reservation": update_from(
                hotel["reservation"], stay_updates, "reservation_id"
            ),
            "room": update_from(hotel["room"], room_updates, "room_id"),
        },
    )


def validate_status_changes(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Return the status requests with the stay's ``stored_status`` and any rejection ``reason``."""
    stays = hotel["reservation"].selectExpr(
        "reservation_id", "status AS stored_status", "true AS known"
    )
    reason = first_failure_reason(
        reservation_not_found=isnull("known"),
        not_in_list=isnotnull("new_status") & ~status_in("new_status", *STAY_STATUSES),
    )
    changes = lookup_join(select_requests(requests, "status"), stays, "reservation_id")
    return changes.withColumn("reason", reason)


def get_latest_status_changes(validated: DataFrame) -> DataFrame:
    """Return each changed stay's final ``status`` and latest room status update (``setting``)."""
    changes = validated.filter(IS_ACCEPTED).select(
        "reservation_id",
        "seq",
        "stored_status",
        normalize_choice("new_status", STAY_STATUSES).alias("status"),
    )
    previous = preceding_max(struct("seq", "status"))
    old_status = expr("IF(previous IS NULL, stored_status, previous.status)")
    room_status = derive_room_status(old_status, col("status"))
    room_update = struct(col("seq").alias("last_seq"), room_status.alias("status"))
    return written(
        with_running(changes, ["reservation_id"], ["seq"], previous=previous)
        .groupBy("reservation_id")
        .agg(
            max_by("status", "seq").alias("status"),
            F.max(when(room_status.isNotNull(), room_update)).alias("setting"),
        )
    )


def get_room_status_updates(hotel: Hotel, stay_updates: DataFrame) -> DataFrame:
    """Return the latest ``status`` and its ``last_seq`` for each room the changed stays affect."""
    room_updates = stay_updates.filter("setting IS NOT NULL").select(
        "reservation_id", "setting"
    )
    return (
        lookup_join(hotel["reservation_room"], room_updates, "reservation_id", "inner")
        .groupBy("room_id")
        .agg(F.max("setting").alias("setting"))
        .join(sellable_rooms(hotel), "room_id")
        .select("room_id", "setting.*")
    )


def apply_room_status_updates(rooms: DataFrame, room_updates: DataFrame) -> DataFrame:
    """Return every room with its status before and after the updates."""
    return (
        rooms.selectExpr("room_id", "status AS old_status")
        .join(room_updates, "room_id", "left")
        .selectExpr(
            "room_id",
            "old_status",
            "coalesce(status, old_status) AS status",
            "last_seq",
        )
    )


def repair_stored_statuses(hotel: Hotel, today: date) -> Changes:
    """Reconcile room statuses with today's stays, and invoice balances and statuses with the ledger."""
    status_mismatch = "lower(status) IS DISTINCT FROM lower(live_status)"
    stale_rooms = written(live_room_statuses(hotel, today).filter(status_mismatch))
    stale_invoices = written(
        invoice_balances(hotel).filter(
            f"{status_mismatch} OR amount_paid <> amount_received"
        )
    )
    status_exprs = ("status AS old_status", "live_status AS new_status")
    amount_exprs = ("amount_paid AS old_amount", "amount_received AS new_amount")
    corrections = [
        stale_rooms.selectExpr(
            "'room' AS table_name", "room_id AS row_id", *status_exprs
        ),
        stale_invoices.selectExpr(
            "'invoice' AS table_name",
            "invoice_id AS row_id",
            *status_exprs,
            *amount_exprs,
        ),
    ]
    status_update = {"status": col("live_status")}
    balance_update = {"amount_paid": col("amount_received"), **status_update}
    return Changes(
        outputs={"results": union_by_name(corrections)},
        upserted={
            "room": stale_rooms.withColumns(status_update),
            "invoice": stale_invoices.withColumns(balance_update),
        },
    )

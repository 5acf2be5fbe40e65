"""Streaming versions of the desk request jobs.

Requests are applied in batch order and, within a batch, in ``seq`` order. Each micro-batch runs
the batch job against the latest committed tables, so a feed ordered by ``seq`` gives the same
result as the batch job. The tables are the only state: they store one decision per request and
track which requests have already been processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from innledger.functions.money import TOTAL_TYPE
from innledger.jobs import bookings, payments, statuses
from innledger.jobs.desk import (
    IS_ACCEPTED,
    mark_processed,
    get_request_columns,
    select_requests,
    filter_unprocessed,
)
from innledger.operators.mutations import update_from
from innledger.operators.ordering import with_new_ids
from innledger.schema import TABLES, TEXT
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.stored import Stored
from innledger.streaming.runner import start_versioned_stream

# Every processed request, with its arguments and rejection reason, if any.
DECISION_TABLE = "decision"
# The request that last updated each room's status.
ROOM_SETTING_TABLE = "room_setting"
# The maximum payment_id, stored to avoid scanning the ledger in every batch.
LAST_PAYMENT_TABLE = "last_payment"

RequestHandler = Callable[[Hotel, DataFrame], tuple[DataFrame, Changes]]


def stream_booking_guard(
    hotel: Hotel, feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Validate incoming room assignments, including against those accepted in earlier batches."""

    def process_assignments(
        hotel: Hotel, requests: DataFrame
    ) -> tuple[DataFrame, Changes]:
        pruned = hotel.narrowed(requests, "room_id", "room", "reservation_room")
        assignments = written(pruned["reservation_room"])
        reservation_ids = assignments.select("reservation_id").union(
            requests.select("reservation_id")
        )
        pruned = pruned.with_tables(reservation_room=assignments)
        pruned = pruned.narrowed(reservation_ids, "reservation_id", "reservation")
        decisions = bookings.judge_assignments(pruned, requests)
        return decisions, bookings.append_assignments(decisions)

    return _start_request_stream(
        hotel, feed, "assign", process_assignments, output, interval
    )


def stream_record_payments(
    hotel: Hotel, feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Validate incoming payments against outstanding balances and update the invoices."""

    def record_max_payment_id(payment_ids: DataFrame) -> Changes:
        max_id = payment_ids.selectExpr("max(payment_id) AS payment_id")
        return Changes(replaced={LAST_PAYMENT_TABLE: max_id})

    def process_payments(
        hotel: Hotel, requests: DataFrame
    ) -> tuple[DataFrame, Changes]:
        pruned = hotel.within(requests, "invoice_id", "invoice", "payment")
        last_id = hotel[LAST_PAYMENT_TABLE]
        decisions = with_new_ids(
            payments.judge_payments(pruned, requests),
            "payment_id",
            last_id,
            expr(IS_ACCEPTED),
        )
        payment_ids = last_id.union(decisions.select("payment_id"))
        return decisions, payments.append_payments(
            pruned, decisions
        ) | record_max_payment_id(payment_ids)

    initial_changes = record_max_payment_id(hotel["payment"])
    return _start_request_stream(
        hotel, feed, "pay", process_payments, output, interval, initial_changes
    )


def stream_room_status(
    hotel: Hotel, feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Apply incoming reservation status changes and update the status of the assigned rooms."""

    def process_status_changes(
        hotel: Hotel, requests: DataFrame
    ) -> tuple[DataFrame, Changes]:
        pruned = hotel.narrowed(
            requests, "reservation_id", "reservation", "reservation_room"
        )
        decisions = statuses.validate_status_changes(pruned, requests)
        reservation_updates = statuses.get_latest_status_changes(decisions)
        room_updates = written(
            statuses.get_room_status_updates(pruned, reservation_updates)
        )
        upserted = {
            "reservation": update_from(
                pruned["reservation"], reservation_updates, "reservation_id"
            ),
            "room": update_from(hotel["room"], room_updates, "room_id"),
            ROOM_SETTING_TABLE: room_updates,
        }
        return decisions, Changes(
            upserted=upserted, keys={ROOM_SETTING_TABLE: ("room_id",)}
        )

    empty_settings = Stored(
        StructType.fromDDL("room_id bigint, last_seq bigint, status string")
    )
    initial_state = hotel.with_tables(**{ROOM_SETTING_TABLE: empty_settings})
    return _start_request_stream(
        initial_state, feed, "status", process_status_changes, output, interval
    )


def assignment_decisions(hotel: Hotel) -> DataFrame:
    """Return the decisions recorded by ``stream_booking_guard``."""
    return hotel[DECISION_TABLE].selectExpr(
        "seq", "reservation_id", "room_id", f"{IS_ACCEPTED} AS accepted", "reason"
    )


def payment_tallies(hotel: Hotel) -> DataFrame:
    """Return ``stream_record_payments`` decision counts per invoice, with the invoice balance."""
    decision_counts = (
        hotel[DECISION_TABLE]
        .groupBy("invoice_id")
        .agg(
            expr(f"count_if({IS_ACCEPTED}) AS accepted"),
            count("reason").alias("refused"),
        )
    )
    balances = hotel["invoice"].select(
        "invoice_id", col("amount_paid").cast(TOTAL_TYPE), "status"
    )
    return decision_counts.join(balances, "invoice_id")


def room_statuses(hotel: Hotel) -> DataFrame:
    """Return each room's status from ``stream_room_status`` and the request that last set it."""
    last_updates = hotel[ROOM_SETTING_TABLE].select("room_id", "last_seq")
    return (
        hotel["room"].select("room_id", "status").join(last_updates, "room_id", "left")
    )


def _start_request_stream(
    hotel: Hotel,
    feed: DataFrame,
    kind: str,
    handler: RequestHandler,
    output: str,
    interval: str | None,
    initial_changes: Changes = Changes(),
) -> StreamingQuery:
    columns = get_request_columns(kind)

    def process_batch(hotel: Hotel, batch: DataFrame) -> Changes:
        new_requests = written(filter_unprocessed(hotel, select_requests(batch, kind)))
        decisions, changes = handler(hotel, new_requests)
        decision_changes = Changes(
            appended={DECISION_TABLE: decisions.select(*columns, "reason")}
        )
        return changes | decision_changes | mark_processed(new_requests)

    request_schema = TABLES["desk_request"].struct
    empty_decisions = Stored(
        StructType([request_schema[name] for name in columns]).add("reason", TEXT)
    )
    initial_state = hotel.with_tables(**{DECISION_TABLE: empty_decisions})
    requests = feed.filter(col("kind") == kind).select(*columns)
    return start_versioned_stream(
        requests, initial_state, output, process_batch, interval, initial_changes
    )

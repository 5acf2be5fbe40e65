"""Build the table changes and per-request outcomes from a converged replay.

Invoices, payments, event duties, logins and price changes don't affect other kinds of request, so
they are computed once, here.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, max_by, when

from innledger.functions.statuses import first_failure_reason, status_in
from innledger.jobs import payments
from innledger.jobs.desk import IS_ACCEPTED, get_request_columns
from innledger.jobs.events import (
    STAFF_EVENT,
    parse_staffing_requests,
    reject_duplicate_duties,
)
from innledger.jobs.intake import UNKNOWN_PARENT
from innledger.jobs.logins import (
    APP_USER,
    parse_login_requests,
    reject_duplicate_logins,
)
from innledger.jobs.rates import PRICED_KINDS
from innledger.jobs.replay import common, deletes, guests, rooms
from innledger.jobs.replay.common import (
    MAX_SEQ,
    EXISTS_AT_SEQ,
    MIN_SEQ,
    NEVER_DELETED,
    assign_ids_to_accepted,
)
from innledger.jobs.replay.passes import ReplayResult, flag_staff_known
from innledger.operators.joins import lookup_join, semi_join, anti_join, union_by_name
from innledger.operators.mutations import (
    build_insert_rows,
    update_from,
    update_where,
    upsert,
)
from innledger.operators.ordering import preceding_max, with_asof_aggregates
from innledger.schema import TABLES
from innledger.session import map_concurrently
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

# One row per request: seq, kind, accepted, reason and, where applicable: new_id (of the stay,
# invoice, event or login it created), payment_id, available and total.
OUTCOME_TABLE = "call_outcome"

# The table that new_id refers to for each request kind.
_ID_TABLE_BY_KIND = {
    "book": "reservation",
    "check_out": "invoice",
    "add_event": "hall_event",
    "add_login": "app_user",
}

# The outcomes (seq, reason, ...) of a subset of requests, and the resulting table changes.
PartialResult = tuple[list[DataFrame], Changes]


def build_table_changes(hotel: Hotel, history: ReplayResult) -> Changes:
    """Return the rows that the requests insert, update and delete, plus each request's outcome."""
    builders = (
        _build_billing_changes,
        _build_login_changes,
        _build_duty_changes,
        _build_room_changes,
        _build_stay_changes,
        _build_guest_changes,
        _entries,
    )
    partial_results = map_concurrently(
        hotel.spark, lambda builder: builder(hotel, history), builders
    ).values()
    partial_outcomes = union_by_name(
        df for outcome_dfs, _ in partial_results for df in outcome_dfs
    )
    outcomes = written(
        history.calls.log.select("seq", "kind")
        .join(partial_outcomes, "seq", "left")
        .join(history.totals.select("seq", "total"), "seq", "left")
        .selectExpr(
            "seq",
            "kind",
            f"{IS_ACCEPTED} AS accepted",
            "reason",
            "new_id",
            "payment_id",
            "available",
            f"IF({IS_ACCEPTED}, total, NULL) AS total",
        )
    )
    id_counters = {common.COUNTER_TABLE: _get_max_ids(hotel, outcomes)}
    metadata_changes = Changes(appended={OUTCOME_TABLE: outcomes}, replaced=id_counters)
    return reduce(or_, (changes for _, changes in partial_results), metadata_changes)


def _build_guest_changes(hotel: Hotel, history: ReplayResult) -> PartialResult:
    requests = history.calls.guest_calls
    outcomes = [
        requests.filter(f"NOT {IS_ACCEPTED}").select("seq", "reason"),
        history.guest_verdicts.select("seq", "reason"),
        history.event_calls.selectExpr("seq", "reason", "event_id AS new_id"),
    ]
    feedback = guests.join_first_lifetime(hotel["guest_feedback"], history.lives)
    is_deleted = f"NOT {NEVER_DELETED}"
    is_new = f"{NEVER_DELETED} AND born_at > {MIN_SEQ}"
    return outcomes, guests.build_guest_changes(
        hotel, requests, history.guest_verdicts
    ) | Changes(
        deleted={
            "guest_feedback": feedback.filter(is_deleted),
            "hall_event": history.events.filter(is_deleted),
        },
        appended={"hall_event": history.events.filter(is_new)},
    )


def _build_stay_changes(hotel: Hotel, history: ReplayResult) -> PartialResult:
    accepted = history.stay_calls.filter(
        f"{IS_ACCEPTED} AND kind IN ('status', 'redate', 'check_out')"
    )
    state_expr = (
        "struct(status, check_in AS check_in_date, check_out AS check_out_date)"
    )
    latest_states = (
        accepted.groupBy("reservation_id")
        .agg(expr(f"max_by({state_expr}, seq) AS state"))
        .select("reservation_id", "state.*")
    )
    orders = hotel["dining_order"]
    checked_out_orders = semi_join(
        orders, accepted.filter("kind = 'check_out'"), "reservation_id"
    )
    billed_orders = update_where(
        checked_out_orders,
        status_in("order_status", "Open"),
        order_status=lit("Billed"),
    )
    stays = history.stays.filter(NEVER_DELETED)
    updated_stays = update_from(stays, written(latest_states), "reservation_id")
    upserted_stays = upsert(
        stays.filter(col("born_at") > MIN_SEQ), updated_stays, ["reservation_id"]
    )
    outcomes = history.stay_calls.filter("kind IN ('status', 'redate')").select(
        "seq", "reason"
    )
    return [outcomes], Changes(
        deleted={"reservation": history.stays.filter(f"NOT {NEVER_DELETED}")},
        upserted={"reservation": upserted_stays, "dining_order": billed_orders},
    )


def _build_room_changes(hotel: Hotel, history: ReplayResult) -> PartialResult:
    room_requests = union_by_name([history.room_asks, history.calls.clashing_asks])
    outcomes = [
        room_requests.filter("kind = 'book'").selectExpr(
            "seq", "reason", "reservation_id AS new_id"
        ),
        room_requests.filter("kind = 'probe'").selectExpr(
            "seq", f"{IS_ACCEPTED} AS available"
        ),
        history.room_moves.select("seq", "reason"),
    ]
    removed_type_ids = _get_removed_ids(history, "room_type", "room_type_id")
    remaining_rooms = anti_join(hotel["room"], removed_type_ids, "room_type_id")
    ended_assignments = history.assignments.filter(
        f"since = {MIN_SEQ} AND until < {MAX_SEQ}"
    )
    new_assignments = history.assignments.filter(
        f"since > {MIN_SEQ} AND until = {MAX_SEQ}"
    )
    updated_rooms = update_from(
        remaining_rooms, _get_latest_room_statuses(hotel, history), "room_id"
    )
    return outcomes, Changes(
        deleted={
            "room": semi_join(hotel["room"], removed_type_ids, "room_type_id"),
            "reservation_room": ended_assignments,
        },
        upserted={"room": updated_rooms, "reservation_room": new_assignments},
    )


def _get_latest_room_statuses(hotel: Hotel, history: ReplayResult) -> DataFrame:
    """Return the latest status set on each room by a stay assigned to it at the time."""
    status_updates = history.stay_calls.filter("room_status IS NOT NULL").selectExpr(
        "reservation_id",
        "seq",
        "struct(seq, room_status AS status) AS setting",
        "IF(kind = 'status', seq, NULL) AS by_hand",
    )
    assignments = semi_join(history.assignments, status_updates, "reservation_id")
    latest_aggs = {name: preceding_max(col(name)) for name in ("setting", "by_hand")}
    status_initializations = common.select_assumptions(
        history.findings, common.INITIALIZES_ROOM_STATUS
    )
    # A check-out doesn't update a room that is already available, however that status is spelled.
    should_update = col("by_hand") | ~status_in("status", "Available")
    return (
        with_asof_aggregates(
            assignments.withColumnRenamed("until", "seq"),
            status_updates,
            ["reservation_id"],
            **latest_aggs,
        )
        .filter("setting.seq > since")
        .groupBy("room_id")
        .agg(
            F.max("setting").alias("setting"),
            expr("bool_or(by_hand > since) AS by_hand"),
        )
        .join(
            rooms.get_sellable_periods(hotel, status_initializations, history.removals),
            "room_id",
        )
        .join(hotel["room"], "room_id")
        .filter(expr("setting.seq >= sellable_from") & should_update)
        .select("room_id", "setting.status")
    )


def _build_billing_changes(hotel: Hotel, history: ReplayResult) -> PartialResult:
    """Create the invoices, then apply the payments, including those made at check-out."""
    log = history.calls.log.select(*get_request_columns("pay"))
    check_outs = (
        history.stay_calls.filter("kind = 'check_out'")
        .select("seq", "reservation_id", "customer_id", "died_at", "reason")
        .join(history.totals.selectExpr("seq", "total AS total_amount"), "seq", "left")
        .join(log.filter("kind = 'check_out'"), "seq")
    )
    check_outs = assign_ids_to_accepted(hotel, check_outs, "invoice")
    accepted_check_outs = check_outs.filter(IS_ACCEPTED).withColumn(
        "born_at", col("seq")
    )
    new_invoices = build_insert_rows(
        TABLES["invoice"], accepted_check_outs, issue_date=col("requested_at")
    )
    invoiced_hotel = hotel.apply(Changes(appended={"invoice": new_invoices}))
    lifetimes = union_by_name(
        df.select("invoice_id", "born_at", "died_at")
        for df in (
            guests.join_first_lifetime(hotel["invoice"], history.lives),
            accepted_check_outs,
        )
    )

    check_out_payments = accepted_check_outs.filter("amount IS NOT NULL").withColumn(
        "kind", lit("pay")
    )
    standalone_payments = lookup_join(
        log.filter("kind = 'pay'"), lifetimes, "invoice_id"
    ).withColumn("invoice_id", expr(f"IF({EXISTS_AT_SEQ}, invoice_id, NULL)"))
    payment_requests = written(
        union_by_name(
            df.select(*log.columns) for df in (check_out_payments, standalone_payments)
        )
    )
    payment_requests = assign_ids_to_accepted(
        hotel, payments.judge_payments(invoiced_hotel, payment_requests), "payment"
    )
    payment_changes = payments.append_payments(invoiced_hotel, payment_requests)
    invoices = upsert(
        new_invoices,
        hotel.conform("invoice", payment_changes.upserted["invoice"]),
        ["invoice_id"],
    )

    outcomes = [
        check_outs.selectExpr("seq", "reason", "invoice_id AS new_id").join(
            payment_requests.select("seq", "payment_id"), "seq", "left"
        ),
        payment_requests.join(check_outs, "seq", "left_anti").select(
            "seq", "reason", "payment_id"
        ),
    ]
    deleted_invoices = lifetimes.filter(f"NOT {NEVER_DELETED}")
    return outcomes, Changes(
        deleted={
            "invoice": deleted_invoices,
            "payment": semi_join(hotel["payment"], deleted_invoices, "invoice_id"),
        },
        upserted={"invoice": anti_join(invoices, deleted_invoices, "invoice_id")},
        appended={
            "payment": anti_join(
                payment_changes.appended["payment"], deleted_invoices, "invoice_id"
            )
        },
    )


def _build_duty_changes(hotel: Hotel, history: ReplayResult) -> PartialResult:
    """Insert accepted duties, and cascade staff and event deletes to their duties."""
    lifetimes = history.events.select("event_id", "born_at", "died_at")
    requests = lookup_join(
        parse_staffing_requests(history.calls.log), lifetimes, "event_id"
    )
    requests = _reject_orphans(
        history, requests, parents_known=f"staff_known AND {EXISTS_AT_SEQ}"
    )
    validated = reject_duplicate_duties(hotel, requests)

    removed_staff = _get_removed_ids(history, "staff", "staff_id")
    deleted_events = lifetimes.filter(f"NOT {NEVER_DELETED}")
    existing_duties = hotel["staff_event"]
    new_duties = build_insert_rows(STAFF_EVENT, validated.filter(IS_ACCEPTED))
    deleted_duties = union_by_name(
        [
            semi_join(existing_duties, removed_staff, "staff_id"),
            semi_join(existing_duties, deleted_events, "event_id"),
        ]
    )
    new_duties = anti_join(
        anti_join(new_duties, removed_staff, "staff_id"), deleted_events, "event_id"
    )
    changes = Changes(
        deleted={"staff_event": deleted_duties}, appended={"staff_event": new_duties}
    )
    return [validated.select("seq", "reason")], changes


def _build_login_changes(hotel: Hotel, history: ReplayResult) -> PartialResult:
    """Insert accepted logins, and set staff_id to null on the logins of deleted staff."""
    requests = parse_login_requests(history.calls.log)
    requests = _reject_orphans(
        history, requests, parents_known="staff_known OR staff_id IS NULL"
    )
    validated = assign_ids_to_accepted(
        hotel, reject_duplicate_logins(hotel, requests), "app_user"
    )

    removed_staff = _get_removed_ids(history, "staff", "staff_id")
    new_logins = build_insert_rows(APP_USER, validated.filter(IS_ACCEPTED))
    unlinked = semi_join(
        hotel["app_user"].unionByName(new_logins), removed_staff, "staff_id"
    ).drop("staff_id")
    linked = anti_join(new_logins, removed_staff, "staff_id")
    changes = Changes(upserted={"app_user": union_by_name([linked, unlinked])})
    return [validated.selectExpr("seq", "reason", "user_id AS new_id")], changes


def _entries(hotel: Hotel, history: ReplayResult) -> PartialResult:
    """Build the master_list changes: price updates, and deletes of staff and room types."""
    log = history.calls.log
    removals = history.removals
    is_missing = expr("removed_at IS NULL OR removed_at < seq")
    price_requests = lookup_join(
        log.filter("kind = 'reprice'").selectExpr("seq", "entry_id", "amount AS rate"),
        removals.filter(col("kind").isin(*PRICED_KINDS)),
        "entry_id",
    ).withColumn(
        "reason",
        first_failure_reason(not_found=is_missing, missing_value=isnull("rate")),
    )
    delete_requests = (
        deletes.select_delete_requests(log)
        .filter("kind <> 'guest'")
        .withColumnRenamed("id", "entry_id")
    )
    validated_deletes = lookup_join(
        delete_requests, removals, ["entry_id", "kind"]
    ).withColumn(
        "reason",
        first_failure_reason(not_found=is_missing, blocked=expr("seq < removed_at")),
    )

    latest_rates = (
        price_requests.filter(IS_ACCEPTED)
        .groupBy("entry_id")
        .agg(max_by("rate", "seq").alias("rate"))
    )
    removed_entries = removals.filter(col("removed_at") < MAX_SEQ)
    remaining_entries = hotel["master_list"].join(
        removed_entries, "entry_id", "left_anti"
    )
    outcomes = [
        df.select("seq", "reason") for df in (price_requests, validated_deletes)
    ]
    repriced = update_from(remaining_entries, latest_rates, "entry_id")
    return outcomes, Changes(
        deleted={"master_list": removed_entries}, upserted={"master_list": repriced}
    )


def _reject_orphans(
    history: ReplayResult, requests: DataFrame, parents_known: str
) -> DataFrame:
    reason = coalesce("reason", when(expr(f"NOT ({parents_known})"), UNKNOWN_PARENT))
    return flag_staff_known(requests, history.removals).withColumn("reason", reason)


def _get_removed_ids(history: ReplayResult, kind: str, id_column: str) -> DataFrame:
    removed = history.removals.filter(f"kind = '{kind}' AND removed_at < {MAX_SEQ}")
    return removed.selectExpr(f"entry_id AS {id_column}")


def _get_max_ids(hotel: Hotel, outcomes: DataFrame) -> DataFrame:
    new_id_exprs = (
        f"IF(kind = '{kind}', new_id, NULL) AS {TABLES[table_name].key[0]}"
        for kind, table_name in _ID_TABLE_BY_KIND.items()
    )
    ids = union_by_name(
        [outcomes.selectExpr("payment_id", *new_id_exprs), hotel[common.COUNTER_TABLE]]
    )
    return ids.agg(*(F.max(name).alias(name) for name in ids.columns))

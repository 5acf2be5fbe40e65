"""Replay room requests to track which stay holds which dates at each point in the log.

A room's *events* are assignments, unassignments and changes to an assigned stay. An *epoch* is the
span between two events, in which only bookings modify the room and they never release dates.
Bookings and searches for the same dates within an epoch are therefore deduplicated into one
availability check, which keeps the queue short for heavily requested rooms.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lead,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from innledger.functions.statuses import (
    first_failure_reason,
    is_not_cancelled,
    is_sellable,
)
from innledger.jobs.desk import IS_ACCEPTED
from innledger.jobs.replay.common import MAX_SEQ, MIN_SEQ, COUNTER_TABLE
from innledger.operators.diary import IntervalIndex
from innledger.operators.intervals import flag_conflicts
from innledger.operators.joins import flag_known, lookup_join, union_by_name
from innledger.operators.ordering import preceding_max, with_asof_aggregates
from innledger.operators.scan import bounded_scan
from innledger.operators.swaps import (
    NOT_HELD,
    ASSIGNMENT_KEYS,
    ROOM_UNAVAILABLE,
    CONSTRAINT_VIOLATION,
)
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written

# Stays with at most this many changes have every change fanned out to all of their rooms.
FEW_CHANGES = 32

_IS_SELLABLE = "coalesce(sellable_from < seq AND seq < sellable_until, false)"
_PROBE_COLUMNS = ("room_id", "epoch", "check_in", "check_out", "reservation_id")
_RESULT_SCHEMA = (
    "room_id bigint, epoch bigint, check_in date, check_out date, reservation_id bigint,"
    " taken_at bigint, reason string"
)


def stored_assignments(hotel: Hotel, log: DataFrame) -> DataFrame:
    """Return stored assignments with their dates, flagged ``lasting`` if no request affects them.

    An assignment is flagged ``priced`` if a request needs the total of its stay.
    """
    is_change = "kind IN ('status', 'redate')"
    is_pricing = "kind IN ('check_out', 'quote')"
    request_flags = (
        log.filter(f"{is_change} OR {is_pricing}")
        .groupBy("reservation_id")
        .agg(
            expr(f"bool_or({is_change}) AS changed"),
            expr(f"bool_or({is_pricing}) AS priced"),
        )
    )
    stays = lookup_join(hotel["reservation"], request_flags, "reservation_id")
    stays = stays.withColumn("stay_named", expr("changed IS TRUE"))
    assignments = flag_known(
        hotel["reservation_room"],
        log.filter("kind IN ('assign', 'unassign')")
        .select(*ASSIGNMENT_KEYS)
        .distinct(),
        "pair_named",
    )
    # An orphaned assignment becomes active if a booking is allocated its reservation id.
    max_id = hotel[COUNTER_TABLE].agg(zeroifnull(F.max("reservation_id"))).scalar()
    booking_count = log.filter("kind = 'book'").agg(count("*")).scalar()
    assignments = assignments.withColumns(
        {"highest": max_id, "bookings": booking_count}
    )
    is_future_stay = "reservation_id > highest AND reservation_id <= highest + bookings"
    return written(
        lookup_join(assignments, stays, "reservation_id").select(
            *ASSIGNMENT_KEYS,
            "rate_applied",
            col("check_in_date").alias("check_in"),
            col("check_out_date").alias("check_out"),
            is_not_cancelled().alias("live"),
            "priced",
            expr(
                f"NOT pair_named AND NOT coalesce(stay_named, {is_future_stay}) AS lasting"
            ),
        )
    )


def room_asks(
    hotel: Hotel, log: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split room requests into pending bookings, pending searches and conflicting requests.

    Requests that conflict with a ``lasting`` assignment get their rejection ``reason``. The rest
    get every column that does not depend on the outcome of another request.
    """
    requests = log.filter("kind IN ('book', 'probe')").selectExpr(
        "seq",
        "kind",
        "customer_id",
        "staff_id",
        "room_id",
        "check_in",
        "check_out",
        "num_guests",
        "IF(kind = 'probe', reservation_id, NULL) AS reservation_id",
    )
    requests = written(flag_conflicts(requests, stored.filter("lasting AND live")))
    room_details = hotel["room"].join(hotel.room_types, "room_type_id")
    bookings = lookup_join(
        requests.filter("kind = 'book' AND NOT clashes"),
        room_details.select("room_id", "room_type_id", "base_rate", "max_occupancy"),
        "room_id",
    )
    prices = log.filter("kind = 'reprice'").dropna(subset=["entry_id", "amount"])
    prices = prices.selectExpr(
        "entry_id AS room_type_id", "seq", "struct(seq, amount) AS price"
    )
    priced = with_asof_aggregates(
        bookings, prices, ["room_type_id"], repriced=preceding_max(col("price"))
    )
    rate = coalesce("repriced.amount", "base_rate")
    return (
        written(priced.withColumn("rate_applied", rate).drop("repriced", "base_rate")),
        requests.filter("kind = 'probe' AND NOT clashes"),
        requests.filter("clashes").withColumn("reason", lit(ROOM_UNAVAILABLE)),
    )


def get_sellable_periods(
    hotel: Hotel, initializations: DataFrame, removals: DataFrame
) -> DataFrame:
    """Return each room's sellable period, from when it has a status until its type is deleted."""
    initializations = initializations.selectExpr("id AS room_id", "seq AS opened_at")
    type_removals = removals.filter("kind = 'room_type'").withColumnRenamed(
        "entry_id", "room_type_id"
    )
    rooms = lookup_join(hotel["room"], type_removals, "room_type_id")
    return rooms.join(initializations, "room_id", "left").select(
        "room_id",
        when(is_sellable(), MIN_SEQ).otherwise(col("opened_at")).alias("sellable_from"),
        coalesce("removed_at", lit(MAX_SEQ)).alias("sellable_until"),
    )


def build_room_events(
    log: DataFrame,
    stored: DataFrame,
    stay_calls: DataFrame,
    new_stays: DataFrame,
    sellable_periods: DataFrame,
) -> DataFrame:
    """Build all room events, with an initial 'hold' row per stored assignment that may change."""
    hold_columns = ("reservation_id", "check_in", "check_out", "live")
    initial_holds = stored.filter("NOT lasting").selectExpr(
        f"{MIN_SEQ} AS seq", "'hold' AS kind", "room_id", *hold_columns
    )

    assigns = flag_conflicts(
        stay_calls.filter("kind = 'assign'"), stored.filter("lasting AND live")
    )
    assign_reason = first_failure_reason(
        room_unavailable=expr(f"clashes OR NOT {_IS_SELLABLE}"),
        constraint_violation=isnull("check_in"),
    )
    assigns = lookup_join(assigns, sellable_periods, "room_id").select(
        "seq", "kind", "room_id", "amount", assign_reason.alias("reason"), *hold_columns
    )
    unassign_reason = first_failure_reason(
        not_held=isnull("room_id") | isnull("reservation_id")
    )
    unassigns = log.filter("kind = 'unassign'").select(
        "seq", "kind", *ASSIGNMENT_KEYS, unassign_reason.alias("reason")
    )

    # Fan out each change to every room that its stay may hold at any point.
    assignment_refs = union_by_name(
        [initial_holds, new_stays, log.filter("kind = 'assign'")]
    )
    candidate_assignments = assignment_refs.select(*ASSIGNMENT_KEYS).dropna().distinct()
    stay_updates = stay_calls.filter(
        f"{IS_ACCEPTED} AND (kind = 'redate' OR live <> was_live)"
    )
    changes = union_by_name(
        [stay_updates, new_stays.withColumn("live", lit(True))]
    ).selectExpr("seq", "'change' AS kind", *hold_columns)
    return union_by_name(
        [
            initial_holds,
            assigns,
            unassigns,
            _fan_out_to_rooms(changes, candidate_assignments, log),
        ]
    )


def prevalidate_room_requests(
    requests: DataFrame, sellable_periods: DataFrame
) -> DataFrame:
    """Add ``hopeless`` (unavailable regardless of room state) and ``fault`` (any other failure)."""
    meets_constraints = (
        "staff_known AND guest_from IS NOT NULL"
        " AND check_out > check_in AND num_guests <= max_occupancy"
    )
    failure_reason = first_failure_reason(
        over_capacity=expr("num_guests > max_occupancy"),
        constraint_violation=expr(f"({meets_constraints}) IS NOT TRUE"),
    )
    return lookup_join(requests, sellable_periods, "room_id").withColumns(
        {
            "hopeless": expr(f"clashes OR NOT {_IS_SELLABLE}"),
            "fault": when(col("kind") == "book", failure_reason),
        }
    )


def judge_rooms(requests: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the prevalidated requests and the assign/unassign events, each with its ``reason``.

    A booking that other requests reference carries its assumed reservation id in ``new_id``.
    """
    queued_events = events.filter(IS_ACCEPTED).withColumn("epoch", col("seq"))
    epoch_starts = queued_events.selectExpr("room_id", "seq", "seq AS starts")
    requests = with_asof_aggregates(
        requests, epoch_starts, ["room_id"], epoch=preceding_max(col("starts"))
    )

    valid_booking_seq = expr("IF(kind = 'book' AND fault IS NULL, seq, NULL)")
    availability_checks = (
        requests.filter(
            "NOT hopeless AND check_in IS NOT NULL AND check_out IS NOT NULL"
        )
        .groupBy(*_PROBE_COLUMNS)
        .agg(
            F.min(valid_booking_seq).alias("seq"),
            min_by("new_id", valid_booking_seq).alias("new_id"),
        )
    )
    unix_dates = {column: unix_date(column) for column in ("check_in", "check_out")}
    rows = union_by_name([queued_events, availability_checks]).withColumns(unix_dates)
    sort_order = ["epoch", asc_nulls_last("seq")]
    results = bounded_scan(
        rows, "room_id", sort_order, _RoomState, _process_room_events, _RESULT_SCHEMA
    )

    join_key = struct(*_PROBE_COLUMNS).alias("question")
    occupied = results.filter("taken_at IS NOT NULL").select(join_key, "taken_at")
    requests = lookup_join(
        requests.select("*", join_key), occupied, "question"
    ).withColumn(
        "reason", expr(f"IF(hopeless OR taken_at < seq, '{ROOM_UNAVAILABLE}', fault)")
    )
    rejected = results.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        "epoch AS seq", "reason AS refusal"
    )
    moves = events.filter("kind IN ('assign', 'unassign')").join(
        rejected, "seq", "left"
    )
    return requests.drop("question"), moves.withColumn(
        "reason", coalesce("reason", "refusal")
    )


def build_assignment_periods(
    stored: DataFrame, accepted_bookings: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return the ``since``/``until`` seq range of every assignment a request changes or prices."""
    stored = stored.filter("priced OR NOT lasting")
    initial = stored.selectExpr(
        *ASSIGNMENT_KEYS, "rate_applied", f"{MIN_SEQ} AS since", "lasting"
    )
    versions = union_by_name(
        [
            initial.filter("NOT lasting"),
            accepted_bookings.selectExpr(
                *ASSIGNMENT_KEYS, "rate_applied", "seq AS since"
            ),
            moves.filter(IS_ACCEPTED).selectExpr(
                *ASSIGNMENT_KEYS, "amount AS rate_applied", "seq AS since"
            ),
        ]
    )
    # The window is bounded: an assignment's versions come from its room's size-checked queue.
    until = lead("since", 1, MAX_SEQ).over(
        Window.partitionBy(*ASSIGNMENT_KEYS).orderBy("since")
    )
    changed_periods = written(
        versions.withColumn("until", until).filter("rate_applied IS NOT NULL")
    )
    static_periods = initial.filter("lasting").withColumn("until", lit(MAX_SEQ))
    return static_periods.unionByName(changed_periods).drop("lasting")


def _fan_out_to_rooms(
    changes: DataFrame, assignments: DataFrame, log: DataFrame
) -> DataFrame:
    """Copy stay changes to their rooms, avoiding a row explosion of many changes by many rooms.

    If a stay has more changes than a room has requests, an as-of lookup fetches only the latest
    change before each request instead. The skipped changes are not visible to any request.
    """
    change_counts = changes.groupBy("reservation_id").agg(count("*").alias("changes"))
    hot_stays = change_counts.filter(col("changes") > FEW_CHANGES)
    if hot_stays.isEmpty():
        return changes.join(assignments, "reservation_id")

    room_requests = log.filter("kind IN ('book', 'probe', 'assign')").select(
        "room_id", "seq"
    )
    with_counts = lookup_join(assignments, hot_stays, "reservation_id")
    with_counts = lookup_join(
        with_counts, room_requests.groupBy("room_id").count(), "room_id"
    )
    assignments = written(
        with_counts.selectExpr(
            *ASSIGNMENT_KEYS, "(changes > coalesce(count, 0)) IS TRUE AS fetches"
        )
    )
    latest_changes = with_asof_aggregates(
        assignments.filter("fetches").join(room_requests, "room_id"),
        changes.selectExpr("reservation_id", "seq", "seq AS changed_at"),
        ["reservation_id"],
        latest=preceding_max(col("changed_at")),
    )
    visible_changes = latest_changes.selectExpr(
        *ASSIGNMENT_KEYS, "latest AS seq"
    ).distinct()
    fanned_out = changes.join(
        assignments.filter("NOT fetches").select(*ASSIGNMENT_KEYS), "reservation_id"
    )
    return union_by_name(
        [fanned_out, changes.join(visible_changes, ["reservation_id", "seq"])]
    )


class _RoomState:
    """Scan state for the stays holding one room. Interval tags are (since, reservation_id)."""

    def __init__(self) -> None:
        self.holders: dict[int, tuple | None] = {}
        self.diary = IntervalIndex()

    def hold(self, stay_id: int | None, row, live: bool) -> None:
        self.release(stay_id)
        interval = (row.check_in, row.check_out, (row.seq, stay_id)) if live else None
        if interval:
            self.diary.add(*interval)
        if stay_id is not None:
            self.holders[stay_id] = interval

    def release(self, stay_id: int | None) -> None:
        if interval := self.holders.pop(stay_id, None):
            self.diary.remove(*interval)

    def taken_at(self, row) -> int | None:
        """Return the earliest seq from which another stay holds overlapping dates, or None."""
        tags = self.diary.overlapping(row.check_in, row.check_out)
        conflict_seqs = (
            since
            for since, stay_id in tags
            if stay_id is None or stay_id != row.reservation_id
        )
        return min(conflict_seqs, default=None)


def _process_room_events(room: _RoomState, rows: Iterator) -> Iterator[tuple]:
    """Yield the availability checks whose dates are occupied and the rejected assigns/unassigns."""
    for row in rows:
        stay_id = row.reservation_id
        taken_at = None
        reason = None
        if row.kind is None:
            if row.seq is not None and room.taken_at(row) is None:
                room.hold(row.new_id, row, live=True)
            taken_at = room.taken_at(row)
        elif row.kind == "unassign":
            reason = None if stay_id in room.holders else NOT_HELD
            room.release(stay_id)
        elif row.kind == "assign" and room.taken_at(row) is not None:
            reason = ROOM_UNAVAILABLE
        elif row.kind == "assign" and (stay_id in room.holders or row.amount is None):
            reason = CONSTRAINT_VIOLATION
        elif row.kind != "change" or stay_id in room.holders:
            room.hold(stay_id, row, row.live)
        if taken_at is not None or reason:
            yield row.room_id, row.epoch, row.check_in, row.check_out, stay_id, taken_at, reason

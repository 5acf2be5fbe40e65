"""Fixed-point iteration for replay: run passes until their findings match their assumptions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, when
from pyspark.sql.types import StructType

from innledger.jobs.desk import IS_ACCEPTED
from innledger.jobs.events import parse_event_requests
from innledger.jobs.intake import UNKNOWN_PARENT
from innledger.jobs.replay import common, deletes, guests, rooms, stays
from innledger.jobs.replay.common import (
    to_assumptions,
    select_assumptions,
    assign_ids_to_accepted,
)
from innledger.jobs.replay.reach import open_deletes, build_future_id_conditions
from innledger.jobs.replay.revision import (
    RecomputeScope,
    find_affected_guests,
    find_affected_rooms,
    find_affected_stays,
    find_affected_totals,
    symmetric_difference,
)
from innledger.operators.joins import flag_known, lookup_join, semi_join, union_by_name
from innledger.plans.billing import dining_charges
from innledger.session import run_concurrently
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written
from innledger.sources.stored import Stored


@dataclass(frozen=True)
class RequestBatch:
    """A batch of the request log, with derived data computed once and shared by all passes.

    ``clashing_asks`` and deletes outside ``open_deletes`` fail regardless of other outcomes, so
    the passes skip them. ``at_stake`` holds the stored rows that may block an open delete.
    """

    log: DataFrame
    guest_calls: DataFrame
    guest_queues: DataFrame
    stored_assignments: DataFrame
    unborn_stays: DataFrame
    bookings: DataFrame
    searches: DataFrame
    clashing_asks: DataFrame
    open_deletes: DataFrame
    at_stake: Hotel
    event_forms: DataFrame
    dining_charges: DataFrame


@dataclass(frozen=True)
class ReplayResult:
    """The output of one replay pass over a batch.

    Validated requests have a ``reason`` unless they were accepted. ``stays`` and ``events`` hold
    every row of the pruned tables that existed at any point, with its born_at and died_at.
    """

    calls: RequestBatch
    guest_verdicts: DataFrame
    event_calls: DataFrame
    stay_calls: DataFrame
    room_asks: DataFrame
    room_moves: DataFrame
    lives: DataFrame
    removals: DataFrame
    stays: DataFrame
    events: DataFrame
    assignments: DataFrame
    totals: DataFrame
    findings: DataFrame


@dataclass(frozen=True)
class PassDelta:
    """The previous pass's result (``earlier``) and the assumptions added or removed since."""

    earlier: ReplayResult
    disputed: DataFrame
    same_deletes: bool


def replay_until_converged(
    hotel: Hotel, pruned_hotel: Hotel, log: DataFrame
) -> ReplayResult:
    """Replay a batch to convergence. The first pass has no assumptions, so no delete succeeds in it.

    The unpruned ``hotel`` is read once, for emails and the dates of other stays in the same rooms.
    """
    full_tables = {name: hotel[name] for name in ("guest", "reservation")}
    calls = _prepare_batch(pruned_hotel.with_tables(**full_tables), pruned_hotel, log)
    assumptions = Stored(StructType.fromDDL(common.ASSUMPTIONS_SCHEMA)).read(
        hotel.spark
    )
    revision = None
    while True:
        result = _run_pass(pruned_hotel, calls, assumptions, revision)
        findings = written(result.findings)
        changed_assumptions = written(symmetric_difference(assumptions, findings))
        changed_facts = changed_assumptions.agg(collect_set("fact")).first()[0]
        if not changed_facts:
            return result
        assumptions = findings
        revision = PassDelta(
            result, changed_assumptions, common.DELETE_UNBLOCKED not in changed_facts
        )


def flag_staff_known(calls: DataFrame, removals: DataFrame) -> DataFrame:
    """Add ``staff_known``: whether the request's staff member exists as of its seq."""
    staff = removals.filter("kind = 'staff'").selectExpr(
        "entry_id AS staff_id", "removed_at"
    )
    staff_exists = expr("coalesce(seq < removed_at, false)")
    return (
        lookup_join(calls, staff, "staff_id")
        .withColumn("staff_known", staff_exists)
        .drop("removed_at")
    )


def _prepare_batch(hotel: Hotel, pruned_hotel: Hotel, log: DataFrame) -> RequestBatch:
    def prepare_guests() -> tuple[DataFrame, DataFrame]:
        requests = guests.guest_calls(log)
        return requests, guests.guest_queues(hotel, requests)

    def prepare_rooms() -> tuple[DataFrame | Hotel, ...]:
        stored = rooms.stored_assignments(hotel, log)
        future_stay_ids, room_requests, deletes_and_blockers = run_concurrently(
            hotel.spark,
            lambda: _find_future_stay_ids(hotel, log, stored),
            lambda: rooms.room_asks(hotel, log, stored),
            lambda: open_deletes(pruned_hotel, log, stored.filter("lasting")),
        )
        return stored, future_stay_ids, *room_requests, *deletes_and_blockers

    def prepare_events_and_charges() -> tuple[DataFrame, DataFrame]:
        event_requests = flag_known(
            parse_event_requests(log), hotel.halls.select("hall_id"), "hall_known"
        )
        pricing_requests = log.filter("kind IN ('check_out', 'quote')")
        orders = semi_join(hotel["dining_order"], pricing_requests, "reservation_id")
        return written(event_requests.drop("payload")), written(
            dining_charges(orders, hotel["order_item"])
        )

    parts = run_concurrently(
        hotel.spark, prepare_guests, prepare_rooms, prepare_events_and_charges
    )
    return RequestBatch(log, *(field for part in parts for field in part))


def _run_pass(
    hotel: Hotel,
    calls: RequestBatch,
    assumptions: DataFrame,
    revision: PassDelta | None,
) -> ReplayResult:
    """Run one pass, reusing guest, removal and event results if the assumed deletes are unchanged."""
    spark = hotel.spark
    previous = revision and revision.earlier
    same_deletes = revision and revision.same_deletes
    if same_deletes:
        guest_results, lives, removals = (
            previous.guest_verdicts,
            previous.lives,
            previous.removals,
        )
        changed_lifetimes = lives.filter("false")
    else:
        unblocked_deletes = select_assumptions(assumptions, common.DELETE_UNBLOCKED)
        (guest_results, lives, changed_lifetimes), removals = run_concurrently(
            spark,
            lambda: _validate_guest_requests(hotel, calls, unblocked_deletes, revision),
            lambda: written(
                deletes.get_entry_removals(hotel, calls.log, unblocked_deletes)
            ),
        )
    (stay_scope, stay_calls, room_requests, moves), event_calls = run_concurrently(
        spark,
        lambda: _validate_stay_and_room_requests(
            hotel, calls, assumptions, lives, changed_lifetimes, removals, revision
        ),
        lambda: (
            previous.event_calls
            if same_deletes
            else _validate_event_requests(hotel, calls, lives)
        ),
    )

    accepted_bookings = room_requests.filter(f"kind = 'book' AND {IS_ACCEPTED}")
    assignments = rooms.build_assignment_periods(
        calls.stored_assignments, accepted_bookings, moves
    )
    # Only guest lifetimes that end in a delete can shorten a dependent row's lifetime.
    ended_lifetimes = lives.filter(f"NOT {common.NEVER_DELETED}")

    def build_row_lifetimes(tables: Hotel) -> list[DataFrame]:
        dfs = _union_stays(tables, ended_lifetimes, accepted_bookings), _union_events(
            tables, ended_lifetimes, event_calls
        )
        return [df.drop("guest_from") for df in dfs]

    def compute_totals() -> DataFrame:
        scope = RecomputeScope()
        if previous:
            scope = find_affected_totals(
                stay_scope, previous.room_moves, moves, calls.unborn_stays
            )
        recomputed = stays.stay_totals_at(
            *map(scope.narrow, (stay_calls, assignments, calls.dining_charges))
        )
        return written(scope.splice(recomputed, previous and previous.totals))

    totals, *findings = run_concurrently(
        spark,
        compute_totals,
        lambda: deletes.find_unblocked_deletes(
            calls.at_stake,
            calls.open_deletes,
            ended_lifetimes,
            *build_row_lifetimes(calls.at_stake),
            assignments,
        ),
        lambda: _get_referenced_new_stays(calls, accepted_bookings),
        lambda: _find_room_initializations(hotel, stay_calls, assignments),
    )
    all_stays, events = build_row_lifetimes(hotel)
    overflows = totals.filter("kind = 'check_out' AND total IS NULL")
    findings.append(to_assumptions(overflows, common.TOTAL_OVERFLOWS, "reservation_id"))
    return ReplayResult(
        calls=calls,
        guest_verdicts=guest_results,
        event_calls=event_calls,
        stay_calls=stay_calls,
        room_asks=room_requests,
        room_moves=moves,
        lives=lives,
        removals=removals,
        stays=all_stays,
        events=events,
        assignments=assignments,
        totals=totals,
        findings=union_by_name(findings),
    )


def _validate_guest_requests(
    hotel: Hotel,
    calls: RequestBatch,
    unblocked_deletes: DataFrame,
    revision: PassDelta | None,
) -> list[DataFrame]:
    """Return guest request results, all lifetimes, and the lifetimes this pass added or removed."""
    scope = (
        find_affected_guests(revision.disputed, calls.guest_queues)
        if revision
        else RecomputeScope()
    )
    results = guests.judge_guest_calls(
        scope.narrow(calls.guest_queues), unblocked_deletes
    )
    lives = written(guests.build_guest_lifetimes(scope.narrow(hotel["guest"]), results))
    if not revision:
        return [results, lives, lives]
    previous = revision.earlier
    return run_concurrently(
        hotel.spark,
        lambda: written(scope.splice(results, previous.guest_verdicts)),
        lambda: written(scope.splice(lives, previous.lives)),
        lambda: written(symmetric_difference(scope.narrow(previous.lives), lives)),
    )


def _validate_stay_and_room_requests(
    hotel: Hotel,
    calls: RequestBatch,
    assumptions: DataFrame,
    lives: DataFrame,
    changed_lifetimes: DataFrame,
    removals: DataFrame,
    revision: PassDelta | None,
) -> tuple[RecomputeScope, DataFrame, DataFrame, DataFrame]:
    """Validate stay and room requests. Later passes recompute only what ``revision`` affects."""
    sellable_periods = rooms.get_sellable_periods(
        hotel, select_assumptions(assumptions, common.INITIALIZES_ROOM_STATUS), removals
    )
    bookings = calls.bookings.join(
        select_assumptions(assumptions, common.CREATES_STAY, "new_id"), "seq", "left"
    )
    referenced_bookings = bookings.filter("new_id IS NOT NULL").withColumn(
        "reservation_id", col("new_id")
    )
    new_stays = written(guests.join_current_lifetime(referenced_bookings, lives))
    previous, stay_scope, room_scope = None, RecomputeScope(), RecomputeScope()
    if revision:
        previous = revision.earlier
        stay_scope, room_scope = _get_recompute_scopes(
            hotel, calls, changed_lifetimes, new_stays, revision.disputed
        )

    def process_stay_requests() -> tuple[DataFrame, DataFrame]:
        known_stays = stay_scope.narrow(_union_stays(hotel, lives, new_stays))
        overflows = select_assumptions(assumptions, common.TOTAL_OVERFLOWS)
        validated = stays.judge_stay_calls(
            stay_scope.narrow(calls.log), known_stays, overflows
        )
        validated = written(
            stay_scope.splice(validated, previous and previous.stay_calls)
        )
        log, stored = map(room_scope.narrow, (calls.log, calls.stored_assignments))
        events = rooms.build_room_events(
            log, stored, validated, new_stays, sellable_periods
        )
        return validated, written(room_scope.narrow(events))

    def prevalidate_requests() -> DataFrame:
        # Searches have no guest or staff id, so they skip those joins to avoid null-key skew.
        with_lifetimes = guests.join_current_lifetime(
            room_scope.narrow(bookings), lives
        )
        requests = union_by_name(
            [
                flag_staff_known(with_lifetimes, removals),
                room_scope.narrow(calls.searches),
            ]
        )
        return written(rooms.prevalidate_room_requests(requests, sellable_periods))

    (stay_calls, events), prevalidated = run_concurrently(
        hotel.spark, process_stay_requests, prevalidate_requests
    )
    room_results, moves = rooms.judge_rooms(prevalidated, events)
    room_results = room_scope.splice(room_results, previous and previous.room_asks)
    return (
        stay_scope,
        stay_calls,
        *run_concurrently(
            hotel.spark,
            lambda: assign_ids_to_accepted(
                hotel, room_results, "reservation", only="kind = 'book'"
            ),
            lambda: written(room_scope.splice(moves, previous and previous.room_moves)),
        ),
    )


def _get_recompute_scopes(
    hotel: Hotel,
    calls: RequestBatch,
    changed_lifetimes: DataFrame,
    new_stays: DataFrame,
    changed_assumptions: DataFrame,
) -> tuple[RecomputeScope, RecomputeScope]:
    stay_scope = find_affected_stays(
        changed_assumptions,
        changed_lifetimes,
        union_by_name([hotel["reservation"], new_stays]),
    )
    sources = (calls.stored_assignments, new_stays, calls.log.filter("kind = 'assign'"))
    candidate_assignments = stay_scope.narrow(
        union_by_name(df.select("reservation_id", "room_id") for df in sources)
    )
    return stay_scope, find_affected_rooms(
        changed_assumptions,
        changed_lifetimes,
        hotel["room"],
        calls.bookings,
        candidate_assignments,
    )


def _validate_event_requests(
    hotel: Hotel, calls: RequestBatch, lives: DataFrame
) -> DataFrame:
    orphan_reason = when(expr("died_at IS NULL OR NOT hall_known"), UNKNOWN_PARENT)
    validated = guests.join_current_lifetime(calls.event_forms, lives).withColumn(
        "reason", coalesce("reason", orphan_reason)
    )
    return assign_ids_to_accepted(hotel, validated, "hall_event")


def _union_stays(hotel: Hotel, lives: DataFrame, bookings: DataFrame) -> DataFrame:
    stored = guests.join_first_lifetime(hotel["reservation"].drop("num_nights"), lives)
    new_stays = bookings.selectExpr(
        "*",
        "check_in AS check_in_date",
        "check_out AS check_out_date",
        "'Confirmed' AS status",
    )
    return stored.unionByName(new_stays.select(*stored.columns))


def _union_events(hotel: Hotel, lives: DataFrame, event_calls: DataFrame) -> DataFrame:
    stored = guests.join_first_lifetime(hotel["hall_event"], lives)
    return stored.unionByName(event_calls.filter(IS_ACCEPTED).select(*stored.columns))


def _find_future_stay_ids(hotel: Hotel, *sources: DataFrame) -> DataFrame:
    """Return the reservation ids that ``sources`` reference but that have not been allocated yet."""
    is_future_stay, _ = build_future_id_conditions(hotel[common.COUNTER_TABLE])
    referenced_ids = union_by_name(df.select("reservation_id") for df in sources)
    return written(referenced_ids.filter(is_future_stay).distinct())


def _get_referenced_new_stays(
    calls: RequestBatch, accepted_bookings: DataFrame
) -> DataFrame:
    """Return assumptions for new stays whose id a request or stored assignment references.

    The ids of other new stays cannot affect any request.
    """
    referenced_bookings = accepted_bookings.join(
        calls.unborn_stays, "reservation_id", "left_semi"
    )
    return written(
        to_assumptions(referenced_bookings, common.CREATES_STAY, "reservation_id")
    )


def _find_room_initializations(
    hotel: Hotel, stay_calls: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Find the first check-out from each room with a null status, which sets it to Available."""
    check_outs = stay_calls.filter(f"kind = 'check_out' AND {IS_ACCEPTED}").select(
        "reservation_id", "seq"
    )
    first_check_outs = (
        assignments.join(hotel["room"].filter("status IS NULL"), "room_id")
        .join(check_outs, "reservation_id")
        .filter("since < seq AND seq < until")
        .groupBy("room_id")
        .agg(F.min("seq").alias("seq"))
    )
    return written(
        to_assumptions(first_check_outs, common.INITIALIZES_ROOM_STATUS, "room_id")
    )

"""Ordered evaluation of moves that add or remove room assignments."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, unix_date, when

from innledger.operators.diary import IntervalIndex
from innledger.operators.intervals import flag_conflicts
from innledger.operators.joins import flag_known, semi_join, anti_join, union_by_name
from innledger.operators.ordering import running_count, with_running
from innledger.operators.scan import scan_groups
from innledger.session import get_max_rows_per_task
from innledger.sources.scratch import written

ASSIGNMENT_KEYS = ("reservation_id", "room_id")

ADDED = "added"
REMOVED = "removed"
NOT_HELD = "not_held"
ROOM_UNAVAILABLE = "room_unavailable"
CONSTRAINT_VIOLATION = "constraint_violation"


def evaluate_moves(moves: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each move, keyed by ``seq``.

    ``assignments`` holds the initial (reservation_id, room_id) pairs, with the stay's check_in and
    check_out (null if the stay is unknown) and a ``live`` flag. ``moves`` has the same columns plus
    ``adds`` (false for a removal) and ``valid`` (false rejects an addition even if the room is free).

    A removal can free dates for any later addition, so each room's moves must be replayed in order.
    A task processes a bounded chunk of a room's moves. Between chunks, pending moves whose outcome
    is already determined are resolved in parallel, which drains a busy room's backlog as soon as
    the room is fully booked.
    """
    max_rows = get_max_rows_per_task(moves.sparkSession)
    outcomes = []
    while (
        not moves.groupBy("room_id").count().filter(col("count") > max_rows).isEmpty()
    ):
        numbered = written(
            with_running(moves, ["room_id"], ["seq"], place=running_count())
        )
        chunk = numbered.filter(col("place") <= max_rows).drop("place")
        outcomes.append(written(_replay_moves_by_room(chunk, assignments)))
        assignments = written(
            _apply_moves(assignments, chunk.join(outcomes[-1], "seq"))
        )

        pending = numbered.filter(col("place") > max_rows).drop("place")
        pending = written(_resolve_independent_moves(pending, assignments))
        outcomes.append(pending.filter("outcome IS NOT NULL").select("seq", "outcome"))
        moves = pending.filter("outcome IS NULL").drop("outcome")
        assignments = semi_join(assignments, moves, "room_id")
    return union_by_name([*outcomes, _replay_moves_by_room(moves, assignments)])


def get_last_successful_moves(evaluated_moves: DataFrame, *columns: str) -> DataFrame:
    """Return the outcome and ``columns`` of each assignment's last successful move (final state)."""
    last_move = max_by(struct("outcome", *columns), "seq")
    successful_moves = evaluated_moves.filter(col("outcome").isin(ADDED, REMOVED))
    return (
        successful_moves.groupBy(*ASSIGNMENT_KEYS)
        .agg(last_move.alias("move"))
        .select("move.*")
    )


def _apply_moves(assignments: DataFrame, evaluated_moves: DataFrame) -> DataFrame:
    last_moves = get_last_successful_moves(evaluated_moves, *assignments.columns)
    unchanged = assignments.join(last_moves, list(ASSIGNMENT_KEYS), "left_anti")
    return unchanged.unionByName(
        last_moves.filter(col("outcome") == ADDED).drop("outcome")
    )


def _flag_permanent_conflicts(moves: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``clashes``: whether the move conflicts with a hold that none of ``moves`` removes."""
    permanent_holds = anti_join(
        assignments.filter("live"), moves.filter("NOT adds"), *ASSIGNMENT_KEYS
    )
    return flag_conflicts(moves, permanent_holds)


def _resolve_independent_moves(moves: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``outcome`` for moves that no other move can affect, and null for the rest."""
    flagged = _flag_permanent_conflicts(moves, assignments)
    candidate_adds = flagged.filter("adds AND valid AND NOT clashes")
    possible_keys = (
        assignments.select(*ASSIGNMENT_KEYS)
        .unionByName(candidate_adds.select(*ASSIGNMENT_KEYS))
        .distinct()
    )
    outcome = when(expr("adds AND clashes"), ROOM_UNAVAILABLE).when(
        expr("NOT adds AND NOT possible"), NOT_HELD
    )
    flagged = flag_known(flagged, possible_keys, "possible")
    return flagged.select(*moves.columns, outcome.alias("outcome"))


def _replay_moves_by_room(moves: DataFrame, assignments: DataFrame) -> DataFrame:
    initial_assignments = semi_join(assignments, moves, *ASSIGNMENT_KEYS)
    rows = union_by_name(
        [_flag_permanent_conflicts(moves, assignments), initial_assignments]
    ).withColumns(
        {date_col: unix_date(date_col) for date_col in ("check_in", "check_out")}
    )
    return scan_groups(
        rows, ["room_id"], ["seq"], _replay_room_moves, "seq bigint, outcome string"
    )


def _replay_room_moves(rows: Iterator) -> Iterator[tuple[int, str]]:
    """Replay one room's moves in order, yielding (seq, outcome).

    Rows with a null ``seq`` come first. They are the initial assignments that the moves reference.
    """
    assigned_ids: set[int] = set()
    live_holds = IntervalIndex()

    def record_assignment(row) -> None:
        assigned_ids.add(row.reservation_id)
        if row.live:
            live_holds.add(row.check_in, row.check_out, row.reservation_id)

    def try_remove(row) -> str:
        if row.reservation_id not in assigned_ids:
            return NOT_HELD
        assigned_ids.remove(row.reservation_id)
        if row.live:
            live_holds.remove(row.check_in, row.check_out, row.reservation_id)
        return REMOVED

    def try_add(row) -> str:
        overlapping_ids = live_holds.overlapping(row.check_in, row.check_out)
        if row.clashes or any(
            other_id != row.reservation_id for other_id in overlapping_ids
        ):
            return ROOM_UNAVAILABLE
        if not row.valid or row.reservation_id in assigned_ids:
            return CONSTRAINT_VIOLATION
        record_assignment(row)
        return ADDED

    for row in rows:
        if row.seq is None:
            record_assignment(row)
        else:
            yield row.seq, try_add(row) if row.adds else try_remove(row)

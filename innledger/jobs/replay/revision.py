"""Find the guests, stays and rooms to recompute, given the changes since the previous pass."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from innledger.jobs.replay import common
from innledger.jobs.replay.common import select_assumptions
from innledger.operators.joins import lookup_join, semi_join, union_by_name
from innledger.sources.scratch import written


class RecomputeScope(NamedTuple):
    """The distinct ``keys`` to recompute. ``None`` means a full recompute."""

    keys: DataFrame | None = None

    def narrow(self, df: DataFrame) -> DataFrame:
        if self.keys is None:
            return df
        return lookup_join(df, self.keys, self.keys.columns, "left_semi")

    def splice(self, recomputed: DataFrame, previous: DataFrame | None) -> DataFrame:
        """Union the ``recomputed`` rows with the ``previous`` rows whose keys are out of scope."""
        if self.keys is None:
            return recomputed
        return union_by_name(
            [
                recomputed,
                lookup_join(previous, self.keys, self.keys.columns, "left_anti"),
            ]
        )


def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Each input must be free of duplicates."""
    combined = before.unionByName(after)
    return combined.groupBy(*combined.columns).count().filter("count = 1").drop("count")


def find_affected_guests(
    changed_assumptions: DataFrame, queues: DataFrame
) -> RecomputeScope:
    """Find the guests of every group whose queue has a delete in ``changed_assumptions``."""
    deletes = semi_join(
        queues.dropna(subset="seq"),
        select_assumptions(changed_assumptions, common.DELETE_UNBLOCKED),
        "seq",
    )
    return _build_scope("customer_id", semi_join(queues, deletes, "family"))


def find_affected_totals(
    stay_scope: RecomputeScope,
    previous_moves: DataFrame,
    current_moves: DataFrame,
    future_stay_ids: DataFrame,
) -> RecomputeScope:
    """Extend ``stay_scope`` with stays whose room move results changed and stays not yet booked."""
    move_results = (
        df.select("reservation_id", "seq", "reason")
        for df in (previous_moves, current_moves)
    )
    return _build_scope(
        "reservation_id",
        stay_scope.keys,
        symmetric_difference(*move_results),
        future_stay_ids,
    )


def find_affected_stays(
    changed_assumptions: DataFrame, changed_lifetimes: DataFrame, stays: DataFrame
) -> RecomputeScope:
    """Find the stays that ``changed_assumptions`` reference or whose guest's lifetime changed."""
    stay_assumptions = changed_assumptions.filter(
        col("fact").isin(common.CREATES_STAY, common.TOTAL_OVERFLOWS)
    )
    guest_stays = semi_join(stays, changed_lifetimes, "customer_id")
    return _build_scope(
        "reservation_id",
        stay_assumptions.selectExpr("id AS reservation_id"),
        guest_stays,
    )


def find_affected_rooms(
    changed_assumptions: DataFrame,
    changed_lifetimes: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    candidate_assignments: DataFrame,
) -> RecomputeScope:
    """Find the rooms whose queue may differ from the previous pass.

    A room is affected if its sellable period changed, if a change touches the id, guest or staff
    member of one of its bookings, or if it is in the ``candidate_assignments`` of an affected stay.
    """
    return _build_scope(
        "room_id",
        select_assumptions(
            changed_assumptions, common.INITIALIZES_ROOM_STATUS, "room_id"
        ),
        semi_join(
            rooms,
            select_assumptions(
                changed_assumptions, common.DELETE_UNBLOCKED, "room_type_id"
            ),
            "room_type_id",
        ),
        semi_join(
            bookings,
            select_assumptions(changed_assumptions, common.CREATES_STAY),
            "seq",
        ),
        semi_join(
            bookings,
            select_assumptions(
                changed_assumptions, common.DELETE_UNBLOCKED, "staff_id"
            ),
            "staff_id",
        ),
        semi_join(bookings, changed_lifetimes, "customer_id"),
        candidate_assignments,
    )


def _build_scope(key: str, *sources: DataFrame) -> RecomputeScope:
    return RecomputeScope(
        written(union_by_name(df.select(key) for df in sources).distinct())
    )

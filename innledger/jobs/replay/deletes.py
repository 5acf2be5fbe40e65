"""Check whether a referencing row blocks each replayed delete at the time it is requested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from innledger.jobs.replay.common import (
    MAX_SEQ,
    MIN_SEQ,
    DELETE_UNBLOCKED,
    to_assumptions,
)
from innledger.jobs.replay.guests import join_first_lifetime
from innledger.operators.joins import lookup_join, semi_join, union_by_name
from innledger.operators.ordering import preceding_max, with_asof_aggregates
from innledger.sources.hotel import Hotel

_UNBOUNDED_INTERVAL = (f"{MIN_SEQ} AS since", f"{MAX_SEQ} AS until")
_LIFETIME_INTERVAL = ("born_at AS since", "died_at AS until")
_STAY_TARGET = ("true AS is_stay", "reservation_id AS target")
_EVENT_TARGET = ("false AS is_stay", "event_id AS target")


def select_delete_requests(log: DataFrame) -> DataFrame:
    """Return the delete requests as (seq, kind, id), where kind is guest, staff or room_type."""
    target_expr = (
        "CASE kind WHEN 'drop_guest' THEN named_struct('kind', 'guest', 'id', customer_id)"
        " WHEN 'drop_staff' THEN named_struct('kind', 'staff', 'id', staff_id)"
        " ELSE named_struct('kind', 'room_type', 'id', entry_id) END AS target"
    )
    deletes = log.filter("kind IN ('drop_guest', 'drop_staff', 'drop_type')")
    return deletes.selectExpr("seq", target_expr).select("seq", "target.*")


def get_entry_removals(hotel: Hotel, log: DataFrame, unblocked: DataFrame) -> DataFrame:
    """Return each master_list entry with ``removed_at``: its first unblocked delete, or MAX_SEQ."""
    first_deletes = (
        select_delete_requests(log)
        .join(unblocked, "seq", "left_semi")
        .groupBy(col("id").alias("entry_id"), "kind")
        .agg(F.min("seq").alias("removed_at"))
    )
    entries = hotel["master_list"].join(first_deletes, ["entry_id", "kind"], "left")
    removed_at = coalesce("removed_at", lit(MAX_SEQ))
    return entries.select("entry_id", "kind", removed_at.alias("removed_at"))


def find_unblocked_deletes(
    hotel: Hotel,
    deletes: DataFrame,
    guest_lifetimes: DataFrame,
    stays: DataFrame,
    events: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Return, as assumptions, the deletes outside every interval in which a row blocks them."""
    guest_intervals = _get_guest_blocking_intervals(
        hotel, guest_lifetimes, stays, events, assignments, deletes
    )
    staff_intervals = union_by_name(
        [
            stays.selectExpr("staff_id AS id", *_LIFETIME_INTERVAL),
            hotel["dining_order"].selectExpr("staff_id AS id", *_UNBOUNDED_INTERVAL),
        ]
    )
    room_type_intervals = assignments.join(hotel["room"], "room_id").withColumnRenamed(
        "room_type_id", "id"
    )
    intervals_by_kind = {
        "guest": guest_intervals,
        "staff": staff_intervals,
        "room_type": room_type_intervals,
    }
    intervals = (
        union_by_name(
            df.selectExpr(f"'{kind}' AS kind", "id", "since AS seq", "until")
            for kind, df in intervals_by_kind.items()
        )
        .groupBy("kind", "id", "seq")
        .agg(F.max("until").alias("until"))
    )
    with_last_end = with_asof_aggregates(
        deletes, intervals, ["kind", "id"], last_end=preceding_max(col("until"))
    )
    # An interval ending at the delete's own seq still blocks: assuming that delete truncated it.
    unblocked = with_last_end.filter("last_end IS NULL OR last_end < seq")
    return to_assumptions(unblocked, DELETE_UNBLOCKED, "id")


def _get_guest_blocking_intervals(
    hotel: Hotel,
    guest_lifetimes: DataFrame,
    stays: DataFrame,
    events: DataFrame,
    assignments: DataFrame,
    deletes: DataFrame,
) -> DataFrame:
    """Return the intervals when a row outside a guest's delete cascade references their stay or event."""
    owner_columns = ("customer_id AS id", "born_at", "died_at")
    stays_and_events = stays.selectExpr(*_STAY_TARGET, *owner_columns).union(
        events.selectExpr(*_EVENT_TARGET, *owner_columns)
    )
    cascade_targets = semi_join(
        stays_and_events, deletes.filter("kind = 'guest'"), "id"
    )

    guest_owned_references = union_by_name(
        hotel[name].selectExpr(*target, "customer_id")
        for name, target in (
            ("invoice", _STAY_TARGET),
            ("invoice", _EVENT_TARGET),
            ("guest_feedback", _STAY_TARGET),
        )
    )
    references = [
        assignments.selectExpr(*_STAY_TARGET, "since", "until"),
        hotel["dining_order"].selectExpr(*_STAY_TARGET, *_UNBOUNDED_INTERVAL),
        join_first_lifetime(guest_owned_references, guest_lifetimes).selectExpr(
            "is_stay", "target", "customer_id AS author", *_LIFETIME_INTERVAL
        ),
    ]
    return (
        lookup_join(
            union_by_name(references), cascade_targets, ["is_stay", "target"], "inner"
        )
        .filter("author IS DISTINCT FROM id")
        .selectExpr(
            "id", "greatest(since, born_at) AS since", "least(until, died_at) AS until"
        )
    )

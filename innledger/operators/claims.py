"""Resolve claims on a room's dates in order, where only accepted claims block later ones."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lead,
    min_by,
    unix_date,
    when,
)

from innledger.operators.diary import IntervalIndex
from innledger.operators.intervals import SPAN_COLUMNS, flag_conflicts
from innledger.operators.joins import lookup_join
from innledger.operators.scan import scan_groups
from innledger.sources.scratch import checkpoint_dataframe

_OCCUPIED_SPAN_SCHEMA = (
    "room_id bigint, check_in date, check_out date, taken_at bigint, taken_by bigint"
)


def flag_blocked_claims(claims: DataFrame, holds: DataFrame) -> DataFrame:
    """Add ``blocked``: whether another stay holds the room on those dates when the claim is processed.

    Claims have a unique ``seq``, the same columns as a hold (reservation_id may be null) and
    ``takes``, which is true if the claim creates a new hold when it is not blocked.

    Holds are never released here, so only the first claim on a span can change availability. The
    sequential step therefore processes each distinct span once, however many claims target the
    room, and its results are joined back to the claims.
    """
    claims = checkpoint_dataframe(claims)
    # Most claims are for future dates, so this bound filters out past holds at scan time.
    min_check_in = claims.agg(F.min("check_in")).scalar()
    claims = flag_conflicts(claims, holds.filter(col("check_out") > min_check_in))
    hold_seq = when(col("takes"), col("seq"))
    spans = (
        claims.filter(
            " AND ".join(
                ["NOT clashes", *(f"{name} IS NOT NULL" for name in SPAN_COLUMNS)]
            )
        )
        .groupBy(*SPAN_COLUMNS)
        .agg(
            F.min(hold_seq).alias("seq"),
            min_by("reservation_id", hold_seq).alias("reservation_id"),
        )
    )
    has_earlier_claim = "taken_at < seq AND coalesce(taken_by <> reservation_id, true)"
    return (
        lookup_join(claims, _find_occupied_spans(spans), SPAN_COLUMNS)
        .withColumn("blocked", expr(f"clashes OR coalesce({has_earlier_claim}, false)"))
        .drop("clashes", "taken_at", "taken_by")
    )


def _find_occupied_spans(spans: DataFrame) -> DataFrame:
    """Assign each non-overlapping span to its first claim and resolve only the rest sequentially."""
    room_window = Window.partitionBy("room_id").orderBy("check_in", "check_out")
    prev_max_end = F.max("check_out").over(
        room_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead("check_in").over(room_window)
    has_overlap = (prev_max_end > col("check_in")) | (next_start < col("check_out"))
    spans = spans.withColumn("contested", has_overlap.eqNullSafe(True))

    non_overlapping = spans.filter("NOT contested AND check_in < check_out").selectExpr(
        *SPAN_COLUMNS, "seq AS taken_at", "reservation_id AS taken_by"
    )
    epoch_day_cols = {name: unix_date(name) for name in ("check_in", "check_out")}
    overlapping = (
        spans.filter("contested").drop("contested").withColumns(epoch_day_cols)
    )
    resolved = scan_groups(
        overlapping,
        ["room_id"],
        [asc_nulls_last("seq")],
        _resolve_room_claims,
        _OCCUPIED_SPAN_SCHEMA,
    )
    return non_overlapping.unionByName(resolved)


def _resolve_room_claims(spans: Iterator) -> Iterator[tuple]:
    """For each of a room's spans, yield the earliest accepted claim that overlaps it, if any."""
    accepted = IntervalIndex()
    for span in spans:
        interval = span.check_in, span.check_out
        if span.seq is not None and not any(accepted.overlapping(*interval)):
            accepted.add(*interval, (span.seq, span.reservation_id))
        if earliest_claim := min(accepted.overlapping(*interval), default=None):
            yield span.room_id, *interval, *earliest_claim

"""Date range operations that avoid a quadratic self-join per room.

A *hold* is a row (room_id, reservation_id, check_in, check_out). Two ranges *overlap* if each
starts before the other ends. The same predicate applies to empty and reversed ranges.

A common first step is to deduplicate rows into *spans*, their distinct date pairs. The number of
spans per room is bounded by the calendar, regardless of the room's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, max_by, struct

from innledger.operators.joins import lookup_join, union_by_name

SPAN_COLUMNS = ("room_id", "check_in", "check_out")

# True if another hold overlaps the row. Requires the columns from ``get_latest_hold_ends``.
CONFLICT_CONDITION = (
    "IF(latest_holder = reservation_id, second_end, latest_end) > check_in"
)

# Sentinel dates for open-ended ranges.
DISTANT_PAST = f"date_from_unix_date({-(2**30)})"
DISTANT_FUTURE = f"date_from_unix_date({2**30})"

# Range joins bucket dates into 8-day bins, modulo 64 bins.
_CELL_BITS = 3
_CELLS = 64


def overlaps(a: str, b: str) -> Column:
    """Return a predicate for whether the ranges in two structs or aliased DataFrames overlap."""
    return expr(f"{a}.check_in < {b}.check_out AND {b}.check_in < {a}.check_out")


def flag_conflicts(
    requests: DataFrame, holds: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add ``clashes``: whether the request overlaps a hold with a different reservation_id.

    If one plan checks several sets of requests, pass their union as ``among`` in each call.
    Adaptive execution can then share a single sweep over the holds.
    """
    hold_ends = get_latest_hold_ends(requests if among is None else among, holds)
    joined = lookup_join(requests, hold_ends, ["room_id", "check_out"])
    return joined.selectExpr(
        *requests.columns, f"coalesce({CONFLICT_CONDITION}, false) AS clashes"
    )


def get_latest_hold_ends(departures: DataFrame, holds: DataFrame) -> DataFrame:
    """Return, per distinct (room_id, check_out), the latest ends of holds starting before that day.

    The hold that ends last (``latest_end``, ``latest_holder``) determines whether a stay conflicts.
    If that hold belongs to the stay itself, the second-latest end (``second_end``) is used instead.
    A single sweep over each room's spans computes both.
    """
    arrivals = holds.selectExpr(
        "room_id", "check_in AS day", "check_out AS ends", "reservation_id"
    )
    events = (
        union_by_name(
            [arrivals, departures.selectExpr("room_id", "check_out AS day").dropna()]
        )
        .groupBy("room_id", "day", "ends")
        .agg(
            F.min("reservation_id").alias("holder"),
            count("reservation_id").alias("holders"),
        )
    )
    # Departures have a null ``ends`` and sort first, so their frame excludes same-day arrivals.
    room_window = Window.partitionBy("room_id").orderBy("day", "ends")
    preceding_window = room_window.rowsBetween(Window.unboundedPreceding, -1)
    second_end_candidate = expr(
        "CASE WHEN holders > 1 OR ends <= latest_end THEN ends WHEN holders = 1 THEN latest_end END"
    )
    return (
        events.withColumns(
            {
                "latest_end": F.max("ends").over(preceding_window),
                "latest_holder": max_by("holder", "ends").over(preceding_window),
            }
        )
        .withColumn("second_end", F.max(second_end_candidate).over(preceding_window))
        .filter("holders = 0")
        .selectExpr(
            "room_id", "day AS check_out", "latest_end", "latest_holder", "second_end"
        )
    )


def join_days_to_ranges(
    points: DataFrame,
    day: str,
    ranges: DataFrame,
    first_day: str,
    last_day: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each point to the ranges with equal ``keys`` and ``first_day <= day <= last_day``.

    ``day``, ``first_day`` and ``last_day`` are SQL date expressions. The range join runs as an
    equi-join on date bins, which spreads a hot key over many tasks. Each point maps to one bin,
    shared with nearby dates and with dates a multiple of ``_CELLS`` bins away. Even an open-ended
    range explodes into at most ``_CELLS`` bins.
    """
    day_bin, first_bin, last_bin = (
        f"shiftright(unix_date({date}), {_CELL_BITS})"
        for date in (day, first_day, last_day)
    )
    covered_bins = (
        f"sequence({first_bin}, least({last_bin}, {first_bin} + {_CELLS - 1}))"
    )
    binned_ranges = (
        ranges.filter(f"{first_day} <= {last_day}")
        .withColumn("_cell", explode(expr(covered_bins)))
        .withColumn("_cell", expr(f"pmod(_cell, {_CELLS})"))
    )
    return (
        points.withColumn("_cell", expr(f"pmod({day_bin}, {_CELLS})"))
        .join(binned_ranges, [*keys, "_cell"])
        .filter(f"{day} BETWEEN {first_day} AND {last_day}")
        .drop("_cell")
    )


def find_overlapping_pairs(
    ranges: DataFrame, keys: Sequence[str], tiebreaker_col: str
) -> DataFrame:
    """Return each overlapping pair with equal keys once, as ``keys`` and structs ``a`` and ``b``.

    When two ranges overlap, the later one (``b``) starts inside the other, so the cost scales with
    the number of overlaps rather than quadratically with the rows per key. ``tiebreaker_col``
    distinguishes ranges with the same key and start date.
    """
    range_struct = struct(*(name for name in ranges.columns if name not in keys))
    earlier, later = (ranges.select(*keys, range_struct.alias(side)) for side in "ab")
    candidates = join_days_to_ranges(
        later, "b.check_in", earlier, "a.check_in", "a.check_out - 1", keys
    )
    is_ordered = expr(
        f"a.check_in < b.check_in OR a.{tiebreaker_col} < b.{tiebreaker_col}"
    )
    return candidates.filter(overlaps("a", "b") & is_ordered)


def find_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each distinct span with every span it overlaps, including itself, as ``other``."""
    self_pairs = spans.filter("check_in < check_out").select(
        *keys,
        "check_in",
        "check_out",
        struct(*(name for name in spans.columns if name not in keys)).alias("other"),
    )
    symmetric_pairs = find_overlapping_pairs(spans, keys, "check_out").selectExpr(
        *keys,
        "inline(array(struct(a.check_in, a.check_out, b AS other),"
        " struct(b.check_in, b.check_out, a AS other)))",
    )
    return self_pairs.unionByName(symmetric_pairs)


def free_periods(
    rooms: DataFrame,
    holds: DataFrame,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Return each room's columns with its gaps between holds, ``free_from`` to ``free_until``.

    Without ``start`` and ``end`` the outer gaps are open-ended. A stay is conflict-free if
    and only if exactly one gap has ``free_from <= check_in`` and
    ``ends_after < check_out <= free_until``. ``ends_after`` is later than ``free_from`` only
    after a hold with reversed dates.
    """
    start = expr(DISTANT_PAST) if start is None else start
    end = expr(DISTANT_FUTURE) if end is None else end
    holds_in_range = holds.filter(
        (col("check_in") < end) & (col("check_out") > start)
    ).select(*SPAN_COLUMNS)
    end_sentinels = rooms.select(
        "room_id", end.alias("check_in"), end.alias("check_out")
    )
    arrivals = (
        holds_in_range.unionByName(end_sentinels)
        .groupBy("room_id", "check_in")
        .agg(F.max("check_out").alias("check_out"))
    )

    room_window = Window.partitionBy("room_id").orderBy("check_in")
    preceding_window = room_window.rowsBetween(Window.unboundedPreceding, -1)
    free_from = greatest(start, F.max("check_out").over(preceding_window))
    gaps = arrivals.select(
        "room_id",
        free_from.alias("free_from"),
        greatest(free_from, F.max("check_in").over(preceding_window)).alias(
            "ends_after"
        ),
        col("check_in").alias("free_until"),
    )
    return gaps.filter("free_from < free_until").join(rooms, "room_id")

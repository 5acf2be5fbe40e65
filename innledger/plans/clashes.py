"""Detect double bookings, group them into cases, and propose replacement rooms."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    size,
    sort_array,
)

from innledger.operators.allocation import allocate_rooms
from innledger.operators.components import connected_components
from innledger.operators.intervals import (
    CONFLICT_CONDITION,
    SPAN_COLUMNS,
    free_periods,
    get_latest_hold_ends,
    find_overlapping_pairs,
    find_overlapping_spans,
)
from innledger.operators.joins import lookup_join, semi_join, union_by_name
from innledger.plans.availability import holds, sellable_rooms
from innledger.session import run_concurrently
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written

# Stays with conflicts in more rooms than this have too many room subsets to enumerate.
_MAX_SUBSET_ROOMS = 5
# Stays with conflicts in the same rooms on the same dates overlap the same set of stays, so they
# form an equivalence class.
_CLASS_KEYS = ("rooms", "check_in", "check_out")


def double_bookings(hotel: Hotel) -> DataFrame:
    """Return each pair of overlapping non-cancelled stays once per shared room, lower id first."""
    pairs = find_overlapping_pairs(
        holds(hotel).drop("rate_applied"), ["room_id"], "reservation_id"
    )
    return pairs.selectExpr(
        "room_id", "least(a, b) AS a", "greatest(a, b) AS b"
    ).selectExpr(
        "a.reservation_id AS booking_a",
        "b.reservation_id AS booking_b",
        "room_id",
        "a.check_in AS a_in",
        "a.check_out AS a_out",
        "b.check_in AS b_in",
        "b.check_out AS b_out",
    )


def double_booking_groups(hotel: Hotel) -> DataFrame:
    """Return each double-booked stay with its case, a connected component of the conflict graph.

    ``clashes_with`` counts the distinct stays it conflicts with directly. Cases and counts are both
    computed without enumerating conflicting pairs, which grow quadratically in an overbooked room.
    """
    held = holds(hotel).drop("rate_applied")
    with_latest_ends = lookup_join(
        held, get_latest_hold_ends(held, held), ["room_id", "check_out"]
    )
    conflicting_holds = written(
        with_latest_ends.filter(CONFLICT_CONDITION).select(
            *held.columns, "latest_holder"
        )
    )

    # Add an edge from each hold to the overlapping hold that ends last. Every hold in a chain of
    # overlaps then has a path to the chain's last hold, so the whole chain is connected.
    edges = conflicting_holds.selectExpr("reservation_id AS a", "latest_holder AS b")
    components, conflict_counts = run_concurrently(
        hotel.spark,
        lambda: connected_components(edges),
        lambda: written(_count_conflicts(conflicting_holds)),
    )
    return components.selectExpr(
        "node AS reservation_id", "component AS case_id", "component_size AS case_size"
    ).join(conflict_counts, "reservation_id")


def rehouse_double_bookings(hotel: Hotel, today: date) -> DataFrame:
    """Propose a ``new_room_id`` of the same type for each current or future hold that must move.

    A hold must move if it overlaps one with a lower reservation_id in the same room. Proposals
    never conflict with existing holds or with each other, and are null only if no room is free.
    """
    active_holds = written(
        holds(hotel)
        .filter(col("check_out") > greatest("check_in", lit(today)))
        .join(hotel["room"].select("room_id", "room_type_id"), "room_id")
        .drop("rate_applied")
    )
    min_overlapping_ids = (
        find_overlapping_spans(_get_distinct_spans(active_holds), ["room_id"])
        .groupBy(*SPAN_COLUMNS)
        .agg(F.min("other.first_id").alias("first_id"))
    )
    displaced_holds = lookup_join(
        active_holds, min_overlapping_ids, SPAN_COLUMNS, "inner"
    ).filter("first_id < reservation_id")
    available_periods = free_periods(
        sellable_rooms(hotel, "room_type_id"), active_holds
    )
    proposals = allocate_rooms(displaced_holds, available_periods, "room_type_id")
    return proposals.select("reservation_id", "room_id", "new_room_id")


def _get_distinct_spans(held: DataFrame) -> DataFrame:
    return held.groupBy(*SPAN_COLUMNS).agg(F.min("reservation_id").alias("first_id"))


def _count_conflicts(conflicting_holds: DataFrame) -> DataFrame:
    stays = conflicting_holds.groupBy("reservation_id", "check_in", "check_out").agg(
        sort_array(collect_list("room_id")).alias("rooms")
    )
    classes = written(
        stays.groupBy(*_CLASS_KEYS).agg(
            F.min("reservation_id").alias("class_id"), count("*").alias("members")
        )
    )
    narrow_classes = classes.filter(size("rooms") <= _MAX_SUBSET_ROOMS)
    partial_counts = union_by_name(
        [_count_by_room_subsets(narrow_classes), _count_with_wide_classes(classes)]
    )
    overlap_counts = (
        partial_counts.groupBy("class_id")
        .agg(F.sum("stays").alias("stays"))
        .join(classes, "class_id")
    )
    return lookup_join(stays, overlap_counts, _CLASS_KEYS, "inner").selectExpr(
        "reservation_id", "stays - IF(check_in < check_out, 1, 0) AS clashes_with"
    )


def _count_by_room_subsets(classes: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms that sum to the number of distinct stays a class overlaps.

    For example, a stay sharing two rooms is added once per room and subtracted once for the pair.
    """
    subsets = classes.withColumn(
        "mask", expr("explode(sequence(1, shiftleft(1, size(rooms)) - 1))")
    ).withColumn(
        "rooms", expr("filter(rooms, (room, place) -> getbit(mask, place) = 1)")
    )
    spans = subsets.groupBy(*_CLASS_KEYS).agg(F.sum("members").alias("members"))
    overlap_counts = (
        find_overlapping_spans(spans, ["rooms"])
        .groupBy(*_CLASS_KEYS)
        .agg(F.sum("other.members").alias("stays"))
    )
    return lookup_join(subsets, overlap_counts, _CLASS_KEYS, "inner").selectExpr(
        "class_id", "stays * IF(size(rooms) % 2 = 1, 1, -1) AS stays"
    )


def _count_with_wide_classes(classes: DataFrame) -> DataFrame:
    """Return partial counts for both sides of each overlap between a wide class and any class.

    A class is wide if it has more than ``_MAX_SUBSET_ROOMS`` rooms.
    """
    class_holds = classes.selectExpr(
        "explode(rooms) AS room_id",
        "check_in",
        "check_out",
        "struct(class_id, members) AS own",
        f"size(rooms) > {_MAX_SUBSET_ROOMS} AS wide",
    )
    spans = (
        semi_join(class_holds, class_holds.filter("wide"), "room_id")
        .select(*SPAN_COLUMNS)
        .distinct()
    )
    wide_overlaps = (
        class_holds.filter("wide")
        .join(find_overlapping_spans(spans, ["room_id"]), list(SPAN_COLUMNS))
        .selectExpr("own AS met", "room_id", "other.check_in", "other.check_out")
    )
    symmetric_pairs = wide_overlaps.join(class_holds, list(SPAN_COLUMNS)).selectExpr(
        "stack(2, own, met, met, own) AS (a, b)"
    )
    return symmetric_pairs.distinct().selectExpr("a.class_id", "b.members AS stays")

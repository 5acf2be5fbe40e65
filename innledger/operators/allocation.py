"""Allocate stays to the free periods of interchangeable rooms."""

from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date

from innledger.operators.joins import union_by_name
from innledger.operators.ordering import running_count, with_running
from innledger.operators.scan import scan_groups
from innledger.sources.scratch import checkpoint_dataframe

_CLASS_KEYS = ("pool", "check_in", "is_stay", "check_out")
_BLOCK_SCHEMA = "first_stay bigint, first_period bigint, size bigint"
_MAX_BLOCK_SIZE = 10_000


def allocate_rooms(
    stays: DataFrame, free_periods: DataFrame, pool_col: str
) -> DataFrame:
    """Add ``new_room_id``: a room in the stay's pool with a free period that covers the stay.

    Stays must have check_in before check_out; free periods have room_id, free_from and free_until.
    Overlapping stays never share a room, and a stay is unassigned only if no room is left for it.

    Stays with identical dates are interchangeable, as are identical periods. Each equivalence class
    gets a contiguous range of row numbers, and matching operates on ranges rather than rows. Its
    cost therefore depends on the number of distinct dates, even when one pool holds most rooms.
    """
    demand = stays.selectExpr(
        f"{pool_col} AS pool",
        "check_in",
        "check_out",
        "true AS is_stay",
        "struct(*) AS stay",
    )
    supply = free_periods.selectExpr(
        f"{pool_col} AS pool",
        "free_from AS check_in",
        "free_until AS check_out",
        "false AS is_stay",
        "room_id AS new_room_id",
    )
    sort_cols = [*_CLASS_KEYS, "stay", "new_room_id"]
    numbered = checkpoint_dataframe(
        with_running(
            union_by_name([demand, supply]), [], sort_cols, number=running_count()
        )
    )
    classes = (
        numbered.groupBy(*_CLASS_KEYS)
        .agg(F.min("number").alias("first"), count("*").alias("size"))
        .withColumns({name: unix_date(name) for name in ("check_in", "check_out")})
    )
    matches = (
        scan_groups(
            classes, _CLASS_KEYS[:1], _CLASS_KEYS[1:], _match_classes, _BLOCK_SCHEMA
        )
        .repartition("first_stay")
        .withColumn("step", expr("explode(sequence(0, size - 1))"))
        .selectExpr("first_stay + step AS stay_number", "first_period + step AS number")
    )
    assignments = matches.join(numbered, "number").selectExpr(
        "stay_number AS number", "new_room_id"
    )
    numbered_stays = numbered.filter("is_stay").select("number", "stay")
    return numbered_stays.join(assignments, "number", "left").select(
        "stay.*", "new_room_id"
    )


def _match_classes(classes: Iterator) -> Iterator[tuple[int, int, int]]:
    """Scan a pool in date order, matching each stay class to the earliest-ending periods that fit."""
    available: list[tuple[int, int, int]] = []
    in_use: list[tuple[int, tuple[int, int, int]]] = []
    for group in classes:
        if not group.is_stay:
            insort(available, (group.check_out, group.first, group.size))
            continue
        while in_use and in_use[0][0] <= group.check_in:
            insort(available, heappop(in_use)[1])
        num_assigned = 0
        while num_assigned < group.size and (
            index := bisect_left(available, (group.check_out,))
        ) < len(available):
            free_until, first_period, num_periods = available.pop(index)
            block_size = min(num_periods, group.size - num_assigned, _MAX_BLOCK_SIZE)
            yield group.first + num_assigned, first_period, block_size
            num_assigned += block_size
            heappush(in_use, (group.check_out, (free_until, first_period, block_size)))
            if block_size < num_periods:
                insort(
                    available,
                    (free_until, first_period + block_size, num_periods - block_size),
                )

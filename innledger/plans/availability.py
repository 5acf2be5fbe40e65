"""Room availability for today, for requested dates, and for the rest of a season."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from innledger.functions.money import count_or_zero
from innledger.functions.statuses import (
    first_failure_reason,
    is_not_cancelled,
    is_sellable,
    status_in,
)
from innledger.operators.intervals import (
    CONFLICT_CONDITION,
    DISTANT_PAST,
    flag_conflicts,
    free_periods,
    join_days_to_ranges,
    get_latest_hold_ends,
)
from innledger.operators.joins import flag_known, lookup_join, anti_join, union_by_name
from innledger.session import run_concurrently
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import checkpoint_dataframe

_DRIFT_CONDITION = "lower(recorded_status) <> lower(live_status)"
_DRIFT_COLUMNS = ("room_id", "room_number", "recorded_status", "live_status")


def holds(hotel: Hotel) -> DataFrame:
    """Return the room assignments of non-cancelled stays, which block a room for their dates."""
    stays = hotel["reservation"].filter(is_not_cancelled())
    return (
        hotel["reservation_room"]
        .join(stays, "reservation_id")
        .selectExpr(
            "room_id",
            "reservation_id",
            "check_in_date AS check_in",
            "check_out_date AS check_out",
            "rate_applied",
        )
    )


def sellable_rooms(hotel: Hotel, *columns: str) -> DataFrame:
    """room_id and ``columns`` of the rooms that have a status and aren't under maintenance."""
    return hotel["room"].filter(is_sellable()).select("room_id", *columns)


def stays_in_house(hotel: Hotel, today: date) -> DataFrame:
    """Return the confirmed and checked-in stays that cover tonight."""
    covers_tonight = (col("check_in_date") <= today) & (col("check_out_date") > today)
    return (
        hotel["reservation"]
        .filter(covers_tonight & status_in("status", "Confirmed", "Checked_In"))
        .select("reservation_id", "customer_id", "check_out_date")
    )


def room_availability(
    hotel: Hotel, today: date, per_assignment: bool = False
) -> DataFrame:
    """Return every room of a known type with its rate, current stay and ``live_status``.

    If a room has several current stays, the one with the lowest id is used. With
    ``per_assignment``, return one row per past or present assignment, each evaluated independently.
    """
    if per_assignment:
        return _build_room_availability(
            hotel, _join_rooms_to_stays(hotel, _stays_by_room(hotel, today, "left"))
        )
    min_stay_per_room = (
        _stays_by_room(hotel, today).groupBy("room_id").agg(F.min("stay").alias("stay"))
    )
    return _build_room_availability(
        hotel, hotel["room"].join(min_stay_per_room, "room_id", "left")
    )


def room_availability_by_stay(hotel: Hotel, today: date) -> DataFrame:
    """Return ``room_availability`` with one row per room and stay occupying it tonight.

    Rows are keyed by room_id and current_reservation_id, which is null for a vacant room.
    """
    return _build_room_availability(
        hotel, _join_rooms_to_stays(hotel, _stays_by_room(hotel, today))
    )


def room_status_drift_by_stay(hotel: Hotel, today: date) -> DataFrame:
    """Return the ``room_status_drift`` rooms with one row per current stay, or one if vacant."""
    stay_columns = ("current_reservation_id", "current_guest")
    return (
        room_availability_by_stay(hotel, today)
        .filter(_DRIFT_CONDITION)
        .select(*_DRIFT_COLUMNS, *stay_columns)
    )


def live_room_statuses(hotel: Hotel, today: date) -> DataFrame:
    """Return every room with a ``live_status`` derived from today's reservations."""
    current_assignments = hotel["reservation_room"].join(
        stays_in_house(hotel, today), "reservation_id"
    )
    rooms = flag_known(
        hotel["room"], current_assignments.select("room_id").distinct(), "in_use"
    )
    return rooms.withColumn("live_status", _live_status(col("in_use"))).drop("in_use")


def room_status_drift(
    hotel: Hotel, today: date, per_assignment: bool = False
) -> DataFrame:
    """Return the rooms of a known type whose recorded status differs from their live status."""
    if per_assignment:
        rooms = room_availability(hotel, today, per_assignment=True)
    else:
        rooms_with_type = live_room_statuses(hotel, today).join(
            hotel.room_types, "room_type_id"
        )
        rooms = rooms_with_type.withColumnRenamed("status", "recorded_status")
    return rooms.filter(_DRIFT_CONDITION).select(*_DRIFT_COLUMNS)


def room_is_available(hotel: Hotel, searches: DataFrame) -> DataFrame:
    """Add an ``available`` column to searches (room_id, check_in, check_out, reservation_id).

    A room is available if it is sellable and no hold overlaps the dates. If the search has a
    reservation_id, that reservation's own hold is excluded so that a booking can be edited.
    """
    # No hold starts before DISTANT_PAST, so a search with a null check_out never conflicts.
    keyed_searches = searches.withColumn(
        "departure", coalesce("check_out", expr(DISTANT_PAST))
    )
    # Searches are mostly for future dates, so this bound filters out past holds at the scan.
    min_check_in = searches.agg(F.min("check_in")).scalar()
    room_holds = holds(hotel.narrowed(searches, "room_id", "reservation_room"))
    candidate_holds = room_holds.filter(col("check_out") > min_check_in)
    latest_hold_ends = (
        get_latest_hold_ends(
            keyed_searches.selectExpr("room_id", "departure AS check_out"),
            candidate_holds,
        )
        .join(sellable_rooms(hotel), "room_id")
        .withColumnRenamed("check_out", "departure")
        .withColumn("sellable", lit(True))
    )
    return lookup_join(
        keyed_searches, latest_hold_ends, ["room_id", "departure"]
    ).selectExpr(
        *searches.columns,
        f"sellable IS TRUE AND ({CONFLICT_CONDITION}) IS NOT TRUE AS available",
    )


def screen_date_changes(hotel: Hotel, changes: DataFrame) -> DataFrame:
    """Check whether each change (seq, reservation_id, check_in, check_out) can keep all its rooms.

    Changes are evaluated independently and are not applied.
    """
    change_keys = ["reservation_id", "check_in", "check_out"]
    distinct_changes = (
        changes.filter("check_out > check_in").select(*change_keys).distinct()
    )
    room_searches = distinct_changes.join(
        hotel["reservation_room"], "reservation_id"
    ).select(*change_keys, "room_id")
    room_counts = (
        room_is_available(hotel, checkpoint_dataframe(room_searches))
        .groupBy(*change_keys)
        .agg(
            count("*").alias("rooms"),
            expr("count_if(NOT available) AS rooms_unavailable"),
        )
    )
    failure_reason = first_failure_reason(
        reservation_not_found=~col("known"),
        invalid_dates=expr("(check_out > check_in) IS NOT TRUE"),
    )
    availability_outcome = expr(
        "IF(rooms_unavailable > 0, 'room_unavailable', 'possible')"
    )
    count_columns = ("rooms", "rooms_unavailable")
    flagged_changes = flag_known(changes, hotel.ids("reservation"), "known")
    return lookup_join(flagged_changes, room_counts, change_keys).select(
        "seq",
        "reservation_id",
        coalesce(failure_reason, availability_outcome).alias("outcome"),
        *(
            when(failure_reason.isNull(), count_or_zero(name)).alias(name)
            for name in count_columns
        ),
    )


def alternative_rooms(hotel: Hotel, searches: DataFrame) -> DataFrame:
    """Count the free rooms of the requested room's type and offer one for each search.

    Only searches with a known room and valid dates are returned. The offer is the requested room
    if it is free, otherwise the lowest free room_id.
    """
    rooms = hotel["room"].select(
        "room_id", "room_type_id", is_sellable().alias("sellable")
    )
    valid_searches, all_holds = run_concurrently(
        hotel.spark,
        lambda: checkpoint_dataframe(
            searches.filter("check_out > check_in").join(rooms, "room_id")
        ),
        lambda: checkpoint_dataframe(holds(hotel).drop("rate_applied")),
    )
    candidate_rooms = checkpoint_dataframe(
        _with_search_window(sellable_rooms(hotel, "room_type_id"), valid_searches)
    )
    held = checkpoint_dataframe(
        lookup_join(all_holds, candidate_rooms, "room_id", "inner")
        .filter("(check_out <= searched_from OR check_in > searched_until) IS NOT TRUE")
        .drop("searched_from", "searched_until")
    )

    search_keys = ["room_type_id", "check_in", "check_out"]
    edit_keys = ["reservation_id", *search_keys]
    free_counts = _count_free_rooms_by_type(
        valid_searches.select(*search_keys).distinct(), candidate_rooms, held
    )
    edits = valid_searches.filter("reservation_id IS NOT NULL")
    self_overlaps = checkpoint_dataframe(
        _rooms_held_by_own_stay(edits.select(*edit_keys).distinct(), held)
    )
    all_searches = union_by_name([valid_searches, self_overlaps])
    freed_counts = _count_rooms_freed_by_own_stay(self_overlaps, held, all_searches)

    with_freed = union_by_name(
        [
            lookup_join(edits, freed_counts, edit_keys),
            valid_searches.filter("reservation_id IS NULL"),
        ]
    )
    results = lookup_join(
        flag_conflicts(with_freed, held, among=all_searches), free_counts, search_keys
    )
    return results.selectExpr(
        "seq",
        "room_id",
        "coalesce(free, 0) + coalesce(freed, 0) AS free_rooms",
        "IF(sellable AND NOT clashes, room_id, least(lowest_free, lowest_freed))"
        " AS offered_room_id",
    )


def vacant_periods(hotel: Hotel, first_night: date, last_night: date) -> DataFrame:
    """Return each sellable room's periods of consecutive free nights within a date range."""
    valid_holds = holds(hotel).filter("check_out > check_in")
    end_exclusive = last_night + timedelta(days=1)
    return free_periods(
        sellable_rooms(hotel), valid_holds, lit(first_night), lit(end_exclusive)
    ).selectExpr(
        "room_id",
        "free_from",
        "free_until",
        "datediff(free_until, free_from) AS nights",
    )


def _stays_by_room(hotel: Hotel, today: date, how: str = "inner") -> DataFrame:
    in_house = stays_in_house(hotel, today).join(hotel["guest"], "customer_id", "left")
    stay_struct = struct("reservation_id", "full_name", "check_out_date").alias("stay")
    stays = in_house.select("reservation_id", stay_struct)
    return hotel["reservation_room"].join(stays, "reservation_id", how)


def _join_rooms_to_stays(hotel: Hotel, stays: DataFrame) -> DataFrame:
    """Left-join rooms to stays, using an inner join so that a skewed room_id can be split."""
    unmatched_rooms = anti_join(hotel.ids("room"), stays, "room_id")
    return union_by_name([stays, unmatched_rooms]).join(hotel["room"], "room_id")


def _build_room_availability(hotel: Hotel, rooms: DataFrame) -> DataFrame:
    return (
        rooms.join(hotel.room_types, "room_type_id")
        .withColumn("live_status", _live_status(in_use=isnotnull("stay")))
        .selectExpr(
            "room_id",
            "room_number",
            "floor_no",
            "type_name",
            "base_rate",
            "max_occupancy",
            "status AS recorded_status",
            "stay.reservation_id AS current_reservation_id",
            "stay.full_name AS current_guest",
            "stay.check_out_date AS occupied_until",
            "live_status",
        )
    )


def _live_status(in_use: Column) -> Column:
    in_maintenance = status_in("status", "Maintenance")
    return (
        when(in_maintenance, "Maintenance")
        .when(in_use, "Occupied")
        .otherwise("Available")
    )


def _with_search_window(rooms: DataFrame, searches: DataFrame) -> DataFrame:
    """Filter rooms to the searched types and add the date range spanned by each type's searches."""
    # Wrap the join key in a struct to make the join null-safe.
    type_key = struct("room_type_id").alias("_type")
    search_ranges = searches.groupBy(type_key).agg(
        F.min("check_in").alias("check_in"), F.max("check_out").alias("check_out")
    )
    # A room listed under several types has the same holds in all of them, so merge their ranges.
    room_window = Window.partitionBy("room_id")
    return (
        lookup_join(rooms.select("*", type_key), search_ranges, "_type")
        .select(
            *rooms.columns,
            F.min("check_in").over(room_window).alias("searched_from"),
            F.max("check_out").over(room_window).alias("searched_until"),
        )
        .filter("searched_from IS NOT NULL")
    )


def _count_free_rooms_by_type(
    searches: DataFrame, rooms: DataFrame, held: DataFrame
) -> DataFrame:
    """Count free rooms per search, pre-aggregating rooms with the same type and gap into one row.

    Gaps are clipped to the search window because the range join replicates each gap to every date
    bucket it covers.
    """
    gaps = (
        free_periods(rooms, held)
        .groupBy(
            "room_type_id",
            greatest("free_from", "searched_from").alias("free_from"),
            greatest("ends_after", "searched_from").alias("ends_after"),
            least("free_until", "searched_until").alias("free_until"),
        )
        .agg(count("*").alias("rooms"), F.min("room_id").alias("lowest"))
    )
    searches_ending_in_gap = join_days_to_ranges(
        searches, "check_out", gaps, "ends_after + 1", "free_until", ["room_type_id"]
    )
    return (
        searches_ending_in_gap.filter("free_from <= check_in")
        .groupBy(*searches.columns)
        .agg(F.sum("rooms").alias("free"), F.min("lowest").alias("lowest_free"))
    )


def _rooms_held_by_own_stay(searches: DataFrame, held: DataFrame) -> DataFrame:
    """Join each search to the rooms of its type where its own reservation overlaps its dates."""
    own_holds = held.withColumnsRenamed({"check_in": "own_in", "check_out": "own_out"})
    return (
        searches.join(own_holds, ["reservation_id", "room_type_id"])
        .filter("own_in < check_out AND check_in < own_out")
        .select(*searches.columns, "room_id")
    )


def _count_rooms_freed_by_own_stay(
    self_overlaps: DataFrame, held: DataFrame, all_searches: DataFrame
) -> DataFrame:
    """Count the rooms where the only overlapping hold belongs to the search's own reservation."""
    return (
        flag_conflicts(self_overlaps, held, among=all_searches)
        .filter("NOT clashes")
        .groupBy(*self_overlaps.drop("room_id").columns)
        .agg(count("*").alias("freed"), F.min("room_id").alias("lowest_freed"))
    )

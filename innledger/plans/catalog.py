"""Register the business views and the two stay SQL functions in a Spark session's catalog."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, lit, pmod

from innledger.functions.money import TOTAL_TYPE
from innledger.operators.intervals import (
    DISTANT_FUTURE,
    DISTANT_PAST,
    get_latest_hold_ends,
)
from innledger.plans.availability import holds, room_availability, sellable_rooms
from innledger.plans.billing import event_bill, guest_bill, stay_totals
from innledger.plans.occupancy import room_type_performance
from innledger.plans.receivables import outstanding_invoices
from innledger.schema import EXPORTED_TABLES
from innledger.sources.hotel import Hotel

# The column summed to produce each view's control total.
CONTROL_COLUMNS = {
    "guest_bill": "total_charge",
    "event_bill": "hall_charge",
    "room_availability": "base_rate",
    "room_type_performance": "room_revenue",
    "outstanding_invoices": "balance_due",
}

_RESERVATION_TOTAL_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION reservation_total(stay_id BIGINT)
    RETURNS DECIMAL(10,2)
    RETURN SELECT max(total) FROM innledger_stay_totals WHERE reservation_id = stay_id
"""

# The join key includes the departure's four-day bucket (``cell``), which spreads a skewed room's
# calls across many tasks. A null departure matches the room's first interval, which has no conflicts.
_CELL_BITS = 2
_CELLS = 128
_ROOM_IS_AVAILABLE_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION room_is_available(
        wanted_room BIGINT, arrival DATE, departure DATE, own_stay BIGINT DEFAULT NULL)
    RETURNS BOOLEAN
    RETURN EXISTS (
        SELECT 1
        FROM innledger_room_steps
        WHERE room_id = wanted_room
          AND cell = coalesce(pmod(shiftright(unix_date(departure), {_CELL_BITS}), {_CELLS}), 0)
          AND first_day <= coalesce(departure, {DISTANT_PAST})
          AND last_day >= coalesce(departure, {DISTANT_PAST})
          AND (IF(latest_holder = own_stay, second_end, latest_end) > arrival) IS NOT TRUE)
"""

# Price each stay once, before joining it to its rooms. As in ``joins.lookup_join``, the join key is
# wrapped in an identity expression so that AQE can split the skewed join for a stay with many rooms.
_ASSIGNMENT_CHECK_SQL = """
    WITH priced AS (
        SELECT
            greatest(stay.reservation_id, stay.reservation_id) AS reservation_id,
            check_in_date,
            check_out_date,
            reservation_total(stay.reservation_id) AS total
        FROM {stays} AS stay)
    SELECT
        reservation_id,
        room_id,
        total,
        room_is_available(room_id, check_in_date, check_out_date, reservation_id) AS available
    FROM {assignments} JOIN priced USING (reservation_id)
"""


def business_views(hotel: Hotel, today: date) -> dict[str, DataFrame]:
    """Return the five staff-facing views, keyed by name."""
    return {
        "guest_bill": guest_bill(hotel),
        "event_bill": event_bill(hotel),
        "room_availability": room_availability(hotel, today),
        "room_type_performance": room_type_performance(hotel),
        "outstanding_invoices": outstanding_invoices(hotel, today),
    }


def register_tables(hotel: Hotel, tables: Iterable[str] = EXPORTED_TABLES) -> None:
    """Register tables as temporary views, replacing existing definitions."""
    for name in tables:
        hotel[name].createOrReplaceTempView(name)


def register_views(hotel: Hotel, today: date) -> None:
    """Register the business views as temporary views, replacing existing definitions."""
    for name, df in business_views(hotel, today).items():
        df.createOrReplaceTempView(name)


def register_functions(hotel: Hotel) -> None:
    """Register two temporary SQL functions, replacing existing definitions.

    ``reservation_total(stay_id)`` and ``room_is_available(room, arrival, departure[, own_stay])``
    are SQL UDFs, which Spark inlines and rewrites as joins, so there is no per-call lookup.
    """
    stay_totals(hotel).createOrReplaceTempView("innledger_stay_totals")
    _build_room_calendar(hotel).createOrReplaceTempView("innledger_room_steps")
    hotel.spark.sql(_RESERVATION_TOTAL_SQL)
    hotel.spark.sql(_ROOM_IS_AVAILABLE_SQL)


def publish_views(hotel: Hotel, today: date) -> DataFrame:
    """Register the business views and return each view's row count and control total."""
    register_views(hotel, today)
    control_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count,"
        f" CAST(coalesce(sum({column}), 0) AS {TOTAL_TYPE}) AS control_total FROM {name}"
        for name, column in CONTROL_COLUMNS.items()
    )
    return hotel.spark.sql(" UNION ALL ".join(control_queries))


def sql_functions(hotel: Hotel) -> DataFrame:
    """Register the SQL functions and use them to price and re-check every room assignment."""
    register_functions(hotel)
    return hotel.spark.sql(
        _ASSIGNMENT_CHECK_SQL,
        assignments=hotel["reservation_room"],
        stays=hotel["reservation"],
    )


def _build_room_calendar(hotel: Hotel) -> DataFrame:
    """Split each sellable room's calendar at its check-ins, with one row per interval and bucket.

    All departures from ``first_day`` to ``last_day`` have the same set of holds starting before them.
    """
    held, rooms = holds(hotel), sellable_rooms(hotel)
    interval_ends = held.selectExpr("room_id", "check_in AS check_out").union(
        rooms.selectExpr("room_id", DISTANT_FUTURE)
    )
    interval_start = (
        lag("check_out").over(Window.partitionBy("room_id").orderBy("check_out")) + 1
    )
    first_bucket, last_bucket = (
        f"shiftright(unix_date({bound}_day), {_CELL_BITS})"
        for bound in ("first", "last")
    )
    buckets_expr = f"explode(sequence({first_bucket}, least({last_bucket}, {first_bucket} + {_CELLS - 1})))"
    return (
        get_latest_hold_ends(interval_ends, held)
        .withColumn("first_day", coalesce(interval_start, expr(DISTANT_PAST)))
        .withColumnRenamed("check_out", "last_day")
        .join(rooms, "room_id")
        .withColumn("cell", expr(buckets_expr))
        .withColumn("cell", pmod("cell", lit(_CELLS)))
    )

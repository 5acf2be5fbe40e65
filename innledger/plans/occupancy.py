"""Room occupancy, hall utilisation and guest rating metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    day,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    lit,
    months_between,
    sequence,
)

from innledger.functions.dates import (
    MICROS_PER_MINUTE,
    to_wall_clock_micros,
    format_month,
    truncate_to_month,
    nights,
)
from innledger.functions.money import (
    TOTAL_TYPE,
    count_or_zero,
    safe_divide,
    total_or_zero,
)
from innledger.functions.statuses import is_not_cancelled
from innledger.operators.joins import lookup_join
from innledger.operators.ordering import running_sum, with_running
from innledger.plans.availability import holds
from innledger.sources.hotel import Hotel

# The SQL predicate for each band in the rating breakdown.
RATING_BANDS = {
    "excellent": "rating = 5",
    "good": "rating = 4",
    "needs_attention": "rating <= 3",
}


def rooms_occupied(hotel: Hotel, first_day: date, last_day: date) -> DataFrame:
    """Count holds per day in a range, including days with none. A double booking counts twice."""
    range_start = lit(first_day)
    range_end = lit(last_day)
    holds_in_range = holds(hotel).filter(
        (col("check_in") <= range_end) & (col("check_out") > range_start)
    )
    clipped_spans = holds_in_range.groupBy(
        greatest("check_in", range_start).alias("first_night"),
        least(date_sub("check_out", 1), range_end).alias("last_night"),
    )
    date_spine = hotel.spark.range(1).select(range_start, range_end, lit(0))
    return (
        clipped_spans.count()
        .union(date_spine)
        .filter("first_night <= last_night")
        .selectExpr("explode(sequence(first_night, last_night)) AS stay_date", "count")
        .groupBy("stay_date")
        .agg(F.sum("count").alias("rooms_occupied"))
    )


def daily_occupancy(hotel: Hotel, first_day: date, last_day: date) -> DataFrame:
    """Return daily occupancy as a count and a percentage of all rooms, even those in maintenance."""
    total_rooms = hotel["room"].agg(count("*")).scalar()
    occupancy_rate = safe_divide(
        100 * col("rooms_occupied"), col("rooms_available"), places=1
    )
    return (
        rooms_occupied(hotel, first_day, last_day)
        .withColumn("rooms_available", total_rooms)
        .withColumn("occupancy_rate", occupancy_rate)
        .orderBy("stay_date")
    )


def never_booked_rooms(hotel: Hotel) -> DataFrame:
    """Return the rooms of a known type with no non-cancelled bookings, highest base rate first."""
    return (
        hotel["room"]
        .join(holds(hotel).select("room_id").distinct(), "room_id", "left_anti")
        .join(hotel.room_types, "room_type_id")
        .select("room_id", "room_number", "type_name", "base_rate", "status")
        .orderBy(desc("base_rate"))
    )


def room_type_performance(hotel: Hotel) -> DataFrame:
    """Return inventory, non-cancelled bookings, revenue and mean rating per room type with rooms."""
    stay_nights = nights("check_in", "check_out")
    per_room = (
        holds(hotel)
        .groupBy("room_id")
        .agg(
            count("*").alias("bookings"),
            F.sum(stay_nights).alias("nights"),
            F.sum(col("rate_applied") * stay_nights).alias("revenue"),
        )
    )
    per_type = (
        hotel["room"]
        .join(per_room, "room_id", "left")
        .join(_reviews_per_room(hotel), "room_id", "left")
        .groupBy("room_type_id")
        .agg(
            count("*").alias("rooms_owned"),
            count_or_zero(F.sum("bookings")).alias("times_booked"),
            count_or_zero(F.sum("nights")).alias("nights_sold"),
            total_or_zero(F.sum("revenue")).alias("room_revenue"),
            safe_divide(F.sum("stars"), F.sum("reviews")).alias("avg_rating"),
            count_or_zero(F.sum("reviews")).alias("feedback_count"),
        )
    )
    return hotel.room_types.join(per_type, "room_type_id")


def rating_breakdown(hotel: Hotel) -> DataFrame:
    """Count reviews by rating band for every room type, highest average rating first."""
    count_columns = ("reviews", *RATING_BANDS)
    per_type = (
        _reviews_per_room(hotel)
        .join(hotel["room"], "room_id")
        .groupBy("room_type_id")
        .agg(*(F.sum(name).alias(name) for name in ("stars", *count_columns)))
    )
    return (
        hotel.room_types.join(per_type, "room_type_id", "left")
        .select(
            "room_type_id",
            "type_name",
            *(count_or_zero(name).alias(name) for name in count_columns),
            safe_divide(col("stars"), col("reviews")).alias("avg_rating"),
        )
        .orderBy(desc_nulls_last("avg_rating"))
    )


def room_night_revenue(hotel: Hotel) -> DataFrame:
    """Return occupancy, average daily rate and revenue per available room by room type and month.

    Revenue is attributed to the month of each night stayed rather than to the arrival month.
    """
    first_month = truncate_to_month("check_in")
    last_month = truncate_to_month(date_sub("check_out", 1))
    month_offsets = sequence(
        lit(0), F.round(months_between(last_month, first_month)).cast("int")
    )
    nights_sold = expr(
        "datediff(least(check_out, add_months(month, 1)), greatest(check_in, month))"
    )
    monthly_sales = (
        holds(hotel)
        .filter("check_out > check_in")
        .join(hotel["room"], "room_id")
        .withColumn("months_later", explode(month_offsets))
        .withColumn("month", add_months(first_month, col("months_later")))
        .groupBy("room_type_id", "month")
        .agg(
            F.sum(nights_sold).alias("nights_sold"),
            F.sum(col("rate_applied") * nights_sold)
            .cast(TOTAL_TYPE)
            .alias("room_revenue"),
        )
    )
    room_counts = (
        hotel["room"]
        .groupBy("room_type_id")
        .count()
        .join(hotel.room_types, "room_type_id")
    )
    nights_available = col("count") * day(F.last_day("month"))
    return monthly_sales.join(room_counts, "room_type_id").select(
        "room_type_id",
        format_month("month").alias("stay_month"),
        "nights_sold",
        "room_revenue",
        nights_available.alias("nights_available"),
        safe_divide(100 * col("nights_sold"), nights_available, places=1).alias(
            "occupancy_rate"
        ),
        safe_divide(col("room_revenue"), col("nights_sold")).alias("average_rate"),
        safe_divide(col("room_revenue"), nights_available).alias("revenue_per_room"),
    )


def hall_utilisation(hotel: Hotel) -> DataFrame:
    """Return each hall's fill rate, busy time and peak concurrency from non-cancelled events."""
    events = hotel["hall_event"].filter(
        is_not_cancelled() & (col("end_time") > col("start_time"))
    )
    attendance = (
        events.groupBy("hall_id", "expected_guests")
        .count()
        .join(hotel.halls, "hall_id")
        .groupBy("hall_id")
        .agg(
            F.sum("count").alias("events_hosted"),
            expr("sum(IF(expected_guests > capacity, count, 0)) AS over_capacity"),
            expr("sum(expected_guests * count) AS guests"),
        )
    )
    return (
        hotel.halls.join(attendance, "hall_id", "left")
        .join(_compute_hall_load(events), "hall_id", "left")
        .selectExpr(
            "hall_id",
            "coalesce(events_hosted, 0) AS events_hosted",
            "coalesce(over_capacity, 0) AS over_capacity",
            "IF(capacity > 0, guests / events_hosted / capacity, NULL) AS mean_fill",
            f"coalesce(busy_micros DIV {MICROS_PER_MINUTE}, 0) AS busy_minutes",
            "coalesce(peak_events, 0) AS peak_events",
        )
    )


def _compute_hall_load(events: DataFrame) -> DataFrame:
    """Compute busy time and peak concurrency per hall with a sweep line over event starts and ends.

    Busy time is the sum of the timestamps at which a hall becomes idle, minus the sum of those at
    which it becomes busy.
    """
    start_micros = to_wall_clock_micros("start_time")
    end_micros = to_wall_clock_micros("end_time")
    intervals = events.select(
        "hall_id", start_micros.alias("starts"), end_micros.alias("ends")
    )
    deltas = (
        intervals.selectExpr(
            "hall_id", "stack(2, starts, 1, ends, -1) AS (instant, step)"
        )
        .groupBy("hall_id", "instant")
        .agg(F.sum("step").alias("step"))
    )
    running_counts = with_running(
        deltas, ["hall_id"], ["instant"], running=running_sum(col("step"))
    )
    sign_expr = "IF(running = 0, 1, 0) - IF(running = step, 1, 0)"
    return running_counts.groupBy("hall_id").agg(
        expr(f"sum(CAST(instant AS DECIMAL(20,0)) * ({sign_expr})) AS busy_micros"),
        F.max("running").alias("peak_events"),
    )


def _reviews_per_room(hotel: Hotel) -> DataFrame:
    """Aggregate reviews per room, counting each review once for every room in its stay."""
    per_stay = (
        hotel.distinct("guest_feedback", "reservation_id", "rating")
        .groupBy("reservation_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("rating").alias("stars"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in RATING_BANDS.items()
            ),
        )
    )
    return (
        lookup_join(hotel["reservation_room"], per_stay, "reservation_id", "inner")
        .groupBy("room_id")
        .agg(*(F.sum(name).alias(name) for name in ("reviews", "stars", *RATING_BANDS)))
    )

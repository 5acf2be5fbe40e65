"""Jobs that book and assign rooms while preventing double bookings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from innledger.functions.statuses import first_failure_reason, is_not_cancelled
from innledger.jobs.desk import (
    IS_ACCEPTED,
    get_request_columns,
    select_requests,
    handles,
    get_rejected_requests,
)
from innledger.operators import swaps
from innledger.operators.claims import flag_blocked_claims
from innledger.operators.joins import flag_known, lookup_join
from innledger.operators.mutations import build_insert_rows
from innledger.operators.ordering import with_new_ids
from innledger.plans.availability import holds, sellable_rooms
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written


@handles("book")
def create_reservations(hotel: Hotel, requests: DataFrame) -> Changes:
    """Insert a confirmed reservation per accepted request, with its room at today's base rate."""
    validated_df = judge_bookings(hotel, requests)
    validated_df = with_new_ids(
        validated_df, "reservation_id", hotel["reservation"], expr(IS_ACCEPTED)
    )
    accepted_df = validated_df.filter(IS_ACCEPTED).withColumnsRenamed(
        {"check_in": "check_in_date", "check_out": "check_out_date"}
    )
    results_df = validated_df.selectExpr(
        "seq", f"{IS_ACCEPTED} AS accepted", "reason", "reservation_id", "rate_applied"
    )
    return Changes(
        outputs={
            "results": results_df,
            "refused": get_rejected_requests(validated_df, "book"),
        },
        appended={
            "reservation": build_insert_rows(TABLES["reservation"], accepted_df),
            "reservation_room": build_insert_rows(
                TABLES["reservation_room"], accepted_df
            ),
        },
    )


def judge_bookings(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Validate booking requests, adding a rejection ``reason`` or, if accepted, ``rate_applied``.

    The checks are, in order: room_unavailable, over_capacity and constraint_violation.
    """
    rooms_df = (
        sellable_rooms(hotel, "room_type_id")
        .join(hotel.room_types, "room_type_id", "left")
        .selectExpr("room_id", "base_rate", "max_occupancy", "true AS sellable")
    )
    bookings_df = lookup_join(select_requests(requests, "book"), rooms_df, "room_id")
    bookings_df = flag_known(bookings_df, hotel.ids("guest"), "known_guest")
    bookings_df = flag_known(
        bookings_df, hotel.ids("master_list", "staff", "staff_id"), "known_staff"
    )
    constraints_sql = (
        "known_guest AND known_staff AND check_out > check_in"
        " AND num_guests IS NOT NULL AND base_rate IS NOT NULL"
    )
    rejection_reason = first_failure_reason(
        room_unavailable=isnull("sellable"),
        over_capacity=expr("num_guests > max_occupancy"),
        constraint_violation=expr(f"({constraints_sql}) IS NOT TRUE"),
    )
    claims_df = bookings_df.withColumn("fault", rejection_reason).selectExpr(
        *get_request_columns("book"),
        "base_rate",
        "fault",
        "fault IS NULL AS takes",
        "CAST(NULL AS BIGINT) AS reservation_id",
    )
    return flag_blocked_claims(claims_df, holds(hotel)).selectExpr(
        *get_request_columns("book"),
        "IF(blocked, 'room_unavailable', fault) AS reason",
        "IF(takes AND NOT blocked, base_rate, NULL) AS rate_applied",
    )


@handles("assign")
def guard_room_assignments(hotel: Hotel, requests: DataFrame) -> Changes:
    """Add rooms to existing stays, unless a room is under maintenance or taken on those dates."""
    validated_df = judge_assignments(hotel, requests)
    results_df = validated_df.selectExpr(
        "seq", "reservation_id", "room_id", f"{IS_ACCEPTED} AS accepted", "reason"
    )
    outputs = {
        "results": results_df,
        "refused": get_rejected_requests(validated_df, "assign"),
    }
    return replace(append_assignments(validated_df), outputs=outputs)


def append_assignments(validated_df: DataFrame) -> Changes:
    """Append accepted assignment requests to reservation_room, each at its requested rate."""
    accepted_df = validated_df.filter(IS_ACCEPTED).withColumnRenamed(
        "amount", "rate_applied"
    )
    return Changes(
        appended={
            "reservation_room": build_insert_rows(
                TABLES["reservation_room"], accepted_df
            )
        }
    )


def judge_assignments(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Validate assignment requests, adding a rejection ``reason`` that is null if accepted.

    An assignment to a cancelled stay is validated like any other but never blocks later requests.
    """
    assignments_df = _join_stay_and_room(hotel, select_requests(requests, "assign"))
    assignments_df = flag_known(
        assignments_df, hotel["reservation_room"].select(*swaps.ASSIGNMENT_KEYS), "held"
    )
    is_valid_sql = (
        "sellable AND check_in IS NOT NULL AND amount IS NOT NULL AND NOT held"
    )
    claims_df = assignments_df.selectExpr(
        "*", f"{is_valid_sql} AS valid", f"{is_valid_sql} AND live AS takes"
    )
    flagged_df = written(flag_blocked_claims(claims_df, holds(hotel)))

    first_per_key_df = (
        flagged_df.filter("valid AND NOT blocked")
        .groupBy(*swaps.ASSIGNMENT_KEYS)
        .agg(F.min("seq").alias("seq"))
    )
    rejection_reason = first_failure_reason(
        room_unavailable=expr("blocked OR NOT sellable"),
        constraint_violation=~col("admitted"),
    )
    validated_df = flag_known(flagged_df, first_per_key_df.select("seq"), "admitted")
    return validated_df.select(
        *get_request_columns("assign"), rejection_reason.alias("reason")
    )


@handles("assign", "unassign")
def swap_rooms(hotel: Hotel, requests: DataFrame) -> Changes:
    """Apply assign and unassign requests in order, so a released room can be reassigned."""
    precheck_reason = first_failure_reason(
        not_held=expr("NOT adds AND (reservation_id IS NULL OR room_id IS NULL)"),
        room_unavailable=expr("adds AND NOT sellable"),
        constraint_violation=expr("adds AND check_in IS NULL"),
    )
    moves_df = written(
        _join_stay_and_room(hotel, select_requests(requests, "assign", "unassign"))
        .selectExpr(
            "*",
            "kind = 'assign' AS adds",
            "amount IS NOT NULL AS valid",
            "amount AS rate_applied",
        )
        .withColumn("refusal", precheck_reason)
    )
    assignments_df = lookup_join(
        hotel["reservation_room"], _get_stay_dates(hotel), "reservation_id"
    )
    outcomes_df = swaps.evaluate_moves(
        moves_df.filter("refusal IS NULL"), assignments_df
    )
    validated_df = written(
        moves_df.join(outcomes_df, "seq", "left").withColumn(
            "outcome", coalesce("refusal", "outcome")
        )
    )
    rejection_reason = when(
        ~col("outcome").isin(swaps.ADDED, swaps.REMOVED), col("outcome")
    )
    latest_moves_df = swaps.get_last_successful_moves(
        validated_df, *TABLES["reservation_room"].columns
    )
    return Changes(
        outputs={
            "results": validated_df.select(
                "seq", "reservation_id", "room_id", "outcome"
            ),
            "refused": get_rejected_requests(
                validated_df.withColumn("reason", rejection_reason),
                "assign",
                "unassign",
            ),
        },
        deleted={
            "reservation_room": latest_moves_df.filter(col("outcome") == swaps.REMOVED)
        },
        upserted={
            "reservation_room": latest_moves_df.filter(col("outcome") == swaps.ADDED)
        },
    )


def _get_stay_dates(hotel: Hotel) -> DataFrame:
    return hotel["reservation"].select(
        "reservation_id",
        col("check_in_date").alias("check_in"),
        col("check_out_date").alias("check_out"),
        is_not_cancelled().alias("live"),
    )


def _join_stay_and_room(hotel: Hotel, requests: DataFrame) -> DataFrame:
    with_dates_df = lookup_join(requests, _get_stay_dates(hotel), "reservation_id")
    return flag_known(with_dates_df, sellable_rooms(hotel), "sellable")

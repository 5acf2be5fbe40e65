"""Collect rejected bookings, check-outs, payments and room assignments in one reject table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from innledger.jobs.bookings import judge_assignments, judge_bookings
from innledger.jobs.checkouts import judge_check_outs
from innledger.jobs.desk import get_rejected_requests
from innledger.jobs.payments import judge_payments
from innledger.operators.joins import union_by_name
from innledger.session import map_concurrently
from innledger.sources.hotel import Changes, Hotel

REJECT_TABLE = "rejected_request"

# Maps each request kind to its validator and the column reported as subject_id.
_VALIDATORS = {
    "book": (judge_bookings, "room_id"),
    "check_out": (judge_check_outs, "reservation_id"),
    "pay": (judge_payments, "invoice_id"),
    "assign": (judge_assignments, "room_id"),
}


def rejected_requests(hotel: Hotel, requests: DataFrame) -> Changes:
    """Append rejected requests not yet in the reject table, with their arguments and reasons.

    Each request kind is validated independently against the stored tables. No other table changes.
    """

    def get_rejects(kind: str) -> DataFrame:
        validate, subject_column = _VALIDATORS[kind]
        return get_rejected_requests(validate(hotel, requests), kind).withColumn(
            "subject_id", col(subject_column)
        )

    rejects = union_by_name(
        map_concurrently(hotel.spark, get_rejects, _VALIDATORS).values()
    )
    if REJECT_TABLE in hotel:
        rejects = rejects.join(hotel[REJECT_TABLE], "seq", "left_anti")
    return Changes(appended={REJECT_TABLE: rejects})

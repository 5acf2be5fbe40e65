"""Book hall events and assign staff to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from innledger.functions.statuses import first_failure_reason
from innledger.jobs.desk import (
    IS_ACCEPTED,
    select_requests,
    handles,
    get_rejected_requests,
)
from innledger.jobs.intake import parse_payload_fields, reject_orphans
from innledger.operators.joins import flag_known
from innledger.operators.ordering import with_new_ids
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

HALL_EVENT = TABLES["hall_event"]
STAFF_EVENT = TABLES["staff_event"]
_EVENT_FIELDS = (
    "event_name",
    "event_type",
    "start_time",
    "end_time",
    "expected_guests",
    "status",
)


@handles("add_event")
def book_hall_events(hotel: Hotel, requests: DataFrame) -> Changes:
    """Insert hall events from request payloads. Overlaps and hall capacity aren't checked."""
    validated = reject_orphans(hotel, parse_event_requests(requests), HALL_EVENT)
    validated = with_new_ids(
        validated, "event_id", hotel["hall_event"], expr(IS_ACCEPTED)
    )
    events = validated.filter(IS_ACCEPTED).select("seq", *HALL_EVENT.columns)
    return Changes(
        outputs={
            "results": events,
            "refused": get_rejected_requests(validated, "add_event"),
        },
        appended={"hall_event": events.drop("seq")},
    )


@handles("add_crew")
def assign_event_staff(hotel: Hotel, requests: DataFrame) -> Changes:
    """Assign staff to events, accepting only the first valid request per (staff, event) pair."""
    parsed = reject_orphans(hotel, parse_staffing_requests(requests), STAFF_EVENT)
    validated = reject_duplicate_duties(hotel, parsed)
    assignments = validated.filter(IS_ACCEPTED).select(*STAFF_EVENT.columns, "seq")
    return Changes(
        outputs={
            "results": assignments,
            "refused": get_rejected_requests(validated, "add_crew"),
        },
        appended={"staff_event": assignments.drop("seq")},
    )


def reject_duplicate_duties(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Reject valid requests whose (staff, event) pair is already stored or was accepted earlier."""
    requests = written(
        flag_known(requests, hotel["staff_event"].select(*STAFF_EVENT.key), "stored")
    )
    candidates = requests.filter(f"{IS_ACCEPTED} AND NOT stored")
    first_requests = candidates.groupBy(*STAFF_EVENT.key).agg(F.min("seq").alias("seq"))
    reason = coalesce(
        "reason", first_failure_reason(duplicate_key=~col("first_of_pair"))
    )
    return flag_known(
        requests, first_requests.select("seq"), "first_of_pair"
    ).withColumn("reason", reason)


def parse_event_requests(requests: DataFrame) -> DataFrame:
    """Parse event requests into rows without an id. ``reason`` covers row-level checks only."""
    event_requests = select_requests(requests, "add_event").withColumn(
        "hall_id", col("entry_id")
    )
    return parse_payload_fields(
        event_requests, HALL_EVENT, _EVENT_FIELDS, assigned=HALL_EVENT.key
    )


def parse_staffing_requests(requests: DataFrame) -> DataFrame:
    """Parse staffing requests into rows. ``reason`` covers row-level checks only."""
    return parse_payload_fields(
        select_requests(requests, "add_crew"), STAFF_EVENT, ["role_on_event"]
    )

"""Register guests and update their details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, lower, struct, when

from innledger.functions.forms import get_field_text, has_field, parse_payload
from innledger.functions.statuses import first_failure_reason
from innledger.jobs.desk import (
    IS_ACCEPTED,
    select_requests,
    handles,
    get_rejected_requests,
)
from innledger.jobs.intake import parse_payload_fields
from innledger.operators.first_come import resolve_first_come_winners
from innledger.operators.joins import flag_known, lookup_join
from innledger.operators.mutations import build_insert_rows
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.versions import Version

GUEST = TABLES["guest"]
DETAIL_COLUMNS = [field.name for field in GUEST.fields if field.name not in GUEST.key]
REQUIRED_DETAIL_COLUMNS = [name for name in DETAIL_COLUMNS if GUEST[name].required]


@handles("add_guest")
def register_guests(hotel: Hotel, requests: DataFrame) -> Changes:
    """Insert guests in request order, accepting valid requests whose id and email are unused."""
    parsed = parse_payload_fields(
        select_requests(requests, "add_guest"), GUEST, DETAIL_COLUMNS
    )
    stored_emails = (
        hotel["guest"].select(lower("email").alias("folded_email")).distinct()
    )
    parsed = flag_known(parsed, hotel.ids("guest"), "id_stored")
    parsed = parsed.withColumn("folded_email", lower("email"))
    parsed = written(flag_known(parsed, stored_emails, "email_stored"))

    candidates = parsed.filter(f"{IS_ACCEPTED} AND NOT id_stored AND NOT email_stored")
    winners = resolve_first_come_winners(
        candidates, [col("customer_id"), col("folded_email")]
    )
    accepted_ids = candidates.join(winners, "seq").selectExpr(
        "customer_id", "seq AS won_at"
    )
    duplicate_reason = first_failure_reason(
        duplicate_id=expr("id_stored OR won_at < seq"),
        duplicate_email=expr("won_at IS DISTINCT FROM seq"),
    )
    validated = written(
        lookup_join(parsed, accepted_ids, "customer_id").withColumn(
            "reason", coalesce("reason", duplicate_reason)
        )
    )
    results = validated.selectExpr(
        "seq", "customer_id", f"{IS_ACCEPTED} AS accepted", "reason"
    )
    return Changes(
        outputs={
            "results": results,
            "refused": get_rejected_requests(validated, "add_guest"),
        },
        appended={"guest": build_insert_rows(GUEST, validated.filter(IS_ACCEPTED))},
    )


@handles("edit_guest")
def upsert_guests(hotel: Hotel, requests: DataFrame) -> Changes:
    """Merge partial updates into the guest table; a complete payload inserts an unknown guest.

    Only fields present in the payload are overwritten. Lengths and duplicate emails aren't checked
    here. Each field is last-write-wins, so the merge needs only one aggregation.
    """
    edits = written(parse_guest_edits(select_requests(requests, "edit_guest")))
    latest_edits = (
        edits.filter(IS_ACCEPTED)
        .groupBy("customer_id")
        .agg(
            F.max("seq").alias("last_seq"),
            F.min(when(col("complete"), col("seq"))).alias("first_complete"),
            *(F.max(f"sent_{name}").alias(f"sent_{name}") for name in DETAIL_COLUMNS),
        )
    )
    # For a new guest, ignore edits that precede the first complete payload.
    merged = written(
        latest_edits.join(
            hotel["guest"].withColumn("known", lit(True)), "customer_id", "left"
        )
        .filter("known OR first_complete IS NOT NULL")
        .selectExpr(
            "customer_id",
            *(
                f"IF(sent_{name}.seq >= IF(known, sent_{name}.seq, first_complete),"
                f" sent_{name}.value, {name}) AS {name}"
                for name in DETAIL_COLUMNS
            ),
            "last_seq",
            "IF(known, NULL, first_complete) AS inserted_at",
        )
    )
    not_found_reason = first_failure_reason(
        guest_not_found=expr("last_seq IS NULL OR seq < inserted_at")
    )
    validated = lookup_join(
        edits, merged.select("customer_id", "last_seq", "inserted_at"), "customer_id"
    )
    validated = validated.withColumn("reason", coalesce("reason", not_found_reason))
    return Changes(
        outputs={
            "touched": merged.select("customer_id", "last_seq"),
            "refused": get_rejected_requests(validated, "edit_guest"),
        },
        upserted={"guest": merged},
    )


def parse_guest_edits(requests: DataFrame) -> DataFrame:
    """Add a ``sent_<field>`` (seq, value) struct for each field present in an edit's payload.

    Also adds ``complete``, which is true if all required fields are present, and a rejection
    ``reason`` from the checks that don't depend on whether the guest exists.
    """
    sent_columns = {
        f"sent_{name}": when(
            has_field("form", name),
            struct("seq", get_field_text("form", name).alias("value")),
        )
        for name in DETAIL_COLUMNS
    }
    required_columns = [f"sent_{name}" for name in REQUIRED_DETAIL_COLUMNS]
    explicit_null_checks = (
        f"{field} IS NOT NULL AND {field}.value IS NULL" for field in required_columns
    )
    reason = first_failure_reason(
        malformed=isnull("form"),
        missing_value=expr(" OR ".join(["customer_id IS NULL", *explicit_null_checks])),
    )
    is_complete = expr(
        " AND ".join(f"{field} IS NOT NULL" for field in required_columns)
    )
    return (
        requests.withColumn("form", parse_payload("payload"))
        .withColumns(sent_columns)
        .withColumns({"reason": reason, "complete": is_complete})
        .drop("form")
    )


def read_merged_guests(version: Version) -> DataFrame:
    """Return all guests after ``upsert_guests``, with the ``last_seq`` applied in that run."""
    return version.hotel["guest"].join(version.output("touched"), "customer_id", "left")

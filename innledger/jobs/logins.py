"""Create user logins for the front desk application."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from innledger.functions.rules import normalize_unique_value
from innledger.functions.statuses import first_failure_reason
from innledger.jobs.desk import IS_ACCEPTED, ENVELOPE_COLUMNS, select_requests, handles
from innledger.jobs.intake import parse_payload_fields, reject_orphans
from innledger.operators.first_come import resolve_first_come_winners
from innledger.operators.joins import flag_known, lookup_join
from innledger.operators.mutations import build_insert_rows
from innledger.operators.ordering import with_new_ids
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

APP_USER = TABLES["app_user"]
_PAYLOAD_FIELDS = ("username", "password_hash", "role", "is_active")


@handles("add_login")
def create_logins(hotel: Hotel, requests: DataFrame) -> Changes:
    """Create logins with unique usernames, at most one per staff member.

    Password hashes are written only to the login table, never to ``results`` or ``refused``.
    """
    parsed = reject_orphans(hotel, parse_login_requests(requests), APP_USER)
    validated = with_new_ids(
        reject_duplicate_logins(hotel, parsed),
        "user_id",
        hotel["app_user"],
        expr(IS_ACCEPTED),
    )
    logins = validated.filter(IS_ACCEPTED)
    results = logins.select(
        "user_id", "seq", "username", "role", "staff_id", "is_active", "created_at"
    )
    rejected = validated.filter(f"NOT {IS_ACCEPTED}").select(
        *ENVELOPE_COLUMNS, "staff_id", "username", "reason"
    )
    return Changes(
        outputs={"results": results, "refused": rejected},
        appended={"app_user": build_insert_rows(APP_USER, logins)},
    )


def parse_login_requests(requests: DataFrame) -> DataFrame:
    """Parse login requests into rows without ids, setting ``reason`` from field validation only."""
    login_requests = select_requests(requests, "add_login").withColumn(
        "created_at", col("requested_at")
    )
    return parse_payload_fields(
        login_requests, APP_USER, _PAYLOAD_FIELDS, assigned=APP_USER.key
    ).drop("payload")


def reject_duplicate_logins(hotel: Hotel, parsed: DataFrame) -> DataFrame:
    """Reject valid requests that reuse the username or staff id of a stored or earlier login."""
    unique_keys = [normalize_unique_value(APP_USER[name]) for name in APP_USER.unique]
    parsed = written(parsed)
    candidates = parsed.filter(IS_ACCEPTED)
    for key in unique_keys:
        existing_values = hotel["app_user"].select(key.alias("_value"))
        candidates = lookup_join(
            candidates.withColumn("_value", key), existing_values, "_value", "left_anti"
        )
    flagged = flag_known(
        parsed, resolve_first_come_winners(candidates, unique_keys), "_won"
    )
    reason = coalesce("reason", first_failure_reason(duplicate_login=~col("_won")))
    return flagged.withColumn("reason", reason).drop("_won")

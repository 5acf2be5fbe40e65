"""Track login activity: record sign-in times and deactivate the logins of departing staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from innledger.functions.money import count_or_zero
from innledger.functions.statuses import first_failure_reason
from innledger.jobs.desk import IS_ACCEPTED
from innledger.jobs.logins import APP_USER
from innledger.operators.joins import lookup_join, semi_join, union_by_name
from innledger.operators.mutations import build_insert_rows, delete_by_key
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.versions import Store, Version

# Every processed sign-in and deactivation, with its matched login and any rejection reason.
LOGIN_REQUEST_TABLE = "login_call"


def record_sign_ins(
    logins: DataFrame,
    sign_ins: DataFrame,
    deactivations: DataFrame,
    output: str,
    run_id: str | None = None,
) -> Version:
    """Apply sign-ins (seq, staff_id, requested_at) and deactivations (seq, staff_id) in seq order.

    ``logins`` are app_user rows; those not yet in ``output`` are inserted. If they include the
    ``seq`` that created them, earlier requests don't match them. Logins are never reactivated.
    Requests already in ``output`` are skipped, and ``results`` has cumulative counts per login.
    """
    store = Store(logins.sparkSession, output)
    requests = union_by_name(
        [
            sign_ins.selectExpr("seq", "'sign_in' AS kind", "staff_id", "requested_at"),
            deactivations.selectExpr("seq", "'deactivate' AS kind", "staff_id"),
        ]
    )
    current_state = store.current(Hotel(logins.sparkSession, {}))
    return store.run(
        run_id,
        current_state,
        lambda hotel: _build_sign_in_changes(hotel, logins, requests.distinct()),
    )


def _build_sign_in_changes(
    hotel: Hotel, logins: DataFrame, requests: DataFrame
) -> Changes:
    history = [hotel[LOGIN_REQUEST_TABLE]] if LOGIN_REQUEST_TABLE in hotel else []
    if history:
        requests = delete_by_key(requests, history[0], ["seq"])
    new_users = delete_by_key(
        build_insert_rows(APP_USER, logins), hotel["app_user"], APP_USER.key
    )
    users = hotel["app_user"].unionByName(new_users)
    created_seq = col("seq") if "seq" in logins.columns else lit(None).cast("bigint")
    creation_seqs = logins.select("user_id", created_seq.alias("created_seq"))
    validated = written(
        _validate_requests(requests, users.join(creation_seqs, "user_id", "left"))
    )

    is_accepted_sign_in = f"kind = 'sign_in' AND {IS_ACCEPTED}"
    activity = (
        union_by_name([*history, validated])
        .groupBy("user_id")
        .agg(
            expr(
                f"max_by(requested_at, IF({is_accepted_sign_in}, seq, NULL)) AS stamp"
            ),
            expr(
                f"min(IF(kind = 'deactivate' AND {IS_ACCEPTED}, seq, NULL)) AS deactivated_seq"
            ),
            expr(f"count_if({is_accepted_sign_in}) AS accepted"),
            expr(f"count_if(kind = 'sign_in' AND NOT {IS_ACCEPTED}) AS refused"),
        )
    )
    updated_users = users.join(activity, "user_id", "left").withColumns(
        {
            "is_active": expr("is_active AND deactivated_seq IS NULL"),
            "last_login": coalesce("stamp", "last_login"),
        }
    )
    results = updated_users.select(
        "user_id",
        "username",
        "staff_id",
        "is_active",
        "last_login",
        "deactivated_seq",
        count_or_zero("accepted").alias("sign_ins"),
        count_or_zero("refused").alias("refused_sign_ins"),
    )
    changed_user_ids = union_by_name(
        df.select("user_id") for df in (new_users, validated.filter(IS_ACCEPTED))
    )
    return Changes(
        outputs={"results": results, "refused": validated.filter(f"NOT {IS_ACCEPTED}")},
        upserted={"app_user": semi_join(updated_users, changed_user_ids, "user_id")},
        appended={LOGIN_REQUEST_TABLE: validated},
    )


def _validate_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    accounts = users.select("staff_id", "user_id", "is_active", "created_seq")
    matched = lookup_join(requests, accounts, "staff_id").withColumn(
        "user_id", expr("IF(seq <= created_seq, NULL, user_id)")
    )
    first_deactivations = (
        matched.filter("kind = 'deactivate' AND user_id IS NOT NULL")
        .groupBy("staff_id")
        .agg(F.min("seq").alias("active_until"))
    )
    reason = first_failure_reason(
        unmatched=isnull("user_id"),
        inactive=expr("NOT is_active OR seq > active_until"),
    )
    joined = lookup_join(matched, first_deactivations, "staff_id")
    return joined.select(*requests.columns, "user_id", reason.alias("reason"))

"""Replay stay requests to derive each stay's status, dates and total as of every request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from innledger.functions.statuses import (
    normalize_choice,
    first_failure_reason,
    is_not_cancelled,
    status_in,
)
from innledger.jobs.desk import IS_ACCEPTED
from innledger.jobs.replay.common import MAX_SEQ, EXISTS_AT_SEQ, MIN_SEQ
from innledger.jobs.statuses import derive_room_status
from innledger.operators.joins import flag_known, lookup_join, semi_join
from innledger.operators.ordering import (
    preceding_max,
    running_sum,
    with_asof_aggregates,
    with_running,
)
from innledger.schema import STAY_STATUSES

STAY_KINDS = ("status", "redate", "check_out", "assign", "quote")


def judge_stay_calls(
    log: DataFrame, stays: DataFrame, too_large: DataFrame
) -> DataFrame:
    """Validate stay requests, adding a rejection ``reason`` and the status and dates after each.

    As in the live database, new dates aren't checked for booking conflicts. Room assignments only
    get their dates here; they are validated per room elsewhere.
    """
    calls = log.filter(col("kind").isin(*STAY_KINDS)).selectExpr(
        "seq",
        "kind",
        "reservation_id",
        "room_id",
        "amount",
        "new_status",
        "check_in AS new_check_in",
        "check_out AS new_check_out",
    )
    rejection_reason = first_failure_reason(
        reservation_not_found=expr(f"NOT {EXISTS_AT_SEQ}"),
        not_in_list=expr("kind = 'status' AND new_status IS NOT NULL")
        & ~status_in("new_status", *STAY_STATUSES),
        invalid_dates=expr(
            "kind = 'redate' AND (new_check_out > new_check_in) IS NOT TRUE"
        ),
    )
    calls = flag_known(
        lookup_join(calls, stays, "reservation_id"),
        too_large.select("seq"),
        "too_large",
    )
    calls = calls.withColumns(
        {
            "reason": rejection_reason,
            "new_status": normalize_choice("new_status", STAY_STATUSES),
            "billable": expr("coalesce(guest_from < seq, false) AND NOT too_large"),
        }
    )

    def last_accepted_value(kind: str, value_expr: str):
        return preceding_max(
            expr(f"IF(kind = '{kind}' AND {IS_ACCEPTED}, {value_expr}, NULL)")
        )

    calls = with_running(
        calls,
        ["reservation_id"],
        ["seq"],
        set_status=last_accepted_value("status", "struct(seq, new_status)"),
        set_dates=last_accepted_value(
            "redate", "struct(seq, new_check_in, new_check_out)"
        ),
        billable_check_out=last_accepted_value("check_out", "IF(billable, seq, NULL)"),
    )
    return _apply_stay_requests(calls)


def stay_totals_at(
    calls: DataFrame, assignments: DataFrame, dining: DataFrame
) -> DataFrame:
    """Compute the stay ``total`` as of each validated check-out and quote; null on overflow."""
    calls = calls.filter("kind IN ('check_out', 'quote') AND check_in IS NOT NULL")
    rate_deltas_expr = (
        "stack(2, since, rate_applied, until, -rate_applied) AS (seq, step)"
    )
    rate_changes = (
        semi_join(assignments, calls, "reservation_id")
        .selectExpr("reservation_id", rate_deltas_expr)
        .filter(col("seq") < MAX_SEQ)
    )
    priced = with_asof_aggregates(
        calls, rate_changes, ["reservation_id"], rate=running_sum(col("step"))
    )
    total_expr = "rate * datediff(check_out, check_in) + coalesce(dining_charge, 0)"
    return lookup_join(priced, dining, "reservation_id").selectExpr(
        "seq",
        "kind",
        "reservation_id",
        f"try_cast({total_expr} AS DECIMAL(10,2)) AS total",
    )


def _apply_stay_requests(calls: DataFrame) -> DataFrame:
    # The first billable check-out after a stay becomes Checked_In is accepted and completes it.
    last_set_status = expr("IF(set_status IS NULL, status, set_status.new_status)")
    has_later_check_out = expr(
        f"billable_check_out > coalesce(set_status.seq, {MIN_SEQ})"
    )
    is_checked_out = status_in(last_set_status, "Checked_In") & has_later_check_out
    old_status = when(is_checked_out, "Completed").otherwise(last_set_status)
    check_out_reason = first_failure_reason(
        reservation_not_found=isnull("old_status"),
        not_checked_in=~status_in("old_status", "Checked_In"),
        constraint_violation=~col("billable"),
    )
    reason = coalesce("reason", when(col("kind") == "check_out", check_out_reason))
    status = expr(
        f"CASE WHEN NOT {IS_ACCEPTED} THEN old_status WHEN kind = 'status' THEN new_status"
        " WHEN kind = 'check_out' THEN 'Completed' ELSE old_status END"
    )
    date_columns = (
        expr(
            f"CASE WHEN NOT {EXISTS_AT_SEQ} THEN NULL WHEN kind = 'redate' AND {IS_ACCEPTED} THEN new_{name}"
            f" ELSE coalesce(set_dates.new_{name}, {name}_date) END AS {name}"
        )
        for name in ("check_in", "check_out")
    )
    return (
        calls.withColumn("old_status", old_status)
        .withColumn("reason", reason)
        .select(
            "seq",
            "kind",
            "reservation_id",
            "customer_id",
            "died_at",
            "room_id",
            "amount",
            "reason",
            *date_columns,
            status.alias("status"),
            is_not_cancelled(status).alias("live"),
            is_not_cancelled("old_status").alias("was_live"),
            derive_room_status(col("old_status"), status).alias("room_status"),
        )
    )

"""Check-out jobs that update a stay, its invoice, rooms and restaurant orders in one commit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from innledger.functions.rules import violates_column_rule
from innledger.functions.statuses import (
    first_failure_reason,
    derive_payment_status,
    status_in,
)
from innledger.jobs.desk import (
    IS_ACCEPTED,
    get_request_columns,
    select_requests,
    handles,
    get_rejected_requests,
)
from innledger.operators.joins import flag_known, lookup_join, union_by_name
from innledger.operators.mutations import build_insert_rows, update_where
from innledger.operators.ordering import with_new_ids
from innledger.plans.billing import STAY_TABLES, stay_totals_for
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel

CHECK_OUT_TABLES = ("invoice", "reservation", "dining_order", "room")


@handles("check_out")
def check_out(
    hotel: Hotel, requests: DataFrame, release_maintenance: bool = False
) -> Changes:
    """Invoice each checked-in stay, mark it completed, release its rooms and bill its open orders.

    Rooms under maintenance keep their status unless ``release_maintenance`` is set. A new invoice
    is created even if the stay already has one.
    """
    validated_df = _assign_invoice_ids(hotel, requests)
    accepted_df = validated_df.filter(IS_ACCEPTED)
    results_df = validated_df.selectExpr(
        "seq",
        "reservation_id",
        f"{IS_ACCEPTED} AS accepted",
        "reason",
        "invoice_id",
        "customer_id",
        "issue_date",
        "total_amount",
    )
    return Changes(
        outputs={
            "results": results_df,
            "refused": get_rejected_requests(validated_df, "check_out"),
        },
        appended={"invoice": build_insert_rows(TABLES["invoice"], accepted_df)},
        upserted=_build_check_out_updates(hotel, accepted_df, release_maintenance),
    )


@handles("check_out")
def settle_stays(
    hotel: Hotel, requests: DataFrame, release_maintenance: bool = False
) -> Changes:
    """Check out stays and apply each request's payment to the new invoice.

    A rejected payment does not roll back the check-out.
    """
    validated_df = _assign_invoice_ids(hotel, requests)
    rejection_reason = first_failure_reason(
        not_offered=isnull("amount"),
        non_positive_amount=expr("amount <= 0"),
        exceeds_balance=expr("amount > total_amount"),
        constraint_violation=violates_column_rule(TABLES["payment"], "method"),
    )
    accepted_df = validated_df.filter(IS_ACCEPTED)
    payment_outcomes_df = accepted_df.withColumn(
        "payment_outcome", coalesce(rejection_reason, lit("accepted"))
    )
    is_payment_accepted = expr("payment_outcome = 'accepted'")
    invoice_status = derive_payment_status(col("amount"), col("total_amount"))
    settled_df = with_new_ids(
        payment_outcomes_df, "payment_id", hotel["payment"], is_payment_accepted
    ).withColumns(
        {
            "amount_paid": when(is_payment_accepted, col("amount"))
            .otherwise(0)
            .cast("decimal(10,2)"),
            "status": when(is_payment_accepted, invoice_status).otherwise("Unpaid"),
        }
    )
    results_df = settled_df.select(
        "seq",
        "reservation_id",
        "invoice_id",
        "total_amount",
        "payment_outcome",
        "payment_id",
        "amount_paid",
        "status",
    )
    payments_df = build_insert_rows(
        TABLES["payment"],
        settled_df.filter(is_payment_accepted),
        payment_date=col("requested_at"),
    )
    return Changes(
        outputs={
            "results": results_df,
            "refused": get_rejected_requests(validated_df, "check_out"),
        },
        appended={
            "invoice": build_insert_rows(TABLES["invoice"], settled_df),
            "payment": payments_df,
        },
        upserted=_build_check_out_updates(hotel, accepted_df, release_maintenance),
    )


def judge_check_outs(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Validate check-out requests, adding a rejection ``reason`` or, if accepted, invoice data."""
    check_outs_df = select_requests(requests, "check_out")
    first_requests_df = check_outs_df.groupBy("reservation_id").agg(
        F.min("seq").alias("first_seq")
    )
    stays_df = stay_totals_for(hotel, check_outs_df)
    stays_df = flag_known(
        stays_df.join(first_requests_df, "reservation_id"),
        hotel.ids("guest"),
        "known_guest",
    )
    is_billable = expr("known_guest AND total IS NOT NULL")
    is_already_checked_out = is_billable & expr("seq > first_seq")
    rejection_reason = first_failure_reason(
        reservation_not_found=isnull("status"),
        not_checked_in=~status_in("status", "Checked_In") | is_already_checked_out,
        constraint_violation=~is_billable,
    )
    return (
        lookup_join(check_outs_df, stays_df, "reservation_id")
        .withColumn("reason", rejection_reason)
        .selectExpr(
            *get_request_columns("check_out"),
            "reason",
            f"IF({IS_ACCEPTED}, customer_id, NULL) AS customer_id",
            f"IF({IS_ACCEPTED}, requested_at, NULL) AS issue_date",
            f"IF({IS_ACCEPTED}, total, NULL) AS total_amount",
        )
    )


def diff_statuses(before: Hotel, after: Hotel, table_names: Iterable[str]) -> DataFrame:
    """Return the rows that were inserted or changed status between ``before`` and ``after``."""

    def diff_table(name: str) -> DataFrame:
        [key_col] = TABLES[name].key
        [status_col] = (field.name for field in TABLES[name].fields if field.choices)
        old_df = before[name].selectExpr(
            key_col, f"{status_col} AS old_status", "true AS known"
        )
        new_df = after[name].selectExpr(key_col, f"{status_col} AS new_status")
        return (
            new_df.join(old_df, key_col, "left")
            .filter("known IS NULL OR old_status IS DISTINCT FROM new_status")
            .selectExpr(
                f"'{name}' AS table_name",
                f"{key_col} AS row_id",
                "old_status",
                "new_status",
            )
        )

    return union_by_name(diff_table(name) for name in table_names)


def _assign_invoice_ids(hotel: Hotel, requests: DataFrame) -> DataFrame:
    validated_df = judge_check_outs(hotel, requests)
    return with_new_ids(validated_df, "invoice_id", hotel["invoice"], expr(IS_ACCEPTED))


def _build_check_out_updates(
    hotel: Hotel, accepted_df: DataFrame, release_maintenance: bool
) -> dict[str, DataFrame]:
    affected_tables = hotel.narrowed(accepted_df, "reservation_id", *STAY_TABLES)
    affected_tables = affected_tables.narrowed(
        affected_tables["reservation_room"], "room_id", "room"
    )
    preserved_statuses = (
        ["Available"] if release_maintenance else ["Available", "Maintenance"]
    )
    is_open = status_in("order_status", "Open")
    should_release = ~status_in("status", *preserved_statuses)
    orders_df = affected_tables["dining_order"]
    rooms_df = affected_tables["room"]
    return {
        "reservation": affected_tables["reservation"].withColumn(
            "status", lit("Completed")
        ),
        "dining_order": update_where(orders_df, is_open, order_status=lit("Billed")),
        "room": update_where(rooms_df, should_release, status=lit("Available")),
    }

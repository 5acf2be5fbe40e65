"""Record payments and keep each invoice's cached balance in sync with the ledger."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from innledger.functions.money import TOTAL_TYPE
from innledger.functions.rules import violates_column_rule
from innledger.functions.statuses import first_failure_reason, derive_payment_status
from innledger.jobs.desk import (
    IS_ACCEPTED,
    get_request_columns,
    select_requests,
    handles,
    get_rejected_requests,
)
from innledger.operators.balances import flag_within_balance
from innledger.operators.joins import flag_known, lookup_join, semi_join
from innledger.operators.mutations import build_insert_rows
from innledger.operators.ordering import with_new_ids
from innledger.plans.receivables import invoice_balances
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.versions import Version

PAYMENT = TABLES["payment"]


@handles("pay")
def record_payments(hotel: Hotel, requests: DataFrame) -> Changes:
    """Append payments to the ledger up to each invoice's balance, and update those invoices."""
    validated = assign_payment_ids(hotel, judge_payments(hotel, requests))
    results = validated.selectExpr(
        "seq",
        "invoice_id",
        "amount",
        f"{IS_ACCEPTED} AS accepted",
        "reason",
        "payment_id",
    )
    outputs = {"results": results, "refused": get_rejected_requests(validated, "pay")}
    return replace(append_payments(hotel, validated), outputs=outputs)


def judge_payments(hotel: Hotel, requests: DataFrame) -> DataFrame:
    """Validate payment requests and set ``reason`` on rejects. Paying the exact balance is allowed.

    ``balance`` is the invoice's outstanding ledger balance before any of these requests.
    """
    payment_requests = select_requests(requests, "pay")
    balances = invoice_balances(hotel, payment_requests).selectExpr(
        "invoice_id", "balance_due AS balance"
    )
    is_valid_method = ~violates_column_rule(PAYMENT, "method")
    candidates = lookup_join(payment_requests, balances, "invoice_id").withColumn(
        "draws", is_valid_method
    )
    reason = first_failure_reason(
        invoice_not_found=isnull("balance"),
        non_positive_amount=expr("amount <= 0"),
        exceeds_balance=expr("amount IS NOT NULL AND NOT fits"),
        constraint_violation=expr("amount IS NULL OR NOT draws"),
    )
    flagged = flag_within_balance(candidates, "invoice_id")
    return flagged.select(
        *get_request_columns("pay"), "balance", reason.alias("reason")
    )


def assign_payment_ids(hotel: Hotel, validated: DataFrame) -> DataFrame:
    """Assign the next payment ids to the accepted payment requests."""
    return with_new_ids(validated, "payment_id", hotel["payment"], expr(IS_ACCEPTED))


def append_payments(hotel: Hotel, requests_with_ids: DataFrame) -> Changes:
    """Append accepted payments to the ledger and update their invoices' amount_paid and status."""
    accepted = requests_with_ids.filter(IS_ACCEPTED)
    outstanding = accepted.groupBy("invoice_id").agg(
        (F.max("balance") - F.sum("amount")).alias("owing")
    )
    total = col("total_amount")
    amount_paid = (total - col("owing")).cast(TOTAL_TYPE)
    updates = {
        "amount_paid": amount_paid,
        "status": derive_payment_status(amount_paid, total),
    }
    return Changes(
        appended={
            "payment": build_insert_rows(
                PAYMENT, accepted, payment_date=col("requested_at")
            )
        },
        upserted={
            "invoice": hotel["invoice"]
            .join(outstanding, "invoice_id")
            .withColumns(updates)
        },
    )


def recompute_invoices(hotel: Hotel, invoice_keys: DataFrame) -> DataFrame:
    """Recompute amount_paid and status from the full ledger for the invoices in ``invoice_keys``.

    Re-aggregating the ledger corrects any drift and is idempotent. amount_paid uses the wider
    total type, because overpayments can sum to more than the single-amount type can hold.
    """
    balances = invoice_balances(hotel, invoice_keys)
    updates = {"amount_paid": col("amount_received"), "status": col("live_status")}
    return balances.withColumns(updates).select(*hotel["invoice"].columns)


def sync_invoice_status(hotel: Hotel, new_payments: DataFrame) -> Changes:
    """Recompute the invoices referenced by payments newly added to the ledger."""
    return Changes(
        outputs={
            "touched": semi_join(hotel.ids("invoice"), new_payments, "invoice_id")
        },
        upserted={"invoice": recompute_invoices(hotel, new_payments)},
    )


def read_synced_invoices(version: Version) -> DataFrame:
    """Return all invoice balances after ``sync_invoice_status``, flagging those it recomputed."""
    invoices = version.hotel["invoice"].select(
        "invoice_id", "total_amount", col("amount_paid").cast(TOTAL_TYPE), "status"
    )
    return flag_known(invoices, version.output("touched"), "touched")

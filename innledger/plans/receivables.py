"""Accounts receivable, computed from the payment ledger rather than cached invoice balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, lit, to_date

from innledger.functions.money import TOTAL_TYPE, total_or_zero
from innledger.functions.statuses import derive_payment_status
from innledger.operators.ordering import running_count, running_sum, with_running
from innledger.sources.hotel import Hotel

# Aging buckets for open balances, as SQL predicates on the days since the invoice was issued.
AGE_BUCKETS = {
    "not_due": "age < 0",
    "days_0_30": "age BETWEEN 0 AND 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def aggregate_payments(payments_df: DataFrame) -> DataFrame:
    """Deduplicate payments and return their total, count and latest date per invoice."""
    deduplicated_df = payments_df.groupBy("payment_id", "invoice_id", "amount").agg(
        F.max("payment_date").alias("payment_date")
    )
    return deduplicated_df.groupBy("invoice_id").agg(
        F.sum("amount").alias("amount_received"),
        count("*").alias("payments_made"),
        F.max("payment_date").alias("last_payment_date"),
    )


def invoice_balances(
    hotel: Hotel, invoice_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return invoices with their payment totals and derived ``balance_due`` and ``live_status``.

    If ``invoice_ids_df`` is given, include only invoices whose invoice_id appears in it.
    """
    if invoice_ids_df is not None:
        hotel = hotel.narrowed(invoice_ids_df, "invoice_id", "invoice", "payment")
    invoices_df = hotel["invoice"]
    payment_totals_df = aggregate_payments(hotel["payment"])
    received = total_or_zero("amount_received")
    total = col("total_amount")
    return invoices_df.join(payment_totals_df, "invoice_id", "left").withColumns(
        {
            "amount_received": received,
            "balance_due": (total - received).cast(TOTAL_TYPE),
            "live_status": derive_payment_status(received, total),
        }
    )


def outstanding_invoices(hotel: Hotel, today: date) -> DataFrame:
    """Return all invoices of known guests, paid or unpaid, with balance, age and contact info."""
    return (
        invoice_balances(hotel)
        .join(hotel["guest"], "customer_id")
        .select(
            "invoice_id",
            "customer_id",
            "full_name",
            "email",
            "phone",
            "issue_date",
            "total_amount",
            "amount_received",
            "balance_due",
            "payments_made",
            "last_payment_date",
            datediff(lit(today), to_date("issue_date")).alias("days_since_issue"),
            "live_status",
        )
    )


def collections_worklist(hotel: Hotel, today: date) -> DataFrame:
    """Return invoices with a balance due, largest balance first."""
    return (
        outstanding_invoices(hotel, today)
        .filter("balance_due > 0")
        .select("invoice_id", "full_name", "balance_due", "days_since_issue")
        .orderBy(desc("balance_due"))
    )


def invoice_status_drift(hotel: Hotel) -> DataFrame:
    """Return invoices of known guests whose stored status does not match the payment ledger."""
    return (
        invoice_balances(hotel)
        .filter("lower(status) <> lower(live_status)")
        .join(hotel.ids("guest"), "customer_id")
        .select("invoice_id", "status", "live_status", "amount_paid", "amount_received")
    )


def receivables_aging(hotel: Hotel, today: date) -> DataFrame:
    """Return each known guest's open balance by aging bucket. Overpayments are not netted off."""
    bucket_aggs = (
        expr(f"sum(IF({condition}, balance_due, 0))").cast(TOTAL_TYPE).alias(name)
        for name, condition in AGE_BUCKETS.items()
    )
    aging_df = (
        invoice_balances(hotel)
        .filter("balance_due > 0")
        .withColumn("age", datediff(lit(today), to_date("issue_date")))
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_invoices"),
            F.sum("balance_due").cast(TOTAL_TYPE).alias("balance_due"),
            F.max("age").alias("oldest_days"),
            *bucket_aggs,
        )
    )
    return (
        hotel["guest"]
        .select("customer_id", "email", "phone")
        .join(aging_df, "customer_id")
    )


def customer_statements(hotel: Hotel) -> DataFrame:
    """Return invoices and payments numbered chronologically per customer, with running balance."""
    charges_df = hotel["invoice"].selectExpr(
        "customer_id",
        "'invoice' AS line_type",
        "invoice_id AS document_id",
        "issue_date AS posted_at",
        "total_amount AS amount",
    )
    credits_df = (
        hotel.distinct("payment", "invoice_id", "payment_date", "amount")
        .join(hotel["invoice"], "invoice_id")
        .selectExpr(
            "customer_id",
            "'payment' AS line_type",
            "payment_id AS document_id",
            "payment_date AS posted_at",
            "-amount AS amount",
        )
    )
    statement_lines_df = with_running(
        charges_df.unionByName(credits_df),
        keys=["customer_id"],
        order=["posted_at", "line_type", "document_id"],
        line_no=running_count(),
        balance=running_sum(col("amount")),
    )
    return statement_lines_df.select(
        "customer_id",
        "line_no",
        "line_type",
        "document_id",
        "posted_at",
        "amount",
        col("balance").cast(TOTAL_TYPE),
    )

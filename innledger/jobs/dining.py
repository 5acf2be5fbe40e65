"""Ingest dining orders and close those that have been paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from innledger.functions.money import total_or_zero
from innledger.functions.rules import (
    violates_column_rule,
    first_violation,
    get_row_rules,
)
from innledger.functions.statuses import first_failure_reason, status_in
from innledger.jobs.desk import IS_ACCEPTED
from innledger.jobs.intake import lookup_parents
from innledger.operators.joins import flag_known, semi_join, union_by_name
from innledger.operators.mutations import conform_to_table, build_insert_rows
from innledger.plans.receivables import invoice_balances
from innledger.schema import TABLES, Table
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.versions import Store, Version

ORDER = TABLES["dining_order"]
LINE = TABLES["order_item"]


def ingest_dining_orders(
    hotel: Hotel,
    orders: DataFrame,
    lines: DataFrame,
    output: str,
    run_id: str | None = None,
) -> Version:
    """Ingest a batch of orders and lines, then set billed orders of fully paid stays to Paid.

    Missing columns get their defaults, and prices are stored as received. Existing keys are
    rejected, so a batch can safely be ingested twice. ``results`` has one row per existing or
    incoming order; ``refused_orders`` and ``refused_lines`` have the rejection reasons.
    """
    return Store(hotel.spark, output).run(
        run_id, hotel, lambda h: _build_order_changes(h, orders, lines)
    )


def _build_order_changes(hotel: Hotel, orders: DataFrame, lines: DataFrame) -> Changes:
    orders = written(_validate_orders(hotel, orders))
    new_orders = conform_to_table(ORDER, orders.filter(IS_ACCEPTED).drop("reason"))
    lines = written(_validate_order_lines(hotel, lines, new_orders))

    merged = union_by_name(
        rows.withColumn("outcome", lit(outcome))
        for outcome, rows in (("held", hotel["dining_order"]), ("added", new_orders))
    )
    is_billed = status_in("order_status", "Billed")
    merged = flag_known(
        merged,
        written(_get_fully_paid_stays(hotel, merged.filter(is_billed))),
        "paid_up",
    )
    merged = merged.withColumn("closed", is_billed & col("paid_up")).withColumn(
        "order_status", expr("IF(closed, 'Paid', order_status)")
    )
    rejected = orders.filter(f"NOT {IS_ACCEPTED}")
    return Changes(
        outputs={
            "results": _summarize_by_order(
                merged, rejected, union_by_name([hotel["order_item"], lines])
            ),
            "refused_orders": rejected,
            "refused_lines": lines.filter(f"NOT {IS_ACCEPTED}"),
        },
        upserted={"dining_order": merged.filter("closed OR outcome = 'added'")},
        appended={"order_item": lines.filter(IS_ACCEPTED)},
    )


def _validate_orders(hotel: Hotel, orders: DataFrame) -> DataFrame:
    rows, orphan_checks = lookup_parents(
        hotel, _flag_key_violations(hotel, ORDER, orders), ORDER
    )
    reason = first_failure_reason(
        unknown_reservation=orphan_checks["reservation_id"],
        unknown_staff=orphan_checks["staff_id"],
        bad_status=violates_column_rule(ORDER, "order_status"),
    )
    reason = coalesce("key_fault", reason, first_violation(get_row_rules(ORDER)))
    return rows.select(*ORDER.columns, reason.alias("reason"))


def _validate_order_lines(
    hotel: Hotel, lines: DataFrame, new_orders: DataFrame
) -> DataFrame:
    parents = hotel.with_tables(dining_order=new_orders)
    rows, orphan_checks = lookup_parents(
        parents, _flag_key_violations(hotel, LINE, lines), LINE
    )
    reason = first_failure_reason(
        order_not_added=orphan_checks["order_id"], unknown_item=orphan_checks["item_id"]
    )
    reason = coalesce("key_fault", reason, first_violation(get_row_rules(LINE)))
    return rows.select(*LINE.columns, reason.alias("reason"))


def _flag_key_violations(hotel: Hotel, table: Table, incoming: DataFrame) -> DataFrame:
    """Drop exact duplicates and set ``key_fault`` on rows with an existing or conflicting key.

    When different rows share a key, all are flagged because none is known to be correct.
    """
    rows = build_insert_rows(table, incoming).distinct()
    duplicate_keys = (
        rows.groupBy(*table.key).count().filter("count > 1").select(*table.key)
    )
    rows = flag_known(rows, hotel[table.name].select(*table.key), "held")
    key_violation = first_failure_reason(
        held=col("held"), duplicate_key=col("disputed")
    )
    return flag_known(rows, duplicate_keys, "disputed").withColumn(
        "key_fault", key_violation
    )


def _get_fully_paid_stays(hotel: Hotel, orders: DataFrame) -> DataFrame:
    """Return the orders' reservation ids that have invoices, all fully paid per the ledger."""
    balances = invoice_balances(
        hotel, semi_join(hotel["invoice"], orders, "reservation_id")
    )
    max_balances = balances.groupBy("reservation_id").agg(
        F.max("balance_due").alias("owing")
    )
    return max_balances.filter("owing <= 0").select("reservation_id")


def _summarize_by_order(
    merged_orders: DataFrame, rejected_orders: DataFrame, lines: DataFrame
) -> DataFrame:
    dfs = [
        merged_orders.select("order_id", "outcome", "order_status"),
        rejected_orders.selectExpr("order_id", "reason AS outcome"),
        lines.selectExpr("order_id", "price_charged", f"{IS_ACCEPTED} AS taken"),
    ]
    return (
        union_by_name(dfs)
        .groupBy("order_id")
        .agg(
            expr("coalesce(max(outcome), 'no_order') AS outcome"),
            F.max("order_status").alias("order_status"),
            count_if("taken").alias("order_lines"),
            total_or_zero(expr("sum(IF(taken, price_charged, NULL))")).alias(
                "order_total"
            ),
            expr("count_if(NOT taken) AS lines_refused"),
        )
    )

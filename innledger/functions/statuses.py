"""Status predicates. Matching is case-insensitive and whitespace-sensitive; null never matches."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    lower,
    try_element_at,
    when,
)


def status_in(column: Column | str, *statuses: str) -> Column:
    """Check whether the status is one of ``statuses``; never null."""
    return coalesce(
        lower(column).isin([status.lower() for status in statuses]), lit(False)
    )


def status_other_than(column: Column | str, status: str) -> Column:
    """Check whether the status is non-null and differs from ``status``; never null."""
    return isnotnull(column) & (lower(column) != status.lower())


def is_not_cancelled(column: Column | str = "status") -> Column:
    """Check whether a stay or event blocks its dates. Completed ones do; cancelled ones don't."""
    return status_other_than(column, "Cancelled")


def is_sellable(column: Column | str = "status") -> Column:
    """Check whether a room is bookable: its status is non-null and not Maintenance."""
    return status_other_than(column, "Maintenance")


def normalize_choice(column: Column | str, choices: Sequence[str]) -> Column:
    """Map a value to its canonical spelling in ``choices``, or null if there is no match."""
    map_entries = ", ".join(f"'{choice.lower()}', '{choice}'" for choice in choices)
    return try_element_at(expr(f"map({map_entries})"), lower(column))


def derive_payment_status(amount_paid: Column, total: Column) -> Column:
    """Derive an invoice's status (Paid, Partial or Unpaid) from the amount paid."""
    return (
        when(amount_paid >= total, "Paid")
        .when(amount_paid > 0, "Partial")
        .otherwise("Unpaid")
    )


def first_failure_reason(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )

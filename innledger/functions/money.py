"""Exact money arithmetic. Stored amounts are decimal(10,2); totals widen to decimal(20,2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

TOTAL_TYPE = "decimal(20,2)"


def total_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def count_or_zero(count: Column | str) -> Column:
    """Cast a count to bigint, replacing null (e.g. from an unmatched outer join row) with 0."""
    return coalesce(count, lit(0)).cast("bigint")


def safe_divide(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide as decimals, rounding half away from zero; return null on division by zero."""
    quotient = try_divide(numerator.cast("decimal(22,2)"), denominator)
    return F.round(quotient, places).cast(f"decimal(20,{places})")

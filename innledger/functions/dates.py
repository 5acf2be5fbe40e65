"""Date and wall-clock arithmetic that is independent of the session time zone.

Spark's ``timestampdiff``, ``date_trunc`` and ``date_format`` convert TIMESTAMP_NTZ values through
the session time zone, which shifts times that fall in a DST gap. These helpers avoid that shift.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, expr, lit, to_date, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def nights(
    check_in_col: str = "check_in_date", check_out_col: str = "check_out_date"
) -> Column:
    """Return the signed length of a stay in nights."""
    return datediff(check_out_col, check_in_col)


def whole_hours(start_col: str, end_col: str) -> Column:
    """Return the signed difference between two timestamps in hours, truncated toward zero."""
    return expr(f"({end_col} - {start_col}) DIV INTERVAL 1 HOUR")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_wall_clock_micros(ts_col: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 0001-01-01 00:00:00."""
    return expr(
        f"({ts_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND"
    )


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"CAST(to_date({ts_col}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts_col}))"
    )


def truncate_to_month(column: Column | str) -> Column:
    """Return the first day of the month. Grouping by this before formatting is much cheaper."""
    return trunc(to_date(column), "month")


def format_month(column: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, e.g. 2026-08."""
    return date_format(truncate_to_month(column), "yyyy-MM")

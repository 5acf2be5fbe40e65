"""Default dates for the queries that run against a table directory."""

from calendar import monthrange
from datetime import date

# Business date on which the tables were exported.
TODAY = date(2026, 8, 7)

# Payments on or after this date have not been applied to their invoices yet.
NEW_PAYMENTS_FROM = date(2026, 7, 1)
# Restaurant orders on or after this date arrived in a later batch.
LATER_ORDERS_FROM = date(2026, 8, 1)

# Cutoff dates: models train on earlier data and predict from these dates onward.
RISK_SCORED_FROM = date(2026, 6, 1)
REVIEWS_SCORED_FROM = date(2026, 5, 1)
FORECAST_FROM = date(2026, 7, 10)
# Earliest date with recorded stays.
HISTORY_FROM = date(2025, 8, 1)


def get_month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing ``day``."""
    return day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])

"""Read-only queries over an input folder. Each ``query(spark, folder)`` returns a DataFrame."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innledger import defaults
from innledger.plans import (
    access,
    availability,
    billing,
    catalog,
    clashes,
    estimates,
    guests,
    occupancy,
    quality,
    receivables,
    revenue,
)
from innledger.sources.hotel import calls
from innledger.sources.scratch import tidying_up
from innledger.sources.versions import open_tables, read_requests

_SEARCH_COLUMNS = ("room_id", "check_in", "check_out", "reservation_id")


def guest_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Bill each stay: room charges plus restaurant charges."""
    return billing.guest_bill(open_tables(spark, folder))


def event_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the charge for each hall event, billed in whole hours."""
    return billing.event_bill(open_tables(spark, folder))


def reservation_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reservation total for each logged quote request."""
    quote_requests_df = calls(read_requests(spark, folder), "quote", "reservation_id")
    return billing.reservation_total(open_tables(spark, folder), quote_requests_df)


def zero_dining_bills(spark: SparkSession, folder: str) -> DataFrame:
    """List bills with no restaurant charges."""
    return billing.zero_dining_bills(open_tables(spark, folder))


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each invoice total against its calculated charges."""
    return billing.invoice_reconciliation(open_tables(spark, folder))


def uninvoiced_business(spark: SparkSession, folder: str) -> DataFrame:
    """List completed stays and events that have no invoice."""
    return billing.uninvoiced_business(open_tables(spark, folder))


def outstanding_invoices(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return each invoice's amount received, balance, age and ledger-derived status."""
    return receivables.outstanding_invoices(open_tables(spark, folder), today)


def collections_worklist(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """List invoices with a balance due, largest balance first."""
    return receivables.collections_worklist(open_tables(spark, folder), today)


def invoice_status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List invoices whose stored status does not match the payment ledger."""
    return receivables.invoice_status_drift(open_tables(spark, folder))


def receivables_aging(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Break down each customer's outstanding balance by aging bucket."""
    return receivables.receivables_aging(open_tables(spark, folder), today)


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build every customer's statement with a running balance."""
    return receivables.customer_statements(open_tables(spark, folder))


def room_availability(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return each room with its rate and current occupant."""
    return availability.room_availability(open_tables(spark, folder), today)


def room_availability_per_assignment(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return room availability with one row per current stay, so that all occupants are listed."""
    return availability.room_availability_by_stay(open_tables(spark, folder), today)


def room_status_drift(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """List rooms whose stored status is inconsistent with current stays."""
    return availability.room_status_drift(open_tables(spark, folder), today)


def room_status_drift_per_assignment(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """List rooms with an incorrect stored status, with one row per current stay."""
    return availability.room_status_drift_by_stay(open_tables(spark, folder), today)


def room_is_available(spark: SparkSession, folder: str) -> DataFrame:
    """Check room availability for each logged search."""
    searches_df = calls(read_requests(spark, folder), "probe", *_SEARCH_COLUMNS)
    availability_df = availability.room_is_available(
        open_tables(spark, folder), searches_df
    )
    return availability_df.select("seq", "room_id", "available")


def alternative_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an available room of the same type for each logged search."""
    searches_df = calls(read_requests(spark, folder), "probe", *_SEARCH_COLUMNS)
    return availability.alternative_rooms(open_tables(spark, folder), searches_df)


def screen_date_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a stay's rooms are available for each logged date change."""
    requests_df = read_requests(spark, folder)
    date_changes_df = calls(
        requests_df, "redate", "reservation_id", "check_in", "check_out"
    )
    return availability.screen_date_changes(open_tables(spark, folder), date_changes_df)


def vacant_periods(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """List each room's vacant date ranges from today to the end of the year."""
    year_end = date(today.year, 12, 31)
    return availability.vacant_periods(open_tables(spark, folder), today, year_end)


def never_booked_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """List rooms with no bookings or only cancelled bookings."""
    return occupancy.never_booked_rooms(open_tables(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """List pairs of overlapping stays in the same room."""
    return clashes.double_bookings(open_tables(spark, folder))


@tidying_up
def double_booking_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group related double bookings that must be resolved together."""
    return clashes.double_booking_groups(open_tables(spark, folder))


@tidying_up
def rehouse_double_bookings(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Propose room reassignments for current and future double-booked stays."""
    return clashes.rehouse_double_bookings(open_tables(spark, folder), today)


def daily_occupancy(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute daily occupancy for the current month."""
    return occupancy.daily_occupancy(
        open_tables(spark, folder), *defaults.get_month_bounds(today)
    )


def room_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare room types by inventory, bookings, revenue and rating."""
    return occupancy.room_type_performance(open_tables(spark, folder))


def rating_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count excellent, good and poor reviews per room type."""
    return occupancy.rating_breakdown(open_tables(spark, folder))


def room_night_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy, average rate and revenue per room by room type and month."""
    return occupancy.room_night_revenue(open_tables(spark, folder))


def hall_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hall's attendance, occupied time and peak number of concurrent events."""
    return occupancy.hall_utilisation(open_tables(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate invoiced revenue by month."""
    return revenue.monthly_revenue_trend(open_tables(spark, folder))


def revenue_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by stream: rooms, dining and events."""
    return revenue.revenue_by_stream(open_tables(spark, folder))


def hall_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank halls by event revenue."""
    return revenue.hall_revenue_rank(open_tables(spark, folder))


def menu_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each menu item's sales, discounts and rank."""
    return revenue.menu_sales(open_tables(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """List the top customers by lifetime value."""
    return guests.customer_lifetime_value(open_tables(spark, folder))


def above_average_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """List customers whose spend exceeds the mean invoice total."""
    return guests.above_average_spenders(open_tables(spark, folder))


def stays_without_dining(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's stays with no dining orders."""
    return guests.stays_without_dining(open_tables(spark, folder))


def guest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each guest's history in one row."""
    return guests.guest_profile(open_tables(spark, folder))


@tidying_up
def duplicate_guest_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate guest records that refer to the same person."""
    return guests.duplicate_guest_groups(open_tables(spark, folder))


def approx_monthly_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of arriving customers."""
    return estimates.approx_monthly_guests(open_tables(spark, folder))


def approx_invoice_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of invoice totals per month."""
    return estimates.approx_invoice_quantiles(open_tables(spark, folder))


def approx_most_wanted_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently requested rooms across searches and bookings."""
    return estimates.approx_most_wanted_rooms(read_requests(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each source table."""
    return quality.table_row_counts(open_tables(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate and null primary keys."""
    return quality.check_primary_key(open_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """List guests with duplicate email addresses."""
    return quality.check_unique(open_tables(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """List foreign key values with no matching parent row."""
    return quality.check_foreign_key(open_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """List nulls in required columns."""
    return quality.check_not_null(open_tables(spark, folder))


def check_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """List check constraint violations on dates, times and ratings."""
    return quality.check_predicate(open_tables(spark, folder))


def check_enum(spark: SparkSession, folder: str) -> DataFrame:
    """List invalid status values."""
    return quality.check_enum(open_tables(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """List strings and totals that exceed their column's length or precision."""
    return quality.check_type_bounds(open_tables(spark, folder))


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each logged request against the standard access policy."""
    return access.access_audit(
        read_requests(spark, folder), access.Policy.standard(spark)
    )


def grant_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's privileges and their usage counts in the request log."""
    return access.grant_usage(
        read_requests(spark, folder), access.Policy.standard(spark)
    )


def credential_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the password hash scheme of each submitted login."""
    return access.credential_audit(read_requests(spark, folder))


def publish_views(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Register the business SQL views and return their control totals."""
    return catalog.publish_views(open_tables(spark, folder), today)


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL functions and apply them to every room assignment."""
    return catalog.sql_functions(open_tables(spark, folder))

"""Job entry points: each ``query(spark, folder)`` runs and commits a job and returns its results.

Requests come from the request log in the input folder. Each job commits to ``output``, or by
default to a new folder on the cluster's shared storage, and reads its results back from there.
"""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from innledger import defaults
from innledger.jobs import (
    bills,
    bookings,
    checkouts,
    deletes,
    event_runs,
    events,
    guests,
    loading,
    logins,
    merging,
    payments,
    publishing,
    rates,
    rejects,
    replay,
    statuses,
)
from innledger.jobs.desk import ENVELOPE_COLUMNS, Job, handles, run_job
from innledger.plans.access import Policy
from innledger.session import map_concurrently
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import new_scratch_path
from innledger.sources.versions import Store, Version, open_tables


def load_database(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the export, enforcing its integrity constraints, and count loaded and rejected rows."""
    return loading.load_database(
        spark, folder, output or new_scratch_path(spark, "database")
    ).results


def ingest_reservations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the valid reservations, partitioned by arrival month."""
    reservations = loading.open_dataset(spark, folder, ["reservation"])["reservation"]
    version = loading.ingest_reservations(
        reservations, output or new_scratch_path(spark, "reservations")
    )
    return version.hotel["reservation"]


def create_reservations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged bookings."""
    return _run_request_job(bookings.create_reservations, spark, folder, output).results


def guard_room_assignments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged room assignments."""
    return _run_request_job(
        bookings.guard_room_assignments, spark, folder, output
    ).results


def swap_rooms(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged room assignments and removals together."""
    return _run_request_job(bookings.swap_rooms, spark, folder, output).results


def check_out(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Process the logged check-outs."""
    return _run_request_job(checkouts.check_out, spark, folder, output).results


def check_out_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged check-outs, and diff the committed tables against the input."""
    before = open_tables(spark, folder)
    after = _run_request_job(checkouts.check_out, spark, folder, output).hotel
    return checkouts.diff_statuses(before, after, checkouts.CHECK_OUT_TABLES)


def settle_stays(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged check-outs together with their front desk payments."""
    return _run_request_job(checkouts.settle_stays, spark, folder, output).results


def record_payments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged payments."""
    return _run_request_job(payments.record_payments, spark, folder, output).results


def sync_invoice_status(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = defaults.NEW_PAYMENTS_FROM,
) -> DataFrame:
    """Recompute the invoices with a payment on or after ``since``, and return all invoices."""

    def sync_recent_payments(hotel: Hotel) -> Changes:
        recent_payments = hotel["payment"].filter(to_date("payment_date") >= since)
        return payments.sync_invoice_status(hotel, recent_payments)

    store = Store(spark, output or new_scratch_path(spark, "invoices"))
    return payments.read_synced_invoices(
        store.run(None, open_tables(spark, folder), sync_recent_payments)
    )


def sync_room_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged status changes, and return all rooms."""
    return _run_request_job(statuses.sync_room_status, spark, folder, output).results


def repair_stored_statuses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Correct stale room statuses and invoice balances, and return the corrections."""
    store = Store(spark, output or new_scratch_path(spark, "repair"))
    hotel = open_tables(spark, folder)
    return store.run(
        None, hotel, lambda h: statuses.repair_stored_statuses(h, today)
    ).results


def rejected_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the logged bookings, check-outs, payments and assignments that would be rejected."""
    version = _run_request_job(rejects.rejected_requests, spark, folder, output)
    return version.hotel[rejects.REJECT_TABLE].select(
        *ENVELOPE_COLUMNS, "subject_id", "reason"
    )


def register_guests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged guest registrations."""
    return _run_request_job(guests.register_guests, spark, folder, output).results


def upsert_guests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the logged changes to guest details, and return all guests."""
    return guests.read_merged_guests(
        _run_request_job(guests.upsert_guests, spark, folder, output)
    )


def book_hall_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged hall bookings, and return the new events."""
    return _run_request_job(events.book_hall_events, spark, folder, output).results


def assign_event_staff(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the event staff assignment table from the request log."""
    return _run_request_job(events.assign_event_staff, spark, folder, output).results


def advance_hall_events(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Apply the logged staff assignments, then advance and return events as of the start of day."""

    @handles("add_crew")
    def staff_then_advance(hotel: Hotel, requests: DataFrame, now: datetime) -> Changes:
        staffed_hotel = hotel.apply(events.assign_event_staff(hotel, requests))
        return event_runs.advance_hall_events(staffed_hotel, now)

    now = datetime.combine(today, time())
    return _run_request_job(staff_then_advance, spark, folder, output, now=now).results


def invoice_hall_events(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Create invoices, dated at the start of the day, for completed events that have none."""
    job = partial(event_runs.invoice_hall_events, now=datetime.combine(today, time()))
    store = Store(spark, output or new_scratch_path(spark, "event-invoices"))
    return store.run(None, open_tables(spark, folder), job).results


def merge_duplicate_guests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge duplicate guest records, and return the deduplicated guests."""
    store = Store(spark, output or new_scratch_path(spark, "merged"))
    return store.run(
        None, open_tables(spark, folder), merging.merge_duplicate_guests
    ).results


def create_logins(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the login table from the request log."""
    return _run_request_job(logins.create_logins, spark, folder, output).results


def update_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the logged price changes, and return all prices."""
    return _run_request_job(rates.update_rates, spark, folder, output).results


def delete_guests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged requests to delete a guest."""
    return _run_request_job(deletes.delete_guests, spark, folder, output).results


def delete_room_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the logged requests to delete a room type."""
    return _run_request_job(deletes.delete_room_types, spark, folder, output).results


def delete_staff(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the logged event staff assignments and logins, then process the staff deletes."""

    @handles("add_crew", "add_login", "drop_staff")
    def staff_then_delete(hotel: Hotel, requests: DataFrame) -> Changes:
        upstream_jobs = (events.assign_event_staff, logins.create_logins)
        staff_changes, login_changes = map_concurrently(
            spark, lambda job: job(hotel, requests), upstream_jobs
        ).values()
        return deletes.delete_staff(
            hotel.apply(staff_changes).apply(login_changes), requests
        )

    return _run_request_job(staff_then_delete, spark, folder, output).results


def replay_desk_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the full log, including effects across request kinds, and return the outcomes."""
    hotel = open_tables(spark, folder)
    output = output or new_scratch_path(spark, "replay")
    version = replay.replay_desk_requests(hotel, hotel["desk_request"], output)
    return version.hotel[replay.OUTCOME_TABLE]


def refresh_guest_bills(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = defaults.LATER_ORDERS_FROM,
) -> DataFrame:
    """Store the bills as of ``since``, then merge in dining orders placed on or after that date."""
    store = Store(spark, output or new_scratch_path(spark, "bills"))
    hotel = open_tables(spark, folder)
    orders = hotel["dining_order"]
    is_new_order = to_date("order_time") >= since

    def build_initial_bills(hotel: Hotel) -> Changes:
        return bills.store_guest_bills(
            hotel.with_tables(dining_order=orders.filter(~is_new_order))
        )

    baseline = store.run(None, hotel, build_initial_bills).hotel
    merged = store.run(
        None,
        baseline,
        lambda h: bills.merge_dining_orders(h, orders.filter(is_new_order)),
    )
    return merged.hotel[bills.BILL_TABLE].select(
        "reservation_id", "previous_total", "total_charge", "new_orders"
    )


def report_pack(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Write the ten management reports, and return the row count of each."""
    hotel = open_tables(spark, folder)
    output = output or new_scratch_path(spark, "reports")
    version = publishing.report_pack(hotel, output, *defaults.get_month_bounds(today))
    return publishing.count_output_rows(version, "report_name")


def verification_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Run the consistency checks, and return a pass/fail summary."""
    hotel = open_tables(spark, folder)
    output = output or new_scratch_path(spark, "verification")
    return publishing.verification_run(hotel, output, today).results


def role_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Write each standard role's extract, and return row counts per role and dataset."""
    hotel = open_tables(spark, folder)
    output = output or new_scratch_path(spark, "extracts")
    version = publishing.role_extract(hotel, output, today, Policy.standard(spark))
    return publishing.count_output_rows(version, "name").selectExpr(
        "split_part(name, '/', 1) AS role_name",
        "split_part(name, '/', 2) AS data_set",
        "row_count",
    )


def _run_request_job(
    job: Job, spark: SparkSession, folder: str, output: str | None, **options
) -> Version:
    hotel = open_tables(spark, folder)
    # A new folder has no previous run to detect, so skip hashing the requests for a run id.
    output, run_id = (
        (output, None)
        if output
        else (new_scratch_path(spark, job.__name__), job.__name__)
    )
    return run_job(job, hotel, hotel["desk_request"], output, run_id, **options)

"""The bulk jobs commit the tables that handling their calls one at a time would leave."""

from datetime import date
from functools import wraps

import pytest

from innledger import Changes, Hotel, Store, run_job
from innledger.cli import REQUEST_JOBS
from innledger.jobs import (
    bills,
    bookings,
    checkouts,
    deletes,
    events,
    guests,
    logins,
    payments,
    rates,
    rejects,
    statuses,
)
from innledger.plans import billing, quality
from innledger.schema import DERIVED_TABLES, EXPORTED_TABLES, TABLES
from tests.support import (
    assert_same_rows,
    make_hotel,
    make_requests,
    tuples,
    write_input_tables,
)
from tests.support.serial import SerialRequestProcessor

REQUEST_KINDS_BY_JOB = {
    bookings.create_reservations: ["book"],
    bookings.guard_room_assignments: ["assign"],
    bookings.swap_rooms: ["assign", "unassign"],
    checkouts.settle_stays: ["check_out"],
    payments.record_payments: ["pay"],
    statuses.sync_room_status: ["status"],
    guests.register_guests: ["add_guest"],
    events.book_hall_events: ["add_event"],
    events.assign_event_staff: ["add_crew"],
    logins.create_logins: ["add_login"],
    rates.update_rates: ["reprice"],
    deletes.delete_room_types: ["drop_type"],
}


@pytest.fixture
def hotel(spark, messy_folder):
    return Hotel.from_folder(spark, messy_folder)


def assert_same_tables(hotel, desk, names=(*EXPORTED_TABLES, *DERIVED_TABLES)):
    for name in names:
        assert hotel[name].columns == TABLES[name].columns
        assert_same_rows(tuples(hotel[name]), desk.tuples(name))


def assert_matches_serial_reference(job, hotel, tables, output):
    version = run_job(job, hotel, hotel["desk_request"], str(output))
    desk = SerialRequestProcessor(tables)
    outcomes = desk.replay(*REQUEST_KINDS_BY_JOB[job])
    assert_same_tables(version.hotel, desk)
    if "refused" in version.outputs:
        expected = [
            (seq, found["reason"])
            for seq, found in outcomes.items()
            if "reason" in found
        ]
        assert 0 < len(expected) < len(outcomes)
        assert_same_rows(tuples(version.output("refused"), "seq", "reason"), expected)


@pytest.mark.parametrize("job", REQUEST_KINDS_BY_JOB)
def test_job_equals_serial_processing(
    hotel, messy_tables, tmp_path, with_other_cases, job
):
    with_other_cases(
        lambda job: assert_matches_serial_reference(
            job, hotel, messy_tables, tmp_path / job.__name__
        )
    )


def test_swaps_in_several_instalments(hotel, messy_tables, tmp_path, tiny_tasks):
    assert_matches_serial_reference(bookings.swap_rooms, hotel, messy_tables, tmp_path)


def test_jobs_chain_through_versions(hotel, messy_tables, tmp_path):
    """Later runs see earlier ones: stored logins and duties refuse repeats, and go with staff."""
    log = hotel["desk_request"]
    desk = SerialRequestProcessor(messy_tables)
    middle = sorted(call["seq"] for call in messy_tables["desk_request"])[800]
    for half in (f"seq < {middle}", f"seq >= {middle}"):
        for job in (events.assign_event_staff, logins.create_logins):
            hotel = run_job(job, hotel, log.filter(half), str(tmp_path)).hotel
    version = run_job(deletes.delete_staff, hotel, log, str(tmp_path))

    desk.replay("add_crew", "add_login")
    assert {} in desk.replay("drop_staff").values()
    assert version.number == 5
    assert_same_tables(version.hotel, desk, ["master_list", *DERIVED_TABLES])


def test_a_restarted_run_takes_effect_once(spark, hotel, tmp_path, stopping):
    log, output = hotel["desk_request"], str(tmp_path)
    with stopping(output, version=1):
        run_job(payments.record_payments, hotel, log, output)
    assert Store(spark, output).latest() is None

    first = run_job(payments.record_payments, hotel, log, output)
    again = run_job(payments.record_payments, first.hotel, log.repartition(3), output)
    accepted = first.results.filter("accepted").count()
    assert again.number == 1
    assert again.hotel["payment"].count() == hotel["payment"].count() + accepted


@pytest.mark.parametrize(
    "job", [job for job in REQUEST_JOBS.values() if hasattr(job, "kinds")]
)
def test_a_grown_log_applies_only_its_new_call(spark, tmp_path, with_other_cases, job):
    def check(job):
        seen, output = [], f"{tmp_path}/{job.__name__}"

        @wraps(job)
        def watched(hotel, requests):
            seen.append({seq for (seq,) in tuples(requests, "seq")})
            return Changes()

        log = make_requests(spark, job.kinds[-1], {}, {}, {"kind": "other"}, {})
        first = run_job(watched, make_hotel(spark), log.filter("seq IN (2, 4)"), output)
        run_job(watched, first.hotel, log.union(log), output)
        assert seen == [{2, 4}, {1}] and list(job.kinds) == REQUEST_KINDS_BY_JOB.get(
            job, list(job.kinds)
        )

    with_other_cases(check)


def test_a_late_copy_pays_nothing_and_other_tables_get_their_own_run(spark, tmp_path):
    def delivery(name, total):
        (tmp_path / name).mkdir()
        folder = write_input_tables(tmp_path / name, invoice=[{"total_amount": total}])
        return Hotel.from_folder(spark, folder)

    def pay(hotel, log):
        return run_job(payments.record_payments, hotel, log, f"{tmp_path}/out").hotel

    offers = (
        {"invoice_id": 1, "amount": amount, "method": "Cash"} for amount in (30, 5)
    )
    log = make_requests(spark, "pay", *offers, {"kind": "probe"})
    after = pay(pay(delivery("large", 100), log.filter("seq = 1")), log.union(log))
    assert tuples(after["payment"], "payment_id", "amount") == [(1, 30), (2, 5)]
    assert pay(delivery("small", 10), log.filter("seq = 1"))["payment"].isEmpty()


def test_deleting_guests_leaves_no_new_orphan(hotel):
    changes = deletes.delete_guests(hotel, hotel["desk_request"])
    after = hotel.apply(changes)
    deleted = {
        row.customer_id
        for row in changes.results.filter("outcome = 'deleted'").collect()
    }
    assert deleted
    for name in ("guest", "reservation", "hall_event", "invoice", "guest_feedback"):
        kept = [
            tuple(row)
            for row in hotel[name].collect()
            if row.customer_id not in deleted
        ]
        assert_same_rows(tuples(after[name]), kept)
    orphans = (
        quality.check_foreign_key(state).drop("orphan_rows") for state in (after, hotel)
    )
    assert set(tuples(next(orphans))) <= set(tuples(next(orphans)))


def test_a_second_repair_finds_nothing(hotel):
    today = date(2026, 8, 7)
    repaired = hotel.apply(statuses.repair_stored_statuses(hotel, today))
    assert statuses.repair_stored_statuses(repaired, today).results.isEmpty()


def test_overlapping_deliveries_bill_each_order_once(hotel):
    orders = hotel["dining_order"]
    first = bills.store_guest_bills(
        hotel.with_tables(dining_order=orders.filter("order_id < 15"))
    )
    state = hotel.apply(first)
    for delivery in ("order_id BETWEEN 10 AND 30", "order_id >= 20"):
        state = state.apply(bills.merge_dining_orders(state, orders.filter(delivery)))
    fresh = billing.guest_bill(hotel)
    assert tuples(state[bills.BILL_TABLE], *fresh.columns) == tuples(fresh)
    assert bills.merge_dining_orders(state, orders).upserted[bills.BILL_TABLE].isEmpty()


def test_the_reject_table_takes_no_call_twice(hotel, tmp_path):
    log, output = hotel["desk_request"], str(tmp_path)
    first = run_job(rejects.rejected_requests, hotel, log, output, run_id="monday")
    second = run_job(
        rejects.rejected_requests, first.hotel, log, output, run_id="tuesday"
    )
    assert tuples(second.hotel[rejects.REJECT_TABLE]) == tuples(
        first.hotel[rejects.REJECT_TABLE]
    )


def test_password_hashes_reach_only_the_login_table(hotel):
    changes = logins.create_logins(hotel, hotel["desk_request"])
    assert all("$2" not in str(output.collect()) for output in changes.outputs.values())

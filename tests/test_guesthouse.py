"""Tests for queries and jobs on a small guesthouse dataset with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from innledger import Hotel, Store, run_job
from innledger.cli import QUERIES, REQUEST_JOBS
from innledger.jobs import bills, dining, event_runs, merging, sign_ins, upkeep
from innledger.plans import billing, clashes
from tests.support import (
    make_dataframe,
    guesthouse,
    make_requests,
    tuples,
    write_input_tables,
)

NOW = datetime(2026, 8, 7)
NEW_YEAR = date(2027, 1, 1)


def august_date(day):
    return date(2026, 8, day)


# Expected sorted rows per query. Only the leading columns listed here are compared.
EXPECTED = {
    "zero_dining_bills": [(2, "Ann B", 0), (3, "Di", 0), (4, "Di", 0), (5, "Ann", 0)],
    "uninvoiced_business": [
        ("hall_event", 2, 2, august_date(1)),
        ("reservation", 4, 4, august_date(2)),
    ],
    "collections_worklist": [
        (1, "Ann", 80, 67),
        (2, "Ann", 2000, 18),
        (3, "Cy", 50, -3),
    ],
    "invoice_status_drift": [(1, "Paid", "Partial", 180, 100)],
    "receivables_aging": [
        (1, "a@made-up.example", "p1", 2, 2080, 67, 0, 2000, 0, 80, 0),
        (3, "c@made-up.example", "p2", 1, 50, -3, 50, 0, 0, 0, 0),
    ],
    "customer_statements": [
        (1, 1, "invoice", 1, datetime(2026, 6, 1, 9), 180, 180),
        (1, 2, "payment", 1, datetime(2026, 6, 2, 9), -100, 80),
        (1, 3, "invoice", 2, datetime(2026, 7, 20, 9), 2000, 2080),
        (3, 1, "payment", 2, datetime(2026, 8, 1, 9), -10, -10),
        (3, 2, "invoice", 3, datetime(2026, 8, 10, 9), 60, 50),
    ],
    "alternative_rooms": [(1, 101, 2, 102)],
    "screen_date_changes": [(2, 1, "possible", 1, 0), (3, 3, "room_unavailable", 1, 1)],
    "vacant_periods": [
        (101, august_date(11), NEW_YEAR, 143),
        (102, august_date(7), NEW_YEAR, 147),
        (103, august_date(7), NEW_YEAR, 147),
    ],
    "never_booked_rooms": [(103,), (104,)],
    "room_availability_per_assignment": [(101,), (101,), (102,), (103,), (104,)],
    "room_status_drift_per_assignment": [
        (101, "text", "Available", "Occupied", 1, "Ann"),
        (101, "text", "Available", "Occupied", 2, "Ann B"),
    ],
    "double_bookings": [
        (1, 2, 101, august_date(5), august_date(8), august_date(7), august_date(10)),
        (2, 3, 101, august_date(7), august_date(10), august_date(9), august_date(11)),
    ],
    "double_booking_groups": [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)],
    "room_night_revenue": [
        (1, "2026-07", 2, 100, 124, Decimal("1.6"), 50, Decimal("0.81")),
        (1, "2026-08", 9, 770, 124, Decimal("7.3"), Decimal("85.56"), Decimal("6.21")),
    ],
    "hall_utilisation": [(3, 3, 1, 1.0, 330, 2)],
    "menu_sales": [
        (7, "Soup", "Starter", 1, 2, 9, 1, 1),
        (8, "Salad", "Starter", 0, 0, 0, 0, 2),
    ],
    "customer_lifetime_value": [(1, "Ann", " ", 2, 2180, 1090)],
    "stays_without_dining": [(1, "Ann", 1, 2), (4, "Di", 2, 5)],
    "guest_profile": [
        (1, 1, 3, august_date(5), 1, 2180, 100, 0, None),
        (2, 1, 3, august_date(7), 1, 0, 0, 2, Decimal("4.5")),
        (3, 0, 0, None, 1, 60, 10, 0, None),
        (4, 2, 5, august_date(9), 0, 0, 0, 0, None),
    ],
    "duplicate_guest_groups": [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    "table_row_counts": [
        ("desk_request", 8, 8),
        ("dining_order", 2, 2),
        ("guest", 4, 4),
        ("guest_feedback", 4, 3),
        ("hall_event", 4, 4),
        ("invoice", 3, 3),
        ("master_list", 5, 5),
        ("order_item", 1, 1),
        ("payment", 3, 2),
        ("reservation", 5, 5),
        ("reservation_room", 5, 5),
        ("room", 4, 4),
    ],
    "check_not_null": [("guest", "email", 4)],
    "check_type_bounds": [("master_list", "entry_name", 9, 51)],
    "credential_audit": [
        (5, "porter", "manager", 9, "true", "$2b$12$", True),
        (6, None, None, None, "true", "plain", False),
    ],
    "publish_views": [
        ("event_bill", 4, 180 + 120 + 60 + 60),
        ("guest_bill", 5, 309 + 240 + 180 + 150 + 140),
        ("outstanding_invoices", 3, 2130),
        ("room_availability", 4, 400),
        ("room_type_performance", 1, 870),
    ],
    "check_out_snapshot": [
        ("dining_order", 1, "Open", "Billed"),
        ("invoice", 4, None, "Unpaid"),
        ("reservation", 1, "Checked_In", "Completed"),
    ],
    "report_pack": [
        ("above_average_spenders", 1),
        ("customer_lifetime_value", 1),
        ("daily_occupancy", 31),
        ("double_bookings", 2),
        ("hall_revenue_rank", 1),
        ("monthly_revenue_trend", 3),
        ("never_booked_rooms", 2),
        ("rating_breakdown", 1),
        ("revenue_by_stream", 3),
        ("stays_without_dining", 2),
    ],
    "verification_run": [
        ("double_bookings", 2, False),
        ("invoice_status", 1, False),
        ("invoice_totals", 1, False),
        ("password_hashes", 1, False),
        ("room_status", 1, False),
    ],
    "advance_hall_events": [
        (1, "Completed", "Completed", 100, 0, 0),
        (2, "Completed", "Completed", 0, 0, 0),
        (3, "Pending_Deposit", "Confirmed", 10, 0, 1),
        (4, "Cancelled", "Cancelled", 0, 1, 0),
    ],
    "invoice_hall_events": [(2, 2, True, None, 4, NOW, 120)],
    "merge_duplicate_guests": [
        (1, "Ann", "a@made-up.example", "p1", "i1", "Nowhere", 2, 1, 2, 1, 3),
        (4, "Di", None, "p4", "i4", None, 0, 0, 0, 0, 0),
    ],
}

# One request for each job that updates or deletes, with the expected rows written per table.
SMALL_CHANGE_CASES = {
    "check_out": (
        {"reservation_id": 1},
        {"reservation": 1, "dining_order": 1, "invoice": 1},
    ),
    "settle_stays": (
        {"reservation_id": 1},
        {"reservation": 1, "dining_order": 1, "invoice": 1},
    ),
    "sync_room_status": (
        {"reservation_id": 2, "new_status": "Checked_In"},
        {"reservation": 1, "room": 1},
    ),
    "swap_rooms": ({"reservation_id": 2, "room_id": 101}, {"reservation_room": 1}),
    "delete_guests": (
        {"customer_id": 3},
        {"guest": 1, "hall_event": 1, "invoice": 1, "payment": 1},
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("guesthouse"), **guesthouse.TABLES
    )


@pytest.fixture
def hotel(spark, folder):
    return Hotel.from_folder(spark, folder)


def count_rows_written(before, after):
    """Count the rows in the files a commit added to each table, asserting existing files remain."""
    row_counts = {}
    for name, old_table in before.stored.items():
        files = {*after.stored[name].paths, *after.stored[name].patches}
        assert files >= set(old_table.paths)
        if new_files := files - set(old_table.paths):
            row_counts[name] = (
                before.spark.read.schema(old_table.schema).parquet(*new_files).count()
            )
    return {name: num_rows for name, num_rows in row_counts.items() if num_rows}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, with_other_cases, name):
    def check(name):
        num_columns = len(EXPECTED[name][0])
        assert [
            row[:num_columns] for row in tuples(QUERIES[name](spark, folder))
        ] == EXPECTED[name]

    with_other_cases(check)


@pytest.mark.parametrize("name", SMALL_CHANGE_CASES)
def test_job_writes_only_changed_rows(spark, hotel, tmp_path, with_other_cases, name):
    def check(name):
        job, (request, expected) = REQUEST_JOBS[name], SMALL_CHANGE_CASES[name]
        requests_df = make_requests(spark, job.kinds[-1], request)
        version = run_job(job, hotel, requests_df, f"{tmp_path}/{name}")
        assert count_rows_written(hotel, version.hotel) == expected

    with_other_cases(check)


def test_merging_new_order_rewrites_only_affected_bill(spark, hotel, tmp_path):
    store = Store(spark, str(tmp_path))
    orders_df = hotel["dining_order"]
    initial_hotel = hotel.with_tables(dining_order=orders_df.filter("order_id = 2"))
    before = store.run(
        None, hotel, lambda _: bills.store_guest_bills(initial_hotel)
    ).hotel
    after = store.run(
        None, before, lambda state: bills.merge_dining_orders(state, orders_df)
    ).hotel
    assert count_rows_written(before, after) == {
        bills.BILL_TABLE: 1,
        bills.BILLED_ORDER_TABLE: 1,
    }


def test_reservation_lifecycle_from_booking_to_payment(spark, hotel, tmp_path):
    store = Store(spark, str(tmp_path))
    seqs = count(100)

    def run_and_get_rejections(job_name, *rows):
        job = REQUEST_JOBS[job_name]
        requests_df = make_requests(
            spark, job.kinds[0], *(row | {"seq": next(seqs)} for row in rows)
        )
        version = run_job(job, store.current(hotel), requests_df, str(tmp_path))
        return [
            reason for _, reason in tuples(version.output("refused"), "seq", "reason")
        ]

    def get_status(table, condition):
        return store.latest().hotel[table].filter(condition).first().status

    base_booking = {
        "customer_id": 3,
        "staff_id": 9,
        "check_in": "2026-08-07",
        "check_out": "2026-08-10",
    }
    bookings = [
        base_booking | {"room_id": 102, "num_guests": num_guests}
        for num_guests in (3, 2, 1)
    ]
    assert run_and_get_rejections("create_reservations", *bookings) == [
        "over_capacity",
        "room_unavailable",
    ]
    conflicting_assignment = {"reservation_id": 2, "room_id": 102, "amount": 80}
    assert run_and_get_rejections("guard_room_assignments", conflicting_assignment) == [
        "room_unavailable"
    ]
    assert (
        run_and_get_rejections(
            "sync_room_status", {"reservation_id": 6, "new_status": "Checked_In"}
        )
        == []
    )
    assert get_status("room", "room_id = 102") == "Occupied"
    assert run_and_get_rejections("check_out", *[{"reservation_id": 6}] * 2) == [
        "not_checked_in"
    ]
    assert get_status("room", "room_id = 102") == "Available"
    payments = (
        {"invoice_id": 4, "amount": amount, "method": "Card"} for amount in (200, 101)
    )
    assert run_and_get_rejections("record_payments", *payments) == ["exceeds_balance"]
    assert get_status("invoice", "invoice_id = 4 AND total_amount = 300") == "Partial"
    assert (
        clashes.double_bookings(store.latest().hotel).filter("room_id = 102").isEmpty()
    )
    assert (
        store.version(1).hotel["reservation"].filter("status = 'Confirmed'").count()
        == 3
    )


def test_ingest_dining_orders_is_idempotent(spark, hotel, tmp_path):
    hotel = hotel.with_tables(
        invoice=make_dataframe(
            spark, "invoice", [{"reservation_id": 4, "total_amount": 100}]
        ),
        dining_order=make_dataframe(
            spark, "dining_order", [{"reservation_id": 4, "order_status": "BILLED"}]
        ),
    )
    orders = [{"order_id": 5, "staff_id": 9}] * 2 + [{"order_id": 6, "staff_id": 3}]
    orders_df = make_dataframe(spark, "dining_order", orders).drop("order_status")
    keys = [(1, 7), (5, 7), (5, 3), (6, 7), (7, 7)]
    items = [
        {"order_id": order_id, "item_id": item_id, "price_charged": 4}
        for order_id, item_id in keys
    ]
    items_df = make_dataframe(spark, "order_item", items)
    first_run = dining.ingest_dining_orders(
        hotel, orders_df, items_df.drop("quantity"), str(tmp_path)
    )
    assert tuples(first_run.results) == [
        (1, "held", "Paid", 1, 9, 1),
        (5, "added", "Open", 1, 4, 1),
        (6, "unknown_staff", None, 0, 0, 1),
        (7, "no_order", None, 0, 0, 1),
    ]
    updated_hotel = hotel.with_tables(**first_run.tables)
    second_run = dining.ingest_dining_orders(
        updated_hotel, orders_df, items_df, str(tmp_path)
    )
    statuses = tuples(second_run.hotel["dining_order"], "order_id", "order_status")
    assert statuses == [(1, "Paid"), (5, "Open")]
    assert tuples(second_run.hotel["order_item"]) == [(1, 7, 2, 9), (5, 7, 1, 4)]


def test_maintenance_applies_add_close_and_drop_in_order(spark, hotel, tmp_path):
    expected = [
        ("hall", 3, "drop", "blocked", 4),
        ("hall", 9, "add", "duplicate_id", 0),
        ("hall", 20, "add", "applied", 0),
        ("menu_item", 8, "drop", "applied", 0),
        ("menu_item", 20, "add", "duplicate_id", 0),
        ("room", 101, "close", "applied", 3),
        ("room", 102, "drop", "unsupported", 1),
        ("room", 105, "add", "applied", 0),
        ("room", 106, "close", "not_found", 0),
    ]
    columns = ["table_name", "row_id", "action"]
    changes_df = spark.createDataFrame(
        [row[:3] for row in expected] * 2, columns
    ).selectExpr(
        "*",
        *(
            f"'new' AS {name}"
            for name in ("room_number", "floor_no", "entry_name", "category")
        ),
        *(f"1 AS {name}" for name in ("room_type_id", "capacity")),
    )
    first_run = upkeep.maintain_rooms_and_lists(hotel, changes_df, str(tmp_path))
    assert tuples(first_run.results) == expected
    updated_hotel = upkeep.maintain_rooms_and_lists(
        first_run.hotel, changes_df, str(tmp_path)
    ).hotel
    available_rooms = tuples(
        updated_hotel["room"].filter("status = 'Available'"), "room_id"
    )
    assert available_rooms == [(102,), (103,), (105,)]
    expected_rates = [(1, 100), (3, 60), (7, 5), (9, 0), (20, 0)]
    assert tuples(updated_hotel["master_list"], "entry_id", "rate") == expected_rates


def test_sign_ins_are_deduplicated_and_rejected_after_deactivation(spark, tmp_path):
    logins_df = make_dataframe(spark, "app_user", [{"staff_id": 9}]).selectExpr(
        "*", "2L AS seq"
    )
    rows = (
        {"staff_id": 9, "requested_at": f"2026-08-07 0{hour}:00"}
        for hour in range(1, 9)
    )
    requests_df = make_requests(spark, "other", *rows)
    attempts_df = requests_df.filter("seq IN (1, 3, 4, 6, 8)")
    deactivations_df = requests_df.filter("seq IN (5, 7)")
    sign_ins.record_sign_ins(
        logins_df, attempts_df.filter("seq < 8"), deactivations_df, str(tmp_path)
    )
    version = sign_ins.record_sign_ins(
        logins_df, attempts_df.union(attempts_df), deactivations_df, str(tmp_path)
    )
    last_login = datetime(2026, 8, 7, 4)
    assert tuples(version.results) == [(1, "text", 9, False, last_login, 5, 2, 2)]
    assert tuples(version.hotel["app_user"], "is_active", "last_login") == [
        (False, last_login)
    ]
    assert tuples(version.output("refused"), "seq", "reason") == [(8, "inactive")]


def test_scheduled_jobs_are_idempotent(spark, hotel, tmp_path):
    def run_twice(job):
        store = Store(spark, str(tmp_path))
        return store.run(None, store.run(None, store.current(hotel), job).hotel, job)

    as_of = datetime(2026, 9, 1, 11)
    advanced_df = run_twice(
        lambda state: event_runs.advance_hall_events(state, as_of)
    ).results
    assert tuples(advanced_df.filter("event_id = 3"), "old_status", "status") == [
        ("Completed",) * 2
    ]
    invoice_run = run_twice(lambda state: event_runs.invoice_hall_events(state, as_of))
    assert invoice_run.results.isEmpty()
    assert tuples(billing.uninvoiced_business(invoice_run.hotel), "table_name") == [
        ("reservation",)
    ]
    merge_run = run_twice(merging.merge_duplicate_guests)
    assert merge_run.output("merged").isEmpty()
    assert tuples(merge_run.hotel["guest_feedback"], "customer_id") == [(1,)] * 4

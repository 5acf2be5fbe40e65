"""Streaming jobs match their batch equivalents despite failures, duplicates and late data."""

import os
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from innledger import Hotel, Store
from innledger.jobs.payments import sync_invoice_status
from innledger.plans.access import Policy, access_audit
from innledger.plans.billing import dining_charges
from innledger.schema import TABLES
from innledger.sources.stored import Stored
from innledger.streaming import desk, ledger, monitors
from innledger.streaming.runner import read_committed_tables, read_parquet_stream
from tests.support import make_arrow_table, assert_same_rows, tuples, write_input_tables
from tests.support.serial import SerialRequestProcessor

# Maps each request kind to its streaming job and the tables that job modifies.
DESK_STREAMS = {
    "assign": (desk.stream_booking_guard, ["reservation_room"]),
    "pay": (desk.stream_record_payments, ["payment", "invoice"]),
    "status": (desk.stream_room_status, ["reservation", "room"]),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one Parquet file per batch and returns a stream of the files."""
    folder = tmp_path / "feed"
    folder.mkdir()

    def write_batches(table, *batches):
        for rows in batches:
            file_index = len(os.listdir(folder))
            path = folder / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(table, rows), path)
            os.utime(path, (1_700_000_000 + file_index,) * 2)
        return read_parquet_stream(spark, str(folder), table, files_per_batch=1)

    return write_batches


@pytest.fixture
def run_with_failures(spark, tmp_path, stopping):
    """Run a stream whose second micro-batch fails once before its commit and once just after."""

    def run(stream, *inputs):
        output_path = str(tmp_path / stream.__name__)
        for after_commit in (False, True):
            with stopping(output_path, version=3, after_commit=after_commit):
                stream(*inputs, output_path).awaitTermination()
        stream(*inputs, output_path).awaitTermination()
        assert Store(spark, output_path).latest().number == 4
        return read_committed_tables(spark, output_path)

    return run


@pytest.fixture
def hotel(spark, messy_folder):
    return Hotel.from_folder(spark, messy_folder)


def make_batches_with_late_duplicates(rows):
    batch_size = len(rows) // 3
    first = rows[:batch_size]
    second = rows[batch_size : 2 * batch_size]
    third = rows[2 * batch_size :]
    return first, second + first[::2], third + first[1::2]


@pytest.mark.parametrize("kind", DESK_STREAMS)
def test_desk_streams_match_serial_processing(
    hotel, messy_tables, deliver, run_with_failures, with_other_cases, kind
):
    requests = sorted(messy_tables["desk_request"], key=lambda request: request["seq"])
    stream_df = deliver("desk_request", *make_batches_with_late_duplicates(requests))

    def check(kind):
        stream, modified_tables = DESK_STREAMS[kind]
        committed = run_with_failures(stream, hotel, stream_df)
        reference = SerialRequestProcessor(messy_tables)
        expected = [
            (seq, outcome.get("reason"))
            for seq, outcome in reference.replay(kind).items()
        ]
        assert_same_rows(
            tuples(committed[desk.DECISION_TABLE], "seq", "reason"), expected
        )
        for name in modified_tables:
            assert_same_rows(tuples(committed[name]), reference.tuples(name))

    with_other_cases(check)


def test_invoice_status_stream_matches_batch(
    hotel, messy_tables, deliver, run_with_failures
):
    stream_df = deliver(
        "payment", *make_batches_with_late_duplicates(messy_tables["payment"])
    )
    initial_state = hotel.with_tables(payment=Stored(TABLES["payment"].struct))
    committed = run_with_failures(
        ledger.stream_invoice_status, initial_state, stream_df
    )
    batch_result = hotel.apply(sync_invoice_status(hotel, hotel["payment"]))
    assert tuples(committed["invoice"]) == tuples(batch_result["invoice"])
    assert tuples(committed["payment"]) == tuples(hotel.distinct("payment"))


def test_dining_tabs_stream_matches_batch(
    hotel, messy_tables, deliver, run_with_failures
):
    order_items = messy_tables["order_item"]
    stream_df = deliver(
        "order_item", order_items[::3], order_items[1::3], order_items[2::3]
    )
    committed = run_with_failures(ledger.stream_dining_tabs, hotel, stream_df)
    expected_df = dining_charges(hotel["dining_order"], hotel["order_item"])
    assert tuples(committed[ledger.TAB_TABLE], *expected_df.columns) == tuples(
        expected_df
    )
    orphans_df = hotel["order_item"].filter("order_id = 999")
    assert tuples(committed[ledger.ORPHAN_LINE_TABLE]) == tuples(orphans_df) != []


def test_late_payment_updates_its_daily_total(deliver, run_with_failures):
    early = {
        "payment_id": 1,
        "payment_date": "2026-01-01 23:59",
        "amount": 10,
        "method": "Cash",
    }
    later = {
        "payment_id": 2,
        "payment_date": "2026-08-01 00:00",
        "amount": 5,
        "method": None,
    }
    refund = early | {"payment_id": 3, "amount": -4, "method": "CASH"}
    stream_df = deliver("payment", [early, early], [later, early], [refund, later])
    committed = run_with_failures(ledger.stream_daily_takings, stream_df)
    assert tuples(committed[ledger.TAKINGS_TABLE]) == [
        (date(2026, 1, 1), "cash", 2, 10, 4),
        (date(2026, 8, 1), "unknown", 1, 5, 0),
    ]


def test_access_denials_stream_matches_batch(
    spark, hotel, messy_tables, deliver, run_with_failures
):
    policy = Policy.standard(spark)
    stream_df = deliver(
        "desk_request", *make_batches_with_late_duplicates(messy_tables["desk_request"])
    )
    committed = run_with_failures(monitors.stream_access_denials, stream_df, policy)
    denied_rows = (
        access_audit(hotel["desk_request"], policy).filter("NOT allowed").collect()
    )
    expected = Counter(
        "unknown" if row.db_account is None else row.db_account.lower()
        for row in denied_rows
    )
    assert (
        dict(tuples(committed[monitors.ACCESS_TABLE].groupBy("account").sum("denied")))
        == expected
    )


def test_search_conversion_joins_late_data_across_restarts(spark, deliver, tmp_path):
    def make_request(seq, kind, time, **overrides):
        dates = {"check_in": "2026-09-01", "check_out": "2026-09-03"}
        defaults = {"customer_id": 1, "room_id": 7, **dates}
        return (
            {"seq": seq, "kind": kind, "requested_at": f"2026-03-08 {time}"}
            | defaults
            | overrides
        )

    search = make_request(1, "probe", "01:50:00")
    output_path = str(tmp_path / "output")
    at_epoch = {"requested_at": "1970-01-01 00:00"}
    days_later = {"requested_at": "2026-03-15 12:00"}
    batches = [
        [
            make_request(-2, "probe", "", **at_epoch),
            make_request(-1, "book", "", **at_epoch),
        ],
        [
            search,
            make_request(2, "book", "01:49:59"),
            make_request(3, "book", "01:50:00"),
        ],
        [
            search,
            make_request(4, "book", "02:00:00", room_id=8),
            make_request(5, "probe", "02:10:00.9"),
        ],
        [
            make_request(6, "book", "02:20:00"),
            make_request(7, "book", "02:20:00.000001"),
        ],
        [
            make_request(20, "probe", "", **days_later),
            make_request(21, "book", "", **days_later),
        ],
        [
            make_request(8, "probe", "02:15:00"),
            make_request(9, "book", "02:44:00"),
            search,
        ],
    ]
    for rows in batches:
        monitors.stream_search_conversion(
            deliver("desk_request", rows), output_path
        ).awaitTermination()
    assert tuples(monitors.read_search_conversions(spark, output_path)) == [
        (-1, -2, 7, 0),
        (3, 1, 7, 0),
        (6, 1, 7, 1800),
        (6, 5, 7, 599),
        (6, 8, 7, 300),
        (7, 5, 7, 599),
        (7, 8, 7, 300),
        (9, 8, 7, 1740),
        (21, 20, 7, 0),
    ]


def test_denials_are_counted_in_hourly_windows_with_on_disk_state_store(
    spark, deliver, tmp_path
):
    def make_request(seq, time, action):
        access = {"db_account": "Accounts", "db_action": action, "db_object": "invoice"}
        return {"seq": seq, "requested_at": f"2026-03-08 {time}", **access}

    first_batch = [
        make_request(5, "02:59", "delete"),
        make_request(1, "02:00", "select"),
        make_request(6, "03:00", "select"),
    ]
    stream_df = deliver(
        "desk_request",
        first_batch,
        [make_request(3, "02:30", "update"), first_batch[0]],
    )
    query = monitors.stream_access_denials(
        stream_df, Policy.standard(spark), f"{tmp_path}/out"
    )
    query.awaitTermination()
    counts_df = read_committed_tables(spark, f"{tmp_path}/out")[monitors.ACCESS_TABLE]
    assert tuples(counts_df) == [("accounts", datetime(2026, 3, 8, 2), 3, 2, 3)]
    assert list(tmp_path.glob("out/checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_readers_return_committed_desk_stream_results(spark, deliver, tmp_path):
    stay_fields = {
        "check_in_date": "2026-08-01",
        "check_out_date": "2026-08-03",
        "status": "Confirmed",
    }
    folder = write_input_tables(
        tmp_path,
        room=[{"room_id": n, "status": "Available"} for n in (1, 2)],
        reservation=[{"reservation_id": n, **stay_fields} for n in (1, 2)],
        reservation_room=[{"reservation_id": 1, "room_id": 1}],
        invoice=[{"total_amount": 100}],
    )
    requests = [
        *(
            {"kind": "assign", "reservation_id": 2, "room_id": n, "amount": 9}
            for n in (1, 2)
        ),
        *(
            {"kind": "pay", "invoice_id": 1, "amount": 60, "method": "Cash"}
            for _ in range(2)
        ),
        {"kind": "status", "reservation_id": 1, "new_status": "Checked_In"},
    ]
    stream_df = deliver(
        "desk_request", [request | {"seq": seq} for seq, request in enumerate(requests)]
    )
    readers = {
        desk.stream_booking_guard: desk.assignment_decisions,
        desk.stream_record_payments: desk.payment_tallies,
        desk.stream_room_status: desk.room_statuses,
    }
    output_paths = {stream: f"{tmp_path}/{stream.__name__}" for stream in readers}
    hotel = Hotel.from_folder(spark, folder)
    for query in [
        stream(hotel, stream_df, output_path)
        for stream, output_path in output_paths.items()
    ]:
        query.awaitTermination()
    results = [
        read(read_committed_tables(spark, output_paths[stream]))
        for stream, read in readers.items()
    ]
    assert list(map(tuples, results)) == [
        [(0, 2, 1, False, "room_unavailable"), (1, 2, 2, True, None)],
        [(1, 1, 1, 60, "Partial")],
        [(1, "Occupied", 4), (2, "Available", None)],
    ]


def test_open_charge_includes_only_open_orders(spark, deliver, tmp_path):
    orders = [
        {"order_id": 1, "order_status": "OPEN"},
        {"order_id": 2, "order_status": "Billed"},
    ]
    hotel = Hotel.from_folder(spark, write_input_tables(tmp_path, dining_order=orders))
    stream_df = deliver(
        "order_item", [{"order_id": n, "price_charged": 10 * n} for n in (1, 2)]
    )
    ledger.stream_dining_tabs(hotel, stream_df, f"{tmp_path}/out").awaitTermination()
    tabs_df = read_committed_tables(spark, f"{tmp_path}/out")[ledger.TAB_TABLE]
    assert tuples(tabs_df, "order_lines", "dining_charge", "open_charge") == [
        (2, 30, 10)
    ]

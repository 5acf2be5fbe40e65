"""Tests that batch replay of the request log matches processing its requests serially."""

import pyarrow.parquet as pq
import pytest

from innledger import Hotel, Store
from innledger.jobs.replay import (
    OUTCOME_TABLE,
    guests,
    passes,
    replay_desk_requests,
    rooms,
    stays,
)
from innledger.schema import DERIVED_TABLES, SOURCE_TABLES, EXPORTED_TABLES, TABLES
from innledger.session import TASK_ROWS_SETTING
from innledger.sources.hotel import table_path
from tests.support import (
    assert_same_rows,
    collect_ordered_by_seq,
    tuples,
    write_input_tables,
)
from tests.support.serial import SerialRequestProcessor

RESULT_COLUMNS = ("reason", "new_id", "payment_id", "available", "total")


def assert_matches_serial_reference(version, tables):
    processor = SerialRequestProcessor(tables)
    expected = [
        (seq, *map(outcome.get, RESULT_COLUMNS))
        for seq, outcome in processor.replay().items()
    ]
    assert_same_rows(
        tuples(version.hotel[OUTCOME_TABLE], "seq", *RESULT_COLUMNS), expected
    )
    for name in (*EXPORTED_TABLES, *DERIVED_TABLES):
        assert_same_rows(
            tuples(version.hotel[name], *TABLES[name].columns), processor.tuples(name)
        )


def replay(spark, folder, output_path, **options):
    hotel = Hotel.from_folder(spark, folder)
    return replay_desk_requests(
        hotel, hotel["desk_request"], str(output_path), **options
    )


@pytest.fixture
def story():
    """Return input tables with a chain of dependent requests. The guest's details are synthetic."""
    booking = {"kind": "book", "staff_id": 2, "room_id": 1, "num_guests": 1}
    dates = {"check_in": "2026-09-01", "check_out": "2026-09-03"}
    guest_payload = '{"full_name": "B", "email": "b@made-up.example", "phone": "2", "id_number": "2"}'
    requests = [
        {"kind": "add_guest", "customer_id": 2, "payload": guest_payload},
        booking | dates | {"customer_id": 2},
        booking | dates | {"customer_id": 1},
        {"kind": "drop_guest", "customer_id": 2},
        {"kind": "unassign", "reservation_id": 1, "room_id": 1},
        {"kind": "drop_guest", "customer_id": 2},
        {"kind": "reprice", "entry_id": 1, "amount": 70},
        booking | dates | {"customer_id": 1},
        {"kind": "status", "reservation_id": 2, "new_status": "checked_in"},
        {"kind": "check_out", "reservation_id": 2, "amount": 100, "method": "Cash"},
        {"kind": "pay", "invoice_id": 1, "amount": 41, "method": "Cash"},
    ]
    return {
        "master_list": [
            {"entry_id": 1, "kind": "room_type", "rate": 50},
            {"entry_id": 2, "kind": "staff"},
        ],
        "guest": [{"customer_id": 1}],
        "room": [{"room_id": 1, "status": "Available"}],
        "desk_request": [
            request | {"seq": seq} for seq, request in enumerate(requests)
        ],
    }


@pytest.mark.parametrize("delivery", ["messy", "sample", "empty"])
def test_replay_equals_serial_processing(
    spark,
    messy_folder,
    empty_folder,
    data_dir,
    tmp_path,
    monkeypatch,
    with_other_cases,
    delivery,
):
    monkeypatch.setattr(rooms, "FEW_CHANGES", 3)
    folders = {
        "messy": messy_folder,
        "sample": f"{data_dir}/sf0.001",
        "empty": empty_folder,
    }

    def check_replay(delivery):
        folder = folders[delivery]
        tables = {
            name: pq.read_table(table_path(folder, name)).to_pylist()
            for name in SOURCE_TABLES
        }
        assert_matches_serial_reference(
            replay(spark, folder, tmp_path / delivery), tables
        )

    with_other_cases(check_replay)


def test_contended_room_adds_no_commit_and_restart_resumes_from_last_commit(
    spark, story, tmp_path, configure, stopping
):
    configure({TASK_ROWS_SETTING: "2"})
    folder = write_input_tables(tmp_path, **story)
    output_path = tmp_path / "out"
    with stopping(output_path, version=1, after_commit=True):
        replay(spark, folder, output_path, calls_per_commit=5)
    first_version = Store(spark, str(output_path)).latest()
    assert first_version.hotel[OUTCOME_TABLE].count() == 5
    input_tables = Hotel.from_folder(spark, folder).stored
    changed_tables = {
        name
        for name in input_tables
        if first_version.tables[name] != input_tables[name]
    }
    assert changed_tables == {"guest", "reservation"}

    version = replay(spark, folder, output_path)
    assert version.number == 2
    assert_matches_serial_reference(version, story)
    rejection_reasons = {2: "room_unavailable", 3: "blocked", 10: "exceeds_balance"}
    assert collect_ordered_by_seq(version.hotel[OUTCOME_TABLE], "reason") == [
        rejection_reasons.get(n) for n in range(11)
    ]
    assert replay(spark, folder, output_path).number == version.number


def test_full_stay_lifecycles_take_two_passes_regardless_of_count(
    spark, story, tmp_path, monkeypatch
):
    dates = {"check_in": "2026-09-01", "check_out": "2026-09-03"}
    booking = {
        "kind": "book",
        "customer_id": 1,
        "staff_id": 2,
        "num_guests": 1,
        **dates,
    }
    requests = [
        request
        for n in range(1, 301)
        for request in (
            booking | {"room_id": n},
            {"kind": "status", "reservation_id": n, "new_status": "Checked_In"},
            {"kind": "check_out", "reservation_id": n},
            {"kind": "pay", "invoice_id": n, "amount": 100, "method": "Card"},
        )
    ]
    tables = story | {
        "room": [{"room_id": n, "status": "Available"} for n in range(1, 301)],
        "desk_request": [
            request | {"seq": seq} for seq, request in enumerate(requests)
        ],
    }
    pass_calls = []
    original_run_pass = passes._run_pass
    monkeypatch.setattr(
        passes,
        "_run_pass",
        lambda *args: pass_calls.append(1) or original_run_pass(*args),
    )
    version = replay(spark, write_input_tables(tmp_path, **tables), tmp_path / "out")
    assert_matches_serial_reference(version, tables)
    assert (
        len(pass_calls) == 2
        and version.hotel["invoice"].filter("status = 'Paid'").count() == 300
    )


def test_later_pass_reevaluates_only_keys_affected_by_its_assumptions(
    spark, story, tmp_path, monkeypatch
):
    dates = {"check_in": "2026-09-01", "check_out": "2026-09-03"}
    booking = {
        "kind": "book",
        "customer_id": 1,
        "staff_id": 2,
        "num_guests": 1,
        **dates,
    }
    requests = [
        *(booking | {"room_id": n} for n in range(1, 21)),
        *({"kind": "quote", "reservation_id": n} for n in range(100, 110)),
        {"kind": "status", "reservation_id": 7, "new_status": "Cancelled"},
        booking | {"room_id": 7},
    ]
    tables = story | {
        "room": [{"room_id": n, "status": "Available"} for n in range(1, 21)],
        "desk_request": [
            request | {"seq": seq} for seq, request in enumerate(requests)
        ],
    }

    def capture_input_keys(module, func_name, key):
        captured_keys = []
        original_func = getattr(module, func_name)

        def spy(df, *args):
            captured_keys.append(
                {value for (value,) in tuples(df.select(key).dropna())}
            )
            return original_func(df, *args)

        monkeypatch.setattr(module, func_name, spy)
        return captured_keys

    stay_ids = capture_input_keys(stays, "judge_stay_calls", "reservation_id")
    room_ids = capture_input_keys(rooms, "judge_rooms", "room_id")
    assert_matches_serial_reference(
        replay(spark, write_input_tables(tmp_path, **tables), tmp_path / "out"), tables
    )
    assert stay_ids == [{7, *range(100, 110)}, {7}]
    assert room_ids == [set(range(1, 21)), {7}]


def test_passes_skip_infeasible_requests_and_resolved_guests(
    spark, story, tmp_path, monkeypatch
):
    request_dates = {"check_in": "2026-09-01", "check_out": "2026-09-03"}
    stay_dates = {f"{name}_date": day for name, day in request_dates.items()}
    stay = {"staff_id": 2, "status": "Confirmed", **stay_dates}
    booking = {
        "kind": "book",
        "customer_id": 1,
        "staff_id": 2,
        "num_guests": 1,
        **request_dates,
    }
    requests = [
        booking | {"room_id": 1},
        {"kind": "probe", "room_id": 1, **request_dates},
        booking | {"room_id": 2},
        *({"kind": "drop_guest", "customer_id": n} for n in (1, 5)),
        *({"kind": "quote", "reservation_id": n} for n in (1, 5)),
        {"kind": "drop_staff", "staff_id": 2},
        {"kind": "drop_type", "entry_id": 1},
    ]
    tables = story | {
        "guest": [{"customer_id": n, "email": str(n)} for n in (1, 5)],
        "room": [{"room_id": n, "status": "Available"} for n in (1, 2)],
        "reservation": [stay | {"reservation_id": n, "customer_id": n} for n in (1, 5)],
        "reservation_room": [{"reservation_id": 1, "room_id": 1, "rate_applied": 50}],
        "desk_request": [
            request | {"seq": seq} for seq, request in enumerate(requests)
        ],
    }
    captured_keys = {}

    def capture_input_keys(module, func_name, key):
        original_func = getattr(module, func_name)

        def spy(df, *args):
            captured_keys.setdefault(key, []).append(
                {value for (value,) in tuples(df, key)}
            )
            return original_func(df, *args)

        monkeypatch.setattr(module, func_name, spy)

    capture_input_keys(rooms, "judge_rooms", "seq")
    capture_input_keys(guests, "judge_guest_calls", "customer_id")
    capture_input_keys(stays, "stay_totals_at", "reservation_id")
    assert_matches_serial_reference(
        replay(spark, write_input_tables(tmp_path, **tables), tmp_path / "out"), tables
    )
    assert captured_keys["seq"] == [{2}, set()]
    assert (
        captured_keys["customer_id"] == captured_keys["reservation_id"] == [{1, 5}, {5}]
    )

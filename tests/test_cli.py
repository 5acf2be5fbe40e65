"""End-to-end CLI tests covering the daily workflow from initial load to reports."""

import shutil

import pytest

from innledger import Store, open_tables
from innledger.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(command, *extra_args):
        main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run_cli


def test_load_book_and_report(spark, run, data_dir, tmp_path):
    input_dir = f"{data_dir}/sf0.001"
    store_dir = str(tmp_path / "database")
    assert "Version 1" in run(f"load --tables {input_dir} --output {store_dir}")
    booking_command = (
        f"job create_reservations --tables {store_dir} --output {store_dir} --requests"
    )
    for _ in range(2):
        assert "Version 2" in run(booking_command, f"{input_dir}/desk_request.parquet")

    store = Store(spark, store_dir)
    stay_count = (
        open_tables(spark, store_dir)["reservation"].filter("num_nights > 0").count()
    )
    accepted_count = store.latest().results.filter("accepted").count()
    assert (
        stay_count
        == store.version(1).hotel["reservation"].count() + accepted_count
        > accepted_count
        > 0
    )

    run(f"query guest_bill --tables {store_dir} --save {tmp_path}/bills")
    bill = spark.read.parquet(f"{tmp_path}/bills").orderBy("reservation_id").tail(1)[0]
    stdout = run(
        f"sql --tables {store_dir}", f"SELECT reservation_total({bill.reservation_id})"
    )
    assert str(bill.total_charge) in stdout
    date_args = "--first-day 2026-09-01 --last-day 2026-09-07"
    assert "daily_occupancy" in run(
        f"reports --tables {store_dir} --output {tmp_path}/pack {date_args}"
    )


def test_script_and_stream_commands(spark, run, data_dir, tmp_path):
    input_dir = f"{data_dir}/sf0.001"
    run(f"dump-scripts payment --tables {input_dir} --scripts {tmp_path}/scripts")
    run(f"load-scripts payment --scripts {tmp_path}/scripts --output {tmp_path}/loaded")
    payment_count = open_tables(spark, f"{tmp_path}/loaded")["payment"].count()

    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    shutil.copy(f"{input_dir}/payment.parquet", feed_dir)
    run(
        f"stream stream_daily_takings --tables {input_dir} --feed {feed_dir} --output {tmp_path}/live"
    )
    takings_df = open_tables(spark, f"{tmp_path}/live")["daily_takings"]
    assert takings_df.groupBy().sum("payments").first()[0] == payment_count > 0


def test_room_is_available_accepts_literals_and_nulls(run, messy_folder):
    statement = (
        "SELECT room_is_available(999, DATE '2030-01-01', DATE '2030-01-02') AS unknown,"
        " count_if(room_is_available(room_id, NULL, NULL, NULL))"
        " = count_if(lower(status) <> 'maintenance') AS sellable FROM room GROUP BY 1"
    )
    assert "|false  |true    |" in run(f"sql --tables {messy_folder}", statement)


def test_list_prints_query_descriptions(run):
    assert "Bill each stay" in run("list")

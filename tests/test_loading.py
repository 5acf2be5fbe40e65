"""Tests for loading input datasets, and for quality checks on defects those datasets don't cover."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from innledger.jobs import loading
from innledger.operators import suspects
from innledger.plans import quality
from innledger.schema import EXPORTED_TABLES, STAY_STATUSES
from tests.support import (
    make_arrow_table,
    make_dataframe,
    make_hotel,
    get_physical_plan,
    tuples,
    write_input_tables,
)


def test_loaded_tables_pass_quality_checks(spark, messy_folder, tmp_path):
    first_version = loading.load_database(
        spark, messy_folder, str(tmp_path), run_id="load"
    )
    assert quality.check_foreign_key(first_version.hotel).isEmpty()
    assert quality.check_primary_key(first_version.hotel, EXPORTED_TABLES).isEmpty()
    assert quality.check_unique(first_version.hotel).isEmpty()
    stays = first_version.hotel["reservation"].collect()
    assert {stay.status for stay in stays} <= {None, *STAY_STATUSES}
    assert all(
        stay.num_nights == (stay.check_out_date - stay.check_in_date).days
        for stay in stays
    )

    assert (
        loading.load_database(spark, messy_folder, str(tmp_path), run_id="load").number
        == 1
    )
    reload_df = loading.load_database(spark, str(tmp_path), str(tmp_path)).results
    assert tuples(reload_df, "table_name", "rows_read") == tuples(
        reload_df, "table_name", "rows_loaded"
    )


def test_rejections_list_all_reasons_and_cascade_to_child_rows(spark, tmp_path):
    hotel = make_hotel(
        spark,
        guest=[
            {"customer_id": 1, "email": "a", "phone": None, "id_number": "9" * 51},
            {"customer_id": 2, "email": "A"},
            {"customer_id": 3, "email": "a"},
            {"customer_id": 4, "email": "b"},
            {"customer_id": 4, "email": "c"},
        ],
        invoice=[{"customer_id": 3}],
        payment=[{}, {}],
    )
    version = loading.load_tables(hotel, str(tmp_path))
    assert tuples(version.output("refused_guest"), "customer_id", "reasons") == [
        (1, "missing_value:phone,too_long:id_number"),
        (3, "not_unique:email"),
        (4, "duplicate_key"),
        (4, "duplicate_key"),
    ]
    rejected_payments = tuples(version.output("refused_payment"), "copies", "reasons")
    assert rejected_payments == [(2, "unknown_parent:invoice_id")]


@pytest.mark.parametrize("words, joined", [(suspects.BITMAP_WORDS, 3), (1, 500)])
def test_only_candidate_rows_are_joined_and_false_positives_do_not_affect_results(
    spark, tmp_path, monkeypatch, words, joined
):
    payments = [{"payment_id": payment_id} for payment_id in range(1000)]
    payments += [{"payment_id": 1}, {"payment_id": 1000, "invoice_id": 2}]
    payments += [{"payment_id": None}] * 2
    row_counts = []
    original_flag_known = loading.flag_known

    def spy(df, *args):
        if "payment_id" in df.columns:
            row_counts.append(df.count())
        return original_flag_known(df, *args)

    monkeypatch.setattr(loading, "flag_known", spy)
    monkeypatch.setattr(suspects, "BITMAP_WORDS", words)
    hotel = make_hotel(spark, guest=[{}], invoice=[{}], payment=payments)
    version = loading.load_tables(hotel, str(tmp_path))
    assert ("payment", 1004, 2, 2, 1000) in tuples(version.results)
    assert tuples(
        version.output("refused_payment"), "payment_id", "copies", "reasons"
    ) == [
        (None, 2, "missing_value:payment_id"),
        (1000, 1, "unknown_parent:invoice_id"),
    ]
    assert max(row_counts) <= joined


def test_all_foreign_keys_of_a_table_are_checked_in_one_scan(
    spark, messy_folder, tmp_path, monkeypatch, configure
):
    plans, original_written = [], loading.written

    def spy(df):
        plans.append(get_physical_plan(df))
        return original_written(df)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "999"})
    monkeypatch.setattr(loading, "written", spy)
    loading.load_database(spark, messy_folder, str(tmp_path))
    validation_plans = "".join(plan for plan in plans if "verdict=loaded" in plan)
    for name in ("reservation", "order_item", "invoice"):
        assert validation_plans.count(f"/{name}.parquet") == 1
    # Four tables reference the reservation table and share a single scan of it.
    assert validation_plans.count("/reservation/verdict=loaded") == 1


def test_foreign_keys_match_only_their_own_parent_and_skip_nulls(spark, tmp_path):
    stay = {"check_out_date": "2026-08-02"}
    event = {"end_time": "2026-08-01 14:00"}
    hotel = make_hotel(
        spark,
        master_list=[
            {"kind": "staff", "category": "Desk"},
            {"entry_id": 2, "kind": "hall"},
        ],
        guest=[{"email": "a"}, {"customer_id": 3, "email": "b"}],
        reservation=[stay, stay | {"reservation_id": 2, "staff_id": 2}],
        hall_event=[event, event | {"event_id": 2, "hall_id": 2}],
        invoice=[
            {},
            {"invoice_id": 2, "customer_id": 3, "reservation_id": 1, "event_id": 2},
            *[{"invoice_id": 3, "customer_id": 2, "reservation_id": 2, "event_id": 1}]
            * 2,
            {"invoice_id": 4, "customer_id": None},
        ],
        guest_feedback=[{"reservation_id": 3}, {"feedback_id": 2}],
    )
    version = loading.load_tables(hotel, str(tmp_path))
    assert tuples(version.hotel["reservation"], "reservation_id") == [(1,)]
    assert tuples(version.hotel["hall_event"], "event_id") == [(2,)]
    assert tuples(version.hotel["guest_feedback"], "feedback_id") == [(2,)]
    assert tuples(
        version.output("refused_invoice"), "invoice_id", "copies", "reasons"
    ) == [
        (
            3,
            2,
            "unknown_parent:customer_id,unknown_parent:reservation_id,unknown_parent:event_id",
        ),
        (4, 1, "missing_value:customer_id"),
    ]
    assert ("payment", 0, 0, 0, 0) in tuples(version.results)


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    folder = write_input_tables(tmp_path)
    rooms = make_arrow_table("room", [{}]).drop_columns(["status", "floor_no"])
    pq.write_table(
        rooms.append_column("floor_no", pa.array([1])), tmp_path / "room.parquet"
    )
    with pytest.raises(
        loading.SchemaMismatch, match="floor_no .* is bigint.*status .* is missing"
    ):
        loading.load_database(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ingest_overwrites_only_incoming_months_and_reservations(spark, tmp_path):
    def ingest(*stays):
        rows = [
            {
                "reservation_id": n,
                "check_in_date": arrival,
                "check_out_date": "2026-12-01",
            }
            for n, arrival in stays
        ]
        return loading.ingest_reservations(
            make_dataframe(spark, "reservation", rows), str(tmp_path)
        )

    ingest((1, "2026-07-31"), (2, "2026-08-01"))
    version = ingest((3, "2026-08-02"), (4, "2026-09-01"), (5, "2026-12-01"))
    stored_df = version.hotel["reservation"]
    expected = [(1, "2026-07"), (3, "2026-08"), (4, "2026-09")]
    assert tuples(stored_df, "reservation_id", "arrival_month") == expected
    rejected_rows = tuples(version.output("refused"), "reservation_id", "reasons")
    assert rejected_rows == [(5, "check_failed:reservation_dates")]

    ingest((3, "2026-08-02"), (6, "2026-08-03"))
    moved_and_invalidated = ingest((1, "2026-10-01"), (3, "2026-12-02"))
    expected = [(1, "2026-10"), (4, "2026-09"), (6, "2026-08")]
    stored_df = moved_and_invalidated.hotel["reservation"]
    assert tuples(stored_df, "reservation_id", "arrival_month") == expected


def test_primary_key_check_reports_null_and_conflicting_keys(spark):
    hotel = make_hotel(
        spark,
        invoice=[
            {"reservation_id": 5},
            {"event_id": 5},
            {"event_id": 5},
            {"invoice_id": None},
        ],
        order_item=[{"item_id": None}, {"item_id": 1}, {"item_id": 2}],
    )
    assert tuples(quality.check_primary_key(hotel)) == [
        ("invoice", None, None, 1, 1),
        ("invoice", 1, None, 3, 2),
        ("order_item", 1, None, 1, 1),
    ]


def test_quality_checks_cover_app_user_table(spark):
    logins = [(1, "anna", None), (2, "ANNA", None), (3, "bob", 7), (4, "carla", 7)]
    rows = [dict(zip(("user_id", "username", "staff_id"), login)) for login in logins]
    hotel = make_hotel(spark, app_user=rows)
    table_names = ["app_user"]
    assert tuples(quality.check_unique(hotel, "app_user", "username"), "user_id") == [
        (1,),
        (2,),
    ]
    assert tuples(quality.check_unique(hotel, "app_user", "staff_id"), "user_id") == [
        (3,),
        (4,),
    ]
    assert tuples(quality.check_predicate(hotel, table_names)) == [
        ("app_user", "username_length", 3)
    ]
    assert tuples(quality.check_foreign_key(hotel, table_names)) == [
        ("app_user", "staff_id", 7, 2)
    ]
    assert quality.check_enum(hotel, table_names).count() == 4

"""Tests for migrating an operational database from SQL scripts. People and logins are synthetic."""

from innledger import open_tables
from innledger.cli import main
from innledger.jobs import migration
from innledger.plans.billing import invoice_reconciliation
from innledger.sources.versions import Store
from tests.support import get_physical_plan, tuples

SCRIPT = """
USE operations;
INSERT INTO Customer (customer_id, full_name, email, phone, id_number) VALUES
(1, 'Ann O''Test', 'ann@made-up.example', '+9991', 'ZZ1');
INSERT INTO Staff (staff_id, full_name, job_title, department) VALUES (1, 'Bo', 'Porter', 'Desk');
INSERT INTO Room_Type VALUES (1, 'Attic', 80.00, 2);
INSERT INTO Hall VALUES (1, 'Barn', 40, 25.00);
INSERT INTO Menu_Item VALUES (1, 'Soup', 'Starters', 4.50);
INSERT INTO Room (room_id, room_number, floor_no, room_type_id) VALUES
(1, 'A', '1', 1),
(2, 'B', '1', 2);
INSERT INTO Reservation (reservation_id, customer_id, staff_id, check_in_date, check_out_date)
VALUES (1, 1, 1, '2026-02-27', '2026-03-01');
INSERT INTO Reservation_Room VALUES (1, 1, 75.00);
INSERT INTO Event (event_id, customer_id, hall_id, event_name, start_time, end_time)
VALUES (1, 1, 1, 'Quiz', '2026-02-28 19:00:00', '2026-02-28 21:00:00');
INSERT INTO Dining_Order VALUES (1, 1, 1, '2026-02-27 20:00:00', 'Open');
INSERT INTO Order_Item VALUES (1, 1, 2, 9.00);
INSERT INTO Invoice (invoice_id, customer_id, reservation_id, event_id, total_amount)
VALUES (1, 1, 1, 1, 210.00);
INSERT INTO Customer_Feedback (feedback_id, customer_id, rating) VALUES (1, 1, 5), (2, 1, 6);
INSERT INTO Staff_Event (staff_id, event_id) VALUES (1, 1), (1, 2);
INSERT INTO App_User (user_id, username, password_hash, role, staff_id)
VALUES (1, 'porter', 'made-up', 'manager', 1);
INSERT INTO Spa_Visit VALUES (1);
TRUNCATE Payment;
"""


def test_migration_loads_all_tables_and_preserves_foreign_keys(spark, tmp_path):
    script_path = tmp_path / "data.sql"
    output_path = str(tmp_path / "database")
    script_path.write_text(SCRIPT)
    main(
        [
            "migrate",
            "--scripts",
            str(script_path),
            "--output",
            output_path,
            "--renumber-lists",
        ]
    )

    hotel = open_tables(spark, output_path)
    version = Store(spark, output_path).latest()
    assert tuples(hotel["master_list"]) == [
        (11, "room_type", "Attic", None, 2, 80),
        (12, "hall", "Barn", None, 40, 25),
        (13, "menu_item", "Soup", "Starters", 0, 4.5),
        (14, "staff", "Bo", "Desk", 0, 0),
    ]
    assert tuples(invoice_reconciliation(hotel)) == [(1, 210, 2 * 75 + 9 + 2 * 25)]
    tables_with_rejections = tuples(
        version.results.filter("rows_refused > 0"), "table_name"
    )
    assert tables_with_rejections == [("guest_feedback",), ("room",), ("staff_event",)]
    assert tuples(hotel["staff"], "entry_id", "job_title", "phone") == [
        (14, "Porter", None)
    ]
    assert tuples(hotel["staff_event"]) == [(14, 1, "Coordinator")]
    logins = tuples(hotel["app_user"], "password_hash", "role", "staff_id")
    assert logins == [("made-up", "Manager", 14)]
    assert tuples(version.output("skipped"), "reason", "statement") == [
        ("no_data", "USE operations"),
        ("syntax", "TRUNCATE Payment"),
        ("unknown_table", "INSERT INTO Spa_Visit VALUES (1)"),
    ]


def test_target_table_filter_is_pushed_down_to_statement_scan(
    spark, tmp_path, monkeypatch, configure
):
    plans = {}
    original_inserted_rows = migration.inserted_rows

    def spy(statements_df, table, *aliases):
        plans[table.name] = get_physical_plan(statements_df)
        return original_inserted_rows(statements_df, table, *aliases)

    configure({"spark.sql.maxMetadataStringLength": "999"})
    monkeypatch.setattr(migration, "inserted_rows", spy)
    (tmp_path / "data.sql").write_text(SCRIPT)
    migration.migrate_database(
        spark, str(tmp_path / "data.sql"), str(tmp_path / "database")
    )
    assert "EqualTo(target,room)" in plans["room"]
    assert "In(target, [customer,guest])" in plans["guest"]

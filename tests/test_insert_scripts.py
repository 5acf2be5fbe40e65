"""Tests for reading and writing INSERT scripts. Comments and malformed statements are synthetic."""

from datetime import datetime

import pytest

from innledger import Hotel
from innledger.schema import EXPORTED_TABLES, TABLES
from innledger.sources import insert_scripts, row_values
from innledger.sources.insert_scripts import (
    inserted_rows,
    read_statements,
    write_insert_scripts,
)
from tests.support import make_dataframe, tuples

FEEDBACK = TABLES["guest_feedback"]
ROOM = TABLES["room"]
EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    "'",
    "''",
    "\\",
    "\\'",
    "';",
    ";;",
    "\\n",
    " padded\t\r\n",
    "\ufeff\x00\u2028 é🙂",
    '-- /* $1 "',
    "');\nINSERT INTO guest_feedback (feedback_id) VALUES (666);",
    "; INSERT INTO guest_feedback (feedback_id) VALUES (",
    ");\n-- not a comment; nor this",
    "it's; \\ " * 20_000,
]


def read_statements_from_text(spark, folder, text):
    (folder / "script.sql").write_text(text)
    return read_statements(spark, str(folder))


@pytest.mark.parametrize("rows_per_statement", [1, 4])
def test_edge_case_strings_round_trip_across_file_splits(
    spark, tmp_path, configure, tiny_tasks, rows_per_statement
):
    reviews = [
        {"feedback_id": n, "comments": text}
        for n, text in enumerate(EDGE_CASE_STRINGS * 2)
    ]
    source_df = make_dataframe(spark, FEEDBACK.name, reviews)
    folder = str(tmp_path / "scripts")
    write_insert_scripts(source_df.coalesce(2), FEEDBACK, folder, rows_per_statement)
    configure({"spark.sql.files.maxPartitionBytes": "30k"})
    loaded_df, malformed_df = inserted_rows(read_statements(spark, folder), FEEDBACK)
    assert tuples(loaded_df) == tuples(source_df)
    assert malformed_df.isEmpty()


@pytest.mark.parametrize("name", EXPORTED_TABLES)
def test_every_table_round_trips(spark, messy_folder, tmp_path, with_other_cases, name):
    def assert_round_trip(name):
        source_df = Hotel.from_folder(spark, messy_folder)[name]
        folder = str(tmp_path / name)
        write_insert_scripts(source_df, TABLES[name], folder, rows_per_statement=7)
        loaded_df, _ = inserted_rows(read_statements(spark, folder), TABLES[name])
        assert tuples(loaded_df) == tuples(source_df)

    with_other_cases(assert_round_trip)


def test_parses_handwritten_multi_table_script(spark, tmp_path):
    script = """
        USE some_db;
        INSERT INTO Other (a) VALUES ('x;y');
        insert into `Reviews`(Rating,feedback_id , date_submitted, comments)
        values (5,1,'2026-03-08 02:30:00','it\\'s') ,( -1, +2, null, Null );
        INSERT INTO reviews VALUES (3, 1, NULL, 4, 'all', '2026-01-01 00:00:00')
    """
    loaded_df, malformed_df = inserted_rows(
        read_statements_from_text(spark, tmp_path, script), FEEDBACK, "Reviews"
    )
    assert tuples(loaded_df, "feedback_id", "rating", "comments", "date_submitted") == [
        (1, 5, "it's", datetime(2026, 3, 8, 2, 30)),
        (2, -1, None, None),
        (3, 4, "all", datetime(2026, 1, 1)),
    ]
    assert malformed_df.isEmpty()


def test_malformed_statement_is_rejected_entirely(spark, tmp_path):
    script = """
        INSERT INTO room (room_id) VALUES (1);
        INSERT INTO room (room_id) VALUES (2), ('two');
        INSERT INTO room (room_id) VALUES (3), (3, 3);
        INSERT INTO room (room_id, colour) VALUES (4, 'red');
        INSERT INTO room (room_id) VALUES (5 + 5);
        DROP TABLE room;
        INSERT INTO room (room_id, status) VALUES (6, NULL);
        INSERT INTO room (room_id, status) VALUES (7, 'cut o
    """
    loaded_df, malformed_df = inserted_rows(
        read_statements_from_text(spark, tmp_path, script), ROOM
    )
    assert tuples(loaded_df, "room_id", "status") == [(1, "Available"), (6, None)]
    reasons = [reason for (reason,) in tuples(malformed_df, "reason")]
    assert reasons == [
        "column_names",
        "syntax",
        "syntax",
        "syntax",
        "value_count",
        "value_type",
    ]


def test_malformed_statement_does_not_affect_other_statements(
    spark, tmp_path, configure, tiny_tasks
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    values = {room_id: ["NULL", "'a'", "'a;b'"][room_id % 3] for room_id in range(60)}
    malformed_values = {
        1: "'it's'",
        11: "'never closed",
        20: "never opened'",
        32: "'a;b",
        40: "'a;b' c",
    }
    rows = (
        f"({room_id}, {value})"
        for room_id, value in (values | malformed_values).items()
    )
    script = "".join(
        f"INSERT INTO room (room_id, status) VALUES {row};\n" for row in rows
    )
    loaded_df, malformed_df = inserted_rows(
        read_statements_from_text(spark, tmp_path, script), ROOM
    )
    assert tuples(loaded_df, "room_id", "status") == [
        (room_id, [None, "a", "a;b"][room_id % 3])
        for room_id in values
        if room_id not in malformed_values
    ]
    assert malformed_df.filter("statement LIKE 'INSERT%'").count() == len(
        malformed_values
    )


def test_long_statement_loads_atomically_without_being_reassembled(spark, tmp_path):
    values_sql = ", ".join(f"({room_id}, 'a;b', ';')" for room_id in range(3000))
    statement = f"INSERT INTO room (room_id, floor_no, status) VALUES {values_sql}"
    statements_df = read_statements_from_text(
        spark, tmp_path, f"{statement}; {statement}, ('x', '', '');"
    )
    assert statements_df.filter("length(body) > 50").isEmpty()
    loaded_df, malformed_df = inserted_rows(statements_df, ROOM)
    assert tuples(loaded_df, "room_id", "floor_no", "status") == [
        (n, "a;b", ";") for n in range(3000)
    ]
    assert tuples(malformed_df, "reason") == [("value_type",)]


def test_handles_comments_and_control_characters(spark, tmp_path):
    script = r"""-- it's the first; really; yes
        -- retired; INSERT INTO room (room_id) VALUES (8); INSERT INTO room (room_id) VALUES (9);
        INSERT INTO room (room_id, status) VALUES (1, 'a\n\\n'); -- a second's comment
        INSERT INTO room VALUES (2, 2, 2, '; -- b;', 2);INSERT INTO room VALUES (3, 3, 3, 3, 3);
        -- the end"""
    loaded_df, malformed_df = inserted_rows(
        read_statements_from_text(spark, tmp_path, script), ROOM
    )
    assert tuples(loaded_df, "room_id", "status") == [
        (1, "a\n\\n"),
        (2, "; -- b;"),
        (3, "3"),
    ]
    assert malformed_df.isEmpty()


def test_fragments_are_sorted_without_their_text_payload(spark, tmp_path, monkeypatch):
    captured_rows = []
    original_with_running = insert_scripts.with_running

    def spy(df, *args, **kwargs):
        captured_rows.extend(df.collect())
        return original_with_running(df, *args, **kwargs)

    monkeypatch.setattr(insert_scripts, "with_running", spy)
    script = """-- one; it's whole
        INSERT INTO room (room_id, status) VALUES (1, 'payload');
        INSERT INTO room (room_id, status) VALUES (2, 'payload;cut'); no comment
        INSERT INTO room (room_id, status) VALUES (3, 'payload');"""
    loaded_df, malformed_df = inserted_rows(
        read_statements_from_text(spark, tmp_path, script), ROOM
    )
    assert tuples(loaded_df, "room_id", "status") == [
        (1, "payload"),
        (2, "payload;cut"),
    ]
    assert tuples(malformed_df, "reason") == [("syntax",)]
    assert captured_rows and "payload" not in str(captured_rows)


def test_values_are_parsed_consistently_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(row_values, "CHUNK_BYTES", 100)
    body = r"""( 'é(\\', -1.5e3 ,nUll),('''', 'NULL'), ('\',)\n', '', TRUE, 4)"""
    parts = [(part_id, body, [3, 0, 1, 2]) for part_id in range(7)]
    parts = spark.createDataFrame(
        parts, "part long, body string, places array<long>"
    ).coalesce(1)
    expected = [
        (2, None, None, "'", "NULL"),
        (3, None, None, "é(\\", "-1.5e3"),
        (4, "TRUE", None, "',)\n", ""),
    ]
    exploded_df = row_values.explode_rows(parts, ["a", "b", "c", "d"])
    assert tuples(exploded_df) == [
        (part_id, *row) for part_id in range(7) for row in expected
    ]

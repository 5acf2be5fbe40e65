"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from innledger import Hotel, schema
from innledger.schema import SOURCE_TABLES, TABLES
from innledger.sources.hotel import table_path

_DEFAULT_VALUES = {
    schema.ID: 1,
    schema.INT: 1,
    schema.TEXT: "text",
    schema.BOOLEAN: True,
    schema.MONEY: 0,
    schema.DATE: "2026-08-01",
    schema.TIMESTAMP: "2026-08-01 12:00",
}
_PARSERS = {
    schema.MONEY: lambda value: Decimal(str(value)),
    schema.DATE: lambda value: date.fromisoformat(str(value)),
    schema.TIMESTAMP: lambda value: datetime.fromisoformat(str(value)),
}


def make_row(table_name, values):
    """Build a row from the given values, using defaults for any missing required columns."""
    assert values.keys() <= set(TABLES[table_name].columns), values
    row = {}
    for field in TABLES[table_name].fields:
        value = values.get(
            field.name, _DEFAULT_VALUES[field.type] if field.required else None
        )
        parser = _PARSERS.get(field.type)
        row[field.name] = parser(value) if parser and value is not None else value
    return row


def make_arrow_table(table_name, rows):
    complete_rows = [make_row(table_name, row) for row in rows]
    return pa.Table.from_pylist(
        complete_rows, to_arrow_schema(TABLES[table_name].struct)
    )


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].struct
    )


def make_hotel(spark, **tables):
    table_names = {*SOURCE_TABLES, *tables}
    return Hotel(
        spark,
        {
            name: make_dataframe(spark, name, tables.get(name, []))
            for name in table_names
        },
    )


def make_requests(spark, kind, *requests):
    """Build a desk_request DataFrame with `seq` starting at 1. Each request may override `kind`."""
    rows = [
        {"seq": seq, "kind": kind, **request} for seq, request in enumerate(requests, 1)
    ]
    return make_dataframe(spark, "desk_request", rows)


def write_input_tables(input_dir, **tables):
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(input_dir), name),
        )
    return str(input_dir)


def tuples(rows, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_ordered_by_seq(rows, column):
    return [value for _, value in tuples(rows, "seq", column)]


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:5]}\nmissing: {missing[:5]}"


def run_sql(input_dir, query):
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(input_dir, name)}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(rows, input_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = rows.toArrow()
    expected = run_sql(input_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )

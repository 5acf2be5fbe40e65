"""Migrate a full operational database from its INSERT scripts.

The source has sixteen tables because it stores room types, halls, menu items and staff separately.
Scripts may use either the source table and column names or this library's.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length

from innledger.jobs.loading import validate_and_write_tables, aggregate_by_table
from innledger.operators.joins import union_by_name
from innledger.schema import (
    DERIVED_TABLES,
    ENTRY_KINDS,
    EXPORTED_TABLES,
    TABLES,
    TEXT,
    Field,
    Table,
)
from innledger.session import map_concurrently
from innledger.sources.hotel import Hotel
from innledger.sources.insert_scripts import inserted_rows, read_statements
from innledger.sources.scratch import temporary_tables
from innledger.sources.versions import PendingVersion, Store, Version

_MASTER_LIST = TABLES["master_list"]
_CATEGORY_FIELDS = (
    replace(_MASTER_LIST["category"], required=True),
    replace(_MASTER_LIST["capacity"], default="0"),
)
_STAFF_FIELDS = (
    Field("job_title", TEXT, max_length=150),
    Field("phone", TEXT, required=False, max_length=20),
)


def _build_list_table(kind: str, max_name_length: int, *fields: Field) -> Table:
    name_field = replace(_MASTER_LIST["entry_name"], max_length=max_name_length)
    return Table(
        kind,
        _MASTER_LIST.key,
        (_MASTER_LIST["entry_id"], name_field, _MASTER_LIST["rate"], *fields),
    )


MIGRATED_TABLES = {
    table.name: table
    for table in (
        _build_list_table("room_type", 50, _MASTER_LIST["capacity"]),
        _build_list_table("hall", 100, _MASTER_LIST["capacity"]),
        _build_list_table("menu_item", 100, *_CATEGORY_FIELDS),
        _build_list_table("staff", 50, *_CATEGORY_FIELDS, *_STAFF_FIELDS),
        *(
            TABLES[name]
            for name in (*EXPORTED_TABLES, *DERIVED_TABLES)
            if name != _MASTER_LIST.name
        ),
    )
}

# Target-to-source table names, for the tables whose names differ.
SOURCE_TABLE_NAMES = {
    "guest": "customer",
    "hall_event": "event",
    "guest_feedback": "customer_feedback",
}
# Source-to-target column names for each list table, in source column order.
SOURCE_COLUMN_MAPPINGS = {
    "room_type": {
        "room_type_id": "entry_id",
        "type_name": "entry_name",
        "base_rate": "rate",
        "max_occupancy": "capacity",
    },
    "hall": {
        "hall_id": "entry_id",
        "hall_name": "entry_name",
        "capacity": "capacity",
        "hourly_rate": "rate",
    },
    "menu_item": {
        "item_id": "entry_id",
        "item_name": "entry_name",
        "category": "category",
        "unit_price": "rate",
    },
    "staff": {
        "staff_id": "entry_id",
        "full_name": "entry_name",
        "job_title": "job_title",
        "department": "category",
        "phone": "phone",
    },
}


def migrate_database(
    spark: SparkSession,
    scripts: str,
    output: str,
    run_id: str | None = None,
    renumber_lists: bool = False,
) -> Version:
    """Load all sixteen tables with the ``load_tables`` validation rules and commit one version.

    The version also includes master_list, the union of the four list tables. Ids are preserved
    unless ``renumber_lists`` is set to resolve id collisions between the lists: room type 12 then
    becomes 121 and hall 12 becomes 122, in both the list and every foreign key. Statements that
    produced no rows are written to the ``skipped`` output.
    """
    store = Store(spark, output)
    if existing_version := store.find(run_id):
        return existing_version
    pending_version = PendingVersion(store, run_id)
    with temporary_tables(spark):
        statements = read_statements(spark, scripts)
        is_known_table = col("target").isin(
            *MIGRATED_TABLES, *SOURCE_TABLE_NAMES.values()
        )

        def parse_table(name: str) -> tuple[DataFrame, DataFrame]:
            source_name = SOURCE_TABLE_NAMES.get(name, name)
            column_mapping = SOURCE_COLUMN_MAPPINGS.get(name)
            # Filter on this table only, so predicate pushdown can skip other tables' row groups.
            table_statements = statements.filter(col("target").isin(name, source_name))
            rows, malformed = inserted_rows(
                table_statements, MIGRATED_TABLES[name], source_name, column_mapping
            )
            return (
                _remap_entry_ids(rows, MIGRATED_TABLES[name])
                if renumber_lists
                else rows
            ), malformed

        parsed = map_concurrently(spark, parse_table, MIGRATED_TABLES)
        hotel = Hotel(spark, {name: rows for name, (rows, _) in parsed.items()})
        loaded, rejected, validated = validate_and_write_tables(
            pending_version, hotel, list(MIGRATED_TABLES.values())
        )
        unrecognized = statements.filter(~is_known_table).selectExpr(
            "file",
            "coalesce(fault, 'unknown_table') AS reason",
            "header || body AS statement",
        )
        skipped = union_by_name(
            [unrecognized, *(malformed for _, malformed in parsed.values())]
        )
        outputs = pending_version.write_all(
            {"results": _summarize_migration(validated), "skipped": skipped}
        )
    return pending_version.publish(loaded, rejected | outputs)


def _summarize_migration(validated: dict[str, DataFrame]) -> DataFrame:
    """Return row counts per table, plus the total length of loaded text to detect truncation."""

    def select_text_length(name: str) -> DataFrame:
        text_columns = (
            field.name for field in MIGRATED_TABLES[name].fields if field.type == TEXT
        )
        return validated[name].select(
            "reasons", length(concat_ws("", *text_columns)).alias("length")
        )

    return aggregate_by_table(
        {name: select_text_length(name) for name in validated},
        rows_read="count(reasons)",
        rows_refused="count_if(reasons <> '')",
        rows_loaded="count_if(reasons = '')",
        text_length="sum(IF(reasons = '', length, 0))",
    )


def _remap_entry_ids(df: DataFrame, table: Table) -> DataFrame:
    kind_by_column = {fk.column: fk.kind for fk in table.foreign_keys if fk.kind}
    if table.name in ENTRY_KINDS:
        kind_by_column["entry_id"] = table.name
    return df.withColumns(
        {
            column: _encode_entry_id(column, kind)
            for column, kind in kind_by_column.items()
        }
    )


def _encode_entry_id(column: str, kind: str) -> Column:
    return col(column) * 10 + ENTRY_KINDS.index(kind) + 1

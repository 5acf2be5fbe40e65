"""Parse request payloads into table rows and validate them against the schema's constraints."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, when

from innledger.functions.forms import get_field_text, get_field_value, parse_payload
from innledger.functions.rules import first_violation, get_row_rules
from innledger.operators.joins import flag_known
from innledger.operators.mutations import conform_to_table
from innledger.schema import TEXT, Table
from innledger.sources.hotel import Hotel

MALFORMED = "malformed"
INVALID_FORMAT = "miswritten_value"
UNKNOWN_PARENT = "unknown_parent"


def parse_payload_fields(
    requests: DataFrame,
    table: Table,
    fields: Sequence[str],
    assigned: Collection[str] = (),
) -> DataFrame:
    """Parse the payload's ``fields`` into columns of ``table``, and add a rejection ``reason``.

    A missing field gets its column's default; an explicit null doesn't. The table's other columns
    come from the request itself, except those that are ``assigned`` after acceptance.
    """
    rows = requests.withColumn("form", parse_payload("payload")).withColumns(
        {name: get_field_value("form", table[name]) for name in fields}
    )
    format_errors = (
        when(isnull(name) & get_field_text("form", name).isNotNull(), INVALID_FORMAT)
        for name in fields
        if table[name].type != TEXT
    )
    reason = coalesce(
        when(isnull("form"), MALFORMED),
        *format_errors,
        first_violation(get_row_rules(table, assigned)),
    )
    return conform_to_table(table, rows.withColumn("reason", reason).drop("form"))


def lookup_parents(
    hotel: Hotel, rows: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows with parent-exists flags, and an orphan predicate per foreign key column."""
    orphan_checks = {}
    for fk in table.foreign_keys:
        flag_column = f"_has_{fk.column}"
        rows = flag_known(rows, hotel.ids(fk.parent, fk.kind, fk.column), flag_column)
        orphan_checks[fk.column] = expr(
            f"{fk.column} IS NOT NULL AND NOT {flag_column}"
        )
    return rows, orphan_checks


def reject_orphans(hotel: Hotel, rows: DataFrame, table: Table) -> DataFrame:
    """Set ``reason`` on rows that reference a missing parent and aren't already rejected."""
    flagged, orphan_checks = lookup_parents(hotel, rows, table)
    reason = coalesce(
        "reason",
        *(when(is_orphan, UNKNOWN_PARENT) for is_orphan in orphan_checks.values()),
    )
    return flagged.withColumn("reason", reason).select(*rows.columns)

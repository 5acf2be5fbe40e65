"""Delete rows according to the schema's ON DELETE actions: cascade, restrict and set null.

Each row requested for deletion, a *root*, is evaluated independently against the stored tables.
Its full cascade set is collected first. The root is blocked if a row outside that set references
it through a restricting foreign key, so the outcome doesn't depend on deletion order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from innledger.jobs.desk import handles
from innledger.operators.joins import lookup_join, semi_join, union_by_name
from innledger.schema import TABLES, ForeignKey, OnDelete, Table
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

_ROW_ID_COLUMNS = ("row_id", "second_id")


@dataclass(frozen=True)
class DeleteResult:
    """The result of deleting a set of root rows.

    ``outcomes`` has one row per root: outcome (not_found, blocked or deleted), blocking_rows, and
    one deleted row count per table, named after the table. ``unlinked`` lists the rows whose
    foreign key is set to null as (root, table_name, row_id). ``changes`` applies the delete.
    """

    outcomes: DataFrame
    unlinked: DataFrame
    changes: Changes


@handles("drop_guest")
def delete_guests(hotel: Hotel, requests: DataFrame) -> Changes:
    """Delete guests, cascading to their reservations, events, invoices, payments and reviews.

    The delete is blocked if a room assignment, a dining order, or another guest's invoice or review
    references one of those reservations or events.
    """
    delete_result = delete_rows(
        hotel, "guest", _get_root_ids(requests, "drop_guest", "customer_id")
    )
    results = delete_result.outcomes.selectExpr(
        "root AS customer_id",
        "outcome",
        "reservation AS reservations",
        "hall_event AS hall_events",
        "invoice AS invoices",
        "payment AS payments",
        "guest_feedback AS reviews",
    )
    return delete_result.changes | Changes(outputs={"results": results})


@handles("drop_type")
def delete_room_types(hotel: Hotel, requests: DataFrame) -> Changes:
    """Delete room types and their rooms, unless an assignment references one of the rooms."""
    root_ids = _get_root_ids(requests, "drop_type", "entry_id")
    delete_result = delete_rows(hotel, "master_list", root_ids, kind="room_type")
    results = delete_result.outcomes.selectExpr(
        "root AS room_type_id", "outcome", "blocking_rows", "room AS rooms_deleted"
    )
    return delete_result.changes | Changes(outputs={"results": results})


@handles("drop_staff")
def delete_staff(hotel: Hotel, requests: DataFrame) -> Changes:
    """Delete staff members that no reservation or order references.

    Their event assignments are deleted and their login is unlinked.
    """
    root_ids = _get_root_ids(requests, "drop_staff", "staff_id")
    delete_result = delete_rows(hotel, "master_list", root_ids, kind="staff")
    assignment_count_sql = "staff_event" if "staff_event" in hotel else "0L"
    results = delete_result.outcomes.join(
        delete_result.unlinked, "root", "left"
    ).selectExpr(
        "root AS staff_id",
        "outcome",
        "blocking_rows",
        f"{assignment_count_sql} AS assignments_deleted",
        "row_id AS unlinked_user_id",
    )
    return delete_result.changes | Changes(outputs={"results": results})


def delete_rows(
    hotel: Hotel, table_name: str, root_ids: DataFrame, kind: str | None = None
) -> DeleteResult:
    """Delete the distinct ids in column ``root`` from a table, or from one kind in master_list."""
    cascade_keys = _collect_cascade_keys(hotel, TABLES[table_name], root_ids, kind)
    foreign_keys = [
        (table, fk)
        for table in TABLES.values()
        for fk in _get_cascade_foreign_keys(hotel, table, cascade_keys, kind)
    ]
    restrict_fks = [
        (table, fk) for table, fk in foreign_keys if fk.on_delete is OnDelete.RESTRICT
    ]
    set_null_fks = [
        (table, fk) for table, fk in foreign_keys if fk.on_delete is OnDelete.SET_NULL
    ]

    effect_dfs = [root_ids.selectExpr("root", "0L AS blocking_rows")]
    effect_dfs += (
        _to_delete_effects(rows, name, "delete") for name, rows in cascade_keys.items()
    )
    effect_dfs += (
        _find_blocking_rows(hotel, table, fk, cascade_keys)
        for table, fk in restrict_fks
    )
    effect_dfs += (
        _to_delete_effects(
            _find_child_rows(hotel, table, fk, cascade_keys), table.name, fk.column
        )
        for table, fk in set_null_fks
    )
    effects = written(union_by_name(effect_dfs))
    outcomes = written(_summarize_outcomes(effects, table_name, list(cascade_keys)))
    applied_effects = lookup_join(
        effects, outcomes.filter("outcome = 'deleted'"), "root", "left_semi"
    )

    def get_affected_keys(table: Table, effect: str) -> DataFrame:
        rows = applied_effects.filter(
            (col("table_name") == table.name) & (col("effect") == effect)
        )
        return rows.select(
            *(col(source).alias(key) for source, key in zip(_ROW_ID_COLUMNS, table.key))
        )

    deleted_keys = {
        name: get_affected_keys(TABLES[name], "delete") for name in cascade_keys
    }
    set_null_updates = {}
    for table, fk in set_null_fks:
        rows = semi_join(
            hotel[table.name], get_affected_keys(table, fk.column), *table.key
        )
        set_null_updates[table.name] = rows.withColumn(
            fk.column, lit(None).cast("bigint")
        )
    unlinked = applied_effects.filter("effect <> 'delete'").select(
        "root", "table_name", "row_id"
    )
    return DeleteResult(
        outcomes, unlinked, Changes(deleted=deleted_keys, upserted=set_null_updates)
    )


def _get_root_ids(requests: DataFrame, kind: str, id_column: str) -> DataFrame:
    requested_ids = requests.filter(col("kind") == kind).select(
        col(id_column).alias("root")
    )
    return requested_ids.dropna().distinct()


def _collect_cascade_keys(
    hotel: Hotel, root_table: Table, root_ids: DataFrame, kind: str | None
) -> dict[str, DataFrame]:
    """Return the keys of the rows in each root's cascade set, by table name."""
    [key] = root_table.key
    existing_roots = hotel.ids(root_table.name, kind).join(
        root_ids, col(key) == col("root")
    )
    cascade_keys = {root_table.name: written(existing_roots)}
    for table in TABLES.values():
        child_dfs = [
            _find_child_rows(hotel, table, fk, cascade_keys)
            for fk in _get_cascade_foreign_keys(hotel, table, cascade_keys, kind)
            if fk.on_delete is OnDelete.CASCADE
        ]
        if child_dfs:
            cascade_keys[table.name] = (
                union_by_name(child_dfs).distinct()
                if len(child_dfs) > 1
                else child_dfs[0]
            )
    return cascade_keys


def _get_cascade_foreign_keys(
    hotel: Hotel, table: Table, cascade_keys: dict[str, DataFrame], kind: str | None
) -> list[ForeignKey]:
    foreign_keys = table.foreign_keys if table.name in hotel else ()
    return [
        fk
        for fk in foreign_keys
        if fk.parent in cascade_keys and (kind is None or fk.kind in (None, kind))
    ]


def _find_child_rows(
    hotel: Hotel, table: Table, fk: ForeignKey, cascade_keys: dict[str, DataFrame]
) -> DataFrame:
    """Return the root and key of each row that references a parent in the cascade set."""
    child_rows = lookup_join(
        hotel[table.name], _get_parent_keys(fk, cascade_keys), fk.column, "inner"
    )
    child_keys = child_rows.select("root", *table.key)
    return child_keys.distinct() if table.feed else child_keys


def _get_parent_keys(fk: ForeignKey, cascade_keys: dict[str, DataFrame]) -> DataFrame:
    [parent_key] = TABLES[fk.parent].key
    return cascade_keys[fk.parent].selectExpr("root", f"{parent_key} AS {fk.column}")


def _find_blocking_rows(
    hotel: Hotel, table: Table, fk: ForeignKey, cascade_keys: dict[str, DataFrame]
) -> DataFrame:
    """Count, per root, the rows that reference its cascade set without being part of it."""
    if table.name in cascade_keys:
        child_keys = _find_child_rows(hotel, table, fk, cascade_keys)
        blocking_keys = child_keys.join(
            cascade_keys[table.name], child_keys.columns, "left_anti"
        )
        counts = blocking_keys.withColumn("count", lit(1))
    else:
        counts_by_parent = (
            hotel.distinct(table.name, fk.column).groupBy(fk.column).count()
        )
        counts = counts_by_parent.join(_get_parent_keys(fk, cascade_keys), fk.column)
    return counts.groupBy("root").agg(F.sum("count").alias("blocking_rows"))


def _to_delete_effects(rows: DataFrame, table_name: str, effect: str) -> DataFrame:
    """Project rows to a schema shared by all tables.

    ``effect`` is 'delete' or the name of the column to set to null.
    """
    id_exprs = (
        f"{key} AS {alias}"
        for key, alias in zip(TABLES[table_name].key, _ROW_ID_COLUMNS)
    )
    return rows.selectExpr(
        "root", f"'{table_name}' AS table_name", f"'{effect}' AS effect", *id_exprs
    )


def _summarize_outcomes(
    effects: DataFrame, root_table: str, table_names: list[str]
) -> DataFrame:
    def count_deletes(table_name: str) -> Column:
        return expr(f"count_if(effect = 'delete' AND table_name = '{table_name}')")

    is_blocked = F.sum("blocking_rows") > 0
    outcome = when(count_deletes(root_table) == 0, "not_found").when(
        is_blocked, "blocked"
    )
    return effects.groupBy("root").agg(
        outcome.otherwise("deleted").alias("outcome"),
        F.sum("blocking_rows").alias("blocking_rows"),
        *(
            when(is_blocked, 0).otherwise(count_deletes(name)).alias(name)
            for name in table_names
        ),
    )

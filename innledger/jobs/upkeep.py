"""Apply managers' changes to the master data for rooms, halls and menu items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from innledger.functions.money import count_or_zero
from innledger.functions.rules import first_violation, get_row_rules
from innledger.functions.statuses import first_failure_reason
from innledger.jobs.desk import IS_ACCEPTED
from innledger.operators.joins import flag_known, lookup_join, semi_join, union_by_name
from innledger.operators.mutations import (
    conform_to_table,
    build_insert_rows,
    upsert,
    delete_by_key,
)
from innledger.schema import TABLES
from innledger.session import run_concurrently
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written
from innledger.sources.versions import Store, Version

ROOM = TABLES["room"]
ENTRY = TABLES["master_list"]

_CHANGE_COLUMNS = ("table_name", "row_id", "action")
# The table and foreign key column that reference each maintained entity.
REFERENCED_BY = {
    "room": ("reservation_room", "room_id"),
    "hall": ("hall_event", "hall_id"),
    "menu_item": ("order_item", "item_id"),
}
_IS_ADD_ROOM = "action = 'add' AND table_name = 'room'"
_IS_ADD_ENTRY = "action = 'add' AND table_name IN ('hall', 'menu_item')"
_IS_CLOSE_ROOM = "action = 'close' AND table_name = 'room'"
_IS_DROP_ENTRY = "action = 'drop' AND table_name IN ('hall', 'menu_item')"


def maintain_rooms_and_lists(
    hotel: Hotel, changes: DataFrame, output: str, run_id: str | None = None
) -> Version:
    """Apply changes (table_name, row_id, action): all adds first, then closes, then drops.

    ``add`` inserts a room, hall or menu_item from the change's remaining columns, named as in room
    or master_list; halls take precedence over menu items. ``close`` puts a room into maintenance,
    regardless of its bookings. ``drop`` deletes an unreferenced hall or menu item. Changes are
    deduplicated, and reapplying the same batch is idempotent.
    """
    return Store(hotel.spark, output).run(
        run_id, hotel, lambda h: _build_maintenance_changes(h, changes)
    )


def _build_maintenance_changes(hotel: Hotel, changes: DataFrame) -> Changes:
    deduplicated = changes.groupBy(*_CHANGE_COLUMNS).agg(
        F.max(struct(*changes.columns)).alias("change")
    )
    changes = written(deduplicated.select("change.*"))
    rooms, entries = run_concurrently(
        hotel.spark,
        lambda: written(_validate_new_rooms(hotel, changes.filter(_IS_ADD_ROOM))),
        lambda: written(_validate_new_entries(hotel, changes.filter(_IS_ADD_ENTRY))),
    )
    new_rooms, new_entries = (
        df.filter(IS_ACCEPTED).drop("reason") for df in (rooms, entries)
    )
    updated_hotel = hotel.apply(
        Changes(appended={"room": new_rooms, "master_list": new_entries})
    )

    additions = _union_rooms_and_entries(rooms, entries, "'add' AS action", "reason")
    enriched = flag_known(
        changes,
        _union_rooms_and_entries(updated_hotel["room"], updated_hotel["master_list"]),
        "known",
    )
    enriched = lookup_join(
        lookup_join(enriched, _count_references(hotel), _CHANGE_COLUMNS[:2]),
        additions,
        _CHANGE_COLUMNS,
    )
    is_supported = " OR ".join(
        [_IS_ADD_ROOM, _IS_ADD_ENTRY, _IS_CLOSE_ROOM, _IS_DROP_ENTRY]
    )
    reason = first_failure_reason(
        unsupported=expr(f"({is_supported}) IS NOT TRUE"),
        missing_value=isnull("row_id"),
        not_found=~col("known"),
        blocked=expr("action = 'drop' AND count > 0"),
    )
    outcome = coalesce("reason", reason, lit("applied")).alias("outcome")
    results = written(
        enriched.select(
            *_CHANGE_COLUMNS, outcome, count_or_zero("count").alias("naming_rows")
        )
    )

    applied = results.filter("outcome = 'applied'")
    closed_room_ids = applied.filter(_IS_CLOSE_ROOM).selectExpr("row_id AS room_id")
    closed_rooms = semi_join(
        updated_hotel["room"], closed_room_ids, "room_id"
    ).withColumn("status", lit("Maintenance"))
    dropped_entry_ids = applied.filter(_IS_DROP_ENTRY).selectExpr("row_id AS entry_id")
    return Changes(
        outputs={"results": results, "refused": results.filter("outcome <> 'applied'")},
        deleted={"master_list": dropped_entry_ids},
        upserted={"room": upsert(new_rooms, closed_rooms, ROOM.key)},
        appended={
            "master_list": delete_by_key(new_entries, dropped_entry_ids, ENTRY.key)
        },
    )


def _validate_new_rooms(hotel: Hotel, changes: DataFrame) -> DataFrame:
    rooms = flag_known(
        build_insert_rows(ROOM, changes, room_id=col("row_id")),
        hotel.ids("room"),
        "held",
    )
    rooms = flag_known(rooms, hotel.room_types.select("room_type_id"), "typed")
    reason = first_failure_reason(duplicate_id=col("held"), unknown_type=~col("typed"))
    reason = coalesce(reason, first_violation(get_row_rules(ROOM)))
    return conform_to_table(ROOM, rooms.select(*ROOM.columns, reason.alias("reason")))


def _validate_new_entries(hotel: Hotel, changes: DataFrame) -> DataFrame:
    entries = build_insert_rows(
        ENTRY, changes, entry_id=col("row_id"), kind=col("table_name")
    )
    entries = entries.withColumn("capacity", expr("IF(kind = 'hall', capacity, 0)"))
    entries = entries.withColumn("fault", first_violation(get_row_rules(ENTRY)))
    valid_hall_ids = entries.filter("kind = 'hall' AND fault IS NULL").select(
        "entry_id"
    )
    entries = flag_known(
        flag_known(entries, hotel.ids("master_list"), "held"),
        valid_hall_ids,
        "for_hall",
    )
    reason = expr("IF(held OR for_hall AND kind <> 'hall', 'duplicate_id', fault)")
    return entries.select(*ENTRY.columns, reason.alias("reason"))


def _union_rooms_and_entries(
    rooms: DataFrame, entries: DataFrame, *columns: str
) -> DataFrame:
    rooms = rooms.selectExpr("'room' AS table_name", "room_id AS row_id", *columns)
    return rooms.union(
        entries.filter("kind <> 'room'").selectExpr("kind", "entry_id", *columns)
    )


def _count_references(hotel: Hotel) -> DataFrame:
    references = (
        hotel[table].selectExpr(f"'{entity}' AS table_name", f"{column} AS row_id")
        for entity, (table, column) in REFERENCED_BY.items()
    )
    return union_by_name(references).groupBy("table_name", "row_id").count()

"""Prune stored tables to the rows a log can affect or depend on. Replay passes read only these."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.jobs.replay.common import COUNTER_TABLE, AUTO_INCREMENT_TABLES
from innledger.jobs.replay.deletes import select_delete_requests
from innledger.operators.joins import flag_known, semi_join, anti_join, union_by_name
from innledger.session import map_concurrently, run_concurrently
from innledger.sources.hotel import Hotel
from innledger.sources.scratch import written


def prune_to_referenced_rows(hotel: Hotel, log: DataFrame) -> Hotel:
    """Prune the large tables to rows that requests reference or deletes cascade to or are blocked by.

    Rows that reference an id above the current maximum are also kept, since a request may still
    create that id. ``COUNTER_TABLE`` holds the maximum ids of the unpruned tables.
    """
    guest_deletes, staff_deletes, type_deletes = (
        log.filter(f"kind = 'drop_{entity}'") for entity in ("guest", "staff", "type")
    )
    stays = _filter_referenced_rows(
        hotel["reservation"],
        reservation_id=log,
        customer_id=guest_deletes,
        staff_id=staff_deletes,
    )
    max_ids, stays, events = run_concurrently(
        hotel.spark,
        lambda: written(_get_max_ids(hotel)),
        lambda: written(stays),
        lambda: written(
            _filter_referenced_rows(
                hotel["hall_event"], event_id=log, customer_id=guest_deletes
            )
        ),
    )
    is_future_stay, is_future_event = build_future_id_conditions(max_ids)
    is_future_id = f"{is_future_stay} OR {is_future_event}"
    referenced_ids = union_by_name(
        df.select("reservation_id", "customer_id") for df in (log, stays)
    )
    type_delete_rooms = semi_join(
        hotel["room"],
        type_deletes.selectExpr("entry_id AS room_type_id"),
        "room_type_id",
    )
    room_ids = union_by_name(df.select("room_id") for df in (log, type_delete_rooms))
    cascade_keys = {
        "customer_id": guest_deletes,
        "reservation_id": semi_join(stays, guest_deletes, "customer_id"),
    }
    pruned = {
        "guest": _filter_referenced_rows(hotel["guest"], customer_id=referenced_ids),
        "reservation_room": _filter_referenced_rows(
            hotel["reservation_room"],
            is_future_stay,
            reservation_id=referenced_ids,
            room_id=room_ids,
        ),
        "dining_order": _filter_referenced_rows(
            hotel["dining_order"],
            is_future_stay,
            reservation_id=referenced_ids,
            staff_id=staff_deletes,
        ),
        "guest_feedback": _filter_referenced_rows(
            hotel["guest_feedback"], is_future_stay, **cascade_keys
        ),
        "invoice": _filter_referenced_rows(
            hotel["invoice"],
            is_future_id,
            invoice_id=log,
            event_id=events,
            **cascade_keys,
        ),
    }
    tables = map_concurrently(hotel.spark, lambda name: written(pruned[name]), pruned)
    tables |= {"reservation": stays, "hall_event": events, COUNTER_TABLE: max_ids}
    return hotel.with_tables(**tables)


def open_deletes(
    pruned_hotel: Hotel, log: DataFrame, static_assignments: DataFrame
) -> tuple[DataFrame, Hotel]:
    """Return the deletes that may succeed, and the tables pruned to the rows that may block them.

    Every other delete is blocked by a row that the log never removes: an order, a static
    (``lasting``) assignment, or the stay of a guest with no delete request.
    """
    orders = pruned_hotel["dining_order"]
    stays = pruned_hotel["reservation"]
    guest_deletes = log.filter("kind = 'drop_guest'")
    blocking_refs = union_by_name(
        df.select("reservation_id") for df in (orders, static_assignments)
    )
    undeletable_stays = semi_join(
        semi_join(stays, guest_deletes, "customer_id"), blocking_refs, "reservation_id"
    )
    blockers = [
        ("guest", "customer_id", undeletable_stays),
        ("staff", "staff_id", orders),
        ("staff", "staff_id", anti_join(stays, guest_deletes, "customer_id")),
        (
            "room_type",
            "room_type_id",
            semi_join(pruned_hotel["room"], static_assignments, "room_id"),
        ),
    ]
    blocked_keys = (
        df.selectExpr(f"'{kind}' AS kind", f"{key} AS id") for kind, key, df in blockers
    )
    deletes = written(
        anti_join(
            select_delete_requests(log), union_by_name(blocked_keys), "kind", "id"
        )
    )

    guest_ids = deletes.filter("kind = 'guest'").selectExpr("id AS customer_id")
    staff_ids = deletes.filter("kind = 'staff'").selectExpr("id AS staff_id")
    stays, events = run_concurrently(
        pruned_hotel.spark,
        lambda: written(
            _filter_referenced_rows(
                pruned_hotel["reservation"], customer_id=guest_ids, staff_id=staff_ids
            )
        ),
        lambda: written(
            semi_join(pruned_hotel["hall_event"], guest_ids, "customer_id")
        ),
    )
    is_future_stay, is_future_event = build_future_id_conditions(
        pruned_hotel[COUNTER_TABLE]
    )
    invoices = _filter_referenced_rows(
        pruned_hotel["invoice"],
        f"{is_future_stay} OR {is_future_event}",
        reservation_id=stays,
        event_id=events,
    )
    return deletes, pruned_hotel.with_tables(
        reservation=stays,
        hall_event=events,
        dining_order=orders.filter(is_future_stay),
        invoice=written(invoices),
    )


def build_future_id_conditions(max_ids: DataFrame) -> tuple[str, str]:
    """Return SQL predicates matching reservation ids and event ids that are not yet allocated."""
    max_row = max_ids.first()
    return (
        f"reservation_id > {max_row.reservation_id or 0}",
        f"event_id > {max_row.event_id or 0}",
    )


def _filter_referenced_rows(
    df: DataFrame, future_id_condition: str = "false", **references: DataFrame
) -> DataFrame:
    """Keep rows that meet ``future_id_condition`` or match any of ``references`` on its key column."""
    flagged = df
    for column, reference_df in references.items():
        flagged = flag_known(
            flagged, reference_df.select(column).distinct(), f"_by_{column}"
        )
    predicate = " OR ".join(
        [future_id_condition, *(f"_by_{column}" for column in references)]
    )
    return flagged.filter(predicate).select(*df.columns)


def _get_max_ids(hotel: Hotel) -> DataFrame:
    previous_max_ids = [hotel[COUNTER_TABLE]] if COUNTER_TABLE in hotel else []
    ids = union_by_name([*map(hotel.ids, AUTO_INCREMENT_TABLES), *previous_max_ids])
    return ids.agg(*(F.max(name).alias(name) for name in ids.columns))

"""Deduplicate guest records that belong to the same person."""

from pyspark.sql.functions import col, count, expr

from innledger.functions.money import count_or_zero
from innledger.jobs.guests import DETAIL_COLUMNS
from innledger.operators.joins import lookup_join, union_by_name
from innledger.plans.guests import duplicate_guest_groups
from innledger.session import run_concurrently
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import written

# Maps each table that references a guest to the result column counting its reassigned rows.
_MOVED_COUNT_COLUMNS = {
    "reservation": "reservations_moved",
    "hall_event": "events_moved",
    "invoice": "invoices_moved",
    "guest_feedback": "reviews_moved",
}


def merge_duplicate_guests(hotel: Hotel) -> Changes:
    """Merge each ``duplicate_guest_groups`` group into a master record and reassign its child rows.

    The lowest id is kept, and each detail column comes from the lowest id with a non-blank value.
    The ``merged`` output maps each removed customer_id to its master_id.
    """
    members = written(
        duplicate_guest_groups(hotel).filter("group_size > 1").drop("group_size")
    )
    duplicates = members.filter("customer_id <> master_id")
    detail_aggs = (
        expr(
            f"min_by({name}, struct(coalesce(trim({name}), '') = '', customer_id)) AS {name}"
        )
        for name in DETAIL_COLUMNS
    )
    guests_by_master = hotel["guest"].join(members, "customer_id").groupBy("master_id")
    child_rows = union_by_name(
        hotel.distinct(table, "customer_id").selectExpr("customer_id", f"1 AS {column}")
        for table, column in _MOVED_COUNT_COLUMNS.items()
    )
    children_by_master = lookup_join(
        child_rows, duplicates, "customer_id", "inner"
    ).groupBy("master_id")
    masters, moved_counts = run_concurrently(
        hotel.spark,
        lambda: written(
            guests_by_master.agg(
                *detail_aggs, (count("*") - 1).alias("records_removed")
            )
        ),
        lambda: written(
            children_by_master.agg(
                *(
                    count(column).alias(column)
                    for column in _MOVED_COUNT_COLUMNS.values()
                )
            )
        ),
    )
    masters = masters.join(moved_counts, "master_id", "left").withColumnRenamed(
        "master_id", "customer_id"
    )
    deduplicated = union_by_name(
        [hotel["guest"].join(members, "customer_id", "left_anti"), masters]
    )
    count_columns = ("records_removed", *_MOVED_COUNT_COLUMNS.values())
    reassigned = {
        table: lookup_join(hotel[table], duplicates, "customer_id", "inner").withColumn(
            "customer_id", col("master_id")
        )
        for table in _MOVED_COUNT_COLUMNS
    }
    return Changes(
        outputs={
            "results": deduplicated.withColumns(
                {name: count_or_zero(name) for name in count_columns}
            ),
            "merged": duplicates,
        },
        deleted={"guest": duplicates},
        upserted={"guest": masters, **reassigned},
    )

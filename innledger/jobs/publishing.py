"""Jobs that publish data for downstream consumers: reports, verification and per-role extracts.

Each job writes to a staging location first, so a failed run never exposes a partial folder.
"""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, col, explode, lit, lower, when

from innledger.operators.joins import row_counts
from innledger.plans import (
    access,
    availability,
    billing,
    clashes,
    guests,
    occupancy,
    revenue,
)
from innledger.plans.catalog import business_views
from innledger.plans.receivables import invoice_status_drift
from innledger.schema import SOURCE_TABLES, ENTRY_KINDS, EXPORTED_TABLES
from innledger.session import map_concurrently, clone_session
from innledger.sources import files
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.stored import Stored
from innledger.sources.versions import PendingVersion, Store, Version

VERIFIED_TABLES = tuple(name for name in SOURCE_TABLES if name != "guest_feedback")

# Only the DataSource V2 Parquet reader gets counts from footers. AQE can't improve such a plan.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}


def report_pack(
    hotel: Hotel,
    output: str,
    first_day: date,
    last_day: date,
    threshold: Decimal = guests.VALUED_CUSTOMER_THRESHOLD,
    run_id: str | None = None,
) -> Version:
    """Write the ten management reports, each in its sort order, from one snapshot of the tables.

    ``first_day`` and ``last_day`` bound the occupancy report. ``threshold`` applies to the
    lifetime-value report.
    """

    def build_reports(hotel: Hotel) -> Changes:
        return Changes(
            outputs={
                "customer_lifetime_value": guests.customer_lifetime_value(
                    hotel, threshold
                ),
                "hall_revenue_rank": revenue.hall_revenue_rank(hotel),
                "stays_without_dining": guests.stays_without_dining(hotel),
                "monthly_revenue_trend": revenue.monthly_revenue_trend(hotel),
                "never_booked_rooms": occupancy.never_booked_rooms(hotel),
                "double_bookings": clashes.double_bookings(hotel),
                "rating_breakdown": occupancy.rating_breakdown(hotel),
                "revenue_by_stream": revenue.revenue_by_stream(hotel),
                "above_average_spenders": guests.above_average_spenders(hotel),
                "daily_occupancy": occupancy.daily_occupancy(
                    hotel, first_day, last_day
                ),
            }
        )

    return Store(hotel.spark, output).run(run_id, hotel, build_reports)


def verification_run(
    hotel: Hotel, output: str, today: date, run_id: str | None = None
) -> Version:
    """Run the five consistency checks without modifying any table.

    The outputs are each check's failing rows under the check's name, the ``row_counts`` of the
    input tables, and ``results``, a pass/fail summary per check.
    """
    store = Store(hotel.spark, output)
    if existing_version := store.find(run_id):
        return existing_version
    checks = {
        "invoice_totals": billing.invoice_reconciliation(hotel).filter(
            "calculated <> total_amount"
        ),
        "room_status": availability.room_status_drift(hotel, today),
        "invoice_status": invoice_status_drift(hotel),
        "double_bookings": clashes.double_bookings(hotel),
        "password_hashes": access.credential_audit(hotel["desk_request"]).filter(
            "NOT hash_ok"
        ),
    }
    table_counts = row_counts(
        {name: hotel[name] for name in VERIFIED_TABLES}, "table_name"
    )

    pending_version = PendingVersion(store, run_id)
    outputs = pending_version.write_all(checks | {"row_counts": table_counts})
    summary = row_counts(
        {name: outputs[name].read(hotel.spark) for name in checks}, "check_name"
    ).selectExpr("check_name", "row_count AS findings", "row_count = 0 AS passed")
    return pending_version.publish(
        hotel.stored, outputs | {"results": pending_version.write("results", summary)}
    )


def role_extract(
    hotel: Hotel,
    output: str,
    today: date,
    policy: access.Policy,
    run_id: str | None = None,
) -> Version:
    """Publish to ``<output>/<role>/`` only the tables and views that the role may select.

    The paths are stable, so permissions can be granted on them. A rerun replaces each role's entire
    folder, and removes the folder of any role without grants. Earlier extracts are archived under
    ``<output>/_history``, outside the role folders. Outputs are named ``<role>/<dataset>``. Each
    dataset is computed for its first role and copied for the others. Logins are never extracted.
    """
    output = files.qualify_path(hotel.spark, output)
    store = Store(hotel.spark, f"{output}/_history")
    if existing_version := store.find(run_id):
        return existing_version
    datasets = {
        **business_views(hotel, today),
        **{
            name: hotel.distinct(name)
            for name in EXPORTED_TABLES
            if name != "master_list"
        },
        **{kind: hotel.entries(kind) for kind in ENTRY_KINDS},
    }
    roles_by_dataset = _get_roles_by_dataset(policy, list(datasets))
    pending_version = PendingVersion(store, run_id)

    def write_extracts(dataset: str) -> dict[str, Stored]:
        first_name, *other_names = (
            f"{role}/{dataset}" for role in roles_by_dataset[dataset]
        )
        original = pending_version.write(first_name, datasets[dataset])
        df = original.read(hotel.spark)
        return {first_name: original} | {
            name: pending_version.write(name, df) for name in other_names
        }

    extracts = map_concurrently(hotel.spark, write_extracts, roles_by_dataset).values()
    _swap_role_folders(
        pending_version,
        output,
        {role for roles in roles_by_dataset.values() for role in roles},
    )
    staged = (item for copies in extracts for item in copies.items())
    published = {
        name: replace(stored, paths=(f"{output}/{name}",)) for name, stored in staged
    }
    return pending_version.publish({}, published)


def count_output_rows(version: Version, label: str) -> DataFrame:
    """Return the ``row_count`` of each output of a version, with its name in column ``label``.

    Executors read only the Parquet footers, not the rows. One row per output is collected.
    """
    pushdown_version = replace(
        version, spark=clone_session(version.spark, _AGGREGATE_PUSHDOWN_CONF)
    )
    counts = row_counts(
        map_concurrently(
            pushdown_version.spark, pushdown_version.output, version.outputs
        ),
        label,
    )
    return version.spark.createDataFrame(counts.toArrow(), counts.schema)


def _swap_role_folders(
    pending_version: PendingVersion, output: str, roles: set[str]
) -> None:
    """Archive the current role folders and move the staged ones into place.

    Only folders registered by this job are modified, so a failed run is safe to retry.
    """
    spark = pending_version.store.spark
    registry_path = f"{pending_version.store.root}/roles"
    for role in roles.difference(files.list_file_names(spark, registry_path)):
        if files.exists(spark, f"{output}/{role}"):
            raise FileExistsError(f"{output}/{role} isn't an extract")
        files.write_text_atomically(spark, f"{registry_path}/{role}", role)
    for role in files.list_file_names(spark, registry_path):
        if files.exists(spark, f"{output}/{role}"):
            files.rename(
                spark, f"{output}/{role}", f"{pending_version.folder}-superseded-{role}"
            )
        if role in roles:
            files.rename(spark, f"{pending_version.folder}/{role}", f"{output}/{role}")


def _get_roles_by_dataset(
    policy: access.Policy, datasets: list[str]
) -> dict[str, list[str]]:
    """Map each dataset to the roles that may select it. Each pair is one folder to write."""
    granted_datasets = when(col("object") == access.WILDCARD, lit(datasets)).otherwise(
        array_intersect(array(lower("object")), lit(datasets))
    )
    select_grants = policy.role_grants.filter(
        lower("action").isin("select", access.WILDCARD)
    )
    roles_by_dataset: dict[str, list[str]] = {}
    for role, dataset in sorted(
        select_grants.select("role", explode(granted_datasets)).distinct().collect()
    ):
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", role):
            raise ValueError(f"The role name {role!r} can't be used as a folder name")
        roles_by_dataset.setdefault(dataset, []).append(role)
    return {
        name: roles_by_dataset[name] for name in datasets if name in roles_by_dataset
    }

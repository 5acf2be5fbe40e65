"""Load source data under the declared schemas and constraints, quarantining rejected rows."""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from graphlib import TopologicalSorter
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    stack,
    when,
    xxhash64,
)

from innledger.functions.dates import format_month
from innledger.functions.rules import (
    violation_labels,
    get_row_rules,
    normalize_unique_value,
)
from innledger.jobs.intake import UNKNOWN_PARENT
from innledger.operators.joins import (
    flag_known,
    lookup_join,
    semi_join,
    anti_join,
    union_by_name,
)
from innledger.operators.mutations import conform_to_table
from innledger.operators.suspects import split_candidate_matches
from innledger.schema import ENTRY_KINDS, EXPORTED_TABLES, ID, TABLES, ForeignKey, Table
from innledger.session import map_concurrently
from innledger.sources.hotel import Changes, Hotel, table_path
from innledger.sources.insert_scripts import inserted_rows, read_statements
from innledger.sources.scratch import temporary_tables, written
from innledger.sources.stored import Stored
from innledger.sources.versions import PendingVersion, Store, Version


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source file or has a different type."""


def open_dataset(
    spark: SparkSession, folder: str, tables: Sequence[str] = EXPORTED_TABLES
) -> Hotel:
    """Open a store's latest version, or a folder of source files after validating their schemas."""
    if latest := Store(spark, folder).latest():
        return latest.hotel

    def find_schema_mismatches(name: str) -> list[str]:
        actual_types = dict(spark.read.parquet(table_path(folder, name)).dtypes)
        expected_types = {
            field.name: field.type.simpleString() for field in TABLES[name].fields
        }
        return [
            f"{name}.{column} should be {expected}, but is {actual_types.get(column, 'missing')}"
            for column, expected in expected_types.items()
            if actual_types.get(column) != expected
        ]

    if mismatches := sum(
        map_concurrently(spark, find_schema_mismatches, tables).values(), []
    ):
        raise SchemaMismatch("; ".join(mismatches))
    return Hotel.from_folder(spark, folder)


def load_database(
    spark: SparkSession, folder: str, output: str, run_id: str | None = None
) -> Version:
    """Validate the exported files in ``folder`` and load them into ``output`` as one version."""
    return load_tables(open_dataset(spark, folder), output, run_id)


def load_tables(hotel: Hotel, output: str, run_id: str | None = None) -> Version:
    """Commit the rows that satisfy the declared constraints.

    Exact duplicates are dropped. Parents load before their children, so a rejection cascades to the
    row's descendants. Each table's rejected rows, with all their ``reasons``, go to the output
    ``refused_<table>``, and ``results`` has the row counts. The version stores each row only once.
    """
    store = Store(hotel.spark, output)
    if committed := store.find(run_id):
        return committed
    pending = PendingVersion(store, run_id)
    loaded, rejected, validated = validate_and_write_tables(
        pending, hotel, [TABLES[name] for name in EXPORTED_TABLES]
    )
    summary = aggregate_by_table(
        validated,
        rows_read="sum(copies)",
        rows_repeated="sum(copies - 1)",
        rows_refused="count_if(reasons <> '')",
        rows_loaded="count_if(reasons = '')",
    )
    return pending.publish(
        loaded, rejected | {"results": pending.write("results", summary)}
    )


def validate_and_write_tables(
    pending: PendingVersion, hotel: Hotel, tables: Sequence[Table]
) -> tuple[dict[str, Stored], dict[str, Stored], dict[str, DataFrame]]:
    """Validate the tables and write them to a pending version.

    Returns the loaded rows, the rejected rows, and both read back together. If the four entry kinds
    are supplied as separate tables, master_list is built from their loaded rows.
    """
    tables_by_name = {table.name: table for table in tables}
    loaded = {}
    rejected = {}
    validated = {}

    def load_table(name: str) -> tuple[DataFrame, dict[str, str]]:
        with temporary_tables(hotel.spark):
            rows = _validate_rows(
                hotel[name], tables_by_name[name], missing_ids.get(name, [])
            )
            return rows.drop("verdict"), pending.write_partitions(name, rows, "verdict")

    for level in _group_by_dependency_level(tables_by_name):
        children = [
            tables_by_name[name] for name in level if tables_by_name[name].foreign_keys
        ]
        with temporary_tables(hotel.spark):
            missing_ids = (
                _find_missing_parent_ids(hotel, children, Hotel(hotel.spark, loaded))
                if children
                else {}
            )
            load_results = map_concurrently(hotel.spark, load_table, level)
        for name, (rows, partition_dirs) in load_results.items():
            paths = {status: (folder,) for status, folder in partition_dirs.items()}
            loaded[name] = Stored(
                rows.drop("copies", "reasons").schema, paths.get("loaded", ())
            )
            rejected[f"refused_{name}"] = Stored(rows.schema, paths.get("refused", ()))
            validated[name] = Stored(rows.schema, tuple(partition_dirs.values())).read(
                hotel.spark
            )
        if "master_list" not in loaded:
            entry_dfs = (
                validated[kind].withColumn("kind", lit(kind)) for kind in ENTRY_KINDS
            )
            entries = (
                union_by_name(entry_dfs)
                .filter("reasons = ''")
                .select(*TABLES["master_list"].columns)
            )
            loaded["master_list"] = pending.write("master_list", entries)
    return loaded, rejected, validated


def aggregate_by_table(dfs: Mapping[str, DataFrame], **measures: str) -> DataFrame:
    """Compute SQL aggregates over each DataFrame, by table_name. An empty DataFrame yields 0."""
    spark = next(iter(dfs.values())).sparkSession
    table_names = spark.range(1).select(explode(lit(list(dfs))).alias("table_name"))
    tagged_dfs = (df.withColumn("table_name", lit(name)) for name, df in dfs.items())
    aggregates = (
        expr(f"coalesce({sql}, 0) AS {name}") for name, sql in measures.items()
    )
    return (
        union_by_name([*tagged_dfs, table_names]).groupBy("table_name").agg(*aggregates)
    )


def ingest_reservations(
    reservations: DataFrame, output: str, run_id: str | None = None
) -> Version:
    """Store reservations partitioned by arrival month, with nights and normalized statuses.

    Partitions present in the batch are overwritten. The others are retained, minus any reservations
    that reappear in the batch. Rows that violate a row-level rule go to the output ``refused``.
    Foreign keys aren't checked here.
    """
    store = Store(reservations.sparkSession, output)
    table = TABLES["reservation"]
    if committed := store.find(run_id):
        return committed
    pending = PendingVersion(store, run_id)
    reasons = concat_ws(",", *violation_labels(get_row_rules(table)))
    validated = reservations.select(*table.columns, reasons.alias("reasons"))
    accepted = conform_to_table(
        table, validated.filter("reasons = ''").drop("reasons")
    ).withColumn("arrival_month", format_month("check_in_date"))

    # Rebalancing keeps the file count per partition low, and still splits skewed months.
    rebalanced = accepted.hint("rebalance", "arrival_month")
    new_paths = pending.write_partitions(
        table.name, rebalanced, "arrival_month"
    ).values()
    stored = pending.previous.tables.get(table.name) if pending.previous else None
    if stored and (stored.patches or not stored.partitioned):
        raise ValueError(f"{output} holds a reservation table that isn't kept by month")
    partitions = {posixpath.basename(path): path for path in new_paths}
    if stored:
        retained_paths = tuple(
            path for path in stored.paths if posixpath.basename(path) not in partitions
        )
        partitions |= _remove_stays_from_partitions(
            pending, replace(stored, paths=retained_paths), reservations
        )
    return pending.publish(
        {
            table.name: Stored(
                accepted.schema, tuple(partitions.values()), partitioned=True
            )
        },
        {"refused": pending.write("refused", validated.filter("reasons <> ''"))},
    )


def load_insert_scripts(
    spark: SparkSession,
    scripts: str,
    table: str,
    output: str,
    script_table: str | None = None,
    run_id: str | None = None,
) -> Version:
    """Load a table from files of INSERT statements, which may refer to it as ``script_table``.

    Exact duplicates are dropped. Statements that can't be parsed go to the output ``refused``.
    """

    def build_changes(_: Hotel) -> Changes:
        statements = read_statements(spark, scripts)
        rows, unparsable = inserted_rows(statements, TABLES[table], script_table)
        return Changes(
            outputs={"refused": unparsable}, replaced={table: rows.distinct()}
        )

    return Store(spark, output).run(run_id, Hotel(spark, {}), build_changes)


def _remove_stays_from_partitions(
    pending: PendingVersion, retained: Stored, incoming: DataFrame
) -> dict[str, str]:
    """Remove incoming reservations from the retained partitions and return the partition paths.

    Only partitions that contain an incoming reservation are rewritten.
    """
    rows = retained.read(incoming.sparkSession)
    superseded = semi_join(rows, incoming, "reservation_id")
    stale_months = superseded.agg(collect_set("arrival_month")).first()[0]
    remaining = anti_join(
        rows.filter(col("arrival_month").isin(stale_months)), incoming, "reservation_id"
    )
    paths = [
        path for path in retained.paths if path.rpartition("=")[2] not in stale_months
    ]
    paths += pending.write_partitions("carried", remaining, "arrival_month").values()
    return {posixpath.basename(path): path for path in paths}


def _group_by_dependency_level(
    tables: Mapping[str, Table],
) -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order, with parents before their children."""
    sorter = TopologicalSorter(
        {
            name: {
                fk.kind if fk.kind in tables else fk.parent for fk in table.foreign_keys
            }
            for name, table in tables.items()
        }
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _find_missing_parent_ids(
    hotel: Hotel, tables: Sequence[Table], parents: Hotel
) -> dict[str, list[DataFrame]]:
    """Return, per table and foreign key, the ids missing from the parent that any table references.

    All foreign keys are checked in one aggregation, so each table and each parent is read once.
    """
    targets = dict.fromkeys(
        (fk.parent, fk.kind) for t in tables for fk in t.foreign_keys
    )
    target_indexes = {target: lit(index) for index, target in enumerate(targets)}

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        foreign_keys = table.foreign_keys
        pairs = (
            (target_indexes[fk.parent, fk.kind], col(fk.column).cast(ID))
            for fk in foreign_keys
        )
        stacked = stack(lit(len(foreign_keys)), *chain.from_iterable(pairs))
        return hotel[table.name].select(stacked.alias("parent", "id"))

    referenced = union_by_name(map(unpivot_foreign_keys, tables)).dropna()
    existing = union_by_name(
        parents.ids(*target, "id").withColumn("parent", target_indexes[target])
        for target in targets
    )
    all_ids = union_by_name(
        [
            referenced.withColumn("known", lit(False)),
            existing.withColumn("known", lit(True)),
        ]
    )
    flagged_ids = all_ids.groupBy("parent", "id").agg(bool_or("known").alias("known"))
    missing_ids = written(flagged_ids.filter("NOT known").drop("known"))

    def get_missing_ids(table: Table, fk: ForeignKey) -> DataFrame:
        id_column = (
            col("id")
            .cast(hotel[table.name].schema[fk.column].dataType)
            .alias(fk.column)
        )
        return missing_ids.filter(
            col("parent") == target_indexes[fk.parent, fk.kind]
        ).select(id_column)

    return {
        table.name: [get_missing_ids(table, fk) for fk in table.foreign_keys]
        for table in tables
    }


def _validate_rows(
    rows: DataFrame, table: Table, missing_ids: Sequence[DataFrame]
) -> DataFrame:
    """Return each distinct row with its ``copies`` count, rejection ``reasons`` and ``verdict``.

    Duplicate detection reads only the key and unique columns. Only rows that may match a duplicate
    or a foreign key's ``missing_ids`` are shuffled in full; the rest are validated map-side.
    """
    rows = rows.select(*table.columns)
    unique_hashes = {
        f"_unique_{name}": xxhash64(normalize_unique_value(table[name]))
        for name in table.unique
    }
    hashed = rows.withColumns(unique_hashes)
    duplicates = [
        _find_duplicate_keys(hashed, *table.key),
        *(_find_duplicate_keys(hashed, name) for name in unique_hashes),
    ]
    candidates, unmatched = split_candidate_matches(hashed, [*duplicates, *missing_ids])

    unmatched = unmatched.withColumns(
        {"copies": lit(1).cast("long"), "reasons": _build_rejection_reasons(table)}
    )
    validated = union_by_name(
        [_deduplicate_and_validate(candidates, table, missing_ids), unmatched]
    )
    validated = conform_to_table(
        table, validated.select(*table.columns, "copies", "reasons")
    )
    return validated.withColumn(
        "verdict", expr("IF(reasons = '', 'loaded', 'refused')")
    )


def _deduplicate_and_validate(
    rows: DataFrame, table: Table, missing_ids: Sequence[DataFrame]
) -> DataFrame:
    """Deduplicate rows and add ``copies`` and ``reasons``, given ``missing_ids`` per foreign key."""
    rows = written(rows.groupBy(*table.columns).agg(count("*").alias("copies")))
    # When different rows share a key, reject them all because none is known to be correct.
    rows = flag_known(rows, _find_duplicate_keys(rows, *table.key), "_disputed")
    labels = [when(col("_disputed"), "duplicate_key")]
    for ids in missing_ids:
        [column] = ids.columns
        rows = flag_known(rows, ids, f"_lacks_{column}")
        labels.append(when(col(f"_lacks_{column}"), f"{UNKNOWN_PARENT}:{column}"))
    rows = rows.withColumn("reasons", _build_rejection_reasons(table, *labels))
    for column in table.unique:
        rows = _reject_unique_violations(rows, table, column)
    return rows


def _build_rejection_reasons(table: Table, *labels: Column) -> Column:
    return concat_ws(",", *violation_labels(get_row_rules(table)), *labels)


def _find_duplicate_keys(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().filter("count > 1").select(*columns)


def _reject_unique_violations(rows: DataFrame, table: Table, column: str) -> DataFrame:
    """Among otherwise valid rows that share a unique column's value, accept only the lowest key."""
    [key] = table.key
    normalized = rows.withColumn("_value", normalize_unique_value(table[column]))
    duplicate_values = (
        normalized.filter("reasons = ''")
        .groupBy("_value")
        .agg(F.min(key).alias("_first_holder"), count("*").alias("_holders"))
        .filter("_holders > 1")
    )
    reasons = expr(
        f"IF(reasons = '' AND {key} > _first_holder, 'not_unique:{column}', reasons)"
    )
    return (
        lookup_join(normalized, duplicate_values, "_value")
        .withColumn("reasons", reasons)
        .select(*rows.columns)
    )

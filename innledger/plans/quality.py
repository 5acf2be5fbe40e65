"""Data quality checks. Parquet does not enforce constraints, so each check returns violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from innledger.functions import rules
from innledger.functions.money import TOTAL_TYPE, count_or_zero
from innledger.operators.joins import lookup_join, union_by_name
from innledger.plans.billing import stay_charges
from innledger.schema import SOURCE_TABLES, EXPORTED_TABLES, TABLES
from innledger.sources.hotel import Hotel


def table_row_counts(hotel: Hotel, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Return the total and distinct row counts of each table."""
    table_index_df = hotel.spark.range(0, len(tables), numPartitions=1).selectExpr(
        "int(id) AS source"
    )
    return (
        union_by_name([_count_row_versions(hotel, tables), table_index_df])
        .groupBy("source")
        .agg(F.sum("copies").alias("row_count"), count("copies").alias("distinct_rows"))
        .select(
            _decode_index(tables, "source").alias("table_name"),
            count_or_zero("row_count").alias("row_count"),
            "distinct_rows",
        )
    )


def check_primary_key(hotel: Hotel, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Return primary keys that are duplicated or contain a null, with total and distinct counts."""
    is_composite = _decode_index(
        [len(TABLES[name].key) > 1 for name in tables], "source"
    )
    has_null_key = isnull("row_id") | (is_composite & isnull("second_id"))
    return (
        _count_row_versions(hotel, tables)
        .groupBy("source", "row_id", "second_id")
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .filter((col("copies") > 1) | has_null_key)
        .withColumn("source", _decode_index(tables, "source"))
        .withColumnRenamed("source", "table_name")
    )


def check_unique(
    hotel: Hotel, table: str = "guest", column: str = "email"
) -> DataFrame:
    """Return all rows with a duplicate value in a unique column, ignoring case and nulls."""
    [key] = TABLES[table].key
    normalized = rules.normalize_unique_value(TABLES[table][column])
    values_df = (
        hotel[table]
        .select(key, column, normalized.alias("value"))
        .dropna(subset="value")
    )
    duplicates_df = (
        values_df.groupBy("value")
        .agg(count("*").alias("holders"), F.min(key).alias(f"first_{key}"))
        .filter("holders > 1")
    )
    return lookup_join(values_df, duplicates_df, "value", "inner").drop("value")


def check_foreign_key(
    hotel: Hotel, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Return foreign key values missing from the parent table, with their orphan row counts.

    All foreign keys are checked together, with one scan per table and a single anti-join.
    """
    foreign_keys = [(name, fk) for name in tables for fk in TABLES[name].foreign_keys]
    parents = [(fk.parent, fk.kind) for _, fk in foreign_keys]
    parent_ids_df = union_by_name(
        hotel.ids(*parent, alias="missing_id").withColumn(
            "parent", lit(parents.index(parent))
        )
        for parent in dict.fromkeys(parents)
    )

    def unpivot_foreign_keys(name: str) -> DataFrame:
        fk_columns = {
            i: fk.column for i, (child, fk) in enumerate(foreign_keys) if child == name
        }
        stack_args = ", ".join(
            f"{i}, {parents.index(parents[i])}, {fk_columns[i]}" for i in fk_columns
        )
        child_df = hotel.distinct(name, *fk_columns.values())
        return child_df.selectExpr(
            f"stack({len(fk_columns)}, {stack_args}) AS (link, parent, missing_id)"
        )

    return (
        union_by_name(
            unpivot_foreign_keys(name) for name in tables if TABLES[name].foreign_keys
        )
        .filter("missing_id IS NOT NULL")
        .groupBy("link", "parent", "missing_id")
        .agg(count("*").alias("orphan_rows"))
        .join(parent_ids_df, ["missing_id", "parent"], "left_anti")
        .select(
            _decode_index([name for name, _ in foreign_keys], "link").alias(
                "table_name"
            ),
            _decode_index([fk.column for _, fk in foreign_keys], "link").alias(
                "column_name"
            ),
            "missing_id",
            "orphan_rows",
        )
    )


def check_not_null(hotel: Hotel, tables: Sequence[str] = EXPORTED_TABLES) -> DataFrame:
    """Return nulls in required columns. Empty strings do not count as null."""
    return _find_violations(hotel, tables, rules.MISSING_VALUE).drop("found")


def check_predicate(hotel: Hotel, tables: Sequence[str] = EXPORTED_TABLES) -> DataFrame:
    """Return rows that violate a named check constraint, such as check-out after check-in."""
    violations_df = _find_violations(hotel, tables, rules.CHECK_FAILED)
    return violations_df.selectExpr("table_name", "column_name AS rule_name", "row_id")


def check_enum(hotel: Hotel, tables: Sequence[str] = EXPORTED_TABLES) -> DataFrame:
    """Return invalid enum values. Matching ignores case but does not trim whitespace."""
    return _find_violations(hotel, tables, rules.NOT_IN_LIST, found="{}")


def check_type_bounds(
    hotel: Hotel, tables: Sequence[str] = EXPORTED_TABLES
) -> DataFrame:
    """Return strings over their maximum length and stay totals that overflow DECIMAL(10,2)."""
    too_long_df = _find_violations(
        hotel, tables, rules.TOO_LONG, found=f"CAST(length({{}}) AS {TOTAL_TYPE})"
    )
    overflow_df = (
        stay_charges(hotel)
        .filter("try_cast(total_charge AS DECIMAL(10,2)) IS NULL")
        .selectExpr("'reservation'", "'total'", "reservation_id", "total_charge")
    )
    return too_long_df.union(overflow_df) if "reservation" in tables else too_long_df


def _find_violations(
    hotel: Hotel, tables: Sequence[str], violation_type: str, found: str = "NULL"
) -> DataFrame:
    """Return one row per record and violated rule of the given type.

    ``found`` is a SQL template for the reported value, with ``{}`` as the column placeholder.
    """
    violation_dfs = []
    for table in (TABLES[name] for name in tables):
        matching_rules = [
            rule for rule in rules.get_row_rules(table) if rule.fault == violation_type
        ]
        if not matching_rules:
            continue
        stack_args = ", ".join(
            f"'{rule.subject}', {found.format(rule.subject)}, {rule.broken}"
            for rule in matching_rules
        )
        violations_df = (
            hotel[table.name]
            .filter(rules.violates_any_rule(matching_rules))
            .selectExpr(
                f"{table.key[0]} AS row_id",
                f"stack({len(matching_rules)}, {stack_args}) AS (column_name, found, broken)",
            )
            .filter("broken")
            .selectExpr(
                f"'{table.name}' AS table_name", "column_name", "row_id", "found"
            )
        )
        violation_dfs.append(violations_df.distinct() if table.feed else violations_df)
    return union_by_name(violation_dfs)


def _count_row_versions(hotel: Hotel, tables: Sequence[str]) -> DataFrame:
    """Return the table index, key and ``copies`` count per distinct row, comparing all columns."""

    def count_copies(table_index: int, name: str) -> DataFrame:
        first_key, second_key, *_ = *TABLES[name].key, "CAST(NULL AS BIGINT)"
        counts_df = (
            hotel[name].groupBy(*TABLES[name].columns).agg(count("*").alias("copies"))
        )
        return counts_df.selectExpr(
            f"{table_index} AS source",
            f"{first_key} AS row_id",
            f"{second_key} AS second_id",
            "copies",
        )

    return union_by_name(
        count_copies(table_index, name) for table_index, name in enumerate(tables)
    )


def _decode_index(values: Sequence, index_col: str) -> Column:
    """Map an index column back to ``values``. Indexes are used to keep shuffled rows narrow."""
    return lit(list(values))[col(index_col)]

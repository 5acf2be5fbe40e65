"""Inserts, updates and merges on immutable DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from innledger.functions.statuses import normalize_choice
from innledger.operators.joins import lookup_join
from innledger.schema import Table


def build_insert_rows(table: Table, source: DataFrame, **values: Column) -> DataFrame:
    """Build rows in the table's schema from ``values``, falling back to ``source`` by column name.

    Columns missing from both get their declared default. Explicit nulls are preserved.
    """
    provided = {
        name: col(name) for name in table.columns if name in source.columns
    } | values
    columns = []
    for field in table.fields:
        value = (
            provided[field.name]
            if field.name in provided
            else expr(field.default or "NULL")
        )
        columns.append(value.cast(field.type.simpleString()).alias(field.name))
    return source.select(*columns)


def conform_to_table(table: Table, df: DataFrame) -> DataFrame:
    """Normalise known choice values to their declared spelling and add the derived columns."""
    normalized_cols = {
        field.name: coalesce(normalize_choice(field.name, field.choices), field.name)
        for field in table.fields
        if field.choices
    }
    return df.withColumns(
        normalized_cols | {name: expr(sql) for name, sql in table.derived.items()}
    )


def update_where(df: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Return only the rows matching ``condition``, with ``values`` applied, ready to upsert."""
    return df.filter(condition).withColumns(values)


def update_from(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the ``target`` rows that match ``source``, with shared columns taken from ``source``.

    ``source`` must have one row per key. The result is ready to upsert.
    """
    update_cols = [
        name for name in target.columns if name in source.columns and name != key
    ]
    updated = lookup_join(
        target.drop(*update_cols), source.select(key, *update_cols), key, "inner"
    )
    return updated.select(*target.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing rows that match on ``keys`` and adding the rest."""
    return delete_by_key(target, updates, keys).unionByName(updates)


def delete_by_key(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` without the rows that match ``deletes`` on ``keys``."""
    return lookup_join(target, deletes.select(*keys), keys, "left_anti").select(
        *target.columns
    )

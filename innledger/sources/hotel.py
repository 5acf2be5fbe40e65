"""A snapshot of the hotel's tables, and the change sets that can be applied to it."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from innledger.operators.joins import semi_join, union_by_name
from innledger.operators.mutations import upsert, delete_by_key
from innledger.operators.stretches import build_key_range_filter
from innledger.schema import DERIVED_TABLES, SOURCE_TABLES, TABLES
from innledger.sources import files
from innledger.sources.stored import Stored


@dataclass(frozen=True)
class Changes:
    """A job's table changes and outputs, keyed by name.

    ``deleted`` rows need only their key columns and are applied first. ``upserted`` rows replace
    rows with the same key or are inserted; ``keys`` defines the key for tables outside the schema.
    ``appended`` rows are inserted. A ``replaced`` table is fully overwritten. ``outputs`` belong to
    the run itself, such as its results and rejected requests.
    """

    outputs: Mapping[str, DataFrame] = field(default_factory=dict)
    deleted: Mapping[str, DataFrame] = field(default_factory=dict)
    upserted: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if conflicts := self.replaced.keys() & {
            *self.deleted,
            *self.upserted,
            *self.appended,
        }:
            raise ValueError(
                f"A replaced table can't change in another way too: {conflicts}"
            )

    def __or__(self, other: "Changes") -> "Changes":
        """Merge two change sets. They must not apply the same operation to the same table."""
        return Changes(
            **{
                attr: dict(**value, **vars(other)[attr])
                for attr, value in vars(self).items()
            }
        )

    @property
    def tables(self) -> list[str]:
        return list({**self.deleted, **self.upserted, **self.appended, **self.replaced})

    @property
    def results(self) -> DataFrame:
        return self.outputs["results"]

    def key(self, table: str) -> tuple[str, ...]:
        return self.keys.get(table) or TABLES[table].key

    def rows_for(self, table: str) -> list[DataFrame]:
        """Return the DataFrames to upsert or append to a table."""
        return [
            frames[table]
            for frames in (self.upserted, self.appended)
            if table in frames
        ]


class Hotel:
    """A snapshot of the tables as lazy DataFrames, accessed by name: ``hotel["reservation"]``.

    Each table is given as a DataFrame or a storage location. Its files are listed only on first
    access, so every query on the same ``Hotel`` sees the same rows.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame | Stored]):
        self.spark = spark
        self._sources = dict(tables)
        self._frames = {
            name: source
            for name, source in tables.items()
            if isinstance(source, DataFrame)
        }

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Hotel":
        """Load each source table from its ``<table>.parquet`` path, using its declared schema."""
        folder = files.qualify_path(spark, folder)
        return cls(
            spark,
            {
                name: Stored(TABLES[name].struct, (table_path(folder, name),))
                for name in SOURCE_TABLES
            },
        )

    def __contains__(self, name: str) -> bool:
        return name in self._sources

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self and name not in DERIVED_TABLES:
                raise KeyError(
                    f"There is no table {name}, only {', '.join(self._sources)}"
                )
            source = self._sources.get(name) or Stored(TABLES[name].struct)
            self._frames.setdefault(name, source.read(self.spark))
        return self._frames[name]

    @property
    def stored(self) -> dict[str, Stored]:
        """The tables with a known storage location."""
        return {
            name: source
            for name, source in self._sources.items()
            if isinstance(source, Stored)
        }

    @property
    def identity(self) -> str:
        """A fingerprint that two snapshots share only if all their tables have the same paths."""
        locations = (
            (
                f"{name} {source.paths} {source.patches}"
                if isinstance(source, Stored)
                else uuid4().hex
            )
            for name, source in self._sources.items()
        )
        return hashlib.sha256(str(sorted(locations)).encode()).hexdigest()

    def with_tables(self, **tables: DataFrame | Stored) -> "Hotel":
        """Return a copy of this snapshot with the given tables added or replaced."""
        updated = Hotel(self.spark, self._sources | tables)
        updated._frames |= {
            name: df for name, df in self._frames.items() if name not in tables
        }
        return updated

    def narrowed(self, keys_df: DataFrame, key: str, *tables: str) -> "Hotel":
        """Return a read-only view with ``tables`` semi-joined to ``keys_df`` on ``key``.

        This lets a small batch of requests filter large tables at the scan, avoiding a shuffle.
        """
        return self.with_tables(
            **{name: semi_join(self[name], keys_df, key) for name in tables}
        )

    def within(
        self, keys_df: DataFrame, key: str, *tables: str, margin: int = 0
    ) -> "Hotel":
        """Return a read-only view with ``tables`` filtered to the ``key`` ranges in ``keys_df``.

        The bounds are pushed down to the scans, which skip row groups and pages outside them.
        """
        range_filter = build_key_range_filter(keys_df, key, margin)

        def filter_table(name: str) -> DataFrame:
            stored = self.stored.get(name)
            if stored and stored.patches and key in stored.key:
                return stored.read_keys(self.spark, range_filter)
            return self[name].filter(range_filter)

        return self.with_tables(**{name: filter_table(name) for name in tables})

    def apply(self, changes: Changes) -> "Hotel":
        """Return a new snapshot with ``changes`` applied, without writing anything."""
        return self.with_tables(
            **{name: self.changed(name, changes) for name in changes.tables}
        )

    def changed(self, name: str, changes: Changes) -> DataFrame:
        """Return one of the tables affected by ``changes``, with those changes applied."""
        if name in changes.replaced:
            return changes.replaced[name]
        if name not in self and name not in DERIVED_TABLES:
            return union_by_name(changes.rows_for(name))
        df = self[name]
        if name in changes.deleted:
            df = delete_by_key(df, changes.deleted[name], changes.key(name))
        if name in changes.upserted:
            df = upsert(
                df, self.conform(name, changes.upserted[name]), changes.key(name)
            )
        if name in changes.appended:
            df = df.unionByName(self.conform(name, changes.appended[name]))
        return df

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Project ``df`` onto a table's columns, computing its derived columns."""
        derived = TABLES[name].derived if name in TABLES else {}
        columns = (
            f"{derived.get(column, column)} AS {column}"
            for column in self[name].columns
        )
        return df.selectExpr(*columns)

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Select a table's key and ``columns`` (all by default), deduplicating feed tables."""
        table = TABLES[name]
        df = (
            self[name].select(*dict.fromkeys(table.key + columns))
            if columns
            else self[name]
        )
        return df.distinct() if table.feed else df

    def ids(
        self, name: str, kind: str | None = None, alias: str | None = None
    ) -> DataFrame:
        """Return the IDs in a table, or those of one ``kind`` of master_list entry."""
        [key] = TABLES[name].key
        return (self.entries(kind) if kind else self[name]).selectExpr(
            f"{key} AS {alias or key}"
        )

    def entries(self, kind: str) -> DataFrame:
        """Return the master_list entries of the given ``kind``."""
        return self["master_list"].filter(col("kind") == kind)

    @property
    def room_types(self) -> DataFrame:
        return self.entries("room_type").selectExpr(
            "entry_id AS room_type_id",
            "entry_name AS type_name",
            "rate AS base_rate",
            "capacity AS max_occupancy",
        )

    @property
    def halls(self) -> DataFrame:
        return self.entries("hall").selectExpr(
            "entry_id AS hall_id",
            "entry_name AS hall_name",
            "capacity",
            "rate AS hourly_rate",
        )

    @property
    def menu_items(self) -> DataFrame:
        return self.entries("menu_item").selectExpr(
            "entry_id AS item_id",
            "entry_name AS item_name",
            "category",
            "rate AS unit_price",
        )


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def calls(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return distinct desk requests of one kind, with ``seq`` and ``columns`` (all by default)."""
    filtered_df = requests.filter(col("kind") == kind)
    return (filtered_df.select("seq", *columns) if columns else filtered_df).distinct()

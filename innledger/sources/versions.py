"""Atomic commits across multiple Parquet tables.

Each run writes its files to its own folder and then publishes a small manifest that references
them::

    <root>/data/<attempt>/<table>/part-*.parquet
    <root>/versions/<number>.json
    <root>/runs/<run>/<number>

Readers only follow manifests, so they see all of a run or none of it. Nothing is overwritten or
deleted, and every older version stays readable. A store supports one writer at a time.
"""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from innledger.operators.joins import union_by_name
from innledger.schema import TABLES
from innledger.session import map_concurrently
from innledger.sources import files
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import temporary_tables
from innledger.sources.stored import DELETED_COLUMN, PATCH_COLUMN, Stored

# A commit writes only the changed rows. A table is compacted once it has accumulated this many
# appended folders or patches.
MAX_FOLDERS = 256
MAX_PATCHES = 32
# Parquet can only skip whole pages, so tables used for batch lookups are written with small pages.
LOOKUP_PAGE_ROWS = 500


@dataclass(frozen=True)
class Version:
    """A committed snapshot of the tables, with the outputs of the run that produced it."""

    spark: SparkSession
    number: int
    run_id: str
    tables: Mapping[str, Stored]
    outputs: Mapping[str, Stored]

    @property
    def hotel(self) -> Hotel:
        return Hotel(self.spark, self.tables)

    @property
    def results(self) -> DataFrame:
        return self.output("results")

    def output(self, name: str) -> DataFrame:
        return self.outputs[name].read(self.spark)


class Store:
    """A versioned table store in one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def version(self, number: int) -> Version:
        manifest = json.loads(files.read_text(self.spark, self.manifest_path(number)))
        tables, outputs = (
            {name: Stored.from_json(entry) for name, entry in manifest[section].items()}
            for section in ("tables", "outputs")
        )
        return Version(self.spark, number, manifest["run_id"], tables, outputs)

    def latest(self) -> Version | None:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._is_committed(n)
        )
        return self.version(latest_number) if latest_number else None

    def find(self, run_id: str | None) -> Version | None:
        """Return the version committed by a run, if any. A run without an ID is treated as new."""
        marker_names = (
            files.list_file_names(self.spark, self.run_folder(run_id)) if run_id else []
        )
        numbers = (int(name) for name in marker_names if name.isdigit())
        versions = (
            self.version(number) for number in numbers if self._is_committed(number)
        )
        return next((version for version in versions if version.run_id == run_id), None)

    def current(self, hotel: Hotel) -> Hotel:
        """Return ``hotel`` with the latest version of every table that this store has changed."""
        latest = self.latest()
        tables = latest.tables.items() if latest else ()
        return hotel.with_tables(
            **{name: stored for name, stored in tables if self._has_written(stored)}
        )

    def run(
        self, run_id: str | None, hotel: Hotel, job: Callable[[Hotel], Changes]
    ) -> Version:
        """Run a job on ``hotel`` and commit its changes, unless ``run_id`` is already committed."""
        if committed := self.find(run_id):
            return committed
        with temporary_tables(self.spark):
            return PendingVersion(self, run_id).commit(hotel, job(hotel))

    def manifest_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/runs/{hashlib.sha256(run_id.encode()).hexdigest()[:32]}"

    def _is_committed(self, number: int) -> bool:
        return files.exists(self.spark, self.manifest_path(number))

    def _has_written(self, table: Stored) -> bool:
        folders = table.paths + table.patches
        return not folders or any(
            folder.startswith(f"{self.root}/data/") for folder in folders
        )


class PendingVersion:
    """An attempt to commit the next version. Readers don't see its files until it is published."""

    def __init__(self, store: Store, run_id: str | None):
        self.store = store
        self.run_id = run_id or uuid4().hex
        self.previous = store.latest()
        self.number = self.previous.number + 1 if self.previous else 1
        self.folder = f"{store.root}/data/{self.number:010d}-{uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame) -> Stored:
        path = f"{self.folder}/{name}"
        writer = df.write
        # A delete-only patch has just the key columns, so the lookup column may be missing.
        if (
            name in TABLES
            and (lookup_column := TABLES[name].looked_up_by) in df.columns
        ):
            writer = df.sortWithinPartitions(lookup_column).write
            writer = writer.option("parquet.page.row.count.limit", LOOKUP_PAGE_ROWS)
        writer.parquet(path)
        return Stored(df.schema, (path,))

    def write_all(self, frames: Mapping[str, DataFrame]) -> dict[str, Stored]:
        return map_concurrently(
            self.store.spark, lambda name: self.write(name, frames[name]), frames
        )

    def write_partitions(self, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` and return the folder for each partition value."""
        path = f"{self.folder}/{name}"
        df.write.partitionBy(column).parquet(path)
        folders = files.list_file_names(self.store.spark, path, f"{column}=*")
        return {folder.partition("=")[2]: f"{path}/{folder}" for folder in folders}

    def commit(self, hotel: Hotel, changes: Changes) -> Version:
        """Write the changed tables and the outputs concurrently, then publish them atomically."""

        def save(name: str) -> Stored:
            if name in changes.outputs:
                return self.write(name, changes.outputs[name])
            return self._write_table(name, hotel, changes)

        saved = map_concurrently(
            self.store.spark, save, [*changes.tables, *changes.outputs]
        )
        tables = hotel.stored | {name: saved[name] for name in changes.tables}
        return self.publish(tables, {name: saved[name] for name in changes.outputs})

    def publish(
        self, tables: Mapping[str, Stored], outputs: Mapping[str, Stored]
    ) -> Version:
        """Publish this as the latest version. Omitted tables carry over from the previous one."""
        store = self.store
        tables = {**(self.previous.tables if self.previous else {}), **tables}
        manifest = {
            "run_id": self.run_id,
            "tables": {name: table.to_json() for name, table in tables.items()},
            "outputs": {name: output.to_json() for name, output in outputs.items()},
        }
        # Write the run's version marker first, so a restart finds the manifest without a search.
        marker_path = f"{store.run_folder(self.run_id)}/{self.number}"
        if not files.exists(store.spark, marker_path):
            files.write_text_atomically(store.spark, marker_path, self.run_id)
        files.write_text_atomically(
            store.spark, store.manifest_path(self.number), json.dumps(manifest)
        )
        return Version(store.spark, self.number, self.run_id, tables, outputs)

    def _write_table(self, name: str, hotel: Hotel, changes: Changes) -> Stored:
        existing = hotel.stored.get(name)
        needs_compaction = existing and (
            len(existing.patches) >= MAX_PATCHES or len(existing.paths) >= MAX_FOLDERS
        )
        if not existing or needs_compaction or name in changes.replaced:
            return self.write(name, hotel.changed(name, changes))
        change_dfs = [hotel.conform(name, df) for df in changes.rows_for(name)]
        is_append_only = name not in changes.deleted and name not in changes.upserted
        if is_append_only and not existing.patches and not existing.partitioned:
            return replace(
                existing,
                paths=existing.paths
                + self.write(name, union_by_name(change_dfs)).paths,
            )

        schema = union_by_name([hotel[name], *change_dfs]).schema
        key = existing.key or changes.key(name)
        if name in changes.deleted:
            deleted_keys = changes.deleted[name].select(*key).distinct()
            change_dfs.append(deleted_keys.withColumn(DELETED_COLUMN, lit(True)))
        patch = self.write(
            name,
            union_by_name(change_dfs).withColumn(
                PATCH_COLUMN, lit(len(existing.patches))
            ),
        )
        if patch.read(self.store.spark).isEmpty():
            return existing
        return replace(
            existing, schema=schema, patches=existing.patches + patch.paths, key=key
        )


def open_tables(spark: SparkSession, folder: str) -> Hotel:
    """Open the latest version if ``folder`` is a store, otherwise the source tables in it."""
    latest = Store(spark, folder).latest()
    return latest.hotel if latest else Hotel.from_folder(spark, folder)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the desk request log for the tables in ``folder``, including duplicates."""
    return open_tables(spark, folder)["desk_request"]

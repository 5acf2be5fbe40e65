"""Helpers for reading streams and committing each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from innledger.operators.joins import semi_join
from innledger.schema import TABLES
from innledger.sources.hotel import Changes, Hotel
from innledger.sources.scratch import checkpoint_dataframe
from innledger.sources.stored import Stored
from innledger.sources.versions import Store

# Keep unbounded state on disk in RocksDB, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first, using the table's declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(TABLES[table_name].struct).parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the batch where it first appears. Requires update output mode.

    A streaming ``dropDuplicates`` would send every duplicate of a hot key to one task, whereas an
    aggregation combines them before the shuffle. The aggregation emits the keys updated by a
    batch, and a key is new if all its rows have the same batch timestamp. Spark preserves that
    timestamp when it replays a batch.
    """
    timestamped = stream.select(
        key, struct("*").alias("row"), current_timestamp().alias("at")
    )
    is_new = F.min("at") == F.max("at")
    aggregated = timestamped.groupBy(key).agg(
        first("row").alias("row"), is_new.alias("new")
    )
    return aggregated.filter("new").select("row.*")


def start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start the query, or resume it from its checkpoint under ``output``.

    With an ``interval`` such as "1 minute", the query runs continuously. Without one, it processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_versioned_stream(
    stream: DataFrame,
    hotel: Hotel,
    output: str,
    process_batch: Callable[[Hotel, DataFrame], Changes],
    interval: str | None = None,
    initial_changes: Changes = Changes(),
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the latest tables and each micro-batch.

    The first batch sees ``hotel`` with ``initial_changes`` applied. Commits are idempotent: after
    a failure Spark replays the last batch with the same ID, and the store detects whether that
    batch was already committed.
    """
    store = Store(hotel.spark, output)
    store.run("start", hotel, lambda _: initial_changes)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch {batch_id}"
        if store.find(run_id):
            # Stateful operators only commit their state once the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            store.run(
                run_id,
                store.current(hotel),
                lambda current: process_batch(current, batch),
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start_query(writer, output, interval)


def start_incremental_aggregation(
    stream: DataFrame,
    table_name: str,
    key_columns: Sequence[str],
    measures: Mapping[str, Column],
    output: str,
    interval: str | None = None,
    filtered_tables: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that upserts running totals per ``key_columns`` into ``table_name``.

    Keys must be non-null. Each of the ``measures`` aggregates the column of the same name, so it
    applies to both input rows and stored totals. ``filtered_tables`` maps additional table names
    to filter conditions on the totals. Once a condition is true for a key, it must stay true.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    def merge_batch(hotel: Hotel, batch: DataFrame) -> Changes:
        batch_totals = checkpoint_dataframe(aggregate(batch))
        updated_totals = aggregate(
            semi_join(hotel[table_name], batch_totals, *key_columns).unionByName(
                batch_totals
            )
        )
        upserted = {
            name: updated_totals.filter(condition)
            for name, condition in conditions.items()
        }
        return Changes(
            upserted=upserted, keys=dict.fromkeys(conditions, tuple(key_columns))
        )

    conditions = {table_name: "true", **(filtered_tables or {})}
    initial_state = Hotel(
        stream.sparkSession, dict.fromkeys(conditions, Stored(aggregate(stream).schema))
    )
    with _use_state_store_conf(stream.sparkSession):
        return start_versioned_stream(
            stream, initial_state, output, merge_batch, interval
        )


def read_committed_tables(spark: SparkSession, output: str) -> Hotel:
    """Return the tables as of the last batch committed to ``output``."""
    return Store(spark, output).latest().hotel


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any state store options left unset. A query copies them at startup."""
    with _conf_lock:
        unset_keys = [
            name for name in _STATE_STORE_CONF if spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                spark.conf.set(name, _STATE_STORE_CONF[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)

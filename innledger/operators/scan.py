"""Stateful Python scans for the few steps where each result depends on the previous rows."""

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innledger.operators.joins import semi_join, anti_join, union_by_name
from innledger.operators.ordering import running_count, with_running
from innledger.session import get_shuffle_partitions, get_max_rows_per_task
from innledger.sources.scratch import checkpoint_dataframe, written

State = TypeVar("State")

_BATCH_ROWS = 10_000

# Pickle scan functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules["innledger"])


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scan: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows in order through ``scan``, which yields tuples matching ``schema``.

    Spark handles the shuffle and sort. Rows are read one Arrow batch at a time and passed as named
    tuples. Each group runs in a single task, so callers must bound its size first. If ``keys`` is
    empty, all rows form one group.
    """
    columns = rows.columns
    key_indices = [columns.index(key) for key in keys]
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        records = (
            record_type._make(values)
            for batch in batches
            for values in zip(*(column.to_pylist() for column in batch.columns))
        )
        groups = groupby(records, lambda row: [row[index] for index in key_indices])
        results = (result for _, group in groups for result in scan(group))
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    # An explicit count stops adaptive execution from coalescing Python-heavy partitions by size.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = (
        rows.repartition(num_partitions, *keys) if keys else rows.repartition(1)
    )
    return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(
        scan_partition, output_schema
    )


def bounded_scan(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    init_state: Callable[[], State],
    process_rows: Callable[[State, Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``process_rows`` over each key's rows in order, with a state that it updates in place.

    Only groups that exceed the per-task row limit are split into chunks. Each chunk passes its
    serialised state to the next in an extra row. The result is materialised.
    """
    rows, max_rows = checkpoint_dataframe(rows), get_max_rows_per_task(
        rows.sparkSession
    )
    null_result = (None,) * len(StructType.fromDDL(schema))

    def scan_whole_group(records: Iterator) -> Iterable[tuple]:
        return process_rows(init_state(), records)

    def scan_chunk(records: Iterator) -> Iterator[tuple]:
        state_row = next(records)
        state = cloudpickle.loads(state_row.state) if state_row.state else init_state()
        yield from ((*result, None, None) for result in process_rows(state, records))
        yield *null_result, getattr(state_row, key), cloudpickle.dumps(state)

    hot_keys = rows.groupBy(key).count().where(col("count") > max_rows)
    max_group_size = hot_keys.agg(F.max("count")).first()[0]
    if not max_group_size:
        return written(scan_groups(rows, [key], order, scan_whole_group, schema))

    result_dfs = [
        scan_groups(
            anti_join(rows, hot_keys, key), [key], order, scan_whole_group, schema
        )
    ]
    hot_key_rows = semi_join(rows, hot_keys, key)
    numbered = written(with_running(hot_key_rows, [key], order, place=running_count()))
    states = hot_keys.selectExpr(key, "CAST(NULL AS BINARY) AS state")
    schema_with_state = f"{schema}, state_of bigint, state binary"
    for offset in range(0, max_group_size, max_rows):
        chunk = union_by_name(
            [
                states,
                numbered.where(col("place").between(offset + 1, offset + max_rows)),
            ]
        )
        scanned = written(
            scan_groups(chunk, [key], ["place"], scan_chunk, schema_with_state)
        )
        states = scanned.where("state IS NOT NULL").selectExpr(
            f"state_of AS {key}", "state"
        )
        result_dfs.append(scanned.where("state IS NULL").drop("state_of", "state"))
    return written(union_by_name(result_dfs))

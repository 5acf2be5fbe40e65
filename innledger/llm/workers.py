"""Helpers for running Python UDFs over whole documents with bounded memory per worker."""

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sized
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")

CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CACHE_KEY_LENGTH = 48
_MISSES_PER_ENTRY = 16

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules["innledger"])


def make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes each argument as UTF-8 bytes (empty for null).

    Spark's default Arrow batch holds tens of megabytes of text, copied several times off-heap, so
    this sets a small batch size limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(
                iter_arrow_rows(batch.flatten()), lambda texts: sum(map(len, texts))
            ):
                yield pa.array([func(*texts) for texts in chunk], arrow_type)

    def wrapper(*columns: str) -> Column:
        return apply(
            struct(*(to_utf8_bytes(column).alias(column) for column in columns))
        )

    return wrapper


def to_utf8_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def iter_arrow_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Lazily convert Arrow columns to Python tuples, one row at a time."""
    return (tuple(value.as_py() for value in row) for row in zip(*columns))


def iter_chunks(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int = CHUNK_BYTES
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once its size reaches or exceeds ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Item], *model_args
) -> Callable[[], Item]:
    """Broadcast fixed-size model data and return a getter that calls ``factory`` once per worker."""
    broadcast_state = spark.sparkContext.broadcast({"model": model_args})

    def get_or_create() -> Item:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["model"])
        return state["built"]

    return get_or_create


def get_tokenizer_path(name: str) -> Path:
    """Return a tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class BoundedCache(dict):
    """Memoize ``compute`` for at most ``capacity`` short keys.

    Frequent keys appear early in text, so a full cache stops adding entries rather than evicting.
    It is cleared after many more misses, in case the key distribution has changed.
    """

    def __init__(self, compute: Callable, capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._misses = 0

    def __missing__(self, key: Sized):
        value = self._compute(key)
        self._misses += 1
        if self._misses > _MISSES_PER_ENTRY * self._capacity:
            self.clear()
            self._misses = 0
        if len(self) < self._capacity and len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value

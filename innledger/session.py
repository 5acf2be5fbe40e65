"""Default Spark configuration tuned for these jobs, and SparkSession helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

TASK_ROWS_SETTING = "spark.innledger.taskRows"
DEFAULT_TASK_ROWS = 250_000
CONCURRENT_ACTIONS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations repeat their plans; the default cache size forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration plus ``overrides``."""
    builder = SparkSession.builder.appName("innledger").config(
        map=DEFAULT_SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a new session with the same configuration plus ``overrides``, leaving ``spark`` as is."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per group that a sequential step may process in a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action on each item concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run distinct actions concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())

"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from innledger.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only local sessions may omit the setting; they fall back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            files.qualify_path(spark, configured_dir)
        ):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="innledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{label}-{uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, preserving its partitioning."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table and read it back.

    Unlike a checkpoint, a table supports column pruning and has a known size. Iterative queries
    need that: a checkpoint inherits its plan's size estimate, which multiplies with the joins in
    every iteration.
    """
    spark = rows.sparkSession
    path = f"{_temporary_folder.get() or get_scratch_folder(spark)}/table-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect ``written`` tables to a new temporary folder that is deleted on exit."""
    fs, temp_path = files.locate(spark, new_scratch_path(spark, "temporary"))
    token = _temporary_folder.set(temp_path.toString())
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs.delete(temp_path, True)


def tidying_up(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative query to checkpoint its result and delete its intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_tables(spark):
            return checkpoint_dataframe(query(spark, *args, **kwargs))

    return wrapper

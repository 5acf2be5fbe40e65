"""Union helpers and skew-tolerant lookup joins."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, greatest, isnotnull, lit


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    frames = list(frames)
    if len(frames) == 1:
        return frames[0]
    # A balanced union tree keeps the plan shallow, so analysis stays cheap with many inputs.
    middle = len(frames) // 2
    return union_by_name(frames[:middle]).unionByName(
        union_by_name(frames[middle:]), allowMissingColumns=True
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, allowing skew join optimisation.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. A side
    that was just aggregated by the join key needs no shuffle, which would pin all rows of a hot key
    to one task. Wrapping the lookup key in an identity expression forces that small shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        lookup_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def flag_known(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether the row matches one of the distinct ``keys`` on all key columns."""
    joined = lookup_join(rows, keys.withColumn(flag, lit(True)), keys.columns)
    return joined.withColumn(flag, isnotnull(flag))


def semi_join(rows: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(rows, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``. Null keys never match."""
    return lookup_join(rows, other_df.select(*keys).distinct(), keys, "left_anti")


def row_counts(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Return each DataFrame's name (as ``label``) and ``row_count``, including empty ones."""
    spark = next(iter(frames.values())).sparkSession
    zero_counts = spark.range(1).select(
        explode(lit(list(frames))).alias(label), lit(0).alias("n")
    )
    # A plain count can be pushed down to the source, but Parquet then returns null for empty files.
    counts = (
        df.agg(count("*").alias("n")).withColumn(label, lit(name))
        for name, df in frames.items()
    )
    return (
        union_by_name([zero_counts, *counts])
        .groupBy(label)
        .agg(F.max("n").alias("row_count"))
    )

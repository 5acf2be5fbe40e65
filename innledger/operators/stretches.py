"""Key range filters that cover a batch's keys and support predicate pushdown."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

MAX_KEY_RANGES = 6


def compute_key_ranges(
    df: DataFrame, key: str, margin: int = 0
) -> list[tuple[int, int]]:
    """Return up to ``MAX_KEY_RANGES`` ranges covering each integer ``key`` +/- ``margin``.

    With a single min-to-max range, one old or outlying key could force a scan of the whole history.
    Keys are instead bucketed by the log2 of their distance from the median, which gives at most
    about 130 buckets, and the ranges are split at the widest gaps between buckets.
    """
    keys = df.select(key).dropna()
    distance = col(key).cast("double") - keys.agg(percentile_approx(key, 0.5)).scalar()
    bucket = expr("sign(distance) * ceil(log2(abs(distance) + 1))")
    bucket_stats = (
        keys.withColumn("distance", distance)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
    )
    buckets = sorted(
        (low - margin, high + margin) for _, low, high in bucket_stats.collect()
    )
    gaps = sorted(
        (buckets[i][0] - buckets[i - 1][1], i) for i in range(1, len(buckets))
    )
    split_points = sorted(i for width, i in gaps[1 - MAX_KEY_RANGES :] if width > 1)
    bounds = zip([0, *split_points], [*split_points, len(buckets)]) if buckets else []
    return [(buckets[start][0], buckets[stop - 1][1]) for start, stop in bounds]


def build_key_range_filter(df: DataFrame, key: str, margin: int = 0) -> Column:
    """Build a predicate of literal ranges covering each ``key`` in ``df`` +/- ``margin``."""
    predicates = (
        col(key).between(low, high) for low, high in compute_key_ranges(df, key, margin)
    )
    return reduce(or_, predicates, lit(False))

"""Skew-tolerant running totals, ranks and gapless ids.

A window partitioned by customer sorts all of the largest customer's rows in a single task. These
operators range-partition the rows into slices instead, so a large group can span several. Slices
are aggregated in parallel, and only one offset row per slice crosses partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from innledger.operators.joins import lookup_join, union_by_name
from innledger.session import run_concurrently
from innledger.sources.scratch import checkpoint_dataframe, written

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a ``merge`` function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    including_self: bool


def running_sum(value: Column, including_self: bool = True) -> RunningAggregate:
    """Define a cumulative sum, which is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), including_self
    )


def running_count() -> RunningAggregate:
    """Define a 1-based row number within the group."""
    return running_sum(lit(1))


def preceding_max(value: Column) -> RunningAggregate:
    """Define the maximum over preceding rows. For ``struct(seq, ...)`` this is the previous row."""
    return RunningAggregate(value, F.max, greatest, including_self=False)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group. ``order`` must be unique within a group."""
    partitioned = rows.repartitionByRange(*keys, *order)
    sliced = checkpoint_dataframe(
        partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)

    # At most one group continues into each slice, so the broadcast has at most one row per slice.
    sliced = sliced.join(
        broadcast(_compute_slice_offsets(sliced, keys, measures)), _SLICE_COLUMN, "left"
    )
    is_same_group = " AND ".join(["true", *(f"_carry.{key} <=> {key}" for key in keys)])
    offsets = {
        name: expr(f"IF({is_same_group}, _carry.{name}, NULL)") for name in measures
    }

    columns = {}
    for name, measure in measures.items():
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if measure.including_self else -1
        )
        columns[name] = measure.merge(
            measure.aggregate(measure.value).over(frame), offsets[name]
        )
    return sliced.withColumns(columns).drop(_SLICE_COLUMN, "_carry")


def with_asof_aggregates(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add as-of aggregates over the ``history`` rows with equal keys and a lower ``seq``.

    The measures must evaluate to null for ``rows``, which lack the history's other columns.
    """
    combined = union_by_name([rows.withColumn("_asks", lit(True)), history])
    aggregated = with_running(combined, keys, ["seq", desc("_asks")], **measures)
    return aggregated.filter("_asks").select(*rows.columns, *measures)


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``value_col``. Ties share a rank and leave gaps."""
    rows = checkpoint_dataframe(rows)
    keyed = rows.withColumn("_tie", struct(*keys, value_col))
    value_counts = rows.groupBy(*keys, value_col).count()
    preceding_count = running_sum(col("count"), including_self=False)
    ranks = with_running(
        value_counts, keys, [desc(value_col)], _ahead=preceding_count
    ).select(
        struct(*keys, value_col).alias("_tie"),
        (col("_ahead") + 1).cast("int").alias(output_col),
    )
    return lookup_join(keyed, ranks, "_tie", "inner").drop("_tie")


def with_row_index(
    rows: DataFrame, output_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a gapless, 0-based row index. The result is materialised in index order.

    Collects one row per slice to the driver.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    materialised = written(partitioned.withColumns(position_cols))

    slice_stats = materialised.groupBy(_SLICE_COLUMN).agg(
        F.count("*"), F.min("_position")
    )
    offsets, start_index = [0], 0
    for slice_id, count, first_position in sorted(slice_stats.collect()):
        offsets += [0] * (slice_id + 1 - len(offsets))
        offsets[slice_id] = start_index - first_position
        start_index += count
    row_index = expr(
        f"_position + array({', '.join(map(str, offsets))})[{_SLICE_COLUMN}]"
    )
    return materialised.withColumn(output_col, row_index).drop(
        _SLICE_COLUMN, "_position"
    )


def with_new_ids(
    rows: DataFrame, id_col: str, existing: DataFrame, condition: Column
) -> DataFrame:
    """Assign gapless ids, in ``seq`` order, to the rows matching ``condition``.

    Ids start after the highest id in ``existing``. Other rows get null and aren't shuffled. The
    result is materialised so that all consumers see the same ids.
    """
    flagged = rows.withColumn("_chosen", condition.eqNullSafe(True))
    materialised, max_id = run_concurrently(
        rows.sparkSession,
        lambda: written(flagged),
        lambda: existing.agg(F.max(id_col)).first()[0],
    )
    numbered = with_row_index(materialised.filter("_chosen"), id_col, ["seq"])
    numbered = numbered.withColumn(id_col, col(id_col) + (max_id or 0) + 1)
    return union_by_name(
        [numbered, materialised.filter("NOT _chosen").drop(id_col)]
    ).drop("_chosen")


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice that continues a group, return the group's aggregates over earlier slices."""
    totals = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        m.aggregate(col(name)).over(preceding_window).alias(name)
        for name, m in measures.items()
    )
    return (
        totals.select(
            _SLICE_COLUMN,
            struct(*keys, *offsets).alias("_carry"),
            F.count("*").over(preceding_window).alias("_earlier_slices"),
        )
        .filter("_earlier_slices > 0")
        .drop("_earlier_slices")
    )

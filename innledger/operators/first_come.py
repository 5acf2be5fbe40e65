"""First-come, first-served conflict resolution across multiple unique constraints.

A request wins if no earlier *winning* request has claimed one of its values. Rejected requests
reserve nothing, so deduplicating to the first request per value is not enough.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, concat_ws, posexplode

from innledger.operators.joins import semi_join, anti_join, union_by_name
from innledger.operators.ordering import running_count, with_running
from innledger.operators.scan import scan_groups
from innledger.session import get_max_rows_per_task
from innledger.sources.scratch import written

_VALUE_KEYS = ("slot", "value")


def resolve_first_come_winners(
    requests: DataFrame, unique_cols: Sequence[Column]
) -> DataFrame:
    """Return the ``seq`` of each winning request.

    Null values never conflict. The first of ``unique_cols`` must not be null.

    A request that is the earliest on all its values always wins, and every request that shares a
    value with it loses. This resolves a hot key in one parallel pass and leaves only dependency
    chains. The earliest remaining requests, up to the per-task row limit, are then processed
    sequentially. The two steps alternate until all requests are resolved.
    """
    string_values = array(*(column.cast("string") for column in unique_cols))
    claims = requests.select(
        "seq", posexplode(string_values).alias(*_VALUE_KEYS)
    ).dropna()
    if len(unique_cols) == 1:
        return claims.groupBy("value").agg(F.min("seq").alias("seq")).select("seq")

    max_rows = get_max_rows_per_task(requests.sparkSession)
    winners = []
    while True:
        winners.append(written(_find_earliest_on_all_values(claims)))
        claims = _get_unresolved_claims(claims, winners[-1])
        if claims.count() <= max_rows:
            return union_by_name([*winners, _resolve_sequentially(claims)])
        winners.append(
            written(
                _resolve_sequentially(
                    _get_earliest_requests(claims, max(1, max_rows // len(unique_cols)))
                )
            )
        )
        claims = _get_unresolved_claims(claims, winners[-1])


def _find_earliest_on_all_values(claims: DataFrame) -> DataFrame:
    earliest_claims = (
        claims.groupBy(*_VALUE_KEYS)
        .agg(F.min("seq").alias("seq"))
        .selectExpr("seq", "-1 AS behind")
    )
    all_claims = claims.selectExpr("seq", "1 AS behind")
    blocked_counts = (
        all_claims.unionByName(earliest_claims)
        .groupBy("seq")
        .agg(F.sum("behind").alias("behind"))
    )
    return blocked_counts.filter("behind = 0").select("seq")


def _get_unresolved_claims(claims: DataFrame, winners: DataFrame) -> DataFrame:
    claimed_values = claims.join(winners, "seq", "left_semi").select(*_VALUE_KEYS)
    resolved_claims = claims.join(claimed_values, list(_VALUE_KEYS), "left_semi")
    return written(anti_join(claims, resolved_claims, "seq"))


def _get_earliest_requests(claims: DataFrame, max_requests: int) -> DataFrame:
    ranked = with_running(
        claims.select("seq").distinct(), [], ["seq"], place=running_count()
    )
    return semi_join(claims, ranked.filter(col("place") <= max_requests), "seq")


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    requested_values = collect_list(concat_ws(":", *_VALUE_KEYS)).alias("wanted")
    return scan_groups(
        claims.groupBy("seq").agg(requested_values),
        [],
        ["seq"],
        _grant_requests,
        "seq bigint",
    )


def _grant_requests(requests: Iterator) -> Iterator[tuple[int]]:
    claimed_values: set[str] = set()
    for request in requests:
        if claimed_values.isdisjoint(request.wanted):
            claimed_values.update(request.wanted)
            yield (request.seq,)

"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020):
each node merges into the member of its neighbourhood with the lowest hash. The graph shrinks by a
constant factor per iteration regardless of its shape, and fully contracted components drop out.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, xxhash64

from innledger.operators.joins import lookup_join
from innledger.operators.scan import scan_groups
from innledger.session import get_max_rows_per_task
from innledger.sources.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, component_size) for each id linked to another by ``edges`` (a, b).

    A component is identified by its lowest node id. The graph is contracted in parallel at least
    once, and then until the remaining edges fit within the per-task row limit.
    """
    edges = _normalise_edges(edges)
    leader_maps = []
    while not leader_maps or edges.count() > get_max_rows_per_task(edges.sparkSession):
        leader_maps.append(_choose_leaders(edges, seed=len(leader_maps)))
        edges = _normalise_edges(_contract_edges(edges, leader_maps[-1]))

    leaders = written(
        scan_groups(edges, [], ["a"], _union_find, "node bigint, leader bigint")
    )
    for leader_map in reversed(leader_maps):
        next_leaders = leaders.selectExpr("node AS leader", "leader AS onward")
        joined = lookup_join(leader_map, next_leaders, "leader")
        leaders = written(
            joined.selectExpr("node", "coalesce(onward, leader) AS leader")
        )

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(leaders, components, "leader", "inner").drop("leader")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return written(undirected.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leader = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    return written(neighbours.groupBy("node").agg(leader.alias("leader")))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, "inner"
        )
    return edges.selectExpr("leader_a AS a", "leader_b AS b")


def _union_find(edges: Iterator) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for edge in edges:
        parents[find_root(edge.b)] = find_root(edge.a)
    return ((node, find_root(node)) for node in parents)

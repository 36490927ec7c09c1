"""Graph traversal and connected components on edge DataFrames.

Each iteration is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidebook.operators.keyed import broadcast_if_small, union_all
from tidebook.session import checkpointed, staged

# Union the BFS levels and prune edges to visited nodes when the level count or the ratio of remaining edges
# to newly visited nodes reaches its threshold. A long tail of levels then scans only the remaining edges.
_LEVELS_PER_UNION = 16
_LINKS_PER_REACHED_NODE = 8

# Use fewer partitions as the graph shrinks, so that later iterations do not write thousands of small files.
_LINKS_PER_TASK = 250_000


def breadth_first_search(
    start: DataFrame,
    edges: DataFrame,
    select_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all nodes reachable from `start`, with their distance in `hops`.

    `edges` has the columns `node` and `neighbour` and must list every edge in both directions. `start`
    has `node` and any state to propagate. At each level, `select_frontier` receives the frontier joined
    to its edges to unvisited neighbours, and returns one row per neighbour with the schema of `start`.
    """
    frontier = checkpointed(start)
    frontier_size = frontier.count()
    previous_frontier = frontier
    previous_size = frontier_size
    levels = []
    visited_since_prune = 0
    edge_count = edges.count()
    for hops in count():
        levels.append(frontier.withColumn("hops", lit(hops)))
        if frontier_size == 0:
            return union_all(*levels)
        visited_since_prune += frontier_size
        if (
            len(levels) == _LEVELS_PER_UNION
            or visited_since_prune * _LINKS_PER_REACHED_NODE >= edge_count
        ):
            levels = [staged(union_all(*levels))]
            edges = staged(
                edges.join(
                    levels[0].selectExpr("node AS neighbour"), "neighbour", "left_anti"
                )
            )
            visited_since_prune, edge_count = 0, edges.count()
        # The graph is undirected, so any visited neighbour is in the current or previous level.
        visited = frontier.union(previous_frontier).selectExpr("node AS neighbour")
        candidates = edges.join(
            broadcast_if_small(frontier, frontier_size), "node"
        ).join(
            broadcast_if_small(visited, frontier_size + previous_size),
            "neighbour",
            "left_anti",
        )
        previous_frontier = frontier
        previous_size = frontier_size
        frontier = checkpointed(select_frontier(candidates).select(*start.columns))
        frontier_size = frontier.count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in `edges` (`node`, `neighbour`) with a representative node of its `component`.

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash. The
    graph shrinks by a constant factor in expectation regardless of topology, so even a long chain takes
    a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020).
    """
    mappings = []
    remaining_edges = staged(_normalize_edges(edges))
    while edge_count := remaining_edges.count():
        num_partitions = math.ceil(edge_count / _LINKS_PER_TASK)
        symmetric_edges = remaining_edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        seed = len(mappings)
        representative_sql = (
            f"least(min(struct(xxhash64(neighbour, {seed}) AS draw, neighbour AS member)),"
            f" struct(xxhash64(node, {seed}) AS draw, node AS member)).member AS component"
        )
        mapping = staged(
            symmetric_edges.groupBy("node")
            .agg(expr(representative_sql))
            .coalesce(num_partitions)
        )
        mappings.append(mapping)
        component_lookup = broadcast_if_small(mapping, 2 * edge_count)
        contracted_edges = (
            remaining_edges.join(component_lookup, "node")
            .selectExpr("neighbour AS node", "component AS neighbour")
            .join(component_lookup, "node")
            .selectExpr("component AS node", "neighbour")
        )
        remaining_edges = staged(
            _normalize_edges(contracted_edges).coalesce(num_partitions)
        )

    labels = remaining_edges.selectExpr("node", "neighbour AS component")
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = mapping.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    ]
    return edges.filter("node <> neighbour").selectExpr(*endpoints).distinct()

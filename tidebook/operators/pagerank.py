"""Weighted PageRank on a bipartite graph with many members and relatively few hubs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from tidebook.operators.keyed import BROADCAST_ROW_LIMIT, broadcast_if_small
from tidebook.operators.ranking import with_row_number
from tidebook.session import checkpointed, staged

DAMPING = 0.85


def hub_pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_steps: int = 200,
) -> DataFrame:
    """Return each `hub` with its number of `members` and its converged PageRank `score`.

    `edges` is undirected, with one row per `member` and `hub` and a positive `weight`. Each iteration
    propagates scores from hubs to members and back, until no relative change exceeds `tolerance`.
    Raises `RuntimeError` if the scores do not converge within `max_steps`.

    Edges are grouped by member once. If there are few enough hubs to broadcast, each iteration shuffles
    only one partial sum per hub and task.
    """
    edges = staged(
        edges.selectExpr("member", "hub", "CAST(weight AS double) AS weight")
    )
    hub_totals = edges.groupBy("hub").agg(
        count("*").alias("members"), F.sum("weight").alias("hub_weight")
    )
    hubs = staged(with_row_number(hub_totals, [], ["hub"], "place"))
    hub_count = hubs.count()
    if hub_count == 0:
        return hubs.selectExpr("hub", "members", "0D AS score")

    # A member has at most one edge per hub, so its adjacency list fits in one row.
    edge_sql = "struct(place, weight, weight / hub_weight AS of_hub)"
    members = staged(
        edges.join(broadcast_if_small(hubs, hub_count), "hub")
        .groupBy("member")
        .agg(
            expr(f"sort_array(collect_list({edge_sql})) AS links"),
            F.sum("weight").alias("member_weight"),
        )
    )
    teleport = (1 - damping) / (hub_count + members.count())
    aggregate_scores = (
        _aggregate_scores_inline
        if hub_count <= BROADCAST_ROW_LIMIT
        else _aggregate_scores_by_join
    )

    # The graph is undirected, so the iteration matrix has real eigenvalues in [0, damping^2]. This step size
    # and momentum are optimal for that range (Polyak's heavy ball method) and cut iterations by two thirds.
    sqrt_gap = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + sqrt_gap) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2
    scores = hubs.withColumns({"score": lit(0.5 / hub_count), "change": lit(0.0)})
    convergence_error = expr("abs(received - score) + abs(change)")
    for _ in range(max_steps):
        propagated_scores = (
            aggregate_scores(members, scores)
            .select(
                ((teleport + damping * col("gathered")) / col("member_weight")).alias(
                    "rate"
                ),
                "links",
            )
            .select("rate", inline("links"))
            .groupBy("place")
            .agg((teleport + damping * expr("sum(rate * weight)")).alias("received"))
        )
        scores = checkpointed(
            propagated_scores.join(broadcast_if_small(scores, hub_count), "place")
            .withColumn(
                "change",
                step_size * expr("received - score") + momentum * col("change"),
            )
            .withColumn("unsettled", convergence_error > tolerance * F.abs("score"))
            .selectExpr(
                "hub",
                "place",
                "members",
                "score + change AS score",
                "change",
                "unsettled",
            )
        )
        if scores.filter("unsettled").isEmpty():
            return scores.select("hub", "members", "score")
    raise RuntimeError(f"PageRank did not converge in {max_steps} steps.")


def _aggregate_scores_inline(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Add `gathered`, the weighted sum of each member's hub scores.

    There are few enough scores to inline them in the query plan as a single array.
    """
    scores_csv = ",".join(
        repr(score) for _, score in sorted(scores.select("place", "score").collect())
    )
    score = f"element_at(CAST(split('{scores_csv}', ',') AS array<double>), int(link.place))"
    return members.withColumn(
        "gathered",
        expr(f"aggregate(links, 0D, (sum, link) -> sum + {score} * link.of_hub)"),
    )


def _aggregate_scores_by_join(members: DataFrame, scores: DataFrame) -> DataFrame:
    scored_edges = members.select("member", inline("links")).join(
        scores.select("place", "score"), "place"
    )
    return members.join(
        scored_edges.groupBy("member").agg(expr("sum(score * of_hub) AS gathered")),
        "member",
    )

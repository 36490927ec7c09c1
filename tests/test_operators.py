"""Test the generic operators against Python reference results, with groups that span many partitions."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, spark_partition_id

from tests.builders import at, day, create_df, collect_sorted_rows
from tests.comparison import connect, plan_of
from tidebook.holders.queries import protocol_systemic_rank
from tidebook.markets.correlation import return_correlations
from tidebook.operators import graph, keyed, pagerank, ranking, timeline
from tidebook.operators.pagerank import hub_pagerank
from tidebook.session import overridden

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(count):
    rng = Random(0)
    return [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randrange(40), n)
        for n in range(count)
    ]


def generate_timestamps(rng, count):
    """Return sorted, distinct timestamps, some within the same minute and some hours apart."""
    offsets = {
        rng.choice([0, 60, 7_200, 90_000]) + rng.randrange(130) for _ in range(count)
    }
    return [at("2025-01-01") + timedelta(seconds=offset) for offset in sorted(offsets)]


def test_top_per_key_limits_rows_before_shuffle(spark):
    df = create_df(
        spark, "key string, value int, id int", generate_skewed_rows(50)
    ).repartition(3)
    pre_shuffle_plan = plan_of(keyed.top_per_key(df, ["key"], ["value"], 10)).split(
        "Exchange hash"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "a int, b string", [(1, None), (1, "x"), (None, None)])
    right_df = create_df(spark, "a int, b string", [(1, None)])
    assert collect_sorted_rows(
        keyed.join_null_safe(left_df, right_df, ["a", "b"], "left_anti")
    ) == [(None, None), (1, "x")]


@pytest.mark.parametrize("broadcast_limit", [0, keyed.BROADCAST_ROW_LIMIT])
def test_row_numbers_are_consecutive_across_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rows = generate_skewed_rows(600)
    key_counts, expected = Counter(), []
    for key, _, row_id in sorted(rows, key=lambda row: row[1:]):
        key_counts[key] += 1
        expected.append((row_id, key_counts[key]))
    result_df = ranking.with_row_number(
        create_df(spark, "key string, value int, id int", rows),
        ["key"],
        ["value", "id"],
    )
    assert collect_sorted_rows(result_df, "id", "position") == sorted(expected)
    assert (
        result_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 2
    )


def test_rank_values_counts_equal_lower_and_higher_values(spark):
    rows = generate_skewed_rows(600)
    ranked_df = ranking.rank_values(
        create_df(spark, "key string, value int, id int", rows), ["key"], "value"
    )
    assert ranked_df.count() == len({row[:2] for row in rows})
    for key, value, *counts in collect_sorted_rows(ranked_df):
        group = np.array(
            [other_value for other_key, other_value, _ in rows if other_key == key]
        )
        assert counts == [
            (group == value).sum(),
            (group < value).sum(),
            (group > value).sum(),
        ]
    for key, median in collect_sorted_rows(
        ranked_df.groupBy("key").agg(ranking.lower_quantile("value", 0.5))
    ):
        group = sorted(value for other_key, value, _ in rows if other_key == key)
        assert median == group[(len(group) - 1) // 2]


def test_asof_join_matches_latest_event_at_or_before_timestamp(spark):
    rng = Random(1)
    events = [
        (key, time, n)
        for key in "ab"
        for n, time in enumerate(generate_timestamps(rng, 25))
    ]
    probes = [
        (key, time)
        for key in ("a", "a", "b", "c", None)
        for time in generate_timestamps(rng, 150)
    ]
    joined_df = timeline.asof_join(
        create_df(spark, "key string, t timestamp", probes),
        create_df(spark, "key string, t timestamp, n int", events),
        ["key"],
        "t",
    )
    expected = [
        (
            key,
            time,
            max((n for k, t, n in events if k == key and t <= time), default=None),
        )
        for key, time in probes
    ]
    assert Counter(collect_sorted_rows(joined_df)) == Counter(expected)


def test_asof_join_distributes_skewed_timestamp_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "'hot' AS key", "timestamp_seconds(100) AS t"
    )
    events_df = spark.range(3).selectExpr(
        "'hot' AS key", "timestamp_seconds(id * 100) AS t", "id AS n"
    )
    joined_df = timeline.asof_join(skewed_df, events_df, ["key"], "t")
    partition_counts = collect_sorted_rows(
        joined_df.groupBy("n", spark_partition_id()).count(), "n", "count"
    )
    assert {n for n, _ in partition_counts} == {1}
    assert sum(count for _, count in partition_counts) == 20_000
    assert max(count for _, count in partition_counts) < 10_000


def test_episodes_span_minute_and_day_boundaries(spark):
    rng = Random(2)
    timestamps = generate_timestamps(rng, 200)
    active_flags = [rng.random() < 0.85 for _ in timestamps[1:]] + [True]
    expected = []
    for is_active, indices in groupby(range(len(timestamps)), active_flags.__getitem__):
        if is_active:
            episode = list(indices)
            expected.append(
                (
                    timestamps[episode[0]],
                    [*timestamps, None][episode[-1] + 1],
                    len(episode),
                )
            )
    readings_df = create_df(
        spark, "t timestamp, active boolean, key int", zip(timestamps, active_flags)
    )
    episodes_df = timeline.find_episodes(
        readings_df, ["key"], "t", col("active"), F.count("*").alias("n")
    )
    assert collect_sorted_rows(episodes_df, "started_at", "ended_at", "n") == expected


def test_forward_fill_extends_to_next_row_or_end_date(spark):
    df = create_df(
        spark,
        "key int, d date, value int",
        [(1, "2025-01-05", 0), (1, "2025-01-19", 7)],
    )
    filled_df = timeline.forward_fill(
        df, ["key"], "d", lit(day("2025-01-26")), step_days=7
    )
    assert [
        (d.day, value) for d, value in collect_sorted_rows(filled_df, "d", "value")
    ] == [
        (5, 0),
        (12, 0),
        (19, 7),
        (26, 7),
    ]


def test_bfs_finds_shortest_distances_in_cycle_graph(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_UNION", 3)
    cycle_edges = [(n, (n + step) % 11) for n in range(11) for step in (1, -1)]
    edges_df = create_df(
        spark, "node int, neighbour int", [*cycle_edges, (20, 21), (21, 20)]
    )
    distances_df = graph.breadth_first_search(
        create_df(spark, "node int", [(0,)]),
        edges_df,
        lambda candidates_df: candidates_df.selectExpr("neighbour AS node").distinct(),
    )
    assert collect_sorted_rows(distances_df) == [(n, min(n, 11 - n)) for n in range(11)]


def test_connected_components_identifies_chain_star_and_pair(spark):
    chain = range(300)
    star = range(1_000, 1_100)
    pair = range(2_000, 2_002)
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    labels_df = graph.connected_components(
        create_df(spark, "node int, neighbour int", edges)
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == [
        (list(chain),),
        (list(star),),
        (list(pair),),
    ]


def reference_pagerank(edges):
    """Return each hub's member count and PageRank, using power iteration on the full transition matrix."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for member, hub, weight in edges:
        weights[node_index[member], node_index[hub]] = weights[
            node_index[hub], node_index[member]
        ] = weight
    transition_matrix, scores = weights / weights.sum(axis=0), np.full(
        len(node_index), 1 / len(node_index)
    )
    for _ in range(300):
        scores = 0.15 / len(node_index) + 0.85 * transition_matrix @ scores
    member_counts = Counter(hub for _, hub, _ in edges)
    return [
        (hub, member_counts[hub], pytest.approx(scores[node_index[hub]], rel=1e-9))
        for hub in sorted(member_counts)
    ]


@pytest.mark.parametrize("broadcast_limit", [0, keyed.BROADCAST_ROW_LIMIT])
def test_pagerank_matches_power_iteration_on_full_graph(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(pagerank, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rng = Random(3)
    num_hubs, num_members = 4, 60
    edges = [
        (member, hub, rng.uniform(0.1, 10 * (hub + 1)))
        for member in range(num_hubs, num_hubs + num_members)
        for hub in rng.sample(range(num_hubs), rng.choice([1, 3, 4, 4]))
    ]
    edges_df = create_df(spark, "member int, hub int, weight double", edges)
    assert collect_sorted_rows(hub_pagerank(edges_df)) == reference_pagerank(edges)
    with pytest.raises(RuntimeError, match="did not converge"):
        hub_pagerank(edges_df, max_steps=1)


def test_pagerank_iteration_shuffles_hub_sums_but_not_edges(spark):
    edges_df = spark.range(300).selectExpr(
        "id DIV 2 AS member", "id % 7 AS hub", "1D AS weight"
    )
    with mock.patch.object(
        pagerank, "checkpointed", wraps=pagerank.checkpointed
    ) as checkpoint_spy:
        hub_pagerank(edges_df, tolerance=0.5)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", plan_of(checkpoint_spy.call_args.args[0])
    )
    assert set(shuffle_keys) == {"place"}


def test_systemic_rank_matches_pagerank_of_wallet_graph(spark, sample_dir):
    edges = connect(sample_dir).sql("""
        SELECT wallet_address, protocol_id, sum(balance_usd)::DOUBLE
        FROM wallet_snapshots WHERE balance_usd > 0 GROUP BY ALL""")
    assert collect_sorted_rows(
        protocol_systemic_rank(spark, sample_dir)
    ) == reference_pagerank(edges.fetchall())


def test_blockwise_correlations_match_pairwise_correlations(spark):
    rng = Random(4)
    days = [day("2025-01-01") + timedelta(days=n) for n in range(20)]
    series = {
        f"feed{n}": {d: rng.gauss(0, 1) for d in rng.sample(days, 9 + n)}
        for n in range(11)
    }
    series["flat"] = dict.fromkeys(days, 0.1)
    expected = []
    for a, b in sorted((a, b) for a in series for b in series if a < b):
        paired_returns = [
            (series[a][d], series[b][d]) for d in series[a] if d in series[b]
        ]
        if len(paired_returns) >= 10:
            correlation = (
                None
                if b == "flat"
                else pytest.approx(np.corrcoef(np.transpose(paired_returns))[0, 1])
            )
            expected.append((a, b, len(paired_returns), correlation))
    rows = [
        (feed, d, value)
        for feed, points in series.items()
        for d, value in points.items()
    ]
    returns_df = create_df(
        spark, "feed_id string, price_date date, log_return double", rows
    )
    assert (
        collect_sorted_rows(return_correlations(returns_df, block_size=3)) == expected
    )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    rows = generate_skewed_rows(900)
    ids_by_key = {"hot": 1, "a": 2, "unused": 3}
    lookup_df = create_df(spark, "key string, id int", ids_by_key.items())
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = keyed.join_salted(
            create_df(spark, "key string, value int, n int", rows),
            lookup_df,
            "key",
            "hot",
        )
        actual = collect_sorted_rows(
            joined_df.withColumn("task", spark_partition_id()), "n", "id", "task"
        )
    assert [row[:2] for row in actual] == [
        (n, ids_by_key.get(key)) for key, _, n in rows
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(rows) / 3
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(30_000).selectExpr("id", "concat('addr', id) AS key")
    flagged_df = keyed.with_bloom_filter_flag(
        df, df.filter("id < 10000"), "key", "passes"
    )
    matched_ids = {
        row_id for (row_id,) in collect_sorted_rows(flagged_df.filter("passes"), "id")
    }
    assert flagged_df.count() == 30_000
    assert matched_ids >= set(range(10_000)) and len(matched_ids) < 10_010

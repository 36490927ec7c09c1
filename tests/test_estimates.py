"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import create_df, collect_sorted_rows, add_row_ids
from tests.comparison import connect
from tidebook.holders import estimates, queries
from tidebook.quality.queries import approx_hot_requests
from tidebook.quality.responses import find_frequent_targets
from tidebook.sources.inputs import read_input


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.03, abs=1)


def test_approx_distinct_holders_is_within_tolerance(spark, large_sample_dir):
    exact = connect(large_sample_dir).sql(
        "SELECT unit, count(DISTINCT address) FROM address_holdings WHERE quantity > 0 GROUP BY 1"
    )
    estimated = collect_sorted_rows(
        queries.approx_distinct_holders(spark, large_sample_dir)
    )
    assert dict(estimated) == approx_estimate(dict(exact.fetchall()))


def test_holder_estimate_handles_skewed_unit_and_empty_address(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "'hot' AS unit", "string(id div 3) AS address", "1 AS quantity"
    )
    edge_cases = [("lone", "", 1), ("lone", "sold", 0), ("unread", "a", None)]
    holdings_df = skewed_df.union(
        create_df(spark, "unit string, address string, quantity int", edge_cases)
    )
    counts = collect_sorted_rows(estimates.estimate_holders_per_unit(holdings_df))
    assert counts == [("hot", approx_estimate(200_000)), ("lone", 1)]
    assert (
        collect_sorted_rows(
            estimates.estimate_holders_per_unit(
                holdings_df.union(holdings_df).coalesce(1)
            )
        )
        == counts
    )


def test_approx_active_wallets_is_within_tolerance(spark, large_sample_dir):
    exact = connect(large_sample_dir).sql("""
        WITH held AS (FROM wallet_snapshots WHERE balance_usd > 0)
        SELECT protocol_id, day, count(DISTINCT wallet_address) FILTER (day - snapshot_date < 7),
            count(DISTINCT wallet_address)
        FROM (SELECT DISTINCT protocol_id, snapshot_date AS day FROM held) JOIN held USING (protocol_id)
        WHERE day - snapshot_date BETWEEN 0 AND 29 GROUP BY ALL ORDER BY ALL""")
    assert collect_sorted_rows(
        queries.approx_active_wallets(spark, large_sample_dir)
    ) == [
        (protocol, day, approx_estimate(count_7d), approx_estimate(count_30d))
        for protocol, day, count_7d, count_30d in exact.fetchall()
    ]


def test_quantiles_are_input_balances_within_rank_tolerance(spark, large_sample_dir):
    # These balances are indistinguishable at double precision.
    large_balance_rows = [
        (-1, 1, "2025-07-10", str(n), 10**11 + Decimal(n).scaleb(-8))
        for n in range(300)
    ]
    wallets_df = read_input(spark, large_sample_dir, "wallet_snapshots").union(
        create_df(spark, "wallet_snapshots", add_row_ids(large_balance_rows))
    )
    groups = defaultdict(list)
    for protocol, day, balance in collect_sorted_rows(
        wallets_df, "protocol_id", "snapshot_date", "balance_usd"
    ):
        groups[protocol, day - timedelta(days=day.weekday())].append(balance)

    result = collect_sorted_rows(estimates.estimate_balance_quantiles(wallets_df))
    assert [row[:2] for row in result] == sorted(groups)
    for protocol, week, count, *quantiles, max_balance in result:
        balances = groups[protocol, week]
        assert (count, max_balance) == (len(balances), max(balances))
        for fraction, estimate in zip(estimates.QUANTILES.values(), quantiles):
            assert estimate in balances
            assert sum(b < estimate for b in balances) <= (fraction + 0.002) * count
            assert sum(b <= estimate for b in balances) >= (fraction - 0.002) * count


def test_approx_hot_requests_finds_heavy_hitters(spark, large_sample_dir):
    counts_sql = "SELECT source_name, request_key, count(DISTINCT response_id) FROM api_responses GROUP BY ALL"
    exact = connect(large_sample_dir).sql(counts_sql).fetchall()
    total = sum(row[2] for row in exact)
    heavy_hitters = set(
        collect_sorted_rows(approx_hot_requests(spark, large_sample_dir))
    )
    assert {row for row in exact if row[2] >= total / 1_000} <= heavy_hitters
    assert heavy_hitters <= {row for row in exact if row[2] >= total / 2_000}


def test_frequent_targets_ignore_duplicate_deliveries(spark):
    responses_df = spark.range(-50_000, 100_000).selectExpr(
        "least(id, 50000) AS response_id",
        "'utxos' AS source_name",
        "CASE WHEN id >= 50000 THEN 'copied' WHEN id % 4 = 0 THEN 'hot' ELSE string(id) END AS request_key",
    )
    assert collect_sorted_rows(find_frequent_targets(responses_df)) == [
        ("utxos", "hot", 25_000)
    ]

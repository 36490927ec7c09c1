"""Tests for shuffle counts in the load jobs, using a small synthetic market dataset."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tests.builders import create_df, collect_sorted_rows
from tests.comparison import plan_of
from tests.test_loads import AS_OF, FIRST, TOKENS, make_market_inputs
from tidebook.plans import inputs, tvl
from tidebook.plans.observations import merge_observations
from tidebook.session import overridden, staged
from tidebook.sources import responses
from tidebook.warehouse import dimensions, facts, schema, writes


def test_on_chain_feeds_share_one_shuffle_by_address(spark, warehouse):
    with (
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}),
        mock.patch.object(facts, "staged_with", wraps=facts.staged_with) as stage_spy,
    ):
        tvl.load_tvl(
            make_market_inputs(spark), warehouse, AS_OF, feeds=tvl.ON_CHAIN_FEEDS
        )
        plan = plan_of(stage_spy.call_args.args[0])
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*(address|request_key|key_group)", plan
            )
        )
        == 1
    )
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_TVL), "address", "tvl_usd"
    ) == [("pool", 3), ("vault", 4), ("vault", 7)]


def test_union_with_vendor_totals_does_not_reshuffle_positions(spark, warehouse):
    with (
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}),
        mock.patch.object(facts, "staged_with", wraps=facts.staged_with) as stage_spy,
    ):
        tvl.load_tvl(make_market_inputs(spark), warehouse, AS_OF)
        plan = plan_of(stage_spy.call_args.args[0])
    assert "Exchange hashpartitioning" not in plan[: plan.index("Union")]
    assert collect_sorted_rows(warehouse.read(schema.FACT_TVL), "tvl_usd") == [
        (0,),
        (3,),
        (4,),
        (7,),
        (75.5,),
    ]


def test_large_load_parses_response_bodies_in_one_scan(spark, monkeypatch):
    stage_spy = mock.Mock(wraps=staged)
    monkeypatch.setattr(inputs, "BULK_BYTES", 0)
    for module in (inputs, responses):
        monkeypatch.setattr(module, "staged", stage_spy, raising=False)
    requests_df = make_market_inputs(spark).requests(responses.UTXOS)
    assert (
        sum(
            plan_of(call.args[0]).count("Generate explode")
            for call in stage_spy.call_args_list
        )
        == 1
    )
    assert collect_sorted_rows(requests_df, "request_key") == [
        ("pool",),
        ("vault",),
        ("vault",),
    ]


@pytest.mark.parametrize(("stored", "is_indexed"), [(8, False), (100, True)])
def test_large_load_indexes_only_partitions_much_larger_than_batch(
    spark, warehouse, monkeypatch, stored, is_indexed
):
    def merge_batch(ids, usd):
        rows = [
            (
                n,
                "Tarn",
                None,
                ("ADA", None)[n % 2],
                str(n) if n != 1 else None,
                usd,
                None,
                FIRST,
            )
            for n in ids
        ]
        merge_observations(warehouse, create_df(spark, "tvl_observations", rows))

    merge_batch(range(stored), 1)
    monkeypatch.setattr(writes, "BROADCAST_ROW_LIMIT", 0)
    with mock.patch.object(
        writes, "bucketed_keys", wraps=writes.bucketed_keys
    ) as index_spy:
        merge_batch(range(-3, 5), 2)
    assert index_spy.called == is_indexed
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_TVL).groupBy("tvl_usd").count()
    ) == [(1, stored), (2, 3)]


def test_token_symbol_lookup_does_not_shuffle_observations(spark, warehouse):
    for tokens in (TOKENS[:1], TOKENS):
        dimensions.onboard_tokens(warehouse, create_df(spark, "tokens", tokens))
    observations_df = spark.range(100_000).selectExpr(
        "id", "if(id % 2 = 0, 'debt', 'other') AS asset_symbol"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        resolved_df = dimensions.with_token_symbols(warehouse, observations_df)
        assert "Exchange hashpartitioning" not in plan_of(resolved_df)
    assert collect_sorted_rows(resolved_df.groupBy("asset_symbol").count()) == [
        ("DEBT", 50_000),
        ("other", 50_000),
    ]

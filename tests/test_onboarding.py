"""Tests for token onboarding in an existing warehouse, using synthetic responses and hand-computed results."""

from __future__ import annotations

import pytest

from tests.builders import at, create_df, collect_sorted_rows, add_row_ids
from tests.interruptions import run_with_injected_failures
from tests.test_corrections import (
    AS_OF,
    FIRST,
    PROTOCOLS,
    SECOND,
    THIRD,
    make_debt_holders_response,
    make_utxos_response,
)
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.observations import merge_observations
from tidebook.plans.refresh import (
    summarize_facts,
    refresh_positions,
    run_scheduled_loads,
)
from tidebook.quality.placeholders import summarize_placeholder_usage
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.asset_merges import (
    ASSET_MERGES,
    DROPPED_FACTS,
    with_current_ids,
)
from tidebook.warehouse.dimensions import (
    onboard_tokens,
    preview_onboarding,
    seed_dimensions,
    read_asset_dimension,
    unit_ids,
)
from tidebook.warehouse.facts import insert_facts
from tidebook.warehouse.history import read_enriched_facts

NATIVE = (1, "ADA", "Coin", "lovelace", 6, "coin")
GEM = (3, "GEM", "Gem", "gem", 1, "gem-feed")


def make_load_inputs(spark, tokens, responses=(), observations=()):
    tables = {
        "api_responses": add_row_ids(responses),
        "tvl_observations": add_row_ids(observations),
        "lending_rates": [],
    }
    tables |= {"protocols": PROTOCOLS, "tokens": tokens}
    return LoadInputs.from_frames(
        **{name: create_df(spark, name, rows) for name, rows in tables.items()}
    )


def make_observation(symbol, address, usd, observed_at=FIRST):
    return "Tarn", None, symbol, address, usd, None, observed_at


def merge(spark, warehouse, *observations):
    merge_observations(
        warehouse, create_df(spark, "tvl_observations", add_row_ids(observations))
    )


def collect_preview(spark, warehouse):
    return collect_sorted_rows(
        preview_onboarding(warehouse, create_df(spark, "tokens", [NATIVE, GEM])).drop(
            "snapshot_date"
        )
    )


def get_table_versions(warehouse):
    return {name: warehouse.table(name).version() for name in warehouse.table_names()}


def test_onboarded_token_reuses_placeholder_id(spark, warehouse):
    responses = [
        make_debt_holders_response(FIRST, "vault"),
        make_utxos_response(FIRST, "vault", gem=7, junk=9),
    ]
    refresh_positions(make_load_inputs(spark, [NATIVE], responses), warehouse, AS_OF)
    pieces_before = warehouse.table(schema.FACT_TVL).pieces()
    assert collect_sorted_rows(
        summarize_placeholder_usage(warehouse), "unit", "holders"
    ) == [("gem", 1), ("junk", 1)]
    assert collect_preview(spark, warehouse) == [("fact_tvl", "GEM", 1, 0, 0, False)]
    run_scheduled_loads(
        make_load_inputs(
            spark, [NATIVE, GEM], responses, [make_observation("gem", "vault", 8)]
        ),
        warehouse,
        AS_OF,
    )

    facts_df = read_enriched_facts(warehouse, schema.FACT_TVL)
    assert collect_sorted_rows(
        facts_df,
        "asset_id",
        "asset_symbol",
        "asset_name",
        "unit",
        "decimals",
        "feed_id",
        "tvl_usd",
    ) == [
        (2, "GEM", "Gem", "gem", 1, "gem-feed", 7),
        (3, "junk", "junk", "junk", None, None, 9),
    ]
    assert warehouse.table(schema.FACT_TVL).pieces() == pieces_before
    assert collect_sorted_rows(warehouse.read(ASSET_MERGES)) == [
        (2, "gem", 2, "GEM", "gem")
    ]
    assert collect_sorted_rows(summarize_placeholder_usage(warehouse), "unit") == [
        ("junk",)
    ]


def test_onboarding_merges_asset_ids_in_all_fact_tables_despite_failures(
    spark, warehouse
):
    seed_dimensions(warehouse, tokens=create_df(spark, "tokens", [NATIVE]))
    merge(
        spark,
        warehouse,
        *(
            make_observation("GEM", "early", 1, FIRST),
            make_observation("gem", "early", 2, SECOND),
        ),
        *(
            make_observation("GEM", "late", 3, SECOND),
            make_observation("gem", "late", 4, FIRST),
        ),
        *(
            make_observation("GEM", "tie", 5),
            make_observation("gem", "tie", 6),
            make_observation("gem", "alone", 7),
            make_observation("gem", None, 8),
        ),
        *(
            make_observation(None, "tie", 9),
            make_observation("GEM", "next day", 10, THIRD),
        ),
    )
    base_facts_df = create_df(
        spark,
        "asset_symbol string, seq int, observed_at timestamp",
        [("GEM", 1, SECOND), ("gem", 2, FIRST)],
    )
    exprs_by_table = {
        schema.FACT_PRICE.name: ["seq AS price_usd"],
        schema.FACT_APY.name: [
            "'Tarn' AS protocol_name",
            "'Main' AS pool_name",
            "seq AS apy_value",
        ],
        schema.FACT_WALLET.name: [
            "'Tarn' AS protocol_name",
            "string(seq) AS wallet_address",
            "seq AS balance_usd",
        ],
    }
    for name, exprs in exprs_by_table.items():
        insert_facts(
            warehouse,
            schema.TABLES[name],
            base_facts_df.selectExpr("*", *exprs),
            "test",
        )
    next_day_piece = max(warehouse.table(schema.FACT_TVL).pieces())

    versions_before_preview = get_table_versions(warehouse)
    assert collect_preview(spark, warehouse) == [
        ("fact_apy", "GEM", 1, 1, 1, True),
        ("fact_price", "GEM", 1, 1, 2, True),
        ("fact_tvl", "GEM", 5, 3, 2 + 3 + 6, True),
        ("fact_wallet", "GEM", 1, 0, 0, True),
    ]
    assert get_table_versions(warehouse) == versions_before_preview

    def run_onboarding():
        onboard_tokens(
            Warehouse.open(spark, warehouse.location),
            create_df(spark, "tokens", [NATIVE, GEM]),
        )

    assert run_with_injected_failures(run_onboarding) == 8
    assert collect_sorted_rows(
        read_enriched_facts(warehouse, schema.FACT_TVL), "tvl_usd", "asset_symbol"
    ) == [
        *((usd, "GEM") for usd in (1, 4, 5, 7, 8)),
        (9, None),
        (10, "GEM"),
    ]
    prices, yields, wallets = (
        collect_sorted_rows(warehouse.read(name), "asset_id", "seq")
        for name in exprs_by_table
    )
    assert (prices, yields, wallets) == ([(2, 1)], [(2, 2)], [(2, 1), (2, 2)])
    assert collect_sorted_rows(
        warehouse.read(DROPPED_FACTS), "table_name", "label", "former_id", "value"
    ) == [
        ("fact_apy", "Main", 2, 1),
        ("fact_price", None, 3, 2),
        ("fact_tvl", "early", 3, 2),
        ("fact_tvl", "late", 2, 3),
        ("fact_tvl", "tie", 3, 6),
    ]
    assert set(collect_sorted_rows(summarize_facts(warehouse), "orphan_rows")) == {(0,)}
    assert collect_sorted_rows(
        with_current_ids(warehouse, create_df(spark, "asset_id long", [(1,), (3,)]))
    ) == [(1,), (2,)]
    assert next_day_piece in warehouse.table(schema.FACT_TVL).pieces()

    versions_after_onboarding = get_table_versions(warehouse)
    assert collect_preview(spark, warehouse) == []
    run_onboarding()
    assert get_table_versions(warehouse) == versions_after_onboarding
    merge(spark, warehouse, make_observation("NEW", "a", 1))
    assert collect_sorted_rows(
        read_asset_dimension(warehouse), "asset_id", "asset_symbol"
    ) == [(1, "ADA"), (2, "GEM"), (4, "NEW")]


@pytest.mark.parametrize("second_symbol", ["ALIAS", "gem"])
def test_unit_resolves_to_first_configured_symbol_regardless_of_stored_ids(
    spark, warehouse, second_symbol
):
    merge(spark, warehouse, make_observation(second_symbol, "a", 1))
    onboard_tokens(
        warehouse, create_df(spark, "tokens", [GEM, (9, second_symbol, None, "gem", 0)])
    )
    ids_by_symbol = dict(
        collect_sorted_rows(read_asset_dimension(warehouse), "asset_symbol", "asset_id")
    )
    assert (
        ids_by_symbol
        == {"ALIAS": {"ALIAS": 1, "GEM": 2}, "gem": {"GEM": 1, "gem": 2}}[second_symbol]
    )
    assert collect_sorted_rows(
        unit_ids(warehouse, create_df(spark, "unit string", [("gem",)]))
    ) == [("gem", ids_by_symbol["GEM"])]


def test_refresh_merges_placeholder_created_by_raw_unit_observation(spark, warehouse):
    inputs = make_load_inputs(
        spark,
        [NATIVE, GEM],
        [
            make_debt_holders_response(SECOND, "vault"),
            make_utxos_response(SECOND, "vault", gem=7),
        ],
    )
    inputs.seed(warehouse, "protocols", "tokens")
    merge(spark, warehouse, make_observation("gem", "vault", 6))
    refresh_positions(inputs, warehouse, AS_OF)
    facts_df = read_enriched_facts(warehouse, schema.FACT_TVL)
    assert collect_sorted_rows(
        facts_df, "asset_id", "asset_symbol", "tvl_usd", "observed_at"
    ) == [(3, "GEM", 6, at(FIRST))]
    assert warehouse.read(schema.DIM_ASSET).count() == 2


def test_onboarding_does_not_reassign_configured_token_to_another_unit(
    spark, warehouse
):
    onboard_tokens(warehouse, create_df(spark, "tokens", [GEM]))
    merge(spark, warehouse, make_observation("ore", "vault", 6))
    onboard_tokens(warehouse, create_df(spark, "tokens", [(3, "GEM", "Gem", "ore", 1)]))
    assert collect_sorted_rows(
        read_asset_dimension(warehouse), "asset_symbol", "unit"
    ) == [("GEM", "gem"), ("ore", None)]

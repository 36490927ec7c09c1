"""Tests for the load jobs, using a small synthetic market dataset."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests.builders import at, create_df, response, collect_sorted_rows, add_row_ids
from tests.interruptions import run_with_injected_failures
from tidebook.plans import tvl
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.refresh import summarize_facts, run_loads
from tidebook.plans.registry import publish_pool_registry
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.history import import_snapshots, read_enriched_facts

AS_OF = at("2025-07-10 12:00")
FIRST = "2025-07-10 09:00"
SECOND = "2025-07-10 11:00"
PROTOCOLS = [
    (1, "Tarn", "CDP", "Main", "", "debt"),
    (2, "Velm", "DEX", "Main", "velm", None),
    (3, "Idle", "CDP", "Main", "idle", "unheld"),
]
TOKENS = [
    (1, "ADA", None, "lovelace", 6, "coin"),
    (2, "DEBT", None, "debt", 2, "dollar"),
]
RATES = [
    ("Lend", None, "Main", "0.035", 100, FIRST),
    ("Lend", None, "Main", "0.04", "99.99999999", SECOND),
]


def make_utxos(*amounts_per_output):
    return [
        {
            "amount": [
                {"unit": unit, "quantity": str(quantity)}
                for unit, quantity in amounts.items()
            ]
        }
        for amounts in amounts_per_output
    ]


VAULT_UTXOS = make_utxos(
    {"lovelace": 2_000_000, "debt": 5}, {"lovelace": 6_000_000, "tok": 7}
)
RESPONSES = [
    response(
        "prices",
        "usd",
        FIRST,
        {"coin": {"usd": 0.5}, "dollar": {"usd": 2}, "stray": {"usd": 9}},
    ),
    response("prices", "usd", SECOND, {"coin": {"usd": 0.55}}),
    response("holders", "debt", FIRST, [{"address": "vault", "quantity": "500"}]),
    response(
        "holders",
        "debt",
        SECOND,
        [{"address": a, "quantity": "900"} for a in ("vault", "late")],
    ),
    response("utxos", "vault", FIRST, VAULT_UTXOS),
    response("utxos", "vault", SECOND, make_utxos({"lovelace": 90_000_000})),
    response(
        "pools",
        "Velm",
        FIRST,
        {"data": [{"poolAddress": "pool"}, {"poolAddress": "pool"}]},
    ),
    response("utxos", "pool", FIRST, make_utxos({"debt": 150})),
    response("protocol_tvl", "velm", FIRST, "", status=504),
    response("protocol_tvl", "velm", SECOND, "75.5"),
]


def make_market_inputs(spark):
    return LoadInputs.from_frames(
        protocols=create_df(spark, "protocols", PROTOCOLS),
        tokens=create_df(spark, "tokens", TOKENS),
        api_responses=create_df(spark, "api_responses", add_row_ids(RESPONSES)),
        lending_rates=create_df(spark, "lending_rates", add_row_ids(RATES)),
    )


def collect_warehouse_tables(warehouse):
    return {
        name: collect_sorted_rows(warehouse.read(name).drop("violations"))
        for name in schema.TABLES
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("loaded")))
    run_loads(make_market_inputs(spark), warehouse, AS_OF)
    return warehouse


def test_keeps_earliest_observation_per_position(loaded):
    facts_df = read_enriched_facts(loaded, schema.FACT_TVL)
    assert collect_sorted_rows(
        facts_df, "protocol_name", "address", "unit", "tvl_usd", "priced", "data_source"
    ) == [
        ("Tarn", "Overall", None, 0, None, "Manual"),
        ("Tarn", "vault", "lovelace", 4, True, "Blockfrost/CoinGecko"),
        ("Tarn", "vault", "tok", 7, False, "Blockfrost/CoinGecko"),
        ("Velm", "Overall", None, Decimal("75.5"), None, "DefiLlama"),
        ("Velm", "pool", "debt", 3, True, "Blockfrost/CoinGecko"),
    ]


def test_stores_all_tracked_quotes_and_uses_latest_as_daily_price(loaded):
    assert collect_sorted_rows(loaded.read("raw_prices"), "feed_id") == [
        ("coin",),
        ("coin",),
        ("dollar",),
    ]
    assert collect_sorted_rows(loaded.read("fact_price"), "asset_id", "price_usd") == [
        (1, Decimal("0.55")),
        (2, 2),
    ]


def test_later_runs_insert_new_wallets_without_updating_existing_ones(loaded):
    balances = collect_sorted_rows(
        loaded.read("fact_wallet"), "wallet_address", "balance_usd"
    )
    assert balances == [("late", 0), ("vault", 10)]


def test_quarantines_only_invalid_rate_and_loads_later_valid_rate(loaded):
    assert collect_sorted_rows(loaded.read("fact_apy"), "pool_name", "apy_value") == [
        ("Main - Borrow", Decimal("99.99999999")),
        ("Main - Supply", Decimal("0.035")),
    ]
    ((job, record, violations),) = collect_sorted_rows(
        loaded.read("quarantine"), "job", "record", "violations"
    )
    assert (job, json.loads(record)["apy_value"]) == ("apy_snapshot_load", 100)
    assert violations == [{"column_name": "apy_value", "violation": "out_of_range"}]


def test_failed_requests_and_missing_quotes_are_reported(loaded):
    assert collect_sorted_rows(
        loaded.read("failed_requests"), "request_key", "status"
    ) == [("velm", 504)]
    assert collect_sorted_rows(
        loaded.read("missing_quotes"), "fetched_at", "asset_symbol"
    ) == [(at(SECOND), "DEBT")]


def test_risk_is_stored_for_configured_protocols_only(loaded):
    concentration_df = read_enriched_facts(loaded, schema.FACT_RISK).filter(
        "metric_name = 'whale_concentration_pct'"
    )
    assert collect_sorted_rows(concentration_df, "protocol_name", "metric_value") == [
        ("Idle", 0),
        ("Tarn", 100),
        ("Velm", 0),
    ]
    assert set(collect_sorted_rows(summarize_facts(loaded), "orphan_rows")) == {(0,)}


def test_loads_recover_from_failure_at_each_table_and_retention_drops_expired_facts(
    spark, loaded, tmp_path
):
    inputs = make_market_inputs(spark)
    failure_count = run_with_injected_failures(
        lambda: run_loads(inputs, Warehouse.create(spark, str(tmp_path)), AS_OF)
    )
    warehouse = Warehouse.open(spark, str(tmp_path))
    assert failure_count >= 5
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(loaded)

    run_loads(inputs, warehouse, at("2025-07-18"), retention_days=7)
    assert collect_sorted_rows(
        summarize_facts(warehouse), "table_name", "row_count"
    ) == [("fact_risk", 6)]
    assert warehouse.read("raw_prices").count() == 3


def test_retention_skips_cdp_protocol_without_holders(spark, warehouse):
    inputs = make_market_inputs(spark)
    seed_dimensions(warehouse, inputs.protocols, inputs.tokens)
    expired_rows = [
        (protocol, 1, "2025-01-01", "old", 1, None, "2025-01-01")
        for protocol in (1, 2, 3)
    ]
    import_snapshots(
        warehouse,
        schema.FACT_TVL,
        create_df(spark, "tvl_snapshots", add_row_ids(expired_rows)),
    )
    tvl.load_tvl(inputs, warehouse, AS_OF, retention_days=7, feeds=[tvl.CDP_FEED])
    assert collect_sorted_rows(
        warehouse.read("fact_tvl").filter("address = 'old'"), "protocol_id"
    ) == [(2,), (3,)]


def test_prefiltering_holdings_does_not_change_loaded_rows(
    spark, loaded, warehouse, monkeypatch
):
    monkeypatch.setattr("tidebook.plans.inputs.NARROWING_BYTES", 0)
    tvl.load_tvl(make_market_inputs(spark), warehouse, AS_OF)
    for name in ("fact_tvl", "failed_requests"):
        assert collect_sorted_rows(warehouse.read(name)) == collect_sorted_rows(
            loaded.read(name)
        )


def test_collateral_options(spark):
    tvl_df = tvl.cdp_tvl(make_market_inputs(spark), combine="first", unpriced="drop")
    assert collect_sorted_rows(tvl_df, "observed_at", "unit", "tvl_usd") == [
        (at(FIRST), "lovelace", 1),
        (at(SECOND), "lovelace", Decimal("49.5")),
    ]


def test_rejects_unknown_load_name(spark, warehouse):
    with pytest.raises(ValueError, match="Unknown load 'tvl'"):
        run_loads(make_market_inputs(spark), warehouse, AS_OF, names=["tvl"])


def test_rerun_overwrites_pool_registry(spark, tmp_path):
    def publish(*extra_responses):
        responses_df = create_df(
            spark, "api_responses", add_row_ids([*RESPONSES, *extra_responses])
        )
        registry_df = publish_pool_registry(
            responses_df, create_df(spark, "protocols", PROTOCOLS), str(tmp_path)
        )
        return dict(collect_sorted_rows(registry_df, "protocol_name", "addresses"))

    error_response = response("pools", "Velm", SECOND, {"error": "busy"})
    assert publish(error_response) == {"Idle": [], "Tarn": [], "Velm": ["pool", "pool"]}
    newer_response = response(
        "pools",
        "Velm",
        SECOND,
        {"data": [{"poolAddress": "z"}, {}, {"poolAddress": "a"}]},
    )
    assert publish(newer_response) == {"Idle": [], "Tarn": [], "Velm": ["z", "a"]}

"""Test the built-in queries on small inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

import pytest
from pytest import approx

from tests.builders import at, collect_sorted_rows, add_row_ids, write_inputs
from tests.comparison import prefetch_results
from tidebook.catalog import get_all_queries

PROTOCOLS = [(1, "Tarn", "DEX", "Main"), (2, "Velm", None, "Main"), (3, "Idle")]
TOKENS = [(1, "ADA", None, "lovelace", 1, "coin")]


class Example(NamedTuple):
    columns: str
    expected: list[tuple]
    tables: dict[str, list[tuple]]


def make_example(columns, expected, **tables):
    return Example(
        columns, expected, {name: add_row_ids(rows) for name, rows in tables.items()}
    )


def jan(day):
    return date(2025, 1, day)


def tvl(protocol_id, day, usd, address="a", asset=None, time="00:00"):
    return protocol_id, asset, jan(day), address, usd, None, f"{jan(day)} {time}"


def wallet(protocol_id, day, address, usd, asset=1):
    return protocol_id, asset, jan(day), address, usd


def tick(day, usd, time="00:00"):
    return "coin", usd, f"{jan(day)} {time}"


def pool(address, day, reserve_a, reserve_b, units=("lovelace", "gem"), time="00:00"):
    return 1, address, *units, reserve_a, reserve_b, f"{jan(day)} {time}"


def rate(pool_name, day, supply_apy, borrow_apy=None, time="00:00"):
    return "Lend", "ADA", pool_name, supply_apy, borrow_apy, f"{jan(day)} {time}"


DEPTH = 1 / math.sqrt(0.98) - 1
TEN_WALLETS = [wallet(1, day, f"w{n}", 100 - n) for day in (1, 3) for n in range(10)]

EXAMPLES = {
    "holder_concentration": make_example(
        "wallets total_usd top10_pct hhi gini is_latest",
        [(1, 5, 100, 1, 0, True), (2, 4, 100, 0.625, 0.25, False)],
        wallet_snapshots=[
            *(
                wallet(1, 1, "a", 1),
                wallet(1, 1, "b", 1),
                wallet(1, 1, "b", 2, asset=2),
                wallet(1, 1, "c", -1),
            ),
            wallet(1, 2, "a", 5),
        ],
    ),
    "whale_concentration": make_example(
        "protocol_name scope balances whale_concentration_pct",
        [
            ("Idle", "history", 0, 0),
            ("Idle", "latest", 0, 0),
            ("Tarn", "history", 20, 50),
        ]
        + [
            ("Tarn", "latest", 10, 100),
            ("Velm", "history", 0, 0),
            ("Velm", "latest", 0, 0),
        ],
        wallet_snapshots=[
            wallet(1, day, f"w{n}", 1) for day in (1, 2) for n in range(10)
        ],
    ),
    "top_wallet_changes": make_example(
        "wallet_address movement wallet_rank previous_rank balance_usd previous_balance_usd",
        [("new", "entered", 1, None, 500, 1)]
        + [(f"w{n}", "stayed", n + 2, n + 1, 100 - n, 100 - n) for n in range(9)]
        + [("w9", "left", None, 10, 91, 91)],
        wallet_snapshots=[
            *TEN_WALLETS,
            wallet(1, 1, "new", 1),
            wallet(1, 3, "new", 500),
            wallet(1, 3, "w9", 900),
        ],
    ),
    "protocol_wallet_overlap": make_example(
        "protocol_a protocol_b shared_wallets jaccard shared_usd",
        [("Tarn", "Velm", 1, approx(1 / 3), 4)],
        wallet_snapshots=[
            *(wallet(1, 1, "both", 9), wallet(1, 1, "one", 1), wallet(9, 1, "both", 1)),
            *(
                wallet(2, 1, "both", 4),
                wallet(2, 1, "one", 0),
                wallet(2, 1, "other", 1),
            ),
        ],
    ),
    "portfolio_value": make_example(
        "week_end value_usd priced_units unpriced_units",
        [(jan(5), 6, 1, 1), (jan(12), 12, 1, 1), (jan(19), 0, 0, 1)],
        address_holdings=[
            *(("a", "lovelace", 30, "2025-01-01"), ("a", "junk", 1, "2025-01-02")),
            *(
                ("a", "lovelace", None, "2025-01-07"),
                ("a", "lovelace", 0, "2025-01-13"),
            ),
        ],
        price_ticks=[tick(5, 2, "23:59"), tick(6, 4), tick(7, 0)],
    ),
    "price_candles": make_example(
        "grain open_usd high_usd low_usd close_usd ticks twap_usd",
        [("day", 2, 5, 2, 5, 2, 3), ("hour", 2, 5, 2, 5, 2, 3)],
        price_ticks=[
            tick(1, 9, "23:15"),
            tick(1, 2, "23:15"),
            tick(1, 0, "23:20"),
            tick(1, 5, "23:45"),
        ],
    ),
    "token_price_risk": make_example(
        "close_days return_days daily_volatility worst_return max_drawdown",
        [(4, 2, approx(math.log(2) * math.sqrt(2)), approx(-math.log(2)), 0.875)],
        price_ticks=[
            tick(1, 4),
            tick(2, 8),
            tick(3, 4),
            tick(3, 0, "12:00"),
            tick(5, 1),
        ],
    ),
    "protocol_value_at_risk": make_example(
        "protocol_name exposed_usd scenarios expected_shortfall_usd",
        [(None, 10, 2, approx(1)), ("Tarn", 100, 2, approx(10))],
        tvl_snapshots=[
            tvl(1, 1, 7, asset=1),
            tvl(1, 3, 100, asset=1),
            tvl(9, 2, 10, asset=1),
        ],
        price_ticks=[
            tick(1, 10),
            tick(2, 9),
            tick(2, 9, "01:00"),
            tick(2, 900, "23:00"),
            tick(3, 9),
        ],
    ),
    "impermanent_loss": make_example(
        "snapshot_date entry_at price_ratio value_vs_holding",
        [(jan(2), at("2025-01-02"), 1, 1), (jan(3), at("2025-01-02"), 4, approx(0.8))],
        pool_reserves=[
            pool("p", 1, 0, 5),
            pool("p", 2, 10, 10),
            pool("p", 3, 9, 9),
            pool("p", 3, 5, 20),
        ],
    ),
    "liquidity_depth": make_example(
        "unit pools total_reserve depth_units depth_usd",
        [
            ("gem", 2, 12, approx(12 * DEPTH), None),
            ("lovelace", 2, 300, approx(300 * DEPTH), approx(60 * DEPTH)),
        ],
        pool_reserves=[
            *(
                pool("p", 1, 100, 5),
                pool("p", 1, None, 1, time="09:00"),
                pool("q", 1, 7, 200, ("gem", "lovelace")),
            ),
            *(pool("drained", 1, 9, 9), pool("drained", 1, 0, 9, time="09:00")),
        ],
        price_ticks=[tick(1, 2)],
    ),
    "apy_comparison": make_example(
        "pool_name supply_apy borrow_spread supply_rank gap_to_best",
        [("a", 3, 2, 1, 0), ("b", 3, None, 1, 0), ("c", 1, None, 3, 2)],
        lending_rates=[
            rate("a", 1, 3, 5),
            rate("a", 1, 9),
            rate("b", 1, 3, 100),
            rate("c", 1, 100),
            rate("c", 1, 1),
        ],
    ),
    "apy_realized_yield": make_example(
        "days_held growth_factor realized_apy",
        [(3, approx(64 ** (1 / 365)), approx(3))],
        lending_rates=[
            rate("a", 1, 1),
            rate("a", 1, 9, time="09:00"),
            rate("a", 2, -1),
            rate("a", 3, 15),
        ],
    ),
    "tvl_change_breakdown": make_example(
        "previous_date opened_usd closed_usd grown_usd shrunk_usd net_usd",
        [(jan(1), 20, 7, 4, 5, 12)],
        tvl_snapshots=[
            *(
                tvl(1, 1, 1, "up"),
                tvl(1, 1, 5, "down"),
                tvl(1, 1, 7, "gone"),
                tvl(1, 2, 99, "Overall"),
            ),
            *(
                tvl(1, 3, 2, "up"),
                tvl(1, 3, 3, "up"),
                tvl(1, 3, 0, "down"),
                tvl(1, 3, 20, "new"),
            ),
        ],
    ),
    "tvl_asset_composition": make_example(
        "protocol_id asset_symbol tvl_usd addresses share_of_protocol share_of_asset",
        [
            (1, None, 2, 0, 0.25, 1),
            (1, "ADA", 6, 1, 0.75, 1.5),
            (2, "ADA", -2, 1, None, -0.5),
        ],
        tvl_snapshots=[
            *(
                tvl(1, 1, 1, asset=1),
                tvl(1, 1, 5, asset=1),
                tvl(1, 1, 2, None),
                tvl(1, 1, 99, "Overall"),
            ),
            tvl(2, 1, -2, asset=1),
        ],
    ),
    "tvl_anomaly_flags": make_example(
        "snapshot_date baseline_mean baseline_stddev z_score is_anomaly",
        [(jan(5), 1, 0, None, True), (jan(9), 2, approx(2), approx(0.5), False)],
        tvl_snapshots=[
            *(tvl(1, day, 1) for day in range(1, 5)),
            tvl(1, 5, 5),
            tvl(1, 9, 3),
            tvl(1, 20, 9),
        ],
    ),
    "tvl_trend_forecast": make_example(
        "forecast_date days_fitted slope_usd forecast_usd",
        [
            (jan(day), 7, approx(-10), approx(max(135 - 10 * day, 0)))
            for day in range(11, 18)
        ],
        tvl_snapshots=[
            *(tvl(1, day, 135 - 10 * day) for day in (1, 2, 3, 5, 6, 8, 10)),
            tvl(1, 11, 999),
            tvl(2, 1, 1),
        ],
    ),
    "protocol_overview": make_example(
        "protocol_name tvl_usd change_7d_usd market_share tvl_rank",
        [
            ("Idle", None, None, None, None),
            ("Tarn", 30, 26, 0.5, 1),
            ("Velm", 30, None, 0.5, 1),
        ],
        tvl_snapshots=[tvl(1, 2, 4), tvl(1, 3, 5), tvl(1, 9, 30), tvl(1, 11, 99)]
        + [tvl(2, 4, 30, "Overall"), tvl(9, 9, 1)],
    ),
    "tvl_weekly_rollup": make_example(
        "grain chain_name protocol_segment tvl_usd protocol_count",
        [
            ("all", None, None, 12, 2),
            ("chain", "Main", None, 12, 2),
            ("chain_segment", "Main", None, 10, 1),
        ]
        + [
            ("chain_segment", "Main", "DEX", 2, 1),
            ("segment", None, None, 10, 1),
            ("segment", None, "DEX", 2, 1),
        ],
        tvl_snapshots=[tvl(1, 6, 7), tvl(1, 12, 2), tvl(2, 7, 10), tvl(9, 7, 99)],
    ),
    "tvl_chart_series": make_example(
        "snapshot_date tvl_usd age_days change_usd",
        [
            (jan(1), 5, 0, None),
            (jan(2), 5, 1, 0),
            (jan(3), 0, 0, -5),
            (jan(4), 0, 1, 0),
        ],
        tvl_snapshots=[tvl(1, 1, 5), tvl(1, 3, 0), tvl(9, 4, 1)],
    ),
    "duplicate_keys": make_example(
        "address row_count first_snapshot_id excess_usd",
        [(None, 3, 2, 5)],
        tvl_snapshots=[
            tvl(1, 1, 1, None, time="09:00"),
            tvl(1, 1, 2, None),
            tvl(1, 1, 4, None),
        ]
        + [tvl(1, 1, 1, "a"), tvl(1, 1, 1, "A")],
    ),
    "foreign_key_orphans": make_example(
        "table_name snapshot_id column_name missing_id",
        [("tvl_snapshots", 2, "asset_id", 8), ("tvl_snapshots", 2, "protocol_id", 9)]
        + [("wallet_snapshots", 1, "asset_id", 7)],
        tvl_snapshots=[tvl(1, 1, 1), tvl(9, 1, 1, asset=8)],
        wallet_snapshots=[wallet(1, 1, "a", 1, asset=7)],
    ),
    "known_pool_addresses": make_example(
        "position address",
        [(1, "Z"), *((n + 2, f"a{n:02}") for n in range(49))],
        tvl_snapshots=[
            tvl(1, 1, 1, addr)
            for addr in (None, "Overall", "Z", "Z", *(f"a{n:02}" for n in range(60)))
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name):
        input_dir = write_inputs(
            root / name, protocols=PROTOCOLS, tokens=TOKENS, **EXAMPLES[name].tables
        )
        return collect_sorted_rows(
            get_all_queries()[name](spark, input_dir), *EXAMPLES[name].columns.split()
        )

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results(name=name) == EXAMPLES[name].expected

"""Tests for job order, scheduled runs, gap filling and restatement, with synthetic payloads and hand-computed results."""

from __future__ import annotations

from decimal import Decimal
from unittest import mock

import pytest

from tests.builders import (
    at,
    create_df,
    response,
    collect_sorted_rows,
    add_row_ids,
    write_inputs,
)
from tests.comparison import plan_of
from tests.interruptions import run_with_injected_failures
from tidebook.plans import restatement, tvl
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.observations import merge_observations
from tidebook.plans.queries import collateral_usd_value
from tidebook.plans.refresh import run_scheduled_loads
from tidebook.plans.restatement import RESTATEMENTS, restate_unpriced
from tidebook.plans.yields import load_apy_snapshots
from tidebook.risk.queries import cdp_collateral_ratio
from tidebook.streaming.runner import replay
from tidebook.streaming.tvl import snapshot_ingest
from tidebook.warehouse import Warehouse, retention, schema, writes
from tidebook.warehouse.history import (
    import_snapshots,
    import_ticks,
    read_enriched_facts,
)

FIRST = "2025-07-10 09:00"
SECOND = "2025-07-10 11:00"
THIRD = "2025-07-11 09:00"
AS_OF = at("2025-07-11 12:00")
PROTOCOLS = [
    (1, "Tarn", "CDP", "Main", "tarn", "debt"),
    (2, "Velm", "DEX", "Main", "velm"),
]
TOKENS = [
    (1, "ADA", "Coin", "lovelace", 6, "coin"),
    (2, "DEBT", None, "debt", 0, "dollar"),
    (3, "GEM", "Gem", "gem", 1, "gem"),
]


@pytest.fixture
def folder(tmp_path):
    def write_input_dir(responses, **tables):
        rows_by_table = {
            name: add_row_ids(rows)
            for name, rows in {"api_responses": responses, **tables}.items()
        }
        return write_inputs(
            tmp_path / "input", protocols=PROTOCOLS, tokens=TOKENS, **rows_by_table
        )

    return write_input_dir


def quotes(run, **prices):
    return response(
        "prices", "usd", run, {feed: {"usd": price} for feed, price in prices.items()}
    )


def make_debt_holders_response(run, *addresses):
    return response(
        "holders",
        "debt",
        run,
        [{"address": address, "quantity": "100"} for address in addresses],
    )


def make_utxos_response(run, address, **amounts):
    entries = [
        {"unit": unit, "quantity": str(quantity)} for unit, quantity in amounts.items()
    ]
    return response("utxos", address, run, [{"amount": entries}])


@pytest.mark.parametrize("first", ["merge", "stream", "rates", "load"])
def test_asset_identity_is_independent_of_job_order(spark, warehouse, folder, first):
    input_dir = folder(
        [
            quotes(FIRST, coin=1),
            make_debt_holders_response(FIRST, "vault"),
            make_utxos_response(FIRST, "vault", lovelace=300_000_000, gem=7),
        ],
        tvl_observations=[
            ("Tarn", None, s, "vault", usd, None, FIRST)
            for s, usd in (("ADA", 300), ("GEM", 7))
        ],
        lending_rates=[
            ("Tarn", symbol, "Main", "0.01", "0.02", FIRST) for symbol in ("ADA", "GEM")
        ],
    )
    inputs = LoadInputs.from_folder(spark, input_dir)
    jobs = {
        "merge": lambda: merge_observations(
            warehouse, inputs.table("tvl_observations")
        ),
        "stream": lambda: replay(
            snapshot_ingest(warehouse), inputs.table("tvl_observations"), batches=1
        ),
        "rates": lambda: load_apy_snapshots(inputs, warehouse, AS_OF),
        "load": lambda: tvl.load_tvl(inputs, warehouse, AS_OF, feeds=[tvl.CDP_FEED]),
    }
    for name in [
        first,
        *(["merge", "stream", "rates"] if first == "load" else ["load"]),
    ]:
        jobs[name]()
    facts_df = read_enriched_facts(warehouse, schema.FACT_TVL)
    assert collect_sorted_rows(
        facts_df, "chain_name", "asset_symbol", "asset_name", "unit", "tvl_usd"
    ) == [
        ("Main", "ADA", "Coin", "lovelace", 300),
        ("Main", "GEM", "Gem", "gem", 7),
    ]
    assert warehouse.read(schema.DIM_ASSET).count() == len(TOKENS)


def test_drained_and_token_backed_positions_are_reported(spark, folder):
    input_dir = folder(
        [
            *(quotes(run, coin=1, dollar=1, gem=50) for run in (FIRST, SECOND)),
            make_debt_holders_response(FIRST, "drained", "gems", "unfetched"),
            make_debt_holders_response(SECOND, "drained"),
            make_utxos_response(FIRST, "drained", lovelace=300_000_000),
            make_utxos_response(FIRST, "gems", gem=40, junk=9),
            make_utxos_response(SECOND, "drained"),
        ]
    )
    ratios = collect_sorted_rows(
        cdp_collateral_ratio(spark, input_dir),
        "address",
        "collateral_ratio",
        "unpriced_units",
    )
    assert ratios == [("drained", 0, 0), ("gems", 2, 1)]
    values = collect_sorted_rows(
        collateral_usd_value(spark, input_dir), "address", "unit", "tvl_usd"
    )
    assert values == [("drained", "lovelace", 300), ("gems", "gem", 200)]


def test_scheduled_run_loads_incrementally_and_applies_retention(
    spark, warehouse, folder
):
    tvl_by_run = {"2025-06-01": 1, "2025-07-05": 2, FIRST: 3, SECOND: 4, THIRD: 5}
    input_dir = folder(
        [
            response("protocol_tvl", "velm", run, str(usd))
            for run, usd in tvl_by_run.items()
        ]
        + [quotes(FIRST, coin=1), quotes(SECOND, coin=2)],
        tvl_observations=[("Stray", None, None, "a", 9, None, "2025-06-01")],
    )
    inputs = LoadInputs.from_folder(spark, input_dir)
    run_scheduled_loads(inputs.between(before=at(SECOND)), warehouse, at(FIRST))
    unchanged_partitions = {
        part for part in warehouse.table(schema.FACT_TVL).pieces() if part[0] > 20250601
    }

    recent_inputs = inputs.between(since=at(FIRST))
    reopened = Warehouse.open(spark, warehouse.location)
    _, expired_counts = run_scheduled_loads(
        recent_inputs, reopened, AS_OF, retention_days=30
    )
    assert expired_counts == {
        "fact_tvl": 2,
        "fact_price": 0,
        "fact_apy": 0,
        "fact_wallet": 0,
        "fact_risk": 0,
    }
    assert collect_sorted_rows(reopened.read(schema.FACT_TVL), "tvl_usd") == [
        (2,),
        (3,),
        (5,),
    ]
    assert collect_sorted_rows(reopened.read(schema.FACT_PRICE), "price_usd") == [(2,)]
    assert reopened.read(schema.FACT_RISK).count() == 2 * 2 * len(PROTOCOLS)
    assert unchanged_partitions < reopened.table(schema.FACT_TVL).pieces()
    for name in ("api_responses", "lending_rates", "tvl_observations"):
        assert "GreaterThanOrEqual(" in plan_of(recent_inputs.table(name))


def test_stored_pools_backfill_only_runs_without_a_pool_list(spark, warehouse, folder):
    inputs = LoadInputs.from_folder(
        spark,
        folder(
            [
                response("pools", "Velm", FIRST, {"data": []}),
                response("pools", "Velm", SECOND, "", status=504),
                quotes(SECOND, gem=10),
                *(
                    make_utxos_response(run, "pool", gem=gems)
                    for run, gems in ((FIRST, 1), (SECOND, 2), (THIRD, 3))
                ),
                make_utxos_response(SECOND, "unknown", gem=4),
            ],
            tvl_snapshots=[(2, 3, "2025-07-11", "pool", 99, None, THIRD)],
        ),
    )
    inputs.seed(warehouse, "protocols", "tokens")
    import_snapshots(warehouse, schema.FACT_TVL, inputs.table("tvl_snapshots"))
    tvl.load_stored_pools(inputs, warehouse, AS_OF)
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_TVL), "observed_at", "tvl_usd"
    ) == [(at(SECOND), 2), (at(THIRD), 99)]
    assert collect_sorted_rows(warehouse.read(schema.FAILED_REQUESTS), "status") == [
        (504,)
    ]


def test_restatement_uses_latest_plausible_tick_and_survives_crashes_and_reloads(
    spark, warehouse, folder
):
    prices = {"01:00": 2, "02:00": 3, "03:00": 90, "10:00": 4}
    input_dir = folder(
        [
            *(make_debt_holders_response(run, "vault") for run in (FIRST, THIRD)),
            make_utxos_response(FIRST, "vault", gem=25, junk=9),
            make_utxos_response(THIRD, "vault", lovelace=5),
        ],
        price_ticks=[
            ("gem", usd, f"2025-07-10 {time}") for time, usd in prices.items()
        ],
    )
    inputs = LoadInputs.from_folder(spark, input_dir)
    fact_table = warehouse.table(schema.FACT_TVL)
    tvl.load_tvl(inputs, warehouse, AS_OF, feeds=[tvl.CDP_FEED])
    latest_partition = max(fact_table.pieces())
    assert run_with_injected_failures(lambda: restate_unpriced(inputs, warehouse)) == 2
    tvl.load_tvl(inputs, warehouse, AS_OF, feeds=[tvl.CDP_FEED])
    assert collect_sorted_rows(fact_table.read(), "tvl_usd", "priced") == [
        (0, False),
        (Decimal("7.5"), True),
        (9, False),
    ]
    assert collect_sorted_rows(
        warehouse.read(RESTATEMENTS), "previous_usd", "tick_id"
    ) == [(25, 2)]
    assert latest_partition in fact_table.pieces()

    with mock.patch.object(
        restatement, "decode_requests"
    ) as mock_decode, mock.patch.object(restatement, "staged") as mock_staged:
        restate_unpriced(inputs, warehouse)
    assert not mock_decode.called and not mock_staged.called


def test_restatement_decodes_responses_only_for_priceable_rows(
    spark, warehouse, folder
):
    responses = [
        make_debt_holders_response(run, "vault", "other") for run in (FIRST, THIRD)
    ]
    responses += [
        make_utxos_response(FIRST, "vault", gem=10),
        make_utxos_response(THIRD, "vault", gem=20),
        make_utxos_response(THIRD, "other", junk=9),
    ]
    inputs = LoadInputs.from_folder(
        spark, folder(responses, price_ticks=[("gem", 3, SECOND)])
    )
    tvl.load_tvl(inputs, warehouse, AS_OF, feeds=[tvl.CDP_FEED])
    with mock.patch.object(
        restatement, "decode_requests", wraps=restatement.decode_requests
    ) as mock_decode:
        restate_unpriced(inputs, warehouse)
    assert collect_sorted_rows(
        mock_decode.call_args.args[0], "request_key", "fetched_at"
    ) == [("vault", at(THIRD))]
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_TVL), "tvl_usd", "priced"
    ) == [(6, True), (9, False), (10, False)]


def test_trim_recomputes_closing_prices_only_for_days_with_new_ticks(spark, warehouse):
    def import_and_trim(*ticks):
        reopened = Warehouse.open(spark, warehouse.location)
        import_ticks(reopened, create_df(spark, "price_ticks", ticks))
        upserted_batches = []

        def spy_upsert(table, df):
            upserted_batches.append(collect_sorted_rows(df, "seq"))
            writes.upsert_last_wins(table, df)

        with mock.patch.object(retention, "upsert_last_wins", spy_upsert):
            retention.trim_price_log(reopened, AS_OF, 7)
        return upserted_batches

    assert import_and_trim(
        (1, "a", 1, "2025-06-01"), (2, "a", 2, FIRST), (3, "a", 3, THIRD)
    ) == [[(1,), (2,), (3,)]]
    assert import_and_trim((4, "a", 4, SECOND)) == [[(2,), (4,)]]
    assert import_and_trim() == []
    assert collect_sorted_rows(warehouse.read(retention.FEED_CLOSES), "price_usd") == [
        (1,),
        (3,),
        (4,),
    ]


def test_quarantine_deduplicates_by_digest_without_broadcasting_payloads(
    spark, warehouse
):
    error_pages_df = spark.range(50).selectExpr(
        "concat(id, repeat('<p>Made-up error page</p>', 400)) AS body",
        "timestamp_seconds(id) AS observed_at",
        "array(struct('body' AS column_name, 'not_json' AS violation)) AS violations",
    )
    table = warehouse.table(schema.QUARANTINE)
    writes.quarantine(warehouse, "outage", error_pages_df)
    with mock.patch.object(table, "append", wraps=table.append) as mock_append:
        writes.quarantine(warehouse, "outage", error_pages_df)
    joins = [
        line
        for line in plan_of(mock_append.call_args.args[0]).splitlines()
        if "Join" in line
    ]
    assert joins and all(
        "record_sha256#" in line and "record#" not in line for line in joins
    )
    assert table.read().count() == 50

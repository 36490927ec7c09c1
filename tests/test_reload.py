"""Tests for reloading a day with late-arriving data, using synthetic responses and hand-computed results."""

from __future__ import annotations

import pytest

from tests.builders import (
    at,
    day,
    create_df,
    response,
    collect_sorted_rows,
    add_row_ids,
    write_inputs,
)
from tests.comparison import plan_of
from tests.interruptions import run_with_injected_failures
from tests.test_corrections import (
    AS_OF,
    FIRST,
    PROTOCOLS,
    SECOND,
    THIRD,
    TOKENS,
    make_debt_holders_response,
    make_utxos_response,
    quotes,
)
from tidebook.cli import main
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.observations import merge_observations
from tidebook.plans.refresh import TVL_LOADS, run_loads
from tidebook.plans.reload import (
    find_days_with_late_responses,
    read_reload_changes,
    reload_days,
)
from tidebook.plans.tvl import load_stored_pools
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.history import read_enriched_facts

LATE_DAY = day("2025-07-10")
ON_TIME_RESPONSES = [
    make_debt_holders_response(
        FIRST, "vault", "observed", *(f"small{n}" for n in range(8))
    ),
    make_utxos_response(FIRST, "vault", lovelace=3_000_000),
    make_utxos_response(FIRST, "pool", junk=4),
    response("protocol_tvl", "velm", SECOND, "50"),
    *(
        response("prices", "usd", run_time, "", status=429)
        for run_time in (FIRST, SECOND)
    ),
    response("protocol_tvl", "velm", THIRD, "60"),
]
LATE_RESPONSES = [
    quotes(FIRST, coin=2),
    response(
        "holders", "debt", FIRST, [{"address": "whale", "quantity": "900"}], page=2
    ),
    make_utxos_response(FIRST, "observed", lovelace=1_000_000),
    make_utxos_response(FIRST, "whale", ore=5),
    response("protocol_tvl", "velm", FIRST, "50"),
]
# Facts written by another job. The first uses a load's source label; the second registers its address as a known pool.
OBSERVATIONS = [
    (101, "Tarn", None, "ADA", "observed", 77, labels.ON_CHAIN, SECOND),
    (102, "Velm", None, None, "pool", 1, None, "2025-07-01"),
]


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    duplicated_responses = 2 * add_row_ids([*ON_TIME_RESPONSES, *LATE_RESPONSES])
    return write_inputs(
        tmp_path_factory.mktemp("input"),
        protocols=PROTOCOLS,
        tokens=TOKENS,
        api_responses=duplicated_responses,
    )


@pytest.fixture(scope="module")
def reloaded(spark, input_dir, tmp_path_factory):
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("reloaded")))
    on_time_inputs = LoadInputs.from_folder(
        spark,
        input_dir,
        api_responses=create_df(spark, "api_responses", add_row_ids(ON_TIME_RESPONSES)),
    )
    on_time_inputs.seed(warehouse, "protocols", "tokens")
    merge_observations(warehouse, create_df(spark, "tvl_observations", OBSERVATIONS))
    run_loads(
        on_time_inputs,
        warehouse,
        AS_OF,
        names=["token_price_load", *TVL_LOADS, "top_wallets_load"],
    )
    load_stored_pools(on_time_inputs, warehouse, AS_OF)
    other_day_pieces = {
        piece
        for piece in warehouse.table(schema.FACT_TVL).pieces()
        if piece[0] != 20250710
    }

    inputs = LoadInputs.from_folder(spark, input_dir)
    assert (
        run_with_injected_failures(
            lambda: reload_days(
                inputs, Warehouse.open(spark, warehouse.location), [LATE_DAY]
            )
        )
        >= 3
    )
    assert other_day_pieces < warehouse.table(schema.FACT_TVL).pieces()
    return warehouse


def test_detects_late_day_and_reads_only_requested_days(spark, input_dir):
    inputs = LoadInputs.from_folder(spark, input_dir)
    assert find_days_with_late_responses(inputs.responses) == [LATE_DAY]
    late_day_df = inputs.on_days([LATE_DAY]).responses
    assert late_day_df.count() == 22 and "GreaterThanOrEqual(fetched_at" in plan_of(
        late_day_df
    )
    assert (
        inputs.on_days(
            [day("2025-07-08"), day("2025-07-09"), day("2025-07-11")]
        ).responses.count()
        == 2
    )


def test_reload_logs_each_insert_update_and_delete_once(reloaded):
    assert collect_sorted_rows(read_reload_changes(reloaded).drop("snapshot_date")) == [
        ("fact_price", None, "ADA", None, None, 2),
        ("fact_tvl", "Tarn", "ADA", "vault", 0, 6),
        ("fact_tvl", "Tarn", "ore", "whale", None, 5),
        ("fact_wallet", "Tarn", "DEBT", "vault", 0, None),
        ("fact_wallet", "Tarn", "DEBT", "whale", None, 0),
    ]


def test_reload_replaces_load_facts_and_preserves_facts_from_other_jobs(reloaded):
    facts_df = read_enriched_facts(reloaded, schema.FACT_TVL).filter(
        "time_id = 20250710"
    )
    assert collect_sorted_rows(facts_df, "address", "tvl_usd", "snapshot_id") == [
        ("Overall", 50, 12),
        ("observed", 77, 101),
        ("pool", 4, 3),
        ("vault", 6, 2),
        ("whale", 5, 11),
    ]
    assert reloaded.read(schema.FACT_WALLET).count() == 10
    assert collect_sorted_rows(
        reloaded.read(schema.RAW_PRICES), "feed_id", "price_usd"
    ) == [("coin", 2)]
    assert collect_sorted_rows(reloaded.read(schema.FAILED_REQUESTS), "fetched_at") == [
        (at(SECOND),)
    ]


def test_reload_is_idempotent(spark, reloaded, input_dir, capsys):
    versions = [reloaded.table(name).version() for name in reloaded.table_names()]
    main(["reload", "--input", input_dir, "--warehouse", reloaded.location], spark)
    assert [
        reloaded.table(name).version() for name in reloaded.table_names()
    ] == versions
    assert "whale" in capsys.readouterr().out

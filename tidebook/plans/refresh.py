"""Orchestration of all or selected load jobs against one warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tidebook.functions.amounts import USD_TYPE
from tidebook.functions.dates import time_id_to_date
from tidebook.operators.keyed import union_all
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.observations import merge_observations
from tidebook.plans.prices import load_token_prices
from tidebook.plans.risk import load_risk_metrics
from tidebook.plans.tvl import (
    CDP_FEED,
    DEX_FEED,
    LENDING_FEED,
    ON_CHAIN_FEEDS,
    OVERALL_FEED,
    load_tvl,
)
from tidebook.plans.wallets import load_top_wallets
from tidebook.plans.yields import load_apy_snapshots
from tidebook.quality.integrity import with_missing_keys
from tidebook.session import run_concurrently
from tidebook.sources.responses import SOURCES
from tidebook.trends.summary import TVL_DAILY_SUMMARY
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.dimensions import onboard_tokens, with_token_symbols
from tidebook.warehouse.facts import LoadReport
from tidebook.warehouse.retention import drop_expired_partitions

TVL_LOADS = {
    "cdp_tvl_load": CDP_FEED,
    "dex_pool_tvl_load": DEX_FEED,
    "lending_pool_tvl_load": LENDING_FEED,
    "overall_tvl_load": OVERALL_FEED,
}

# The risk load runs last because it reads the TVL and wallet facts.
OTHER_LOADS = {
    "token_price_load": load_token_prices,
    "apy_snapshot_load": load_apy_snapshots,
    "top_wallets_load": load_top_wallets,
    "risk_metrics_load": load_risk_metrics,
}
LOAD_NAMES = (*TVL_LOADS, *OTHER_LOADS)

# Measure summed for each table's daily control total. Risk metrics have mixed units, so they are not summed.
_MEASURES = {
    "fact_tvl": "tvl_usd",
    "fact_price": "price_usd",
    "fact_apy": "apy_value",
    "fact_wallet": "balance_usd",
    "fact_risk": "NULL",
}


def run_loads(
    inputs: LoadInputs,
    warehouse: Warehouse,
    as_of: datetime,
    retention_days: int = 0,
    names: Collection[str] = LOAD_NAMES,
) -> list[LoadReport]:
    """Run the named loads. They are idempotent, so it is safe to rerun them after an interruption."""
    if unknown := sorted(set(names) - set(LOAD_NAMES)):
        raise ValueError(
            f"Unknown load {unknown[0]!r}. Known: {', '.join(LOAD_NAMES)}."
        )
    inputs.seed(warehouse, "protocols", "tokens")
    reports = []
    if feeds := [feed for name, feed in TVL_LOADS.items() if name in names]:
        reports.append(load_tvl(inputs, warehouse, as_of, retention_days, feeds))

    def run_group(group: set[str]) -> list[LoadReport]:
        return [
            load(inputs, warehouse, as_of, retention_days)
            for name, load in OTHER_LOADS.items()
            if name in group
        ]

    # The price load adds no protocols or assets. The others run sequentially to keep new surrogate keys deterministic.
    independent_loads = {"token_price_load"}.intersection(names)
    price_reports, other_reports = run_concurrently(
        warehouse.spark,
        partial(run_group, independent_loads),
        partial(run_group, set(names) - independent_loads),
    )
    return [*reports, *price_reports, *other_reports]


def run_scheduled_loads(
    inputs: LoadInputs, warehouse: Warehouse, as_of: datetime, retention_days: int = 0
) -> tuple[list[LoadReport], dict[str, int]]:
    """Merge TVL observations, run all loads, then apply retention to every fact table.

    Filter `inputs` with `between` for an incremental run; overlap with earlier runs creates no duplicates.
    A unit and its token symbol resolve to the same asset in every input. The daily TVL summary is refreshed last.
    Returns the load reports and the number of expired rows deleted from each table.
    """
    inputs = _resolve_token_symbols(inputs, warehouse)
    merge = partial(merge_observations, warehouse, inputs.table("tvl_observations"))
    merge_report, _ = run_concurrently(
        warehouse.spark, merge, partial(inputs.prepare, *SOURCES)
    )
    reports = [merge_report, *run_loads(inputs, warehouse, as_of)]

    def apply_retention(spec: schema.TableSpec) -> tuple[str, int]:
        dropped_partitions = drop_expired_partitions(
            warehouse.table(spec), as_of, retention_days
        )
        return spec.name, sum(
            partition.rows_deleted for partition in dropped_partitions.collect()
        )

    deleted_counts = dict(
        run_concurrently(
            warehouse.spark, *(partial(apply_retention, spec) for spec in schema.FACTS)
        )
    )
    TVL_DAILY_SUMMARY.refresh(warehouse)
    return reports, deleted_counts


def refresh_positions(
    inputs: LoadInputs, warehouse: Warehouse, as_of: datetime
) -> list[LoadReport]:
    """Run the position steps of `run_scheduled_loads`: the TVL observation merge, then the three on-chain loads."""
    inputs = _resolve_token_symbols(inputs, warehouse)
    merge_report = merge_observations(warehouse, inputs.table("tvl_observations"))
    return [merge_report, load_tvl(inputs, warehouse, as_of, feeds=ON_CHAIN_FEEDS)]


def _resolve_token_symbols(inputs: LoadInputs, warehouse: Warehouse) -> LoadInputs:
    """Seed protocols and tokens, then return inputs with units resolved to symbols in observations and rates."""
    run_concurrently(
        warehouse.spark,
        partial(inputs.seed, warehouse, "protocols"),
        partial(onboard_tokens, warehouse, inputs.tokens),
    )

    def read_with_symbols(name: str) -> DataFrame:
        df = inputs.table(name)
        return (
            with_token_symbols(warehouse, df)
            if name in ("tvl_observations", "lending_rates")
            else df
        )

    return LoadInputs(read_with_symbols)


def summarize_facts(warehouse: Warehouse) -> DataFrame:
    """Return the row count, exact measure total and orphan row count per fact table and day."""
    dimensions = {
        "time_id": warehouse.read(schema.DIM_DATE),
        "protocol_id": warehouse.read(schema.DIM_PROTOCOL),
        "asset_id": warehouse.read(schema.DIM_ASSET),
    }
    facts = [
        with_missing_keys(warehouse.read(table), dimensions).selectExpr(
            f"'{table}' AS table_name",
            "time_id",
            f"CAST({measure} AS {USD_TYPE}) AS value",
            "size(missing_keys) > 0 AS is_orphan",
        )
        for table, measure in _MEASURES.items()
    ]
    return (
        union_all(*facts)
        .groupBy("table_name", time_id_to_date().alias("snapshot_date"))
        .agg(
            count("*").alias("row_count"),
            F.sum("value").alias("value_total"),
            count_if("is_orphan").alias("orphan_rows"),
        )
    )

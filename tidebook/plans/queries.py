"""Query entry points that run the load jobs against an input directory.

A query named after a load runs it in a new scratch warehouse and returns the stored rows. The
others return a load's intermediate results per collection run, without persisting anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from tidebook.defaults import AS_OF, SCHEDULE, ScheduledRun
from tidebook.operators.keyed import union_all
from tidebook.plans import tvl
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.observations import merge_observations
from tidebook.plans.prices import quotes_to_ticks, load_token_prices
from tidebook.plans.refresh import summarize_facts, run_loads, run_scheduled_loads
from tidebook.plans.registry import publish_pool_registry
from tidebook.plans.restatement import get_unpriced_or_restated_rows, restate_unpriced
from tidebook.plans.risk import backfill_risk_metrics, load_risk_metrics
from tidebook.plans.valuation import join_utxo_amounts, exclude_debt_units
from tidebook.plans.wallets import get_top_holders, load_top_wallets
from tidebook.plans.yields import load_apy_snapshots
from tidebook.quality.placeholders import summarize_placeholder_usage
from tidebook.session import new_scratch_path, staged
from tidebook.sources.inputs import read_inputs
from tidebook.sources.responses import HOLDERS, UTXOS
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.facts import KEY_GROUP
from tidebook.warehouse.history import (
    import_snapshots,
    import_ticks,
    read_enriched_facts,
    with_dimension_attributes,
)

_POSITION_COLUMNS = ("address", "unit", "tvl_usd", "priced")


def token_price_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each token's latest quoted price per day."""
    warehouse = Warehouse.scratch(spark)
    load_token_prices(LoadInputs.from_folder(spark, sf_dir), warehouse, as_of)
    return read_enriched_facts(warehouse, schema.FACT_PRICE).selectExpr(
        "asset_symbol",
        "snapshot_date AS price_date",
        "price_usd",
        "observed_at",
        "data_source",
    )


def cdp_tvl_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the collateral backing each debt asset, per day, address and unit."""
    return _load_and_read_tvl(spark, sf_dir, as_of, tvl.CDP_FEED, *_POSITION_COLUMNS)


def dex_pool_tvl_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the TVL of each DEX pool, per day and unit."""
    return _load_and_read_tvl(spark, sf_dir, as_of, tvl.DEX_FEED, *_POSITION_COLUMNS)


def lending_pool_tvl_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the TVL of each lending pool, per day and unit."""
    return _load_and_read_tvl(
        spark, sf_dir, as_of, tvl.LENDING_FEED, *_POSITION_COLUMNS
    )


def overall_tvl_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return vendor-reported TVL per protocol and day, defaulting to 0 for protocols the vendor does not cover."""
    return _load_and_read_tvl(
        spark, sf_dir, as_of, tvl.OVERALL_FEED, "address", "tvl_usd"
    )


def apy_snapshot_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each lending pool's first supply and borrow APY per day."""
    warehouse = Warehouse.scratch(spark)
    load_apy_snapshots(LoadInputs.from_folder(spark, sf_dir), warehouse, as_of)
    return read_enriched_facts(warehouse, schema.FACT_APY).select(
        "protocol_name",
        "asset_symbol",
        "snapshot_date",
        "pool_name",
        "apy_value",
        "observed_at",
        "data_source",
    )


def top_wallets_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the wallets that ranked among a protocol's top ten holders in any run of each day."""
    warehouse = Warehouse.scratch(spark)
    load_top_wallets(LoadInputs.from_folder(spark, sf_dir), warehouse, as_of)
    return read_enriched_facts(warehouse, schema.FACT_WALLET).select(
        "protocol_name",
        "snapshot_date",
        "wallet_address",
        "unit",
        "balance_usd",
        "observed_at",
    )


def risk_metrics_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each protocol's seven-day TVL volatility and whale concentration on the as-of date."""
    warehouse = Warehouse.scratch(spark)
    load_risk_metrics(
        LoadInputs.from_folder(spark, sf_dir), warehouse, as_of, facts_from="inputs"
    )
    return read_enriched_facts(warehouse, schema.FACT_RISK).selectExpr(
        "protocol_name",
        "snapshot_date",
        "metric_name",
        "CAST(metric_value AS double) AS metric_value",
        "data_source",
    )


def risk_metrics_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill both risk metrics for every protocol and historical date using point-in-time data."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    return backfill_risk_metrics(inputs, Warehouse.scratch(spark), facts_from="inputs")


def warehouse_refresh(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all eight loads against one warehouse and return a summary per fact table and day."""
    warehouse = Warehouse.scratch(spark)
    run_loads(LoadInputs.from_folder(spark, sf_dir), warehouse, as_of)
    return summarize_facts(warehouse)


def scheduled_incremental_load(
    spark: SparkSession, sf_dir: str, schedule: Sequence[ScheduledRun] = SCHEDULE
) -> DataFrame:
    """Run scheduled loads over overlapping time windows and summarize facts per table and day after each run."""
    location = Warehouse.scratch(spark).location
    inputs = LoadInputs.from_folder(spark, sf_dir)
    summaries = []
    for pass_number, run in enumerate(schedule, 1):
        warehouse = Warehouse.open(spark, location)
        run_scheduled_loads(
            inputs.between(run.since, run.before),
            warehouse,
            run.as_of,
            run.retention_days,
        )
        summary = summarize_facts(warehouse).select(
            lit(pass_number).alias("pass_number"), "*"
        )
        summaries.append(staged(summary.drop("orphan_rows")))
    return union_all(*summaries)


def stored_pool_tvl_load(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the DEX TVL rows that stored pool addresses add after the history import and the DEX load."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    inputs.seed(warehouse, "protocols", "tokens")
    import_snapshots(warehouse, schema.FACT_TVL, inputs.table("tvl_snapshots"))
    # The second load needs the holdings of all addresses, so decode them once for both loads.
    inputs.prepare(*tvl.DEX_FEED.sources)
    tvl.load_tvl(inputs, warehouse, as_of, feeds=[tvl.DEX_FEED])
    prior_batches = {batch for _, batch in warehouse.table(schema.FACT_TVL).pieces()}
    tvl.load_stored_pools(inputs, warehouse, as_of)
    added = read_enriched_facts(warehouse, schema.FACT_TVL, with_batch=True).filter(
        ~col("batch").isin(prior_batches)
    )
    return added.select(
        "protocol_name", "snapshot_date", *_POSITION_COLUMNS, "observed_at"
    )


def unpriced_tvl_restatement(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return positions the on-chain loads left unpriced, before and after restatement from the price log."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    initial_warehouse = Warehouse.scratch(spark)
    tvl.load_tvl(inputs, initial_warehouse, as_of, feeds=tvl.ON_CHAIN_FEEDS)
    warehouse = Warehouse.open(spark, initial_warehouse.location)
    restate_unpriced(inputs, warehouse)
    return with_dimension_attributes(
        warehouse, get_unpriced_or_restated_rows(warehouse)
    ).select(
        "protocol_name",
        "snapshot_date",
        "address",
        "unit",
        "previous_usd",
        "tvl_usd",
        "priced",
        "tick_id",
    )


def onboarding_candidates(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the units that the on-chain loads stored as placeholders, and how widely each is held."""
    warehouse = Warehouse.scratch(spark)
    tvl.load_tvl(
        LoadInputs.from_folder(spark, sf_dir),
        warehouse,
        as_of,
        feeds=tvl.ON_CHAIN_FEEDS,
    )
    return summarize_placeholder_usage(warehouse)


def tvl_first_wins_merge(
    spark: SparkSession, sf_dir: str, bulk: bool = False
) -> DataFrame:
    """Merge incoming observations into the TVL history and return each row with its source record ID."""
    snapshots, observations, protocols, tokens = read_inputs(
        spark, sf_dir, "tvl_snapshots", "tvl_observations", "protocols", "tokens"
    )
    warehouse = Warehouse.scratch(spark)
    seed_dimensions(warehouse, protocols, tokens)
    history_batch = import_snapshots(warehouse, schema.FACT_TVL, snapshots)
    merge_observations(warehouse, observations, bulk=bulk)
    is_history = col("batch") == history_batch
    return read_enriched_facts(warehouse, schema.FACT_TVL, with_batch=True).select(
        when(is_history, col("snapshot_id")).alias("snapshot_id"),
        when(~is_history, col("snapshot_id")).alias("observation_id"),
        "protocol_name",
        "asset_symbol",
        "snapshot_date",
        "address",
        "tvl_usd",
        "observed_at",
    )


def tvl_bulk_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all observations using the key index and summarize the additions per protocol and day."""
    return (
        tvl_first_wins_merge(spark, sf_dir, bulk=True)
        .groupBy("protocol_name", "snapshot_date")
        .agg(
            count("snapshot_id").alias("rows_stored"),
            count("observation_id").alias("rows_added"),
            expr("sum(tvl_usd) FILTER (WHERE observation_id IS NOT NULL) AS added_usd"),
        )
    )


def pool_address_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each protocol's current pool addresses with their list positions; 0 marks an empty list."""
    responses, protocols = read_inputs(spark, sf_dir, "api_responses", "protocols")
    registry = publish_pool_registry(
        responses, protocols, new_scratch_path(spark, "registry")
    )
    return registry.selectExpr(
        "*", "posexplode_outer(addresses) AS (index, address)"
    ).selectExpr(
        "protocol_name", "coalesce(index + 1, 0) AS position", "address", "fetched_at"
    )


def raw_price_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all tracked quotes to the raw price log and return the log."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    import_ticks(warehouse, quotes_to_ticks(inputs.quotes))
    return warehouse.read(schema.RAW_PRICES).select(
        "feed_id", "observed_at", "price_usd"
    )


def holder_utxo_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the individual amounts backing each debt position, to trace stored values to their UTXOs."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    inputs.prepare(HOLDERS, UTXOS)
    amounts = join_utxo_amounts(
        tvl.marker_holders(inputs, tvl.CDP).distinct(), inputs.requests(UTXOS)
    )
    return exclude_debt_units(amounts).drop("response_id", "marker_unit")


def collateral_usd_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the USD value of native and quoted collateral per debt position and run, excluding placeholders."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    return tvl.cdp_tvl(inputs, unpriced="drop", price_tokens=True).drop("seq")


def protocol_tvl_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vendor-reported TVL per protocol and vendor run, falling back to a zero labeled as manual."""
    return tvl.overall_tvl(LoadInputs.from_folder(spark, sf_dir)).drop("seq")


def tvl_feed_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all four TVL feeds, keeping every run rather than only the first of each day."""
    return tvl.union_feeds(LoadInputs.from_folder(spark, sf_dir)).drop("seq", KEY_GROUP)


def top_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ranked top ten holders of each protocol's token per run."""
    return get_top_holders(LoadInputs.from_folder(spark, sf_dir)).drop("seq")


def _load_and_read_tvl(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime,
    feed: tvl.TvlFeed,
    *columns: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    tvl.load_tvl(
        LoadInputs.from_folder(spark, input_dir), warehouse, as_of, feeds=[feed]
    )
    return read_enriched_facts(warehouse, schema.FACT_TVL).select(
        "protocol_name", "snapshot_date", *columns, "observed_at", "data_source"
    )

"""Query entry points that run the streaming jobs over an input directory.

Each replays an input table through its job into a new scratch warehouse, resuming from the
checkpoint for every batch, and returns the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.inputs import read_input, read_inputs
from tidebook.streaming import holdings, monitor, prices, tvl
from tidebook.streaming.runner import StreamJob, replay
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.history import read_enriched_facts


def stream_snapshot_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the TVL fact table, loaded with the first observation to arrive per key and day."""
    warehouse = Warehouse.scratch(spark)
    _replay_input(tvl.snapshot_ingest(warehouse), sf_dir)
    return read_enriched_facts(warehouse, schema.FACT_TVL).selectExpr(
        "protocol_name",
        "asset_symbol",
        "snapshot_date",
        "address",
        "snapshot_id AS observation_id",
        "tvl_usd",
        "data_source",
        "observed_at",
    )


def stream_current_tvl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each protocol's daily TVL, summed from the latest observation of every position."""
    warehouse = Warehouse.scratch(spark)
    observations = read_input(spark, sf_dir, "tvl_observations")
    replay(
        tvl.current_tvl(warehouse, _estimate_state_partitions(observations)),
        observations,
    )
    return warehouse.read(tvl.CURRENT_TVL).drop("batch_id", "month_id")


def stream_open_day_tvl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the same totals as `stream_current_tvl`, keeping only two days of state and backfilling closed days."""
    warehouse = Warehouse.scratch(spark)
    observations = read_input(spark, sf_dir, "tvl_observations")
    inbox = replay(
        tvl.current_tvl(
            warehouse, _estimate_state_partitions(observations), open_days=2
        ),
        observations,
    )
    tvl.backfill_current_tvl(warehouse, inbox)
    return warehouse.read(tvl.CURRENT_TVL).drop("batch_id", "month_id")


def stream_daily_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token's latest price per day, after running the stream and backfilling late ticks."""
    warehouse = Warehouse.scratch(spark)
    tokens = read_input(spark, sf_dir, "tokens")
    inbox = _replay_input(prices.daily_price(warehouse, tokens), sf_dir)
    prices.backfill_daily_prices(warehouse, tokens, inbox)
    return read_enriched_facts(warehouse, schema.FACT_PRICE).selectExpr(
        "asset_symbol", "snapshot_date AS price_date", "price_usd", "observed_at"
    )


def stream_raw_price_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw price log, which contains each run's tracked quotes exactly once."""
    warehouse = Warehouse.scratch(spark)
    _replay_input(
        prices.raw_price_log(warehouse, read_input(spark, sf_dir, "tokens")), sf_dir
    )
    return warehouse.read(schema.RAW_PRICES).select(
        "feed_id", "observed_at", "price_usd"
    )


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users' price alerts, at most one per rule and day."""
    warehouse = Warehouse.scratch(spark)
    _replay_input(
        prices.price_alerts(warehouse, read_input(spark, sf_dir, "alert_rules")), sf_dir
    )
    return warehouse.read(prices.PRICE_ALERTS).drop("month_id")


def stream_collateral_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each address's native coin balance per run, valued at that run's quote."""
    warehouse = Warehouse.scratch(spark)
    _replay_input(
        holdings.collateral_value(warehouse, read_input(spark, sf_dir, "tokens")),
        sf_dir,
    )
    return holdings.read_current_collateral(warehouse).drop("time_id")


def stream_top_holders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest current holders of every known token."""
    warehouse = Warehouse.scratch(spark)
    balances, tokens = read_inputs(spark, sf_dir, "address_holdings", "tokens")
    replay(
        holdings.top_holders(
            warehouse, tokens, state_partitions=_estimate_state_partitions(balances)
        ),
        balances,
    )
    return warehouse.read(holdings.TOP_HOLDERS)


def stream_failure_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return call, failure, rate-limit and timeout counts per source and one-hour sliding window."""
    warehouse = Warehouse.scratch(spark)
    responses = read_input(spark, sf_dir, "api_responses")
    replay(
        monitor.failure_monitor(warehouse, _estimate_state_partitions(responses)),
        responses,
    )
    return warehouse.read(monitor.FAILURE_PERIODS).drop("month_id")


def _estimate_state_partitions(history: DataFrame) -> int:
    """Return a partition count for state that grows with the input: one per input split, at least one per core."""
    return max(
        history.rdd.getNumPartitions(),
        history.sparkSession.sparkContext.defaultParallelism,
    )


def _replay_input(job: StreamJob, input_dir: str) -> str:
    return replay(job, read_input(job.warehouse.spark, input_dir, job.input_table))

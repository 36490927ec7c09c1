"""Schemas and readers for the input tables, each stored at `<input folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "api_responses": (
        "response_id bigint, source_name string, request_key string, page int,"
        " fetched_at timestamp, status int, body string"
    ),
    "protocols": (
        "protocol_id bigint, protocol_name string, protocol_segment string, chain_name string,"
        " tvl_slug string, marker_unit string"
    ),
    "tokens": (
        "asset_id bigint, asset_symbol string, asset_name string, unit string, decimals int,"
        " feed_id string, peg_usd decimal(20,8)"
    ),
    "price_ticks": "tick_id bigint, feed_id string, price_usd decimal(20,8), observed_at timestamp",
    "tvl_snapshots": (
        "snapshot_id bigint, protocol_id bigint, asset_id bigint, snapshot_date date,"
        " address string, tvl_usd decimal(38,8), data_source string, observed_at timestamp"
    ),
    "wallet_snapshots": (
        "snapshot_id bigint, protocol_id bigint, asset_id bigint, snapshot_date date,"
        " wallet_address string, balance_usd decimal(20,8), data_source string"
    ),
    "risk_readings": (
        "reading_id bigint, protocol_name string, metric_name string, metric_value decimal(20,8),"
        " collected_at timestamp"
    ),
    "tvl_observations": (
        "observation_id bigint, protocol_name string, protocol_segment string, asset_symbol string,"
        " address string, tvl_usd decimal(38,8), data_source string, observed_at timestamp"
    ),
    "lending_rates": (
        "rate_id bigint, protocol_name string, asset_symbol string, pool_name string,"
        " supply_apy decimal(20,8), borrow_apy decimal(20,8), observed_at timestamp"
    ),
    "address_holdings": (
        "holding_id bigint, address string, unit string, quantity decimal(20,0),"
        " observed_at timestamp"
    ),
    "pool_reserves": (
        "reserve_id bigint, protocol_id bigint, pool_address string, unit_a string, unit_b string,"
        " reserve_a decimal(20,0), reserve_b decimal(20,0), observed_at timestamp"
    ),
    "alert_rules": (
        "rule_id bigint, metric_name string, subject string, direction string,"
        " threshold decimal(20,8)"
    ),
}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name not in INPUT_SCHEMAS:
        raise ValueError(
            f"Unknown input table {name!r}. Known: {', '.join(INPUT_SCHEMAS)}."
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, input_dir, name) for name in names]

"""Predefined queries for TVL totals and trends over an input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import AS_OF
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.trends import dashboards, movement, totals
from tidebook.trends.summary import TVL_DAILY_SUMMARY, read_daily_totals
from tidebook.warehouse import Warehouse
from tidebook.warehouse.history import import_snapshots
from tidebook.warehouse.schema import FACT_TVL


def protocol_daily_tvl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each protocol's daily TVL without double-counting vendor totals and address rows."""
    return totals.compute_daily_totals(read_input(spark, sf_dir, "tvl_snapshots"))


def stored_daily_tvl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the history into a scratch warehouse and read the daily totals from its summary table."""
    warehouse = Warehouse.scratch(spark)
    import_snapshots(warehouse, FACT_TVL, read_input(spark, sf_dir, "tvl_snapshots"))
    TVL_DAILY_SUMMARY.refresh(warehouse)
    return read_daily_totals(warehouse)


def tvl_asset_composition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each protocol's daily TVL by asset."""
    return totals.compute_asset_composition(
        *read_inputs(spark, sf_dir, "tvl_snapshots", "tokens")
    )


def tvl_change_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each daily TVL change by addresses that opened, closed, grew or shrank."""
    return totals.compute_change_breakdown(read_input(spark, sf_dir, "tvl_snapshots"))


def daily_tvl_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rolling seven-day volatility of each protocol's daily total."""
    return movement.compute_rolling_volatility(protocol_daily_tvl(spark, sf_dir))


def tvl_anomaly_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag daily totals that deviate sharply from the preceding week's baseline."""
    return movement.flag_anomalies(protocol_daily_tvl(spark, sf_dir))


def tvl_trend_forecast(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each protocol's TVL for the next week from its four-week linear trend."""
    return movement.forecast_trend(protocol_daily_tvl(spark, sf_dir), as_of)


def protocol_overview(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the summary dashboard metrics: current TVL, weekly change, market share and rank."""
    protocols = read_input(spark, sf_dir, "protocols")
    return dashboards.build_overview(
        protocol_daily_tvl(spark, sf_dir), protocols, as_of
    )


def tvl_weekly_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return end-of-week TVL by chain and segment, with subtotals."""
    protocols = read_input(spark, sf_dir, "protocols")
    return dashboards.build_weekly_rollup(protocol_daily_tvl(spark, sf_dir), protocols)


def tvl_chart_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a forward-filled daily TVL series per protocol."""
    protocols = read_input(spark, sf_dir, "protocols")
    return dashboards.build_chart_series(protocol_daily_tvl(spark, sf_dir), protocols)

"""Query entry points that run the models on an input directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import EXIT_SCORING_FROM, EXIT_SCORING_TO, FORECAST_FROM
from tidebook.models import anomalies, forecasts, price_ranges, wallets
from tidebook.sources.inputs import read_input, read_inputs


def position_tvl_forecast(
    spark: SparkSession, sf_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast next-day TVL for every pool and debt position."""
    return forecasts.forecast_positions(
        read_input(spark, sf_dir, "tvl_snapshots"), forecast_from
    )


def apy_forecast(
    spark: SparkSession, sf_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast next-day supply APY for each lending pool."""
    return forecasts.forecast_supply_rates(
        read_input(spark, sf_dir, "lending_rates"), forecast_from
    )


def price_range_forecast(
    spark: SparkSession, sf_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Compute a 90% prediction interval for each feed's next daily close."""
    return price_ranges.forecast_ranges(
        read_input(spark, sf_dir, "price_ticks"), forecast_from
    )


def wallet_exit_prediction(
    spark: SparkSession,
    sf_dir: str,
    score_from: date = EXIT_SCORING_FROM,
    score_to: date = EXIT_SCORING_TO,
) -> DataFrame:
    """Predict the probability that each tracked wallet exits its protocol within a week."""
    return wallets.predict_exits(
        read_input(spark, sf_dir, "wallet_snapshots"), score_from, score_to
    )


def wallet_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster wallets into four segments that separate whales from small and short-term holders."""
    return wallets.segment_wallets(read_input(spark, sf_dir, "wallet_snapshots"))


def metric_anomaly_model(
    spark: SparkSession, sf_dir: str, train_before: date = FORECAST_FROM
) -> DataFrame:
    """Compute daily anomaly scores from each protocol's TVL, price, yield and wallet metrics."""
    tables = (
        "protocols",
        "tokens",
        "tvl_snapshots",
        "wallet_snapshots",
        "price_ticks",
        "lending_rates",
    )
    signals = anomalies.build_daily_signals(*read_inputs(spark, sf_dir, *tables))
    return anomalies.score_days(signals, train_before)

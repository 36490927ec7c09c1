"""Query entry points that run the price, pool and yield analyses on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.markets import correlation, pools, prices, yields
from tidebook.sources.inputs import read_input, read_inputs


def price_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build hourly and daily OHLC candles per feed, with a time-weighted average price."""
    return prices.build_candles(read_input(spark, sf_dir, "price_ticks"))


def token_price_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feed's return volatility, worst daily return and maximum drawdown."""
    return prices.compute_price_risk(read_input(spark, sf_dir, "price_ticks"))


def peg_deviation_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the periods in which a stablecoin deviated from its peg by more than 2%."""
    return prices.find_off_peg_episodes(
        *read_inputs(spark, sf_dir, "price_ticks", "tokens")
    )


def price_return_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of feeds."""
    returns = prices.compute_daily_returns(read_input(spark, sf_dir, "price_ticks"))
    return correlation.return_correlations(returns)


def impermanent_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily value of a deposit in each liquidity pool relative to holding its two assets."""
    return pools.compute_deposit_value(read_input(spark, sf_dir, "pool_reserves"))


def liquidity_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each asset's daily sell-side market depth at a 2% price impact."""
    return pools.compute_market_depth(
        *read_inputs(spark, sf_dir, "pool_reserves", "tokens", "price_ticks")
    )


def implied_token_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive token prices without a feed by traversing the pool graph from the native coin."""
    return pools.compute_implied_prices(read_input(spark, sf_dir, "pool_reserves"))


def token_market_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group tokens into connected components of the pool graph, identifying those without the native coin."""
    return pools.find_token_markets(read_input(spark, sf_dir, "pool_reserves"))


def apy_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank lending pools by supply APY for each asset and day."""
    return yields.rank_pools(read_input(spark, sf_dir, "lending_rates"))


def apy_realized_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the realized yield of a deposit in each lending pool from its historical rates."""
    return yields.compute_realized_yields(read_input(spark, sf_dir, "lending_rates"))

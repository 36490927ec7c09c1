"""Query entry points that run wallet and holding analyses on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.holders import concentration, estimates, network, portfolios
from tidebook.sources.inputs import read_input, read_inputs

_VALUATION_INPUTS = ("address_holdings", "tokens", "price_ticks")


def holder_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily holder concentration per protocol, counting each wallet once."""
    return concentration.compute_daily_concentration(
        read_input(spark, sf_dir, "wallet_snapshots")
    )


def top_wallet_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wallets that enter, stay in or leave each asset's top ten from day to day."""
    return concentration.compute_leaderboard_changes(
        read_input(spark, sf_dir, "wallet_snapshots")
    )


def protocol_wallet_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily wallet overlap for each pair of protocols."""
    return network.compute_wallet_overlap(
        *read_inputs(spark, sf_dir, "wallet_snapshots", "protocols")
    )


def protocol_systemic_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each protocol's centrality in the protocol-wallet graph."""
    return network.compute_systemic_rank(read_input(spark, sf_dir, "wallet_snapshots"))


def holdings_usd_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Value each polled holding in USD using the price as of its observation time."""
    return portfolios.value_holdings(*read_inputs(spark, sf_dir, *_VALUATION_INPUTS))


def portfolio_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the USD value of each address's portfolio at the end of each week."""
    return portfolios.compute_weekly_portfolio_values(
        *read_inputs(spark, sf_dir, *_VALUATION_INPUTS)
    )


def approx_distinct_holders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses that have ever held each asset."""
    return estimates.estimate_holders_per_unit(
        read_input(spark, sf_dir, "address_holdings")
    )


def approx_active_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate active wallets over the trailing 7 and 30 days, per protocol and day."""
    return estimates.estimate_active_wallets(
        read_input(spark, sf_dir, "wallet_snapshots")
    )


def approx_balance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate wallet balance quantiles per protocol and week, to identify large-holder (whale) thresholds."""
    return estimates.estimate_balance_quantiles(
        read_input(spark, sf_dir, "wallet_snapshots")
    )

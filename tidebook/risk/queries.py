"""Predefined risk queries over an input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidebook.defaults import AS_OF
from tidebook.operators.keyed import union_all
from tidebook.plans.inputs import LoadInputs
from tidebook.risk import alerts, collateral, exposure, metrics, score, summary
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.warehouse import Warehouse
from tidebook.warehouse.history import import_snapshots
from tidebook.warehouse.schema import FACT_WALLET


def tvl_volatility(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each protocol's seven-day TVL volatility at both row and daily grain."""
    protocols, snapshots = read_inputs(spark, sf_dir, "protocols", "tvl_snapshots")
    result = protocols.select("protocol_id", "protocol_name")
    for grain in ("row", "daily"):
        volatility = metrics.compute_volatility(snapshots, as_of, grain=grain)
        volatility = volatility.withColumnRenamed(
            "tvl_volatility", f"{grain}_volatility_usd"
        )
        result = result.join(volatility, "protocol_id", "left")
    return result.drop("protocol_id").fillna(0.0)


def whale_concentration(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each protocol's top-ten balance share and the underlying totals, or 0 if it has no wallets."""
    protocols, wallets = read_inputs(spark, sf_dir, "protocols", "wallet_snapshots")

    def compute_for_scope(scope: str) -> DataFrame:
        concentrations = metrics.compute_concentration(wallets, as_of, scope=scope)
        return protocols.join(concentrations, "protocol_id", "left").withColumn(
            "scope", lit(scope)
        )

    metric_cols = ["balances", "total_usd", "top_usd", "whale_concentration_pct"]
    return (
        union_all(compute_for_scope("history"), compute_for_scope("latest"))
        .select("protocol_name", "scope", *metric_cols)
        .fillna(0)
    )


def stored_whale_concentration(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return full-history whale concentration per protocol ID from the warehouse's daily wallet summary."""
    warehouse = Warehouse.scratch(spark)
    import_snapshots(
        warehouse, FACT_WALLET, read_input(spark, sf_dir, "wallet_snapshots")
    )
    return metrics.compute_concentration_from_summary(
        summary.refresh_wallet_summary(warehouse), as_of
    )


def risk_threshold_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the episodes in which a protocol's risk readings continuously breached a user-defined threshold."""
    return alerts.find_breach_episodes(
        *read_inputs(spark, sf_dir, "risk_readings", "alert_rules")
    )


def protocol_risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a comparable risk score per protocol and day from TVL, wallet, yield and monitoring indicators."""
    tables = (
        "protocols",
        "tvl_snapshots",
        "wallet_snapshots",
        "lending_rates",
        "risk_readings",
    )
    return score.compute_risk_scores(
        score.compute_risk_indicators(*read_inputs(spark, sf_dir, *tables))
    )


def cdp_collateral_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each debt position's daily collateral ratio, to identify positions close to liquidation."""
    return collateral.compute_collateral_ratios(LoadInputs.from_folder(spark, sf_dir))


def protocol_value_at_risk(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the one-day 95% value at risk of each protocol's current holdings.

    IDs that match no configured protocol get a null `protocol_name`.
    """
    protocols, *tables = read_inputs(
        spark, sf_dir, "protocols", "tvl_snapshots", "tokens", "price_ticks"
    )
    protocol_names = protocols.select("protocol_id", "protocol_name")
    return protocol_names.join(
        exposure.compute_value_at_risk(*tables, as_of), "protocol_id", "right"
    )

"""Denormalized views that join dimension names onto the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.functions.dates import register_calendar
from tidebook.serving.series import build_apy_series, build_price_series
from tidebook.warehouse import Warehouse
from tidebook.warehouse.history import read_history

TVL_VIEW = "tvl_serving_view"
RISK_VIEW = "risk_serving_view"
PRICE_VIEW = "price_history"
APY_VIEW = "apy_history"


def build_tvl_view(
    snapshots: DataFrame, protocols: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return one row per snapshot of a known protocol. The symbol is null for a null or unknown asset."""
    return (
        snapshots.join(protocols, "protocol_id")
        .join(tokens, "asset_id", "left")
        .selectExpr(
            "snapshot_id",
            "protocol_name",
            "protocol_segment",
            "chain_name",
            "asset_symbol",
            "snapshot_date",
            "address",
            "observed_at AS snapshot_time",
            "tvl_usd AS tvl",
        )
    )


def register_views(warehouse: Warehouse) -> None:
    """Register the calendar function and point-in-time temp views for every table and serving view."""
    register_calendar(warehouse.spark)
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name)
    tables = (
        read_history(warehouse, name)
        for name in ("tvl_snapshots", "protocols", "tokens")
    )
    build_tvl_view(*tables).createOrReplaceTempView(TVL_VIEW)
    read_history(warehouse, "risk_readings").select(
        "protocol_name", "metric_name", "metric_value", "collected_at"
    ).createOrReplaceTempView(RISK_VIEW)
    build_price_series(warehouse).createOrReplaceTempView(PRICE_VIEW)
    build_apy_series(warehouse).createOrReplaceTempView(APY_VIEW)

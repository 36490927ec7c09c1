"""Materialized daily wallet summary, so whale concentration does not need a full history scan on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.functions.amounts import USD_TYPE, PRICE_TYPE
from tidebook.risk.metrics import daily_balances
from tidebook.warehouse import Warehouse
from tidebook.warehouse.day_summary import DailySummary
from tidebook.warehouse.schema import FACT_WALLET

WALLET_DAILY_SUMMARY = DailySummary(
    "wallet_days",
    FACT_WALLET,
    {"balances": "bigint", "total_usd": USD_TYPE, "largest": f"array<{PRICE_TYPE}>"},
    daily_balances,
)


def refresh_wallet_summary(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh and return the summary, reading only the wallet table's changed days."""
    WALLET_DAILY_SUMMARY.refresh(warehouse)
    return WALLET_DAILY_SUMMARY.stored(warehouse)

"""Materialized daily TVL summary that serves totals and latest rows to dashboards without a full history scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from tidebook.functions.amounts import USD_TYPE
from tidebook.trends.totals import (
    compute_daily_aggregates,
    compute_totals_from_aggregates,
)
from tidebook.warehouse import Warehouse
from tidebook.warehouse.day_summary import DailySummary
from tidebook.warehouse.schema import FACT_TVL

# Columns retained from each day's latest row. They also break timestamp ties, in this order.
LATEST_ROW_SCHEMA = {
    "snapshot_id": "bigint",
    "asset_id": "bigint",
    "address": "string",
    "tvl_usd": USD_TYPE,
    "observed_at": "timestamp",
}


def _aggregate_with_latest_row(snapshots: DataFrame) -> DataFrame:
    latest_row = F.min(
        struct((-unix_micros("observed_at")).alias("age"), *LATEST_ROW_SCHEMA)
    ).alias("newest")
    return (
        compute_daily_aggregates(snapshots, latest_row)
        .select("*", "newest.*")
        .drop("newest", "age")
    )


TVL_DAILY_SUMMARY = DailySummary(
    "tvl_days",
    FACT_TVL,
    {
        "detail_usd": USD_TYPE,
        "detail_rows": "bigint",
        "overall_usd": USD_TYPE,
        **LATEST_ROW_SCHEMA,
    },
    _aggregate_with_latest_row,
)


def read_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily totals for the whole TVL table, scanning facts only for days changed since the last refresh."""
    return compute_totals_from_aggregates(TVL_DAILY_SUMMARY.current(warehouse))

"""Dashboard views of the daily totals. Rows with an unknown protocol id are excluded."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    get,
    grouping_id,
    lag,
    last,
    lit,
    rank,
    when,
)

from tidebook.functions.amounts import exact_difference, safe_ratio
from tidebook.functions.dates import day_window, to_utc_date, week_start
from tidebook.operators.keyed import last_per_key
from tidebook.operators.timeline import forward_fill


def build_overview(
    totals: DataFrame, protocols: DataFrame, as_of: datetime | date
) -> DataFrame:
    """Return each protocol's latest total, seven-day change, market share and rank."""
    lookback_window = day_window(
        ["protocol_id"], "snapshot_date", Window.unboundedPreceding, -7
    )
    history = totals.filter(col("snapshot_date") <= to_utc_date(as_of)).withColumn(
        "earlier_usd", last("tvl_usd").over(lookback_window)
    )
    latest = last_per_key(history, ["protocol_id"], ["snapshot_date"])

    # Unpartitioned windows are safe here: there is only one row per configured protocol.
    market_window = Window.partitionBy()
    tvl = col("tvl_usd")
    return protocols.join(latest, "protocol_id", "left").select(
        "protocol_name",
        "protocol_segment",
        "snapshot_date",
        "tvl_usd",
        exact_difference(tvl, col("earlier_usd")).alias("change_7d_usd"),
        safe_ratio(tvl, F.sum(tvl).over(market_window)).alias("market_share"),
        when(tvl.isNotNull(), rank().over(market_window.orderBy(tvl.desc()))).alias(
            "tvl_rank"
        ),
    )


def build_weekly_rollup(totals: DataFrame, protocols: DataFrame) -> DataFrame:
    """Roll up end-of-week TVL by chain and segment, with subtotals. TVL is semi-additive, so days are not summed."""
    totals_with_week = totals.withColumn("week_start", week_start("snapshot_date"))
    closing_totals = last_per_key(
        totals_with_week, ["protocol_id", "week_start"], ["snapshot_date"]
    )
    grains = {
        "chain_segment": ["week_start", "chain_name", "protocol_segment"],
        "chain": ["week_start", "chain_name"],
        "segment": ["week_start", "protocol_segment"],
        "all": ["week_start"],
    }
    return (
        closing_totals.join(protocols, "protocol_id")
        .groupingSets(list(grains.values()), *grains["chain_segment"])
        .agg(
            get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
            F.sum("tvl_usd").alias("tvl_usd"),
            count("*").alias("protocol_count"),
        )
        .select(
            "week_start",
            "grain",
            "chain_name",
            "protocol_segment",
            "tvl_usd",
            "protocol_count",
        )
    )


def build_chart_series(totals: DataFrame, protocols: DataFrame) -> DataFrame:
    """Forward-fill each protocol's daily totals. `age_days` is the number of days since the last observed total."""
    latest_day = totals.agg(F.max("snapshot_date")).scalar()
    protocol_window = Window.partitionBy("protocol_id").orderBy("snapshot_date")
    filled = forward_fill(
        totals, ["protocol_id"], "snapshot_date", latest_day
    ).withColumn("previous_usd", lag("tvl_usd").over(protocol_window))
    return filled.join(protocols, "protocol_id").select(
        "protocol_name",
        "snapshot_date",
        "tvl_usd",
        date_diff("snapshot_date", "carried_from").alias("age_days"),
        exact_difference(col("tvl_usd"), col("previous_usd")).alias("change_usd"),
    )

"""One-day value at risk (VaR) and expected shortfall per protocol, using historical simulation."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, row_number

from tidebook.functions.dates import start_of_day, to_utc_date
from tidebook.functions.names import is_overall
from tidebook.markets.prices import compute_daily_returns
from tidebook.quality.plausibility import exclude_outlier_ticks
from tidebook.session import staged
from tidebook.trends.totals import PROTOCOL_DAY_KEY


def compute_value_at_risk(
    snapshots: DataFrame,
    tokens: DataFrame,
    ticks: DataFrame,
    as_of: datetime | date,
    history_days: int = 365,
    tail_percent: int = 5,
) -> DataFrame:
    """Compute value at risk by applying historical daily returns to each protocol's latest holdings.

    Returns from the same day form one scenario, which accounts for assets that offset each other.
    Among the worst `tail_percent` percent of scenarios, `value_at_risk_usd` is the smallest loss and
    `expected_shortfall_usd` the mean. `exposed_usd` is the TVL in assets with a price feed. A missing
    daily return is treated as zero. Outlier ticks are treated as feed errors and excluded.
    """
    protocol_window = Window.partitionBy("protocol_id")
    as_of_date = to_utc_date(as_of)
    detail_rows = snapshots.filter(
        ~is_overall(col("address")) & (col("snapshot_date") <= as_of_date)
    )
    latest_per_protocol = staged(
        detail_rows.groupBy("protocol_id").agg(
            F.max("snapshot_date").alias("snapshot_date")
        )
    )
    latest_dates = [
        row.snapshot_date
        for row in latest_per_protocol.select("snapshot_date").distinct().collect()
    ]
    exposures = (
        detail_rows.filter(col("snapshot_date").isin(latest_dates))
        .join(latest_per_protocol, list(PROTOCOL_DAY_KEY), "left_semi")
        .join(tokens.select("asset_id", "feed_id").dropna(), "asset_id")
        .groupBy(*PROTOCOL_DAY_KEY, "feed_id")
        .agg(F.sum("tvl_usd").alias("feed_usd"))
        .withColumn("exposed_usd", F.sum("feed_usd").over(protocol_window))
    )
    start_time, end_time = (
        start_of_day(lit(as_of_date + timedelta(days=offset)))
        for offset in (-history_days, 1)
    )
    recent_ticks = exclude_outlier_ticks(
        ticks.filter(
            (col("observed_at") >= start_time) & (col("observed_at") < end_time)
        )
    )
    losses = (
        exposures.join(
            compute_daily_returns(recent_ticks).filter("log_return IS NOT NULL"),
            "feed_id",
        )
        .groupBy(*PROTOCOL_DAY_KEY, "exposed_usd", "price_date")
        .agg(expr("-sum(feed_usd * expm1(log_return)) AS loss_usd"))
    )
    rank_cols = {
        "scenarios": count("*").over(protocol_window),
        "place": row_number().over(protocol_window.orderBy(desc("loss_usd"))),
    }
    return (
        losses.withColumns(rank_cols)
        .filter(f"(place - 1) * 100 < scenarios * {tail_percent}")
        .groupBy(*PROTOCOL_DAY_KEY, "exposed_usd", "scenarios")
        .agg(
            F.min("loss_usd").alias("value_at_risk_usd"),
            avg("loss_usd").alias("expected_shortfall_usd"),
            F.max("loss_usd").alias("worst_loss_usd"),
        )
    )

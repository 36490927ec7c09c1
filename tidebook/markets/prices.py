"""Aggregations over raw price ticks. A price of 0 marks an outage and is ignored throughout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    expr,
    floor,
    lag,
    lead,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidebook.functions.amounts import log_return, safe_ratio
from tidebook.functions.dates import DAY_SECONDS, HOUR_SECONDS, MINUTE_SECONDS, utc_day
from tidebook.functions.statistics import sample_stddev
from tidebook.operators.keyed import last_per_key
from tidebook.operators.timeline import find_episodes
from tidebook.sources.tokens import filter_tracked_prices

TICK_ORDER = ["observed_at", "tick_id"]
CANDLE_SECONDS = {"hour": HOUR_SECONDS, "day": DAY_SECONDS}
_MICROS_PER_SECOND = 1_000_000


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the last logged positive price for each feed and timestamp."""
    return last_per_key(
        ticks.filter("price_usd > 0"), ["feed_id", "observed_at"], ["tick_id"]
    )


def get_daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the last positive price per feed and UTC day as `close_usd`."""
    return (
        ticks.filter("price_usd > 0")
        .groupBy("feed_id", utc_day("observed_at").alias("price_date"))
        .agg(max_by("price_usd", struct(*TICK_ORDER)).alias("close_usd"))
    )


def compute_daily_returns(ticks: DataFrame) -> DataFrame:
    """Return daily closes with `previous_usd` and `log_return`, both null if the previous day is missing."""
    feed_window = Window.partitionBy("feed_id").orderBy("price_date")
    is_consecutive_day = (
        date_diff("price_date", lag("price_date").over(feed_window)) == 1
    )
    return (
        get_daily_closes(ticks)
        .withColumn(
            "previous_usd", when(is_consecutive_day, lag("close_usd").over(feed_window))
        )
        .withColumn("log_return", log_return(col("close_usd"), col("previous_usd")))
    )


def compute_price_risk(ticks: DataFrame) -> DataFrame:
    """Compute each feed's return volatility, worst daily return and maximum drawdown."""
    peak = F.max("close_usd").over(Window.partitionBy("feed_id").orderBy("price_date"))
    return_days = count("log_return")
    return (
        compute_daily_returns(ticks)
        .withColumn("drawdown", safe_ratio(peak - col("close_usd"), peak))
        .groupBy("feed_id")
        .agg(
            count("*").cast("int").alias("close_days"),
            return_days.cast("int").alias("return_days"),
            when(return_days > 1, sample_stddev("log_return")).alias(
                "daily_volatility"
            ),
            F.min("log_return").alias("worst_return"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build hourly and daily OHLC candles with a time-weighted average price (TWAP).

    Ticks are sorted only within each minute, and candles are rolled up from minute bars. Each bar's
    close is carried forward until the next tick or the end of the candle, whichever comes first.
    """
    day_window = Window.partitionBy(
        "feed_id", floor(col("minute") / (DAY_SECONDS * _MICROS_PER_SECOND))
    )
    grains = ", ".join(
        f"'{grain}', {seconds * _MICROS_PER_SECOND}L"
        for grain, seconds in CANDLE_SECONDS.items()
    )
    minute_bars = (
        _build_minute_bars(ticks)
        .withColumn("next_at", lead("first_at").over(day_window.orderBy("minute")))
        .selectExpr("*", f"stack({len(CANDLE_SECONDS)}, {grains}) AS (grain, length)")
        .withColumn("start", expr("minute - pmod(minute, length)"))
        .withColumn("until", expr("least(next_at, start + length)"))
    )
    twap_expr = (
        "sum(area + double(close_usd) * (until - last_at)) / sum(until - first_at)"
    )
    return minute_bars.groupBy(
        "feed_id", "grain", timestamp_micros("start").alias("period_start")
    ).agg(
        expr("min_by(open_usd, minute) AS open_usd"),
        expr("max(high_usd) AS high_usd"),
        expr("min(low_usd) AS low_usd"),
        expr("max_by(close_usd, minute) AS close_usd"),
        expr("sum(ticks) AS ticks"),
        expr(f"least(greatest({twap_expr}, min(low_usd)), max(high_usd)) AS twap_usd"),
    )


def find_off_peg_episodes(
    ticks: DataFrame, tokens: DataFrame, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find runs of consecutive ticks where a stablecoin's relative deviation from its peg exceeds `tolerance`."""
    stablecoins = tokens.filter("peg_usd > 0").select(
        "asset_symbol", "feed_id", "peg_usd"
    )
    deviation = F.abs(col("price_usd") - col("peg_usd"))
    peg_deviations = (
        deduplicate_ticks(filter_tracked_prices(ticks, stablecoins))
        .join(stablecoins, "feed_id")
        .select("asset_symbol", "observed_at", "peg_usd", deviation.alias("deviation"))
    )
    episodes = find_episodes(
        peg_deviations,
        ["asset_symbol"],
        "observed_at",
        col("deviation") > col("peg_usd") * tolerance,
        expr("count(*) AS ticks"),
        expr("CAST(max(deviation) AS decimal(20,8)) AS max_deviation_usd"),
    )
    return episodes.selectExpr(
        "asset_symbol",
        "started_at",
        "ended_at AS recovered_at",
        "ticks",
        "max_deviation_usd",
    )


def _build_minute_bars(ticks: DataFrame) -> DataFrame:
    """Build one OHLC bar per feed and minute, with the `area` under the price curve from first to last tick.

    Times are in microseconds since the epoch.
    """
    minute_window = Window.partitionBy("feed_id", "minute").orderBy("at")
    return (
        deduplicate_ticks(ticks)
        .withColumn("at", unix_micros("observed_at"))
        .withColumn(
            "minute", expr(f"at - pmod(at, {MINUTE_SECONDS * _MICROS_PER_SECOND})")
        )
        .withColumn("held", lead("at").over(minute_window) - col("at"))
        .groupBy("feed_id", "minute")
        .agg(
            expr("min(at) AS first_at"),
            expr("max(at) AS last_at"),
            expr("min_by(price_usd, at) AS open_usd"),
            expr("max(price_usd) AS high_usd"),
            expr("min(price_usd) AS low_usd"),
            expr("max_by(price_usd, at) AS close_usd"),
            expr("count(*) AS ticks"),
            expr("coalesce(sum(double(price_usd) * held), 0D) AS area"),
        )
    )

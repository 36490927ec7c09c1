"""Conformal prediction intervals for each feed's next daily close.

Errors are normalized by each feed's recent volatility. The quantile of the normalized training errors
at the target coverage sets the width of all later intervals, so the width scales with a feed's
volatility without assuming a particular distribution.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    log,
    percentile_approx,
    size,
)

from tidebook.functions.statistics import array_median
from tidebook.markets.prices import compute_daily_returns
from tidebook.session import checkpointed

RECENT_DAYS = 30

# Weight of the market-wide volatility prior, in equivalent days of a feed's own data.
PRIOR_DAYS = 3

# A close beyond this log distance from the median of the last three is an outlier rather than a level shift.
GLITCH_THRESHOLD = 0.7

# Fallbacks without training data: a typical absolute daily return, and the normal distribution's 90% multiplier.
DEFAULT_MOVE = 0.03
DEFAULT_MULTIPLIER = 2.44
_MAX_HALF_WIDTH = 50.0


def forecast_ranges(
    ticks: DataFrame, forecast_from: date, coverage: float = 0.9
) -> DataFrame:
    """Return a prediction interval for each close from `forecast_from` on that has a previous-day close."""
    feed_window = Window.partitionBy("feed_id").orderBy("price_date")
    recent_log_closes = collect_list(log("close_usd")).over(
        feed_window.rowsBetween(-3, -1)
    )
    recent_abs_returns = collect_list(F.abs("log_return")).over(
        feed_window.rowsBetween(-RECENT_DAYS, -1)
    )
    daily_returns = checkpointed(
        compute_daily_returns(ticks)
        .withColumns({"last_three": recent_log_closes, "moves": recent_abs_returns})
        .filter("log_return IS NOT NULL")
        .withColumn("pull", array_median(col("last_three")) - log("previous_usd"))
        .withColumn(
            "centre",
            expr(
                f"if(size(last_three) = 3 AND abs(pull) > {GLITCH_THRESHOLD}, pull, 0D)"
            ),
        )
        .withColumn("error", expr("abs(log_return - centre)"))
    )
    is_training = col("price_date") < forecast_from

    def compute_training_quantile(
        value: Column, fraction: float, default: float
    ) -> float:
        quantile = (
            daily_returns.filter(is_training)
            .agg(percentile_approx(value, fraction))
            .first()[0]
        )
        return default if quantile is None else quantile

    market_volatility = compute_training_quantile(
        expr("nullif(error, 0D)"), 0.5, DEFAULT_MOVE
    )
    return_count = size("moves")
    weighted_feed_volatility = coalesce(
        return_count * array_median(col("moves")), lit(0.0)
    )
    volatility = (weighted_feed_volatility + PRIOR_DAYS * market_volatility) / (
        return_count + PRIOR_DAYS
    )
    multiplier = compute_training_quantile(
        col("error") / volatility, coverage, DEFAULT_MULTIPLIER
    )

    return (
        daily_returns.filter(~is_training)
        .withColumn("half_width", least(multiplier * volatility, lit(_MAX_HALF_WIDTH)))
        .selectExpr(
            "feed_id",
            "price_date",
            "previous_usd",
            "close_usd AS actual_usd",
            "previous_usd * exp(centre - half_width) AS low_usd",
            "previous_usd * exp(centre + half_width) AS high_usd",
        )
    )

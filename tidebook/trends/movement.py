"""Volatility, anomalies and trend of the daily totals. Missing days are never imputed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    size,
    try_divide,
)

from tidebook.functions.amounts import exact_difference, safe_ratio
from tidebook.functions.dates import day_window, in_trailing_days, to_utc_date
from tidebook.functions.statistics import array_mean, array_stddev, offsets_from
from tidebook.trends.totals import PROTOCOL_DAY_KEY


def compute_rolling_volatility(totals: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the standard deviation of each protocol's totals over the `window_days` days ending on each day."""
    return _with_window_stats(totals, 1 - window_days, 0).select(
        *PROTOCOL_DAY_KEY,
        "days_counted",
        col("stddev").alias("volatility_usd"),
        safe_ratio(col("stddev"), col("mean")).alias("relative_volatility"),
    )


def flag_anomalies(
    totals: DataFrame, window_days: int = 7, min_days: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Flag totals whose absolute z-score against the preceding `window_days` days exceeds `threshold`.

    Rows with fewer than `min_days` totals in their baseline are excluded. If the baseline has zero variance,
    the z-score is null and any change is an anomaly.
    """
    with_baseline = _with_window_stats(totals, -window_days, -1).filter(
        col("days_counted") >= min_days
    )
    deviation = exact_difference(col("tvl_usd"), col("lowest")) - array_mean(
        col("offsets")
    )
    z_score = try_divide(deviation, col("stddev"))
    return with_baseline.select(
        *PROTOCOL_DAY_KEY,
        "tvl_usd",
        col("mean").alias("baseline_mean"),
        col("stddev").alias("baseline_stddev"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > threshold, deviation != 0).alias("is_anomaly"),
    )


def forecast_trend(
    totals: DataFrame,
    as_of: datetime | date,
    window_days: int = 28,
    min_days: int = 7,
    horizon: int = 7,
) -> DataFrame:
    """Fit a least-squares line to each protocol's last `window_days` days and forecast `horizon` days ahead."""
    as_of_date = lit(to_utc_date(as_of))
    recent_totals = totals.filter(
        in_trailing_days(col("snapshot_date"), as_of, window_days)
    ).withColumn("lowest", F.min("tvl_usd").over(Window.partitionBy("protocol_id")))
    tvl_offset = exact_difference(col("tvl_usd"), col("lowest")).cast("double")
    day_offset = date_diff("snapshot_date", as_of_date)
    coefficients = recent_totals.groupBy("protocol_id").agg(
        count("*").cast("int").alias("days_fitted"),
        regr_slope(tvl_offset, day_offset).alias("slope_usd"),
        (regr_intercept(tvl_offset, day_offset) + F.min("lowest")).alias("level"),
    )
    return (
        coefficients.filter(col("days_fitted") >= min_days)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            "protocol_id",
            date_add(as_of_date, "ahead").alias("forecast_date"),
            "days_fitted",
            "slope_usd",
            expr("greatest(level + slope_usd * ahead, 0D) AS forecast_usd"),
        )
    )


def _with_window_stats(
    totals: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Add the rolling count, mean and standard deviation of the totals. Frame bounds are in days from each row."""
    window = day_window(["protocol_id"], "snapshot_date", start_offset, end_offset)
    windowed = totals.withColumns(
        {
            "window_totals": collect_list("tvl_usd").over(window),
            "window_sum": F.sum("tvl_usd").over(window),
            "lowest": F.min("tvl_usd").over(window),
        }
    )
    return windowed.withColumns(
        {
            "days_counted": size("window_totals"),
            "mean": expr("try_divide(CAST(window_sum AS double), size(window_totals))"),
            "offsets": offsets_from(col("window_totals"), col("lowest")),
        }
    ).withColumn("stddev", array_stddev(col("offsets")))

"""Plausibility checks for well-formed data: feed gaps, price outliers and TVL reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lead, unix_micros

from tidebook.functions.amounts import exact_difference
from tidebook.functions.dates import DAY_SECONDS, epoch_period_index, utc_day
from tidebook.operators.keyed import prepare_lookup, union_all
from tidebook.operators.ranking import lower_quantile, rank_values
from tidebook.session import checkpointed
from tidebook.sources.tokens import filter_tracked_prices
from tidebook.trends.totals import PROTOCOL_DAY_KEY, compute_daily_aggregates


def find_feed_gaps(
    ticks: DataFrame, tokens: DataFrame, max_gap_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return intervals longer than `max_gap_seconds` in which a tracked feed had no positive price.

    The checked range runs from the first tick to the last across all feeds. A reportable gap cannot
    fit inside a time bucket of `max_gap_seconds`, so only each bucket's first and last ticks are compared.
    """
    buckets = checkpointed(
        ticks.groupBy(
            "feed_id",
            epoch_period_index("observed_at", max_gap_seconds).alias("period"),
        ).agg(
            expr("min(observed_at) AS watch_start"),
            expr("max(observed_at) AS watch_end"),
            expr("min(observed_at) FILTER (WHERE price_usd > 0) AS opens"),
            expr("max(observed_at) FILTER (WHERE price_usd > 0) AS closes"),
        )
    )
    priced_buckets = filter_tracked_prices(
        buckets.filter("opens IS NOT NULL"), tokens
    ).selectExpr("feed_id", "opens", "closes", "closes AS last_tick")
    time_bounds = buckets.agg(array(F.min("watch_start"), F.max("watch_end"))).scalar()
    boundary_rows = (
        tokens.select("feed_id")
        .dropna()
        .distinct()
        .withColumn("opens", explode(time_bounds))
        .withColumn("closes", col("opens"))
    )

    feed_window = Window.partitionBy("feed_id")
    has_later_tick = F.max("last_tick").over(feed_window) > col("closes")
    gaps = union_all(priced_buckets, boundary_rows).select(
        "feed_id",
        col("closes").alias("gap_start"),
        lead("opens").over(feed_window.orderBy("opens", "closes")).alias("gap_end"),
        (~has_later_tick.eqNullSafe(True)).alias("is_open"),
    )
    return gaps.filter(
        unix_micros("gap_end") - unix_micros("gap_start") > max_gap_seconds * 10**6
    )


def find_outlier_ticks(
    ticks: DataFrame, factor: int = 2, min_ticks: int = 3
) -> DataFrame:
    """Return ticks that are non-positive or differ from their feed's daily median by a ratio above `factor`."""
    return _flag_outlier_ticks(ticks, factor, min_ticks).filter("reason IS NOT NULL")


def exclude_outlier_ticks(
    ticks: DataFrame, factor: int = 2, min_ticks: int = 3
) -> DataFrame:
    """Filter out the ticks flagged by `find_outlier_ticks`."""
    return (
        _flag_outlier_ticks(ticks, factor, min_ticks)
        .filter("reason IS NULL")
        .drop("median_usd", "reason")
    )


def _flag_outlier_ticks(ticks: DataFrame, factor: int, min_ticks: int) -> DataFrame:
    feed_day_key = ["feed_id", "price_date"]
    dated_ticks = ticks.withColumn("price_date", utc_day("observed_at"))
    medians = prepare_lookup(
        rank_values(dated_ticks.filter("price_usd > 0"), feed_day_key, "price_usd")
        .groupBy(*feed_day_key)
        .agg(
            lower_quantile("price_usd", 0.5).alias("median_usd"),
            F.sum("ties").alias("ticks"),
        )
    )
    reason_expr = f"""CASE WHEN price_usd <= 0 THEN 'not_positive'
                      WHEN ticks < {min_ticks} THEN NULL
                      WHEN price_usd > median_usd * {factor} THEN 'high'
                      WHEN price_usd * {factor} < median_usd THEN 'low' END AS reason"""
    return dated_ticks.join(medians, feed_day_key, "left").selectExpr(
        "tick_id", "feed_id", "observed_at", "price_usd", "median_usd", reason_expr
    )


def reconcile_tvl(snapshots: DataFrame) -> DataFrame:
    """Check whether the detail rows sum to within 5% of the vendor total, per protocol and day.

    A vendor total of 0 is a placeholder and is treated as missing.
    """
    totals = compute_daily_aggregates(snapshots).selectExpr(
        *PROTOCOL_DAY_KEY,
        "detail_usd",
        "if(overall_usd > 0, overall_usd, NULL) AS vendor_usd",
    )
    # Cast to a lower precision so the multiplication preserves the scale; only extreme gaps overflow the cast.
    within_tolerance_expr = """coalesce(
        try_cast(gap_usd AS decimal(35,8)) * 20 BETWEEN -vendor_usd AND vendor_usd,
        abs(gap_usd) <= vendor_usd / 20)"""
    verdict_expr = f"""CASE WHEN vendor_usd IS NULL THEN 'no_vendor'
                       WHEN detail_usd IS NULL THEN 'no_detail'
                       WHEN {within_tolerance_expr} THEN 'agrees' ELSE 'differs' END"""
    gap = exact_difference(col("detail_usd"), col("vendor_usd"))
    return totals.withColumn("gap_usd", gap).withColumn("verdict", expr(verdict_expr))

"""Evaluate user-defined alert rules against risk readings and price ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower

from tidebook.functions.dates import utc_day
from tidebook.operators.keyed import last_per_key
from tidebook.operators.timeline import find_episodes

PRICE_METRIC = "price_usd"


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return rules with no null fields and a supported direction."""
    return rules.dropna().filter("direction IN ('above', 'below')")


def breaches_threshold(value_col: str) -> Column:
    """Return whether `value_col` is strictly above or below `threshold`, according to the rule's `direction`."""
    return expr(
        f"if(direction = 'above', {value_col} > threshold, {value_col} < threshold)"
    )


def find_breach_episodes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and sequence of consecutive readings that breach it.

    Protocol names are matched case-insensitively. Readings with the same timestamp are
    deduplicated, keeping the highest `reading_id`.
    """
    series_key = ["subject", "metric_name"]
    rules = filter_valid_rules(rules).withColumn("subject", lower("subject"))
    matched_readings = readings.withColumn("subject", lower("protocol_name")).join(
        rules, series_key, "left_semi"
    )
    rule_readings = last_per_key(
        matched_readings, [*series_key, "collected_at"], ["reading_id"]
    ).join(rules, series_key)
    episodes = find_episodes(
        rule_readings.select(
            "rule_id", "collected_at", "metric_value", "direction", "threshold"
        ),
        ["rule_id"],
        "collected_at",
        breaches_threshold("metric_value"),
        expr("count(*) AS readings"),
        expr(
            "if(any(direction = 'above'), max(metric_value), min(metric_value)) AS worst_value"
        ),
    )
    return episodes.selectExpr(
        "rule_id", "started_at", "ended_at AS cleared_at", "readings", "worst_value"
    )


def find_price_breaches(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per price rule and breaching tick. Zero prices indicate an outage and are ignored."""
    price_rules = filter_valid_rules(rules).filter(col("metric_name") == PRICE_METRIC)
    return (
        ticks.filter("price_usd > 0")
        .join(price_rules.withColumnRenamed("subject", "feed_id"), "feed_id")
        .filter(breaches_threshold("price_usd"))
        .select(
            "rule_id",
            utc_day("observed_at").alias("alert_date"),
            "tick_id",
            "price_usd",
            "observed_at",
        )
    )

"""Approximate distinct counts and balance quantiles from mergeable sketches, which shuffle kilobytes per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_union_agg, percentile_approx

from tidebook.functions.dates import day_window, week_start
from tidebook.functions.statistics import distinct_estimate, distinct_sketch
from tidebook.operators.keyed import prepare_lookup

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
RANK_ERROR = 0.0005


def estimate_holders_per_unit(holdings: DataFrame) -> DataFrame:
    """Estimate the number of distinct addresses that have ever held each unit."""
    return (
        holdings.filter("quantity > 0")
        .groupBy("unit")
        .agg(distinct_estimate(distinct_sketch("address")).alias("holders"))
    )


def estimate_active_wallets(
    wallets: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Estimate distinct wallets with a positive balance in each trailing window, per protocol and day.

    Each row is added to one daily sketch, and the daily sketches are merged over each window.
    """
    daily_sketches = (
        wallets.filter("balance_usd > 0")
        .groupBy("protocol_id", "snapshot_date")
        .agg(distinct_sketch("wallet_address").alias("sketch"))
    )

    def merge_trailing_sketches(days: int) -> Column:
        return hll_union_agg("sketch").over(
            day_window(["protocol_id"], "snapshot_date", 1 - days, 0)
        )

    window_sketches = {
        f"wallets_{days}d": merge_trailing_sketches(days) for days in window_days
    }
    estimates = [distinct_estimate(col(name)).alias(name) for name in window_sketches]
    return daily_sketches.withColumns(window_sketches).select(
        "protocol_id", "snapshot_date", *estimates
    )


def estimate_balance_quantiles(wallets: DataFrame) -> DataFrame:
    """Estimate balance `QUANTILES` per protocol and week, returning actual balances within `RANK_ERROR`.

    The sketch uses doubles, which lose precision for large amounts. A second aggregation therefore builds a
    histogram with a bucket for each range between estimates and for each exact amount that casts to an
    estimate. The smallest such amount whose cumulative count reaches the quantile's rank is returned.
    """
    group_keys = ["protocol_id", "week_start"]
    balances = wallets.withColumns(
        {
            "week_start": week_start("snapshot_date"),
            "rough": col("balance_usd").cast("double"),
        }
    )
    approx_quantiles = percentile_approx(
        "rough", list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    estimates = prepare_lookup(
        balances.groupBy(*group_keys).agg(approx_quantiles.alias("estimates"))
    )
    histogram = (
        balances.join(estimates, group_keys)
        .groupBy(
            *group_keys,
            "estimates",
            expr(
                "size(filter(estimates, estimate -> estimate < rough)) AS estimates_below"
            ),
            expr("if(array_contains(estimates, rough), balance_usd, NULL) AS amount"),
        )
        .agg(count("*").alias("rows"), F.max("balance_usd").alias("largest"))
        .withColumns(
            {
                "balances": F.sum("rows").over(Window.partitionBy(*group_keys)),
                "rank": F.sum("rows").over(
                    Window.partitionBy(*group_keys).orderBy("estimates_below", "amount")
                ),
            }
        )
    )

    def resolve_quantile_amount(index: int, quantile: float) -> Column:
        amount = f"if(double(amount) = estimates[{index}], amount, NULL)"
        return expr(
            f"coalesce(min({amount}) FILTER (WHERE rank >= {quantile} * balances), max({amount}))"
        )

    return histogram.groupBy(*group_keys, "balances").agg(
        *(
            resolve_quantile_amount(index, q).alias(name)
            for index, (name, q) in enumerate(QUANTILES.items())
        ),
        F.max("largest").alias("max_usd"),
    )

"""TVL volatility and whale concentration. Neither metric uses data after its as-of date."""

from __future__ import annotations

from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
)

from tidebook.functions.amounts import safe_percent
from tidebook.functions.dates import date_sequence, in_trailing_days, to_utc_date
from tidebook.functions.statistics import sample_stddev
from tidebook.operators.keyed import prepare_lookup, top_per_key, union_all
from tidebook.session import checkpointed, run_concurrently
from tidebook.trends.totals import PROTOCOL_DAY_KEY, compute_daily_totals

METRIC_NAMES = ["tvl_volatility", "whale_concentration_pct"]
VOLATILITY_DAYS = 7
WHALE_COUNT = 10


def compute_volatility(
    snapshots: DataFrame,
    as_of: datetime | date,
    lookback_days: int = VOLATILITY_DAYS,
    grain: Literal["row", "daily"] = "row",
) -> DataFrame:
    """Compute the sample standard deviation of each protocol's TVL in USD over the lookback window.

    The `"row"` grain pools all positions, so differences in position size count as volatility. The
    `"daily"` grain measures only the variation in the protocol's daily total.
    """
    recent_snapshots = snapshots.filter(
        in_trailing_days(col("snapshot_date"), as_of, lookback_days)
    )
    tvl_values = {
        "row": lambda: recent_snapshots,
        "daily": lambda: compute_daily_totals(recent_snapshots),
    }[grain]()
    return tvl_values.groupBy("protocol_id").agg(
        sample_stddev("tvl_usd").alias("tvl_volatility")
    )


def compute_wallet_totals(balances: DataFrame) -> DataFrame:
    """Return the count (`balances`) and sum (`total_usd`) of each protocol's balances."""
    return balances.groupBy("protocol_id").agg(
        count("*").alias("balances"), F.sum("balance_usd").alias("total_usd")
    )


def sum_top_balances(balances: DataFrame, top_n: int = WHALE_COUNT) -> DataFrame:
    """Sum each protocol's `top_n` largest balances as `top_usd`. Ties do not affect the result."""
    top_balances = top_per_key(balances, ["protocol_id"], [desc("balance_usd")], top_n)
    return top_balances.groupBy("protocol_id").agg(
        F.sum("balance_usd").alias("top_usd")
    )


def compute_concentration(
    wallets: DataFrame,
    as_of: datetime | date,
    top_n: int = WHALE_COUNT,
    scope: Literal["history", "latest"] = "history",
) -> DataFrame:
    """Compute the percentage of each protocol's total balance held in its `top_n` largest balances.

    The `"history"` scope ranks rows across all days, so one wallet can appear more than once. The
    `"latest"` scope ranks wallets, summed over assets, on the protocol's latest snapshot date.
    """
    wallets_as_of = wallets.filter(col("snapshot_date") <= to_utc_date(as_of))
    balances = {
        "history": lambda: wallets_as_of,
        "latest": lambda: _get_latest_balances(wallets_as_of),
    }[scope]()
    return _with_whale_share(
        compute_wallet_totals(balances), sum_top_balances(balances, top_n)
    )


def daily_balances(wallets: DataFrame) -> DataFrame:
    """Pre-aggregate concentration inputs per protocol and day: `balances`, `total_usd` and the ten `largest`."""
    totals = wallets.groupBy(*PROTOCOL_DAY_KEY).agg(
        count("*").alias("balances"), F.sum("balance_usd").alias("total_usd")
    )
    top_balances = (
        top_per_key(wallets, PROTOCOL_DAY_KEY, [desc("balance_usd")], WHALE_COUNT)
        .groupBy(*PROTOCOL_DAY_KEY)
        .agg(sort_array(collect_list("balance_usd"), asc=False).alias("largest"))
    )
    return totals.join(top_balances, PROTOCOL_DAY_KEY)


def compute_concentration_from_summary(
    daily_summary: DataFrame, as_of: datetime | date
) -> DataFrame:
    """Compute the `"history"` scope result of `compute_concentration` from a `daily_balances` summary."""
    summary_as_of = daily_summary.filter(col("snapshot_date") <= to_utc_date(as_of))
    totals = summary_as_of.groupBy("protocol_id").agg(
        *(F.sum(name).alias(name) for name in ("balances", "total_usd"))
    )
    candidates = summary_as_of.select(
        "protocol_id", explode("largest").alias("balance_usd")
    )
    return _with_whale_share(totals, sum_top_balances(candidates))


def compute_risk_metrics_as_of(
    protocols: DataFrame,
    snapshots: DataFrame,
    wallets: DataFrame,
    as_of: datetime | date,
) -> DataFrame:
    """Compute volatility and concentration for every protocol, defaulting to 0 where there is no data."""
    return join_protocol_metrics(
        protocols,
        compute_volatility(snapshots, as_of),
        compute_concentration(wallets, as_of),
    )


def join_protocol_metrics(
    protocols: DataFrame, volatilities: DataFrame, concentrations: DataFrame
) -> DataFrame:
    """Join volatility and concentration to the protocol names, filling missing metrics with 0."""
    return (
        protocols.join(volatilities, "protocol_id", "left")
        .join(concentrations, "protocol_id", "left")
        .select("protocol_name", *METRIC_NAMES)
        .fillna(0.0)
    )


def compute_risk_metrics_by_day(
    protocols: DataFrame, snapshots: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Compute the result of `compute_risk_metrics_as_of` for every day in the facts' date range.

    Each day's facts are aggregated once into a mergeable summary, so the cost
    does not grow with the number of days requested.
    """
    moments, balances = run_concurrently(
        protocols.sparkSession,
        lambda: checkpointed(_compute_daily_moments(snapshots)),
        lambda: checkpointed(daily_balances(wallets)),
    )
    date_range = union_all(
        moments.select("snapshot_date"), balances.select("snapshot_date")
    ).agg(date_sequence(F.min("snapshot_date"), F.max("snapshot_date")))
    date_spine = protocols.select(
        "protocol_id",
        "protocol_name",
        explode(date_range.scalar()).alias("snapshot_date"),
    )

    # The cumulative top ten is a subset of the daily top tens, so only ten values per day are collected.
    cumulative_window = Window.partitionBy("protocol_id").orderBy("snapshot_date")
    candidates = flatten(collect_list("largest").over(cumulative_window))
    top_balances = F.slice(sort_array(candidates, asc=False), 1, WHALE_COUNT)
    zero = lit(0).cast("decimal(30,8)")
    top_usd = aggregate(
        "whales", zero, lambda acc, balance: (acc + balance).cast("decimal(30,8)")
    )
    return (
        date_spine.join(balances, PROTOCOL_DAY_KEY, "left")
        .withColumns(
            {
                "whales": top_balances,
                "total_usd": F.sum("total_usd").over(cumulative_window),
            }
        )
        .withColumn("whale_concentration_pct", safe_percent(top_usd, col("total_usd")))
        .join(_compute_volatility_from_moments(moments), PROTOCOL_DAY_KEY, "left")
        .select("protocol_name", "snapshot_date", *METRIC_NAMES)
        .fillna(0.0)
    )


def _get_latest_balances(wallets: DataFrame) -> DataFrame:
    latest_per_protocol = wallets.groupBy("protocol_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return (
        wallets.join(prepare_lookup(latest_per_protocol), PROTOCOL_DAY_KEY)
        .groupBy("protocol_id", "wallet_address")
        .agg(F.sum("balance_usd").alias("balance_usd"))
    )


def _compute_daily_moments(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*PROTOCOL_DAY_KEY).agg(
        expr("count(*) AS n"),
        expr("avg(CAST(tvl_usd AS double)) AS mean"),
        expr("var_pop(tvl_usd) AS variance"),
        expr("min(tvl_usd) AS lowest"),
        expr("max(tvl_usd) AS highest"),
    )


def _compute_volatility_from_moments(moments: DataFrame) -> DataFrame:
    """Compute rolling seven-day volatility by combining within-day and between-day variance."""
    window_end_dates = date_sequence(
        col("snapshot_date"), date_add("snapshot_date", VOLATILITY_DAYS - 1)
    )
    week_window = Window.partitionBy(*PROTOCOL_DAY_KEY)
    sum_of_squares_expr = "sum(n * (variance + pow(mean - week_mean, 2)))"
    return (
        moments.withColumn("snapshot_date", explode(window_end_dates))
        .withColumn(
            "week_mean",
            expr("sum(n * mean)").over(week_window) / F.sum("n").over(week_window),
        )
        .groupBy(*PROTOCOL_DAY_KEY)
        .agg(
            expr(
                f"if(min(lowest) < max(highest), sqrt(try_divide({sum_of_squares_expr}, sum(n) - 1)), 0D)"
            ).alias("tvl_volatility")
        )
    )


def _with_whale_share(totals: DataFrame, top_sums: DataFrame) -> DataFrame:
    concentration_pct = safe_percent(col("top_usd"), col("total_usd"))
    return totals.join(top_sums, "protocol_id").withColumn(
        "whale_concentration_pct", concentration_pct
    )

"""Daily risk score per protocol, from 0 (safest) to 100 (riskiest).

The indicators have different units and extreme outliers, so each is normalized to the protocol's
percentile among all protocols on that day. Percentiles are averaged into pillars, and the score is
the weighted average of the pillars a protocol has data for. Scores never depend on later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    cume_dist,
    date_diff,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    rank,
)

from tidebook.functions.amounts import safe_ratio
from tidebook.functions.dates import day_window, utc_day
from tidebook.holders.concentration import aggregate_wallet_balances
from tidebook.markets.yields import get_first_daily_rates
from tidebook.operators.keyed import union_all
from tidebook.operators.timeline import forward_fill
from tidebook.session import checkpointed
from tidebook.trends.movement import compute_rolling_volatility
from tidebook.trends.totals import PROTOCOL_DAY_KEY, compute_daily_totals

PILLAR_WEIGHTS = {"tvl": 0.35, "wallet": 0.25, "yield": 0.15, "monitor": 0.25}

# External monitor metrics: 1 if a higher reading means more risk, -1 if it means less.
MONITOR_DIRECTIONS = {
    "audit_score": -1,
    "bad_debt_ratio": 1,
    "liquidation_share": 1,
    "oracle_lag_seconds": 1,
}
DRAWDOWN_DAYS = 30

# Indicators are forward-filled for up to this many days, so a missed poll does not change a score.
GRACE_DAYS = 6


def compute_risk_indicators(
    protocols: DataFrame,
    snapshots: DataFrame,
    wallets: DataFrame,
    lending_rates: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return one row per protocol, day and `indicator`, with its `pillar`. A higher `value` is riskier."""
    protocol_names = protocols.select("protocol_id", "protocol_name")
    pillars = {
        "tvl": _compute_tvl_indicators(compute_daily_totals(snapshots)).join(
            protocol_names, "protocol_id"
        ),
        "wallet": _compute_wallet_indicators(wallets).join(
            protocol_names, "protocol_id"
        ),
        "yield": _compute_yield_indicators(lending_rates).join(
            protocol_names, "protocol_name"
        ),
        "monitor": _compute_monitor_indicators(readings).join(
            protocol_names.withColumn("subject", lower("protocol_name")), "subject"
        ),
    }
    columns = [
        "protocol_name",
        "snapshot_date",
        "indicator",
        "CAST(value AS double) AS value",
    ]
    return union_all(
        *(
            df.selectExpr(*columns, f"'{pillar}' AS pillar")
            for pillar, df in pillars.items()
        )
    ).filter("value IS NOT NULL")


def compute_risk_scores(indicators: DataFrame) -> DataFrame:
    """Compute pillar risks, `risk_score` and its rank (1 is riskiest) per protocol and day.

    `coverage` is the total weight of the pillars with data, or 1 if the protocol has all of them.
    """
    indicators = checkpointed(indicators)
    latest_day = indicators.agg(F.max("snapshot_date")).scalar()
    filled = forward_fill(
        indicators, ["protocol_name", "indicator"], "snapshot_date", latest_day
    ).filter(date_diff("snapshot_date", "carried_from") <= GRACE_DAYS)

    # Ties get their average rank. Rounding prevents floating-point error from breaking a tie.
    peer_window = Window.partitionBy("snapshot_date", "indicator")
    value_window = peer_window.orderBy(F.round("value", 10))
    fraction_below = (rank().over(value_window) - 1) / count("*").over(peer_window)
    pillars = (
        filled.withColumn(
            "percentile", 50 * (fraction_below + cume_dist().over(value_window))
        )
        .groupBy("protocol_name", "snapshot_date")
        .agg(
            *(
                expr(
                    f"avg(percentile) FILTER (WHERE pillar = '{pillar}') AS {pillar}_risk"
                )
                for pillar in PILLAR_WEIGHTS
            )
        )
    )

    weights = {f"{pillar}_risk": weight for pillar, weight in PILLAR_WEIGHTS.items()}
    coverage = sum(
        isnotnull(risk_col).cast("int") * weight for risk_col, weight in weights.items()
    )
    weighted_sum = sum(
        coalesce(risk_col, lit(0.0)) * weight for risk_col, weight in weights.items()
    )
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc(F.round("risk_score", 8))
    )
    return pillars.withColumns(
        {"coverage": coverage, "risk_score": weighted_sum / coverage}
    ).withColumn("risk_rank", rank().over(rank_window))


def _compute_tvl_indicators(totals: DataFrame) -> DataFrame:
    drawdown_window = day_window(["protocol_id"], "snapshot_date", 1 - DRAWDOWN_DAYS, 0)
    peak_ratios = totals.withColumn(
        "kept", safe_ratio(col("tvl_usd"), F.max("tvl_usd").over(drawdown_window))
    )
    return union_all(
        compute_rolling_volatility(totals).selectExpr(
            *PROTOCOL_DAY_KEY,
            "'tvl_volatility' AS indicator",
            "relative_volatility AS value",
        ),
        peak_ratios.selectExpr(
            *PROTOCOL_DAY_KEY, "'tvl_drawdown' AS indicator", "1 - kept AS value"
        ),
    )


def _compute_wallet_indicators(wallets: DataFrame) -> DataFrame:
    return (
        aggregate_wallet_balances(wallets)
        .groupBy(*PROTOCOL_DAY_KEY)
        .agg(expr("sum(pow(balance_usd, 2)) / pow(sum(balance_usd), 2) AS value"))
        .withColumn("indicator", lit("wallet_hhi"))
    )


def _compute_yield_indicators(lending_rates: DataFrame) -> DataFrame:
    """Compute the mean borrow APY, a proxy for utilisation. High utilisation can block withdrawals."""
    valid_rates = lending_rates.filter(
        "pool_name IS NOT NULL AND borrow_apy BETWEEN 0 AND 1"
    )
    return (
        get_first_daily_rates(valid_rates, ["protocol_name", "pool_name"])
        .groupBy("protocol_name", "snapshot_date")
        .agg(avg("borrow_apy").alias("value"))
        .withColumn("indicator", lit("borrow_apy"))
    )


def _compute_monitor_indicators(readings: DataFrame) -> DataFrame:
    directions = create_map(
        *(lit(item) for pair in MONITOR_DIRECTIONS.items() for item in pair)
    )
    daily_means = readings.groupBy(
        lower("protocol_name").alias("subject"),
        utc_day("collected_at").alias("snapshot_date"),
        col("metric_name").alias("indicator"),
    ).agg(avg("metric_value").alias("value"))
    return daily_means.withColumn("value", col("value") * directions[col("indicator")])

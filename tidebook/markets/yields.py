"""Lending pool yield comparisons. A pool's daily rate is its first observation of the day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_diff, expr, lead, lit

from tidebook.functions.amounts import PRICE_TYPE
from tidebook.functions.dates import utc_day
from tidebook.operators.keyed import first_per_key, prepare_lookup
from tidebook.operators.ranking import rank_values
from tidebook.session import staged

POOL_KEY = ["protocol_name", "asset_symbol", "pool_name"]

# APYs are stored as fractions; an absolute value at or above this limit (10,000%) is invalid.
APY_LIMIT = 100
DAYS_PER_YEAR = 365


def get_first_daily_rates(rates: DataFrame, pool_key: Sequence[str]) -> DataFrame:
    """Return the earliest row per pool and UTC day, adding that day as `snapshot_date`."""
    dated_rates = rates.withColumn("snapshot_date", utc_day("observed_at"))
    return first_per_key(
        dated_rates, [*pool_key, "snapshot_date"], ["observed_at", "rate_id"]
    )


def rank_pools(rates: DataFrame) -> DataFrame:
    """Rank pools by supply APY within each asset and day. Ties share a rank."""
    market_key = ["asset_symbol", "snapshot_date"]
    valid_rates = rates.dropna(subset=POOL_KEY).filter(f"abs(supply_apy) < {APY_LIMIT}")
    daily_rates = staged(get_first_daily_rates(valid_rates, POOL_KEY))
    best_rates = prepare_lookup(
        daily_rates.groupBy(*market_key).agg(F.max("supply_apy").alias("best_apy"))
    )
    ranks = prepare_lookup(
        rank_values(daily_rates, market_key, "supply_apy").join(best_rates, market_key)
    )
    spread_sql = f"if(abs(borrow_apy) < {APY_LIMIT}, borrow_apy - supply_apy, NULL)"
    return daily_rates.join(ranks, [*market_key, "supply_apy"]).selectExpr(
        *market_key,
        "protocol_name",
        "pool_name",
        "supply_apy",
        f"CAST({spread_sql} AS {PRICE_TYPE}) AS borrow_spread",
        "int(above + 1) AS supply_rank",
        f"CAST(best_apy - supply_apy AS {PRICE_TYPE}) AS gap_to_best",
    )


def compute_realized_yields(rates: DataFrame) -> DataFrame:
    """Compute the realized yield of a deposit held over each pool's full history, compounded daily.

    Days without an observation use the previous rate, so each rate is weighted by the number of days it applied.
    """
    valid_rates = rates.dropna(subset=["protocol_name", "pool_name"]).filter(
        f"supply_apy > -1 AND supply_apy < {APY_LIMIT}"
    )
    next_date = lead("snapshot_date").over(
        Window.partitionBy(*POOL_KEY).orderBy("snapshot_date")
    )
    log_growth_sql = "sum(days * log1p(supply_apy))"
    return (
        get_first_daily_rates(valid_rates, POOL_KEY)
        .withColumn("days", coalesce(date_diff(next_date, "snapshot_date"), lit(1)))
        .groupBy(*POOL_KEY)
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
            expr("int(sum(days)) AS days_held"),
            expr(f"exp({log_growth_sql} / {DAYS_PER_YEAR}) AS growth_factor"),
            expr(f"expm1({log_growth_sql} / sum(days)) AS realized_apy"),
        )
    )

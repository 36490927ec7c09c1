"""USD valuation of polled holdings. Unpriced units are never counted at face value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit

from tidebook.functions.amounts import approximate_usd
from tidebook.functions.dates import utc_day, week_start
from tidebook.markets.prices import TICK_ORDER, deduplicate_ticks
from tidebook.operators.keyed import last_per_key
from tidebook.operators.timeline import asof_join, forward_fill
from tidebook.session import staged
from tidebook.sources.tokens import deduplicate_tokens_by_unit, filter_tracked_prices


def value_holdings(
    holdings: DataFrame, tokens: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Deduplicate holdings with a non-null quantity and value each at the latest price as of `observed_at`."""
    unit_tokens = deduplicate_tokens_by_unit(tokens)
    valid_holdings = (
        holdings.filter("quantity IS NOT NULL")
        .join(unit_tokens, "unit", "left")
        .drop("unit", "address")
        .distinct()
    )
    prices = deduplicate_ticks(filter_tracked_prices(ticks, unit_tokens)).selectExpr(
        "feed_id", "observed_at", "price_usd", "observed_at AS priced_at"
    )
    value_usd = approximate_usd(col("quantity"), col("decimals"), col("price_usd"))
    return asof_join(valid_holdings, prices, ["feed_id"], "observed_at").select(
        "holding_id",
        "asset_symbol",
        "price_usd",
        "priced_at",
        value_usd.alias("value_usd"),
    )


def compute_weekly_portfolio_values(
    holdings: DataFrame, tokens: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute each address's portfolio value at the end of every week since its first observation.

    Balances and prices are forward-filled until the next observation, with no staleness limit.
    """
    week_end = date_add(week_start(utc_day("observed_at")), 6)
    valid_holdings = holdings.filter("quantity IS NOT NULL").withColumn(
        "week_end", week_end
    )
    last_week = lit(valid_holdings.agg(F.max("week_end")).first()[0]).cast("date")

    def resample_weekly(
        df: DataFrame, keys: list[str], order_by: list[str]
    ) -> DataFrame:
        latest_per_week = last_per_key(df, [*keys, "week_end"], order_by)
        return forward_fill(latest_per_week, keys, "week_end", last_week, step_days=7)

    valid_ticks = ticks.filter("price_usd > 0").withColumn("week_end", week_end)
    unit_usd = approximate_usd(lit(1), col("decimals"), col("price_usd"))
    prices = staged(
        resample_weekly(valid_ticks, ["feed_id"], TICK_ORDER)
        .join(deduplicate_tokens_by_unit(tokens), "feed_id")
        .select("unit", "week_end", unit_usd.alias("unit_usd"))
    )
    balances = valid_holdings.withColumn("quantity", col("quantity").cast("double"))
    return (
        resample_weekly(balances, ["address", "unit"], ["observed_at", "holding_id"])
        .join(prices, ["unit", "week_end"], "left")
        .groupBy("address", "week_end")
        .agg(
            expr(
                "coalesce(sum(quantity * unit_usd) FILTER (WHERE quantity > 0), 0D) AS value_usd"
            ),
            expr("count_if(quantity > 0 AND unit_usd IS NOT NULL) AS priced_units"),
            expr("count_if(quantity > 0 AND unit_usd IS NULL) AS unpriced_units"),
        )
    )

"""Analytics for two-asset, constant-product liquidity pools and the token graph they form."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    max_by,
    struct,
)

from tidebook.functions.amounts import WHOLE_NUMBER_TYPE, approximate_usd
from tidebook.functions.dates import utc_day
from tidebook.functions.names import NATIVE_UNIT
from tidebook.markets.prices import get_daily_closes
from tidebook.operators.graph import breadth_first_search, connected_components
from tidebook.operators.keyed import first_per_key, join_salted, last_per_key
from tidebook.session import staged
from tidebook.sources.tokens import deduplicate_tokens_by_unit

READING_ORDER = ["observed_at", "reserve_id"]
_HAS_POSITIVE_RESERVES = "reserve_a > 0 AND reserve_b > 0"


def get_latest_pool_sides(reserves: DataFrame, *group_cols: str) -> DataFrame:
    """Unpivot the latest snapshot with non-null reserves per pool and `group_cols` into one row per side.

    Each row has `unit`, `reserve`, `other_unit` and `other_reserve`. A pool `is_live` if it can
    trade: it holds two different units and both reserves are positive.
    """
    complete_snapshots = reserves.filter(
        "reserve_a IS NOT NULL AND reserve_b IS NOT NULL"
    )
    return last_per_key(
        complete_snapshots, ["pool_address", *group_cols], READING_ORDER
    ).selectExpr(
        "pool_address",
        *group_cols,
        f"{_HAS_POSITIVE_RESERVES} AND unit_a <> unit_b AS is_live",
        """stack(2,
            unit_a, reserve_a, unit_b, reserve_b,
            unit_b, reserve_b, unit_a, reserve_a
        ) AS (unit, reserve, other_unit, other_reserve)""",
    )


def compute_deposit_value(reserves: DataFrame) -> DataFrame:
    """Compute the daily value of a deposit made at each pool's first snapshot, relative to holding the assets.

    The impermanent loss is 1 minus `value_vs_holding`. Fees are ignored.
    """
    pool_keys = ["pool_address", "unit_a", "unit_b"]
    snapshot = struct(
        *READING_ORDER, expr("double(reserve_b) / double(reserve_a) AS price")
    )
    entry = first("opening").over(
        Window.partitionBy(*pool_keys).orderBy("snapshot_date")
    )
    return (
        reserves.filter(_HAS_POSITIVE_RESERVES)
        .groupBy(*pool_keys, utc_day("observed_at").alias("snapshot_date"))
        .agg(F.min(snapshot).alias("opening"), F.max(snapshot).alias("closing"))
        .withColumn("entry", entry)
        .selectExpr(
            *pool_keys,
            "snapshot_date",
            "entry.observed_at AS entry_at",
            "closing.price / entry.price AS price_ratio",
        )
        .selectExpr(
            "*",
            "least(2 * sqrt(price_ratio) / (1 + price_ratio), 1D) AS value_vs_holding",
        )
    )


def compute_market_depth(
    reserves: DataFrame, tokens: DataFrame, ticks: DataFrame, price_impact: float = 0.02
) -> DataFrame:
    """Compute, per unit and day, how much can be sold into its pools before the price drops by `price_impact`."""
    depth = (
        get_latest_pool_sides(
            reserves.withColumn("snapshot_date", utc_day("observed_at")),
            "snapshot_date",
        )
        .filter("is_live")
        .groupBy("unit", "snapshot_date")
        .agg(
            count("*").alias("pools"),
            F.sum("reserve").cast(WHOLE_NUMBER_TYPE).alias("total_reserve"),
        )
        .withColumn(
            "depth_units", col("total_reserve") * (1 / math.sqrt(1 - price_impact) - 1)
        )
    )
    closes = get_daily_closes(ticks).withColumnRenamed("price_date", "snapshot_date")
    prices = closes.join(deduplicate_tokens_by_unit(tokens), "feed_id")
    depth_usd = approximate_usd(col("depth_units"), col("decimals"), col("close_usd"))
    return depth.join(prices, ["unit", "snapshot_date"], "left").select(
        *depth.columns, depth_usd.alias("depth_usd")
    )


def compute_implied_prices(reserves: DataFrame) -> DataFrame:
    """Compute the price, in native base units, of every unit reachable from the native coin through live pools.

    Each unit is priced along the path with the fewest hops, preferring the pool with the largest reserve of it.
    """
    edges = (
        get_latest_pool_sides(reserves)
        .filter("is_live")
        .selectExpr(
            "other_unit AS node",
            "unit AS neighbour",
            "pool_address",
            "reserve",
            "other_reserve",
        )
    )
    source_node = reserves.sparkSession.range(1, numPartitions=1).selectExpr(
        f"'{NATIVE_UNIT}' AS node", "string(NULL) AS via_pool", "1D AS price_lovelace"
    )

    def price_via_deepest_pool(candidates: DataFrame) -> DataFrame:
        deepest_pools = first_per_key(
            candidates, ["neighbour"], [desc("reserve"), "pool_address"]
        )
        return deepest_pools.selectExpr(
            "neighbour AS node",
            "pool_address AS via_pool",
            "price_lovelace * (double(other_reserve) / double(reserve)) AS price_lovelace",
        )

    visited = breadth_first_search(source_node, staged(edges), price_via_deepest_pool)
    return visited.selectExpr("node AS unit", "hops", "via_pool", "price_lovelace")


def find_token_markets(reserves: DataFrame) -> DataFrame:
    """Assign each unit to a market: its connected component over live pools, identified by the minimum unit."""
    sides = staged(
        get_latest_pool_sides(reserves).selectExpr(
            "unit AS node", "other_unit AS neighbour", "is_live"
        )
    )
    units = staged(
        sides.groupBy("node")
        .agg(count_if("is_live").alias("live_sides"))
        .join(connected_components(sides.filter("is_live")), "node", "left")
        .selectExpr(
            "node AS unit", "live_sides", "coalesce(component, node) AS component"
        )
    )
    markets = units.groupBy("component").agg(
        expr("min(unit) AS market"),
        expr("count(*) AS market_units"),
        expr("sum(live_sides) div 2 AS market_pools"),
        expr(f"any(unit = '{NATIVE_UNIT}') AS reaches_native"),
    )
    (largest_component,) = markets.agg(max_by("component", "market_units")).first()
    return join_salted(units, markets, "component", largest_component).drop(
        "component", "live_sides"
    )

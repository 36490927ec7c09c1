"""Price and APY time series, looked up by name in the warehouse's fact tables. Missing days are never filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from tidebook.functions.amounts import safe_ratio
from tidebook.functions.dates import time_id_to_date, day_window
from tidebook.operators.keyed import filter_by_ids
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import read_asset_dimension, read_protocol_dimension
from tidebook.warehouse.schema import FACT_APY, FACT_PRICE

_SIDE_SUFFIX = r" - (Supply|Borrow)\z"


def build_price_series(warehouse: Warehouse, symbol: str | None = None) -> DataFrame:
    """Return daily prices per token, numbered oldest first and optionally filtered by `symbol`.

    `change_1d` and `change_7d` are relative to the price exactly 1 and 7 days earlier, if that price is positive.
    """
    prices = warehouse.read(FACT_PRICE)
    assets = read_asset_dimension(warehouse)
    if symbol is not None:
        prices = filter_by_ids(
            prices, assets.filter(col("asset_symbol") == symbol), "asset_id"
        )

    def compute_price_change(days: int) -> Column:
        prior_price = F.max("price_usd").over(
            day_window(["asset_id"], "price_date", -days, -days)
        )
        return safe_ratio(col("price_usd") - prior_price, prior_price).alias(
            f"change_{days}d"
        )

    return (
        prices.withColumn("price_date", time_id_to_date())
        .join(assets, "asset_id")
        .select(
            "asset_symbol",
            "asset_name",
            "feed_id",
            "price_date",
            row_number()
            .over(Window.partitionBy("asset_id").orderBy("price_date"))
            .alias("position"),
            "price_usd",
            "observed_at",
            compute_price_change(1),
            compute_price_change(7),
        )
    )


def build_apy_series(
    warehouse: Warehouse, protocol_name: str | None = None
) -> DataFrame:
    """Return daily supply and borrow APY columns per pool, numbered oldest first and optionally filtered by protocol.

    The rolling means cover the stored APYs of the current day and the six preceding days.
    """
    rates = warehouse.read(FACT_APY)
    protocols = read_protocol_dimension(warehouse)
    if protocol_name is not None:
        rates = filter_by_ids(
            rates,
            protocols.filter(col("protocol_name") == protocol_name),
            "protocol_id",
        )
    pool_key = ["protocol_id", "asset_id", "pool"]
    sides = ["supply", "borrow"]
    side_col = lower(regexp_extract("pool_name", _SIDE_SUFFIX, 1))
    week = day_window(pool_key, "snapshot_date", -6, 0)
    return (
        rates.withColumns(
            {
                "pool": regexp_replace("pool_name", _SIDE_SUFFIX, ""),
                "snapshot_date": time_id_to_date(),
            }
        )
        .groupBy(*pool_key, "snapshot_date")
        .agg(
            *(
                F.max(when(side_col == side, col("apy_value"))).alias(f"{side}_apy")
                for side in sides
            )
        )
        .join(protocols, "protocol_id")
        .join(read_asset_dimension(warehouse), "asset_id", "left")
        .select(
            "protocol_name",
            "asset_symbol",
            col("pool").alias("pool_name"),
            "snapshot_date",
            row_number()
            .over(Window.partitionBy(*pool_key).orderBy("snapshot_date"))
            .alias("position"),
            *(f"{side}_apy" for side in sides),
            *(
                safe_ratio(
                    F.sum(f"{side}_apy").over(week), count(f"{side}_apy").over(week)
                ).alias(f"{side}_mean_7d")
                for side in sides
            ),
        )
    )

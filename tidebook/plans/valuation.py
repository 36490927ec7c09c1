"""Valuation logic shared by debt positions, DEX pools and lending pools.

A *position* is the quantity of one unit held by one protocol address in one run. Positions are never
summed across runs, since each run is a new snapshot of the same holdings.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tidebook.functions.amounts import USD_TYPE, usd_value
from tidebook.functions.dates import DAY_SECONDS, epoch_period_index
from tidebook.functions.names import NATIVE_DECIMALS, NATIVE_UNIT
from tidebook.operators.keyed import prepare_lookup, union_all
from tidebook.sources.responses import filter_answered, extract_utxo_amounts
from tidebook.sources.tokens import deduplicate_tokens_by_unit
from tidebook.warehouse.facts import KEY_GROUP

CombineMode = Literal["sum", "first"]
UnpricedPolicy = Literal["face", "drop"]
POSITION_KEY = ["protocol_name", "fetched_at", "address", "unit"]


def join_utxo_amounts(addresses: DataFrame, utxo_requests: DataFrame) -> DataFrame:
    """Join each `address` to its UTXO amounts from the same run.

    Pages are joined before they are flattened, so an address is shuffled once per page. Each side
    has its own shuffle, so Spark can split the skewed partition of an address with many pages.
    """
    pages = filter_answered(utxo_requests).join(
        addresses.withColumnRenamed("address", "request_key"),
        ["request_key", "fetched_at"],
    )
    extra_cols = [
        name for name in addresses.columns if name not in ("address", "fetched_at")
    ]
    return extract_utxo_amounts(pages, "response_id", *extra_cols)


def weekly_key_group(key_col: str, time_col: str) -> Column:
    """Build a `KEY_GROUP` by hashing `key_col` with the seven-day UTC bucket of `time_col`."""
    return xxhash64(key_col, epoch_period_index(time_col, 7 * DAY_SECONDS))


def join_utxo_amounts_by_key_group(
    addresses: DataFrame, utxo_requests: DataFrame
) -> DataFrame:
    """Like `join_utxo_amounts`, but deduplicate `addresses` and partition by a `KEY_GROUP` of address and week.

    One shuffle co-locates listings and pages, and is reused to aggregate positions and select each one's first
    run of the day. Skewed addresses are split by week, and their pages are never collected into a single row.
    """
    extra_cols = [
        name for name in addresses.columns if name not in ("address", "fetched_at")
    ]
    listings = addresses.select(
        col("address").alias("request_key"),
        "fetched_at",
        struct(*extra_cols).alias("listing"),
    )
    combined = union_all(filter_answered(utxo_requests), listings).withColumn(
        KEY_GROUP, weekly_key_group("request_key", "fetched_at")
    )
    run_listings = collect_set("listing").over(
        Window.partitionBy(KEY_GROUP, "fetched_at", "request_key")
    )
    pages = filter_answered(
        combined.repartition(KEY_GROUP).withColumn("listing", run_listings)
    )
    return extract_utxo_amounts(
        pages.select("*", inline("listing")), "response_id", KEY_GROUP, *extra_cols
    )


def exclude_debt_units(amounts: DataFrame) -> DataFrame:
    """Filter out the protocol's own `marker_unit`, if any, because borrowed assets are not collateral."""
    return amounts.filter("NOT unit <=> marker_unit")


def aggregate_position_amounts(
    amounts: DataFrame, combine: CombineMode = "sum", also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one `quantity` per position by summing its amounts or taking the first."""
    quantity_expr = {
        "sum": "sum(quantity)",
        "first": "min_by(quantity, struct(page, utxo_position, amount_position))",
    }[combine]
    return amounts.groupBy(*POSITION_KEY, *also_by).agg(
        expr(quantity_expr).alias("quantity"), F.min("response_id").alias("response_id")
    )


def with_run_quotes(
    positions: DataFrame, quotes: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Add each position's token `decimals` and its `price_usd` from the same run.

    Quotes are collected into one map of feed prices per run, so the lookup can usually be broadcast.
    """
    price_map = map_from_entries(collect_list(struct("feed_id", "price_usd"))).alias(
        "prices"
    )
    return (
        positions.join(broadcast(deduplicate_tokens_by_unit(tokens)), "unit", "left")
        .join(
            prepare_lookup(quotes.groupBy("fetched_at").agg(price_map)),
            "fetched_at",
            "left",
        )
        .select(
            *positions.columns,
            "decimals",
            try_element_at("prices", "feed_id").alias("price_usd"),
        )
    )


def native_quotes(positions: DataFrame, condition: Column) -> DataFrame:
    """For positions matching `condition`, use native decimals and null out the prices of non-native units."""
    return positions.withColumns(
        {
            "decimals": when(condition, NATIVE_DECIMALS).otherwise(col("decimals")),
            "price_usd": when(
                ~condition | (col("unit") == NATIVE_UNIT), col("price_usd")
            ),
        }
    )


def with_run_value(holdings: DataFrame, unit_quotes: DataFrame) -> DataFrame:
    """Add `priced` and `value_usd` using the quote from the same run. Holdings with no quote are valued at 0."""
    return _with_usd_value(holdings.join(unit_quotes, ["unit", "fetched_at"], "left"))


def value_positions(
    positions: DataFrame, unpriced: UnpricedPolicy = "face"
) -> DataFrame:
    """Compute `tvl_usd` and `priced` from the quotes added by `with_run_quotes`.

    An unpriced native coin is valued at 0. For other unpriced units, `unpriced="face"` uses the raw
    quantity as a placeholder USD value with `priced` set to false, and `"drop"` removes the row.
    """
    has_value = col("priced") | (col("unit") == NATIVE_UNIT)
    keep_condition = {"face": lit(True), "drop": has_value}[unpriced]
    tvl = when(has_value, col("value_usd")).otherwise(
        col("quantity").try_cast(USD_TYPE)
    )
    return (
        _with_usd_value(positions)
        .filter(keep_condition)
        .withColumn("tvl_usd", tvl)
        .drop("value_usd")
    )


def _with_usd_value(df: DataFrame) -> DataFrame:
    value = usd_value(col("quantity"), col("decimals"), col("price_usd"))
    return (
        df.withColumn("priced", isnotnull("price_usd"))
        .withColumn(
            "value_usd", when(col("priced"), value).otherwise(lit(0).cast(USD_TYPE))
        )
        .drop("decimals", "price_usd")
    )

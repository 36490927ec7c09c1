"""Lookups against the token configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tidebook.functions.names import NATIVE_SYMBOL, name_hex, policy_id, classify_unit
from tidebook.operators.keyed import first_per_key


def deduplicate_tokens_by_unit(tokens: DataFrame) -> DataFrame:
    """Return one token per on-chain unit, keeping the lowest `asset_id` when several share a unit."""
    deduplicated = first_per_key(
        tokens.filter("unit IS NOT NULL"), ["unit"], ["asset_id"]
    )
    return deduplicated.select("unit", "asset_symbol", "decimals", "feed_id")


def filter_tracked_prices(prices: DataFrame, tokens: DataFrame) -> DataFrame:
    """Keep prices whose feed is referenced by at least one token, without duplicating rows."""
    return prices.join(tokens.select("feed_id"), "feed_id", "left_semi")


def join_prices_to_tokens(prices: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join each price to every token that uses its feed, dropping untracked feeds."""
    return prices.join(tokens.select("feed_id", "asset_symbol", "unit"), "feed_id")


def resolve_unit_identities(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each distinct `unit` with its kind, policy id, hex name and warehouse symbol.

    If no token matches a non-native unit, the symbol falls back to the unit itself.
    """
    unit, kind = col("unit"), col("kind")
    units = df.select("unit").distinct().withColumn("kind", classify_unit(unit))
    return units.join(deduplicate_tokens_by_unit(tokens), "unit", "left").select(
        "unit",
        "kind",
        when(kind == "token", policy_id(unit)).alias("policy_id"),
        when(kind == "token", name_hex(unit)).alias("name_hex"),
        when(kind == "native", NATIVE_SYMBOL)
        .otherwise(coalesce("asset_symbol", "unit"))
        .alias("asset_symbol"),
    )

"""Usage statistics for placeholder assets, to help decide which units to configure as tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidebook.functions.names import classify_unit
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import read_asset_dimension
from tidebook.warehouse.history import read_history


def summarize_placeholder_usage(warehouse: Warehouse) -> DataFrame:
    """Return the kind, usage counts and date range of each unit in the TVL table with no configured token.

    These units count at face value, so holder counts indicate their importance while USD amounts do not.
    Holders are counted per protocol, so an address in two protocols counts twice.
    """
    placeholders = (
        read_asset_dimension(warehouse)
        .filter("decimals IS NULL AND unit IS NOT NULL")
        .select("asset_id", "unit")
    )
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    return (
        read_history(warehouse, "tvl_snapshots")
        .withColumns(dict.fromkeys(["first_day", "last_day"], col("snapshot_date")))
        .groupBy("asset_id", "protocol_id", "address")
        .agg(count("*").alias("facts"), *date_range_aggs)
        .groupBy("asset_id", "protocol_id")
        .agg(
            count("*").alias("holders"), F.sum("facts").alias("facts"), *date_range_aggs
        )
        .groupBy("asset_id")
        .agg(
            count("*").alias("protocols"),
            F.sum("holders").alias("holders"),
            F.sum("facts").alias("facts"),
            *date_range_aggs,
        )
        .join(placeholders, "asset_id")
        .withColumn("kind", classify_unit(col("unit")))
        .select(
            "unit", "kind", "protocols", "holders", "facts", "first_day", "last_day"
        )
    )

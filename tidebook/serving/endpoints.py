"""Response data for the dashboard's endpoints. A request with no matches returns no rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, lower, when

from tidebook.functions.dates import format_iso_timestamp
from tidebook.functions.names import OVERALL_ADDRESS, name_equals, name_matches
from tidebook.operators.keyed import first_per_key, filter_by_ids, top_per_key
from tidebook.operators.ranking import with_row_number


def get_tvl_history(
    snapshots: DataFrame, protocols: DataFrame, patterns: Iterable[str]
) -> DataFrame:
    """Return all TVL rows of the protocols matching each name pattern, numbered oldest first.

    Patterns are matched against the protocol table, so the facts are filtered by id during the scan.
    """
    name_col = col("protocol_name")
    match_exprs = [
        when(name_matches(name_col, pattern), pattern)
        for pattern in sorted(set(patterns))
    ]
    requests = protocols.select(
        "protocol_id",
        name_col,
        explode(array(*match_exprs).cast("array<string>")).alias("request"),
    ).filter("request IS NOT NULL")
    order_cols = ["observed_at", "snapshot_id", "protocol_name", "tvl_usd"]
    matched = filter_by_ids(snapshots, requests, "protocol_id").join(
        requests, "protocol_id"
    )
    return with_row_number(
        matched.select("request", *order_cols), ["request"], order_cols
    ).select(
        "request",
        "position",
        "protocol_name",
        format_iso_timestamp("observed_at").alias("timestamp_text"),
        col("tvl_usd").alias("tvl"),
    )


def write_tvl_records(history: DataFrame, path: str) -> None:
    """Write the TVL history to a new directory as JSON Lines, globally sorted in file name order."""
    ordered = history.orderBy("request", "position")
    ordered.selectExpr("request", "timestamp_text AS timestamp", "tvl").write.json(path)


def get_latest_per_protocol(snapshots: DataFrame) -> DataFrame:
    return first_per_key(
        snapshots, ["protocol_id"], [desc("observed_at"), "snapshot_id", "asset_id"]
    )


def get_latest_tvl(
    snapshots: DataFrame, protocols: DataFrame, pattern: str = "%"
) -> DataFrame:
    """Return the latest TVL row for each matching protocol, breaking timestamp ties by lowest id."""
    matched_protocols = protocols.filter(name_matches(col("protocol_name"), pattern))
    latest = get_latest_per_protocol(
        filter_by_ids(snapshots, matched_protocols, "protocol_id")
    )
    return latest.join(matched_protocols, "protocol_id").selectExpr(
        "protocol_name",
        "snapshot_id",
        "address",
        "tvl_usd AS tvl",
        "observed_at AS snapshot_time",
    )


def get_protocol_addresses(
    snapshots: DataFrame, protocols: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the first `limit` distinct addresses of each protocol, in code point order."""
    addresses = snapshots.filter(col("address") != OVERALL_ADDRESS).select(
        "protocol_id", "address"
    )
    top_addresses = top_per_key(
        addresses.distinct(), ["protocol_id"], ["address"], limit
    )
    return top_addresses.join(protocols, "protocol_id").select(
        "protocol_name", "position", "address"
    )


def get_latest_readings(
    readings: DataFrame, name: str | None = None, limit: int = 10
) -> DataFrame:
    """Return each protocol's latest readings across all metrics, optionally filtered by `name`. Case is ignored."""
    if name is not None:
        readings = readings.filter(name_equals(col("protocol_name"), name))
    latest = top_per_key(
        readings.withColumn("protocol", lower("protocol_name")),
        ["protocol"],
        [desc("collected_at"), "metric_name", "reading_id", "protocol_name"],
        limit,
    )
    return latest.select(
        "protocol",
        "position",
        col("metric_name").alias("metric"),
        col("metric_value").cast("double"),
        format_iso_timestamp("collected_at").alias("timestamp_text"),
    )


def risk_documents(latest_readings: DataFrame) -> DataFrame:
    """Serialize the result of `get_latest_readings` to one JSON `document` per protocol."""
    entry_expr = (
        "struct(metric, metric_value AS value, timestamp_text AS timestamp) AS entry"
    )
    return (
        latest_readings.groupBy("protocol")
        .agg(
            expr(
                f"sort_array(collect_list(struct(position, {entry_expr}))).entry AS metrics"
            )
        )
        .selectExpr("protocol", "to_json(struct(protocol, metrics)) AS document")
    )


def write_risk_documents(latest_readings: DataFrame, path: str) -> None:
    """Write one document per protocol to a new directory as JSON Lines."""
    risk_documents(latest_readings).select("document").write.text(path)

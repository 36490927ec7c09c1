"""Daily protocol totals and their breakdowns.

These are the only transformations that process row-level TVL data. Everything else in this package
works on one row per protocol and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lag, least, when

from tidebook.functions.amounts import USD_TYPE, exact_difference, safe_ratio
from tidebook.functions.dates import day_window
from tidebook.functions.names import OVERALL_ADDRESS, is_overall
from tidebook.operators.keyed import prepare_lookup
from tidebook.session import staged

PROTOCOL_DAY_KEY = ["protocol_id", "snapshot_date"]


def compute_daily_aggregates(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the sum and count of detail rows, the maximum overall value and `extra_aggs` per protocol and day."""
    is_overall_row = is_overall(col("address"))
    tvl = col("tvl_usd")
    return snapshots.groupBy(*PROTOCOL_DAY_KEY).agg(
        F.sum(when(~is_overall_row, tvl)).alias("detail_usd"),
        count_if(~is_overall_row).alias("detail_rows"),
        F.max(when(is_overall_row, tvl)).alias("overall_usd"),
        *extra_aggs,
    )


def compute_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Compute one `tvl_usd` total per protocol and day.

    Detail rows and the vendor's overall total measure the same value. To avoid double-counting,
    the overall total is used only when there are no detail rows.
    """
    return compute_totals_from_aggregates(compute_daily_aggregates(snapshots))


def compute_totals_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Derive daily totals from the output of `compute_daily_aggregates`."""
    return aggregates.selectExpr(
        *PROTOCOL_DAY_KEY,
        "if(detail_rows > 0, detail_usd, overall_usd) AS tvl_usd",
        "if(detail_rows > 0, 'detail', 'overall') AS basis",
        "detail_rows",
    )


def compute_asset_composition(snapshots: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute each asset's TVL per protocol and day, with its share of the protocol total and the asset total."""
    per_asset = staged(
        snapshots.filter(~is_overall(col("address")))
        .groupBy(*PROTOCOL_DAY_KEY, "asset_id")
        .agg(
            F.sum("tvl_usd").alias("tvl_usd"),
            count_distinct("address").alias("addresses"),
        )
    )
    # Assets per protocol are unbounded, so use a join. An asset's window has at most one row per protocol.
    protocol_totals = prepare_lookup(
        per_asset.groupBy(*PROTOCOL_DAY_KEY).agg(F.sum("tvl_usd").alias("protocol_usd"))
    )
    asset_total = F.sum("tvl_usd").over(Window.partitionBy("asset_id", "snapshot_date"))
    return (
        per_asset.join(protocol_totals, list(PROTOCOL_DAY_KEY))
        .join(tokens, "asset_id", "left")
        .select(
            *PROTOCOL_DAY_KEY,
            "asset_id",
            "asset_symbol",
            "tvl_usd",
            "addresses",
            safe_ratio(col("tvl_usd"), col("protocol_usd")).alias("share_of_protocol"),
            safe_ratio(col("tvl_usd"), asset_total).alias("share_of_asset"),
        )
    )


def compute_change_breakdown(snapshots: DataFrame) -> DataFrame:
    """Break down each daily TVL change by addresses that opened, closed, grew or shrank.

    Each address is compared with its own previous snapshot, and the results are pre-aggregated before
    checking whether that snapshot fell on the protocol's previous date. Opened and closed amounts are
    the two days' totals minus the addresses present on both, which avoids a self-join across days.
    """
    address_window = Window.partitionBy("protocol_id", "address").orderBy(
        "snapshot_date"
    )
    current_value = col("value")
    previous_value = col("value_before")
    partial_sums = (
        snapshots.filter(col("address") != OVERALL_ADDRESS)
        .groupBy(*PROTOCOL_DAY_KEY, "address")
        .agg(F.sum("tvl_usd").alias("value"))
        .withColumns(
            {
                "last_seen": lag("snapshot_date").over(address_window),
                "value_before": lag("value").over(address_window),
            }
        )
        .groupBy(*PROTOCOL_DAY_KEY, "last_seen")
        .agg(
            F.sum(current_value).alias("value"),
            F.sum(previous_value).alias("value_before"),
            F.sum(least(current_value, previous_value)).alias("unmoved"),
        )
    )

    def sum_over_retained_addresses(name: str) -> Column:
        sum_sql = f"sum({name}) FILTER (WHERE last_seen = previous_date)"
        return expr(f"coalesce({sum_sql}, CAST(0 AS {USD_TYPE})) AS {name}")

    prior_days_window = day_window(
        ["protocol_id"], "snapshot_date", Window.unboundedPreceding, -1
    )
    daily_sums = (
        partial_sums.withColumn(
            "previous_date", F.max("snapshot_date").over(prior_days_window)
        )
        .groupBy(*PROTOCOL_DAY_KEY, "previous_date")
        .agg(
            F.sum(current_value).alias("total"),
            *map(sum_over_retained_addresses, ("value", "value_before", "unmoved")),
        )
        .withColumn(
            "total_before",
            lag("total").over(
                Window.partitionBy("protocol_id").orderBy("snapshot_date")
            ),
        )
    )
    delta_operands = {
        "opened_usd": ("total", "value"),
        "closed_usd": ("total_before", "value_before"),
        "grown_usd": ("value", "unmoved"),
        "shrunk_usd": ("value_before", "unmoved"),
        "net_usd": ("total", "total_before"),
    }
    return daily_sums.filter("previous_date IS NOT NULL").select(
        *PROTOCOL_DAY_KEY,
        "previous_date",
        *(
            exact_difference(col(left), col(right)).alias(name)
            for name, (left, right) in delta_operands.items()
        ),
    )

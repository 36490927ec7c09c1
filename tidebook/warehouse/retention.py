"""Retention policies for warehouse tables.

A row expires if its date is strictly before the as-of date minus the retention period. A period of
zero or fewer days disables retention.

Expired rows are logically deleted immediately. Their files are removed only if the same run wrote them; the rest
stay on disk until an operator deletes the table's `retired_folders`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, date_sub, expr, lit

from tidebook.functions.amounts import PRICE_TYPE
from tidebook.functions.dates import date_key, time_id, to_utc_date
from tidebook.session import checkpointed, staged
from tidebook.warehouse.schema import (
    MONTH_PARTITION_COLUMNS,
    DIM_PROTOCOL,
    FACT_TVL,
    RAW_PRICES,
    TableSpec,
)
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.table import Table
from tidebook.warehouse.writes import compute_batch_stats, upsert_last_wins

# One closing price per feed and day, including untracked feeds. Retained after the raw log expires.
FEED_CLOSES = TableSpec(
    "feed_closes",
    {
        "feed_id": "string",
        "time_id": "int",
        "price_usd": PRICE_TYPE,
        "observed_at": "timestamp",
        "seq": "bigint",
        "month_id": "int",
    },
    key=("feed_id", "time_id"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

# Tracks which (day, write id) pairs of the raw log have already been rolled up into closing prices.
CLOSED_PIECES = TableSpec(
    "closed_pieces",
    {"time_id": "int", "write_id": "string"},
    key=("time_id", "write_id"),
)


def drop_expired_partitions(
    table: Table, as_of: datetime | date, days: int, *group_cols: str
) -> DataFrame:
    """Drop a table's expired partitions without rewriting any data.

    A monthly partition is dropped once all its days have expired. Returns `rows_deleted` grouped by
    period and `group_cols`.
    """
    if not table.spec.partition_by:
        raise ValueError(
            f"{table.spec.name} is not kept by day or month, so it has no retention."
        )
    cutoff = date_key(to_utc_date(as_of) - timedelta(days=days))
    if table.spec.partition_by == MONTH_PARTITION_COLUMNS:
        cutoff //= 100
    expired_periods = [
        period for period in table.periods() if days > 0 and period < cutoff
    ]
    deleted_counts_df = _count_deleted(
        table.read(expired_periods), table.spec.partition_by[0], *group_cols
    )
    if expired_periods:
        table.drop(expired_periods)
        table.remove_own_retired()
    return deleted_counts_df


def expire_protocol_rows(
    warehouse: Warehouse, table: Table, as_of: datetime | date, policy_df: DataFrame
) -> DataFrame:
    """Delete each protocol's expired rows, rewriting only the affected daily partitions.

    `policy_df` has `protocol_name` and `retention_days`. Protocols without a policy keep all
    their rows. Returns `rows_deleted` per `time_id` and `protocol_id`.
    """
    if not {"protocol_id", "time_id"} <= table.spec.columns.keys():
        raise ValueError(f"{table.spec.name} has no retention by protocol.")
    cutoff = time_id(date_sub(lit(to_utc_date(as_of)), F.max("retention_days")))
    cutoffs_df = staged(
        policy_df.select("protocol_name", "retention_days")
        .filter("retention_days > 0")
        .join(warehouse.read(DIM_PROTOCOL), "protocol_name")
        .groupBy("protocol_id")
        .agg(cutoff.alias("first_kept"))
    )
    latest_cutoff = cutoffs_df.agg(F.max("first_kept")).first()[0] or 0

    def read_by_expiry(days: list[int], expired: bool) -> DataFrame:
        joined_df = table.read(days).join(cutoffs_df, "protocol_id", "left")
        return joined_df.filter(
            expr("coalesce(time_id < first_kept, false)") == expired
        )

    base_version = table.version()
    candidate_days = [day for day in table.periods() if day < latest_cutoff]
    deleted_counts_df = _count_deleted(
        read_by_expiry(candidate_days, expired=True), "time_id", "protocol_id"
    )
    if affected_days := compute_batch_stats(deleted_counts_df, table.spec).periods:
        table.overwrite(
            read_by_expiry(affected_days, expired=False), affected_days, base_version
        )
        table.remove_own_retired()
    return deleted_counts_df


def expire_tvl_by_segment(
    warehouse: Warehouse,
    protocols: DataFrame,
    as_of: datetime | date,
    days_by_segment: Mapping[str, int],
) -> DataFrame:
    """Apply `expire_protocol_rows` to the TVL of `protocols`, using each segment's retention period."""
    retention_map = create_map(
        *(lit(item) for entry in days_by_segment.items() for item in entry)
    )
    policy_df = protocols.withColumn(
        "retention_days", retention_map[col("protocol_segment")]
    )
    return expire_protocol_rows(warehouse, warehouse.table(FACT_TVL), as_of, policy_df)


def trim_price_log(
    warehouse: Warehouse, as_of: datetime | date, days: int
) -> DataFrame:
    """Upsert every feed's daily closing price before dropping the raw log's expired partitions.

    Closing prices are computed only for days with new ticks since the last trim. Returns `rows_deleted` per
    `time_id` and `feed_id`.
    """
    price_log = warehouse.table(RAW_PRICES)
    processed_table = warehouse.table(CLOSED_PIECES)
    partition_writes = price_log.pieces()
    if changed_days := {
        day
        for day, _ in partition_writes
        - set(map(tuple, processed_table.read().collect()))
    }:
        ticks_df = price_log.read(changed_days).withColumn(
            "month_id", expr("time_id DIV 100")
        )
        upsert_last_wins(warehouse.table(FEED_CLOSES), ticks_df)
        processed_writes = pa.Table.from_pylist(
            [dict(zip(CLOSED_PIECES.columns, pair)) for pair in partition_writes]
        )
        processed_table.overwrite(warehouse.spark.createDataFrame(processed_writes))
    return drop_expired_partitions(price_log, as_of, days, "feed_id")


def _count_deleted(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per group eagerly, because they may be deleted before the caller reads the result."""
    return checkpointed(rows.groupBy(*group_cols).agg(count("*").alias("rows_deleted")))

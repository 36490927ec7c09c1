"""Streaming jobs for price responses and price ticks."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window

from tidebook.functions.amounts import PRICE_TYPE
from tidebook.functions.dates import month_id, utc_day
from tidebook.plans.prices import quotes_to_ticks, upsert_daily_prices
from tidebook.risk.alerts import find_price_breaches
from tidebook.session import checkpointed
from tidebook.sources.inputs import INPUT_SCHEMAS
from tidebook.sources.responses import (
    PRICES,
    filter_answered,
    decode_requests,
    extract_price_quotes,
)
from tidebook.sources.tokens import filter_tracked_prices
from tidebook.streaming.runner import StreamJob
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.history import import_ticks
from tidebook.warehouse.schema import MONTH_PARTITION_COLUMNS, TableSpec
from tidebook.warehouse.writes import compute_batch_stats, insert_first_wins

# Runs already processed into the raw log, including those whose response had no quotes.
LOGGED_RUNS = TableSpec(
    "logged_price_runs",
    {"fetched_at": "timestamp", "response_id": "bigint", "month_id": "int"},
    key=("fetched_at",),
    partition_by=MONTH_PARTITION_COLUMNS,
)

PRICE_ALERTS = TableSpec(
    "price_alerts",
    {
        "rule_id": "bigint",
        "alert_date": "date",
        "tick_id": "bigint",
        "price_usd": PRICE_TYPE,
        "observed_at": "timestamp",
        "month_id": "int",
    },
    key=("rule_id", "alert_date"),
    partition_by=MONTH_PARTITION_COLUMNS,
)


def daily_price(
    warehouse: Warehouse, tokens: DataFrame, lateness: str = "2 days"
) -> StreamJob:
    """Build a job that upserts each token's latest price per day.

    The state is one row per tracked feed and open daily window, so a few partitions are enough. Ticks more
    than `lateness` behind the latest event time stay in the inbox for `backfill_daily_prices`.
    """
    seed_dimensions(warehouse, tokens=tokens)

    def get_latest_daily_ticks(ticks: DataFrame) -> DataFrame:
        return (
            filter_tracked_prices(ticks, tokens)
            .withWatermark("observed_at", lateness)
            .groupBy("feed_id", window("observed_at", "1 day"))
            .agg(F.max(struct("observed_at", "tick_id", "price_usd")).alias("latest"))
            .select("feed_id", "latest.*")
        )

    def store_batch(updates: DataFrame) -> None:
        # Evaluating the batch commits the streaming state, so materialize it once and in full.
        upsert_daily_prices(warehouse, checkpointed(updates), tokens)

    return StreamJob(
        "daily_price",
        "price_ticks",
        warehouse,
        get_latest_daily_ticks,
        store_batch,
        "update",
        state_partitions=4,
    )


def backfill_daily_prices(
    warehouse: Warehouse, tokens: DataFrame, inbox: str, since: datetime | None = None
) -> None:
    """Batch-upsert daily prices from the inbox's ticks at or after `since`, including late arrivals."""
    ticks = warehouse.spark.read.schema(INPUT_SCHEMAS["price_ticks"]).parquet(inbox)
    if since is not None:
        ticks = ticks.filter(col("observed_at") >= since)
    upsert_daily_prices(warehouse, ticks, tokens)


def raw_price_log(warehouse: Warehouse, tokens: DataFrame) -> StreamJob:
    """Build a job that appends tracked quotes from each run's first valid response to the raw log exactly once."""
    logged_runs = warehouse.table(LOGGED_RUNS)

    def store_batch(responses: DataFrame) -> None:
        valid_responses = filter_answered(decode_requests(responses, PRICES))
        valid_responses = checkpointed(
            valid_responses.withColumn("month_id", month_id(utc_day("fetched_at")))
        )
        if months := compute_batch_stats(valid_responses, LOGGED_RUNS).periods:
            new_runs = valid_responses.join(
                logged_runs.read(months), "fetched_at", "left_anti"
            )
            # Write the raw log first: it skips existing ticks, so a failure between the writes loses no data.
            import_ticks(
                warehouse,
                quotes_to_ticks(
                    filter_tracked_prices(extract_price_quotes(new_runs), tokens)
                ),
            )
            logged_runs.append(new_runs)

    def filter_price_responses(responses: DataFrame) -> DataFrame:
        return responses.filter(col("source_name") == PRICES.name)

    return StreamJob(
        "raw_price_log", "api_responses", warehouse, filter_price_responses, store_batch
    )


def price_alerts(warehouse: Warehouse, rules: DataFrame) -> StreamJob:
    """Build a job that logs the first breach to arrive per price rule and day. Alerts are never updated."""

    def find_breaches(ticks: DataFrame) -> DataFrame:
        return find_price_breaches(ticks, rules).withColumn(
            "month_id", month_id("alert_date")
        )

    store_batch = partial(
        insert_first_wins, warehouse.table(PRICE_ALERTS), order=["tick_id"]
    )
    return StreamJob(
        "price_alerts", "price_ticks", warehouse, find_breaches, store_batch
    )

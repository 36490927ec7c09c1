"""Streaming failure monitor for the collectors' API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidebook.functions.dates import HOUR_SECONDS, month_id, utc_day
from tidebook.sources.responses import HTTP_OK
from tidebook.streaming.runner import StreamJob
from tidebook.warehouse import Warehouse
from tidebook.warehouse.schema import MONTH_PARTITION_COLUMNS, TableSpec
from tidebook.warehouse.writes import upsert_by_key

HTTP_RATE_LIMITED = 429
HTTP_TIMEOUT = 504
SLIDE_SECONDS = 15 * 60
ALERT_PERCENT = 5

_COUNT_CONDITIONS = {
    "responses": "true",
    "failures": f"status <> {HTTP_OK}",
    "rate_limited": f"status = {HTTP_RATE_LIMITED}",
    "timeouts": f"status = {HTTP_TIMEOUT}",
}

FAILURE_PERIODS = TableSpec(
    "failure_periods",
    {
        "source_name": "string",
        "period_start": "timestamp",
        **dict.fromkeys(_COUNT_CONDITIONS, "bigint"),
        "is_alert": "boolean",
        "month_id": "int",
    },
    key=("source_name", "period_start"),
    partition_by=MONTH_PARTITION_COLUMNS,
)


def failure_monitor(
    warehouse: Warehouse, state_partitions: int | None = None
) -> StreamJob:
    """Build a job that counts calls and failures per source and one-hour sliding window, flagging high failure rates.

    The state store keeps the counts and the response ids already seen, so a batch touches only its own ids
    and windows. Arbitrarily late calls are still counted, so ids are never evicted from state.
    """

    def store_batch(window_counts: DataFrame) -> None:
        updates = window_counts.withColumn(
            "month_id", month_id(utc_day("period_start"))
        )
        upsert_by_key(warehouse.table(FAILURE_PERIODS), updates)

    return StreamJob(
        "failure_monitor",
        "api_responses",
        warehouse,
        sliding_counts,
        store_batch,
        "update",
        state_partitions,
    )


def sliding_counts(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by id and aggregate counts per source and one-hour sliding window."""
    calls = responses.select("response_id", "source_name", "fetched_at", "status")
    window = F.window(
        "fetched_at", f"{HOUR_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    return (
        calls.dropDuplicates(["response_id"])
        .groupBy("source_name", window["start"].alias("period_start"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        .withColumn("is_alert", expr(f"failures * 100 > responses * {ALERT_PERCENT}"))
    )

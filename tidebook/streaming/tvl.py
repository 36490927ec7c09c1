"""Streaming jobs for TVL observations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    date_add,
    expr,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidebook.functions.amounts import USD_TYPE, exact_difference
from tidebook.functions.dates import (
    DAY_SECONDS,
    time_id_to_date,
    start_of_day,
    month_id,
    time_id,
    utc_day,
)
from tidebook.functions.names import OVERALL_ADDRESS
from tidebook.operators.keyed import last_per_key, union_all
from tidebook.plans.observations import merge_observations
from tidebook.session import register_module_by_value, staged_with
from tidebook.sources.inputs import INPUT_SCHEMAS
from tidebook.streaming.runner import StreamJob
from tidebook.warehouse import Warehouse
from tidebook.warehouse.schema import MONTH_PARTITION_COLUMNS, TableSpec
from tidebook.warehouse.writes import upsert_by_key

register_module_by_value(__name__)

_POSITION_DAY_KEY = ["protocol_name", "time_id", "asset_symbol", "address"]
# Hash each day's positions into this many state store entries, since each entry costs one state function call.
# Changing this value breaks existing checkpoints.
_BUCKETS_PER_DAY = 256
_BUCKET_KEY = ["time_id", "bucket"]
_POSITION_SCHEMA = {"protocol_name": "string", "holding": "string"}
# The state holds each position's latest reading. The value is serialized as a string to preserve decimal precision.
_READING_SCHEMA = {
    "observed_micros": "bigint",
    "observation_id": "bigint",
    "value": "string",
}
_CHANGE_SCHEMA = {
    "protocol_name": "string",
    "time_id": "int",
    **_READING_SCHEMA,
    "replaced": "string",
}

# Each total includes all micro-batches up to and including its `batch_id`.
CURRENT_TVL = TableSpec(
    "current_tvl",
    {
        "protocol_name": "string",
        "snapshot_date": "date",
        "tvl_usd": USD_TYPE,
        "positions": "bigint",
        "updated_at": "timestamp",
        "batch_id": "bigint",
        "month_id": "int",
    },
    key=("protocol_name", "snapshot_date"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

# Single-row table holding the latest day whose totals the stream no longer updates.
LAST_CLOSED_DAY = TableSpec(
    "current_tvl_closed", {"snapshot_date": "date"}, key=("snapshot_date",)
)


def snapshot_ingest(warehouse: Warehouse) -> StreamJob:
    """Store the first observation to arrive for each key and day in the TVL table."""
    write_batch = partial(merge_observations, warehouse, order=["seq"])
    return StreamJob(
        "snapshot_ingest", "tvl_observations", warehouse, lambda df: df, write_batch
    )


def current_tvl(
    warehouse: Warehouse,
    state_partitions: int | None = None,
    open_days: int | None = None,
) -> StreamJob:
    """Maintain each protocol's daily total as the sum of its positions' latest readings.

    Positions are kept in the state store, in hash buckets per day. The stateful operator emits the old and new value
    of each position that a micro-batch changes. The deltas are added to the stored totals, so no batch has to scan a
    positions table. By default, arbitrarily late readings are accepted and state never expires.

    With `open_days`, state is retained for only that many days, counting back from the latest reading's day. Earlier
    days are closed: their state is evicted, and their late readings stay in the inbox for `backfill_current_tvl`.
    State expiry cannot be enabled or disabled after the job's first run.
    """
    if open_days is None and warehouse.table(LAST_CLOSED_DAY).version().folders:
        raise ValueError(
            "This stream has closed days, so it needs a number of open days."
        )
    if open_days is not None and open_days < 1:
        raise ValueError("At least one day must stay open.")
    return StreamJob(
        "current_tvl",
        "tvl_observations",
        warehouse,
        partial(_compute_position_changes, open_days=open_days),
        partial(_apply_deltas, warehouse, open_days=open_days),
        output_mode="update",
        state_partitions=state_partitions,
        numbered_batches=True,
    )


def backfill_current_tvl(
    warehouse: Warehouse, inbox: str, since: date | None = None
) -> None:
    """Recompute the totals of closed days from `since` onward. The inbox must still hold all their readings.

    The stream updates only open days and the backfill only closed ones, so no reading is double-counted, whichever
    runs first. Month partitions with no changed totals are not rewritten.
    """
    if (last_closed_day := _read_last_closed_day(warehouse)) is None:
        return
    table = warehouse.table(CURRENT_TVL)
    read_version = table.version()
    existing = table.read()
    key_columns = list(CURRENT_TVL.key)
    observations = warehouse.spark.read.schema(
        INPUT_SCHEMAS["tvl_observations"]
    ).parquet(inbox)
    closed_rows = observations.where(
        col("observed_at") < start_of_day(date_add(lit(last_closed_day), 1))
    )
    if since is not None:
        closed_rows = closed_rows.where(col("observed_at") >= start_of_day(lit(since)))
    totals = (
        last_per_key(
            _extract_position_readings(closed_rows),
            _POSITION_DAY_KEY,
            ["observed_at", "observation_id"],
        )
        .groupBy("protocol_name", time_id_to_date().alias("snapshot_date"))
        .agg(
            *map(
                expr,
                [
                    "sum(tvl_usd) AS tvl_usd",
                    "count(*) AS positions",
                    "max(observed_at) AS updated_at",
                ],
            )
        )
    )
    # Preserve each total's batch id, which the stream uses to detect a batch replayed after a restart.
    updates = totals.join(existing, totals.columns, "left_anti").join(
        existing.select(*key_columns, "batch_id"), key_columns, "left"
    )
    upsert_by_key(
        table,
        updates.fillna({"batch_id": -1}).withColumn(
            "month_id", month_id("snapshot_date")
        ),
        read_version,
    )


def _extract_position_readings(observations: DataFrame) -> DataFrame:
    readings = observations.dropna(subset=["protocol_name", "tvl_usd"]).where(
        col("address") != OVERALL_ADDRESS
    )
    return readings.withColumn("time_id", time_id(utc_day("observed_at")))


def _compute_position_changes(
    observations: DataFrame, open_days: int | None
) -> DataFrame:
    """Emit the new (`value`) and old (`replaced`) value of each position and day whose latest reading changes."""
    state_columns = {
        "bucket": pmod(
            F.hash("protocol_name", "asset_symbol", "address"), lit(_BUCKETS_PER_DAY)
        ),
        "holding": to_json(array("asset_symbol", "address")),
        "observed_micros": unix_micros("observed_at"),
        "value": col("tvl_usd").cast("string"),
    }
    readings = (
        _extract_position_readings(observations)
        .withColumns(state_columns)
        .select(*_BUCKET_KEY, *_POSITION_SCHEMA, *_READING_SCHEMA)
    )
    deduped = readings.mapInArrow(_deduplicate_arrow_batches, readings.schema)
    timeout = GroupStateTimeout.NoTimeout
    if open_days:
        # All readings of a day share one event time, so the watermark closes the whole day at once.
        deduped = deduped.withColumn(
            "day_start", start_of_day(time_id_to_date())
        ).withWatermark("day_start", f"{open_days} days")
        timeout = GroupStateTimeout.EventTimeTimeout
    update_state = _update_open_bucket_state if open_days else _update_bucket_state
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _CHANGE_SCHEMA.items()
    )
    state_schema = ", ".join(
        f"{name} array<{dtype}>"
        for name, dtype in (_POSITION_SCHEMA | _READING_SCHEMA).items()
    )
    return deduped.groupBy(*_BUCKET_KEY).applyInPandasWithState(
        update_state, output_schema, state_schema, "update", timeout
    )


def _deduplicate_arrow_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest reading per position and day within each Arrow batch.

    This reduces shuffle volume for hot keys, since a stream cannot aggregate before its stateful operator.
    """
    for batch in batches:
        sorted_table = pa.table(batch).sort_by(
            [(name, "ascending") for name in _READING_SCHEMA]
        )
        grouped = sorted_table.group_by(
            [*_BUCKET_KEY, *_POSITION_SCHEMA], use_threads=False
        )
        latest = grouped.aggregate([(name, "last") for name in _READING_SCHEMA])
        renamed = latest.rename_columns(
            {f"{name}_last": name for name in _READING_SCHEMA}
        )
        yield from renamed.select(batch.schema.names).to_batches()


def _update_bucket_state(
    bucket: tuple, readings: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state and emit its changes. The state holds one array per position and reading column."""
    incoming = {}
    for pdf in readings:
        for position, reading in _iter_position_readings(
            [pdf[name].tolist() for name in _POSITION_SCHEMA | _READING_SCHEMA]
        ):
            incoming[position] = max(reading, incoming.get(position, reading))

    state_by_position = dict(_iter_position_readings(state.getOption or ()))
    changes = []
    for position, latest in incoming.items():
        previous = state_by_position.get(position)
        if previous is None or latest[:2] > previous[:2]:
            state_by_position[position] = latest
            changes.append((position[0], bucket[0], *latest, previous and previous[-1]))
    if changes:
        state.update((*zip(*state_by_position), *zip(*state_by_position.values())))
        yield pd.DataFrame(changes, columns=list(_CHANGE_SCHEMA), dtype=object)


def _iter_position_readings(
    columns: Sequence[Sequence],
) -> Iterator[tuple[tuple, tuple]]:
    return zip(
        zip(*columns[: len(_POSITION_SCHEMA)]), zip(*columns[len(_POSITION_SCHEMA) :])
    )


def _update_open_bucket_state(
    bucket: tuple, readings: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state if its day is still open, otherwise evict it.

    Spark filters late rows using the previous batch's watermark, so rows for a newly closed day must be dropped here.
    """
    day_start_ms = (
        (date.fromisoformat(f"{bucket[0]:08}") - date(1970, 1, 1)).days
        * DAY_SECONDS
        * 1000
    )
    if day_start_ms <= state.getCurrentWatermarkMs():
        state.remove()
        return
    yield from _update_bucket_state(bucket, readings, state)
    state.setTimeoutTimestamp(day_start_ms - 1)


def _apply_deltas(
    warehouse: Warehouse, changes: DataFrame, open_days: int | None
) -> None:
    """Add a micro-batch's deltas to the totals, unless they were already committed before a restart."""
    table = warehouse.table(CURRENT_TVL)
    read_version = table.version()
    key_columns = list(CURRENT_TVL.key)
    new_sum, old_sum = (
        F.sum(expr(f"CAST(coalesce({name}, '0') AS {USD_TYPE})"))
        for name in ("value", "replaced")
    )
    deltas, batch_stats = staged_with(
        changes.groupBy(
            "protocol_name", time_id_to_date().alias("snapshot_date"), "batch_id"
        ).agg(
            exact_difference(new_sum, old_sum).alias("tvl_usd"),
            count_if(isnull("replaced")).alias("positions"),
            timestamp_micros(F.max("observed_micros")).alias("updated_at"),
        ),
        months=collect_set(month_id("snapshot_date")),
        batch_id=F.max("batch_id"),
        newest=F.max(col("snapshot_date").cast("string")),
    )
    existing = table.read(batch_stats.months)
    last_batch_id = existing.agg(F.max("batch_id")).first()[0]
    if last_batch_id is not None and last_batch_id > batch_stats.batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream's checkpoint. Restore or recreate both together."
        )
    if last_batch_id != batch_stats.batch_id:
        sum_exprs = [F.sum(name).alias(name) for name in ("tvl_usd", "positions")]
        max_exprs = [F.max(name).alias(name) for name in ("updated_at", "batch_id")]
        totals = (
            union_all(existing, deltas)
            .groupBy(*key_columns)
            .agg(*sum_exprs, *max_exprs)
        )
        table.overwrite(
            totals.withColumn("month_id", month_id("snapshot_date")),
            batch_stats.months,
            read_version,
        )
    if open_days and batch_stats.newest:
        _advance_last_closed_day(
            warehouse,
            date.fromisoformat(batch_stats.newest) - timedelta(days=open_days),
        )


def _read_last_closed_day(warehouse: Warehouse) -> date | None:
    row = warehouse.read(LAST_CLOSED_DAY).first()
    return row and row.snapshot_date


def _advance_last_closed_day(warehouse: Warehouse, day: date) -> None:
    if day > (_read_last_closed_day(warehouse) or date.min):
        warehouse.table(LAST_CLOSED_DAY).overwrite(
            warehouse.spark.range(1).select(lit(day).alias("snapshot_date"))
        )

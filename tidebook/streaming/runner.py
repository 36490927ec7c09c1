"""Run streaming jobs against an inbox directory of incoming Parquet files."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tidebook.session import new_scratch_path, staging_scope
from tidebook.sources.inputs import INPUT_SCHEMAS
from tidebook.warehouse import Warehouse
from tidebook.warehouse.table import WriteConflict

# A partition is compacted once more than this many batches have appended to it.
MAX_PIECES = 32
MAX_ATTEMPTS = 5
REPLAY_BATCHES = 3

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies `transform` to an input stream and calls `store` on each output micro-batch.

    `state_partitions` sets the number of state store partitions and defaults to the session's shuffle partitions.
    It is fixed when the job first runs. If `store` is not inherently idempotent, set `numbered_batches` to add
    a `batch_id` column, which stays the same when a batch is reprocessed after a restart.
    """

    name: str
    input_table: str
    warehouse: Warehouse
    transform: Callable[[DataFrame], DataFrame]
    store: Callable[[DataFrame], object]
    output_mode: str = "append"
    state_partitions: int | None = None
    numbered_batches: bool = False

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint location, stored alongside the tables it writes."""
        return f"{self.warehouse.location}/_streams/{self.name}"


def start(
    job: StreamJob,
    inbox: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume a job. Without a trigger `interval`, it stops after processing all available files."""
    spark = job.warehouse.spark
    reader = spark.readStream.schema(INPUT_SCHEMAS[job.input_table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        job.transform(reader.parquet(inbox))
        .writeStream.outputMode(job.output_mode)
        .option("checkpointLocation", job.checkpoint)
        .foreachBatch(
            lambda batch, batch_id: _store_batch(
                job, _rebind_to_session(spark, batch), batch_id
            )
        )
        .trigger(**trigger)
    )
    with _override_state_partitions(spark, job.state_partitions):
        return writer.start()


def run_available_now(
    job: StreamJob, inbox: str, files_per_batch: int | None = None
) -> None:
    """Process all files that arrived since the job last ran, blocking until the output is written."""
    start(job, inbox, files_per_batch=files_per_batch).awaitTermination()


def replay(job: StreamJob, history: DataFrame, batches: int = REPLAY_BATCHES) -> str:
    """Replay historical data through a job in arrival order and return the inbox path.

    The history is split into ranges of its first column, the arrival id. Each range is written by
    many tasks and is fully processed before the next is written, so files are not consumed out of order.
    """
    arrival_id = col(history.columns[0])
    fractions = [batch / batches for batch in range(1, batches + 1)]
    upper_bounds = (
        history.agg(percentile_approx(arrival_id, fractions)).first()[0] or []
    )
    inbox = new_scratch_path(job.warehouse.spark, f"{job.name}-inbox")
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(upper_bounds[:-1])), None]
    ):
        batch_df = (
            history if lower_bound is None else history.filter(arrival_id > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(arrival_id <= upper_bound)
        )
        batch_df.write.mode("append").parquet(inbox)
        run_available_now(job, inbox)
    return inbox


def _store_batch(job: StreamJob, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch, retrying on write conflicts, which can occur because jobs share dimension tables."""
    if job.numbered_batches:
        batch = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            # Run table maintenance first so readers of the previous version get a full trigger interval to finish.
            job.warehouse.tidy(MAX_PIECES)
            with staging_scope(job.warehouse.spark):
                job.store(batch)
            return
        except WriteConflict:
            if attempt == MAX_ATTEMPTS:
                raise


@contextmanager
def _override_state_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count, which a stream reads at startup to partition its state."""
    conf_key = "spark.sql.shuffle.partitions"
    with _start_lock:
        original_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, partitions or original_value)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_value)


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a micro-batch to `spark`, since a stateful stream's session disables adaptive query execution."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    rebound_df = spark.table(f"global_temp.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return rebound_df

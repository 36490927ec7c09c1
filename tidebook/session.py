"""Spark session setup and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from tidebook.folders import HadoopFolder

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, microsecond timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Store streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Addresses and units make up most of the data, and Spark's default codec compresses them poorly.
PARQUET_CODEC = "zstd"

# With one open file per output partition, a task can skip sorting its rows before a partitioned write.
_MAX_OPEN_FILES = 32

_checkpoint_dir_lock = threading.Lock()
_settings_lock = threading.Lock()
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def build_session(
    app_name: str = "tidebook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return apply_runtime_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings, except those set explicitly at session startup.

    They do not affect results, but should also be applied to externally created sessions that process large data.
    """
    startup_conf = spark.sparkContext.getConf()
    for name, value in RUNTIME_SETTINGS.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings. If threads overlap, the last to exit restores the original values."""
    with _settings_lock:
        for name, value in settings.items():
            _overrides.setdefault((spark, name), []).append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                previous_value = _overrides[spark, name].pop()
                if not _overrides[spark, name]:
                    del _overrides[spark, name]
                if previous_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tidebook-"))
    return f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/tidebook-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, preserving the partitioning.

    Inside a `staging_scope`, the checkpoint is deleted when the scope exits.
    """
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scope_paths := _staged_in_scope.get()) is not None:
        scope_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def staged(rows: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table on shared storage.

    Unlike a checkpoint, this provides column pruning, predicate pushdown and accurate size statistics,
    so Spark broadcasts the result only if its measured size is small. The table is deleted when the
    enclosing `staging_scope` exits, or at application exit if there is none.

    `split_by` lists low-cardinality columns, such as flags, to partition the table by. Readers that
    filter on them benefit from partition pruning.
    """
    return _stage(_in_cloned_session(rows) if split_by else rows, split_by)


def staged_with(
    rows: DataFrame, split_by: Sequence[str] = (), /, **measures: Column
) -> tuple[DataFrame, Row]:
    """Like `staged`, but also return aggregate metrics observed during the write, avoiding an extra scan."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    staged_df = _stage(
        _in_cloned_session(rows).observe(observation, *metric_exprs), split_by
    )
    return staged_df, Row(**observation.get)


def _stage(rows: DataFrame, split_by: Sequence[str]) -> DataFrame:
    spark = rows.sparkSession
    staging_dir = HadoopFolder(spark, new_scratch_path(spark, "staged"))
    rows.write.parquet(
        staging_dir.path, partitionBy=list(split_by) or None, compression=PARQUET_CODEC
    )
    if (scope_paths := _staged_in_scope.get()) is None:
        staging_dir.remove_at_exit()
    else:
        scope_paths.append(staging_dir.path)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir.path)
    return staged_df.select(*rows.columns) if split_by else staged_df


def _in_cloned_session(rows: DataFrame) -> DataFrame:
    """Rebind `rows` to a clone of its session, whose settings do not affect other writes.

    In Spark 4.1, a session that has used an observation cannot be serialized, which breaks its MLlib models.
    """
    spark = rows.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(cloned_session, rows._jdf.logicalPlan()), spark)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staged tables and checkpoints created in the block. Required for long-running streams."""
    paths: list[str] = []
    token = _staged_in_scope.set(paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in paths:
            parent, _, name = path.rpartition("/")
            HadoopFolder(spark, parent).remove(name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Keyed writes. All are idempotent, so an interrupted job recovers by rerunning.

Only the partitions that the incoming rows belong to are read or rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, sha2, struct, to_json

from tidebook.functions.dates import date_key, month_id, on_days, utc_day
from tidebook.operators.keyed import (
    BROADCAST_ROW_LIMIT,
    first_per_key,
    join_null_safe,
    last_per_key,
    sort_prefix,
    union_all,
    with_bloom_filter_flag,
)
from tidebook.session import checkpointed
from tidebook.warehouse.key_index import bucketed_keys, key_text
from tidebook.warehouse.schema import QUARANTINE, TableSpec
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.table import Table, TableVersion

OBSERVATION_ORDER = ("observed_at", "seq")
EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
# The key index needs a file per day and bucket, which pays off only if the stored partitions are much larger than a batch.
LOAD_JOIN_RATIO = 4
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class BatchStats:
    """An upper bound on a batch's row count, and the periods it covers (None for an unpartitioned table).

    The write functions compute this themselves, but callers can supply it to avoid an extra pass. `among` is a
    predicate used to prune the scan; it must hold for every stored row that shares a key with the batch.
    """

    rows: int
    periods: Collection[int] | None
    among: Column | None = None

    def stored_in(self, table: Table) -> DataFrame:
        stored_df = table.read(self.periods)
        return stored_df if self.among is None else stored_df.filter(self.among)

    @property
    def writing_tasks(self) -> int:
        """Task count for a small batch, whose many small files size-based rebalancing would assign to one task."""
        return (
            len(self.periods or ()) // _FILES_PER_TASK
            if self.rows <= BROADCAST_ROW_LIMIT
            else 0
        )


def compute_batch_stats(rows: DataFrame, spec: TableSpec) -> BatchStats:
    if not spec.partition_by:
        return BatchStats(rows.count(), None)
    counts = dict(rows.groupBy(spec.partition_by[0]).count().collect())
    return BatchStats(sum(counts.values()), sorted(counts))


def insert_missing(
    table: Table,
    rows: DataFrame,
    extent: BatchStats | None = None,
    key: Sequence[str] | None = None,
    bulk: bool = False,
    join_ratio: int = 0,
) -> str:
    """Append the rows whose key is not yet in the table. Key comparison is null-safe.

    A small batch's keys are broadcast. A large batch, or any `bulk` batch, is anti-joined against the table's bucketed
    key index. Without `bulk`, a large batch whose partitions hold at most `join_ratio` stored rows per incoming row is
    joined against them directly; only then is the stored side shuffled. Returns the batch id.
    """
    key = key or table.spec.key
    base_version = table.version()
    if not base_version.folders and not extent:
        return table.append(rows, base_version)
    rows, extent = _ensure_batch_stats(rows, table.spec, extent)
    if extent.periods is not None and set(extent.periods).isdisjoint(table.periods()):
        return table.append(rows, base_version, extent.writing_tasks)
    if extent.periods and (bulk or extent.rows > BROADCAST_ROW_LIMIT):
        if (
            join_ratio
            and not bulk
            and (stored_df := extent.stored_in(table)).count()
            <= join_ratio * extent.rows
        ):
            return table.append(
                _anti_join_stored(table.spec, rows, stored_df, key), base_version
            )
        with bucketed_keys(table, extent.periods, key) as stored_keys_df:
            keyed_df = rows.withColumn("key_text", key_text(table.spec, key))
            return table.append(
                keyed_df.join(stored_keys_df, "key_text", "left_anti"), base_version
            )
    stored_keys_df = _read_candidate_matches(table, rows, extent, key).select(*key)
    return table.append(
        join_null_safe(rows, stored_keys_df, key, "left_anti"),
        base_version,
        extent.writing_tasks,
    )


def insert_first_wins(
    table: Table,
    rows: DataFrame,
    extent: BatchStats | None = None,
    order: Sequence[str] = OBSERVATION_ORDER,
) -> None:
    """Insert the earliest row by `order` for each new key, leaving stored rows unchanged."""
    insert_missing(table, first_per_key(rows, table.spec.key, order), extent)


def filter_newer_than_stored(
    table: Table,
    rows: DataFrame,
    extent: BatchStats,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the rows that have a new key or are later by `order` than their key's latest stored row.

    The stored row, if any, is added as the `stored` struct column.
    """
    latest_stored_df = last_per_key(
        _read_candidate_matches(table, rows, extent, key), key, order
    )
    joined_df = join_null_safe(
        rows, latest_stored_df.select(*key, struct("*").alias("stored")), key, "left"
    )
    is_newer = struct(*order) > struct(*(f"stored.{name}" for name in order))
    return joined_df.filter(isnull("stored") | is_newer)


def upsert_last_wins(
    table: Table,
    rows: DataFrame,
    extent: BatchStats | None = None,
    order: Sequence[str] = OBSERVATION_ORDER,
) -> None:
    """Upsert the latest row by `order` for each key. A replayed old row never replaces a newer one.

    Partitions without changes are not rewritten.
    """
    replace_if_newer(table, last_per_key(rows, table.spec.key, order), extent, order)


def replace_if_newer(
    table: Table,
    rows: DataFrame,
    extent: BatchStats | None = None,
    order: Sequence[str] = OBSERVATION_ORDER,
) -> None:
    """Upsert like `upsert_last_wins`, for rows that are already deduplicated by key."""
    base_version = table.version()
    if base_version.folders:
        upsert_by_key(
            table,
            filter_newer_than_stored(
                table,
                *_ensure_batch_stats(rows, table.spec, extent),
                table.spec.key,
                order,
            ),
            base_version,
        )
    else:
        table.append(rows, base_version, extent.writing_tasks if extent else 0)


def upsert_by_key(
    table: Table,
    rows: DataFrame,
    based_on: TableVersion | None = None,
    key: Sequence[str] | None = None,
) -> None:
    """Upsert `rows`, replacing any stored rows with matching keys. `rows` must be unique by key."""
    key = key or table.spec.key
    base_version = based_on or table.version()
    if not base_version.folders:
        table.append(rows, base_version)
        return
    rows, stats = _ensure_batch_stats(
        rows.select(*table.spec.columns), table.spec, None
    )
    if stats.rows:
        table.overwrite(
            union_all(_read_unmatched_stored(table, rows, stats, key), rows),
            stats.periods,
            base_version,
        )


def append_audit_records(table: Table, audit_df: DataFrame, time: str) -> None:
    """Append records to a monthly audit table, skipping keys that already exist."""
    with table.lock:
        insert_missing(table, audit_df.withColumn("month_id", month_id(utc_day(time))))


def delete_stale_audit_records(
    table: Table, audit_df: DataFrame, time: str, days: Collection[date]
) -> None:
    """Delete a monthly audit table's records for `days` whose keys are no longer in `audit_df`."""
    base_version = table.version()
    key = table.spec.key
    stored_df = table.read({date_key(day) // 100 for day in days}).filter(
        on_days(col(time), days)
    )
    stale_df, stats = _ensure_batch_stats(
        join_null_safe(stored_df, audit_df.select(*key), key, "left_anti"),
        table.spec,
        None,
    )
    if stats.rows:
        table.overwrite(
            _read_unmatched_stored(table, stale_df, stats, key),
            stats.periods,
            base_version,
        )


def quarantine(
    warehouse: Warehouse, job: str, rows: DataFrame, time: Column | str = "observed_at"
) -> None:
    """Quarantine rows with `violations` as complete, deduplicated JSON records, partitioned by the month of `time`."""
    record_cols = [name for name in rows.columns if name != "violations"]
    records_df = rows.select(
        lit(job).alias("job"),
        to_json(struct(*record_cols), EXACT_JSON).alias("record"),
        "violations",
        month_id(utc_day(time)).alias("month_id"),
    )
    hashed_df = records_df.distinct().withColumn("record_sha256", sha2("record", 256))
    table = warehouse.table(QUARANTINE)
    with table.lock:
        insert_missing(table, hashed_df)


def _ensure_batch_stats(
    rows: DataFrame, spec: TableSpec, extent: BatchStats | None
) -> tuple[DataFrame, BatchStats]:
    if extent:
        return rows, extent
    rows = checkpointed(rows)
    return rows, compute_batch_stats(rows, spec)


def _anti_join_stored(
    spec: TableSpec, rows: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join `rows` against `stored_df`, casting to the table schema first because hashes depend on data types."""
    prefix = sort_prefix(*key).alias("_prefix")
    typed_df = rows.selectExpr(*spec.typed(rows.columns)).select(prefix, "*")
    return join_null_safe(
        typed_df, stored_df.select(prefix, *key), ["_prefix", *key], "left_anti"
    ).drop("_prefix")


def _read_candidate_matches(
    table: Table, rows: DataFrame, extent: BatchStats, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that share a key with `rows`.

    The batch's keys are broadcast, as a Bloom filter for a large batch, so that large partitions are
    scanned but not shuffled.
    """
    stored_df = extent.stored_in(table)
    if extent.rows > BROADCAST_ROW_LIMIT:
        return _split_by_candidate_match(table.spec, stored_df, rows, key)[0]
    return join_null_safe(stored_df, broadcast(rows.select(*key)), key, "left_semi")


def _read_unmatched_stored(
    table: Table, rows: DataFrame, extent: BatchStats, key: Sequence[str]
) -> DataFrame:
    """Return stored rows in the batch's partitions whose key is not in it. Only candidate matches are shuffled."""
    stored_df = table.read(extent.periods)
    keys_df = rows.select(*key)
    if extent.rows <= BROADCAST_ROW_LIMIT:
        return join_null_safe(stored_df, broadcast(keys_df), key, "left_anti")
    candidates_df, unmatched_df = _split_by_candidate_match(
        table.spec, stored_df, keys_df, key
    )
    return union_all(
        unmatched_df, join_null_safe(candidates_df, keys_df, key, "left_anti")
    )


def _split_by_candidate_match(
    spec: TableSpec, stored_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter on the keys of `rows` to split `stored_df` into possible matches and definite non-matches."""
    key_expr = key_text(spec, key).alias("key_text")
    flagged_df = with_bloom_filter_flag(
        stored_df.select("*", key_expr), rows.select(key_expr), "key_text", "may_match"
    )
    return flagged_df.filter("may_match").select(*stored_df.columns), flagged_df.filter(
        "NOT may_match"
    ).select(*stored_df.columns)

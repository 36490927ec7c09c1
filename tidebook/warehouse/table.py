"""A partitioned Parquet table with atomic commits, so an interrupted job cannot corrupt it.

Overwriting a partition in place deletes the old files before the new ones exist. Instead, each write
goes to a new folder and is committed by publishing a small manifest that lists the active folders:

    fact_tvl/batch=<id>/time_id=20250110/part-....parquet
    fact_tvl/_versions/000000000007.json

Concurrency control is optimistic: if two writes overlap, the later commit fails. Unreferenced folders are
removed only by the run that wrote them; `retired_folders` lists the rest for the operator to delete.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tidebook.folders import HadoopFolder
from tidebook.session import PARQUET_CODEC
from tidebook.warehouse.schema import TableSpec


class WriteConflict(RuntimeError):
    """Another job committed to the table first. This write was not committed and is safe to retry."""


class LayoutMismatch(RuntimeError):
    """The stored table definition differs from the declared one, so its rows would be misread."""


@dataclass(frozen=True)
class TableVersion:
    """A manifest of a table's definition, its active folders and, for a dimension, the highest reserved id."""

    number: int = 0
    spec: dict | None = None
    folders: list[str] = field(default_factory=list)
    reserved_id: int | None = None

    @property
    def file_name(self) -> str:
        return f"_versions/{self.number:012d}.json"


class Table:
    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        # Serializes read-modify-write steps within a single run.
        self.lock = threading.Lock()
        self._folder = HadoopFolder(spark, f"{location.rstrip('/')}/{spec.name}")
        self._written_here: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str, name: str) -> Table:
        """Open an existing table using the definition in its latest manifest."""
        stored_spec = _read_version(
            HadoopFolder(spark, f"{location.rstrip('/')}/{name}")
        ).spec
        if stored_spec is None:
            raise FileNotFoundError(f"There is no table {name} at {location}.")
        tuple_fields = {
            attr: tuple(stored_spec[attr])
            for attr in ("key", "optional", "partition_by")
        }
        return cls(
            spark, location, TableSpec(name, stored_spec["columns"], **tuple_fields)
        )

    @property
    def path(self) -> str:
        return self._folder.path

    def version(self) -> TableVersion:
        """Return the current version, whose number is 0 if the table has not been created."""
        current = _read_version(self._folder)
        if current.spec and (
            differences := _describe_layout_differences(current.spec, asdict(self.spec))
        ):
            raise LayoutMismatch(
                f"{self.path} was stored with another definition: {'; '.join(differences)}."
                " Use the release that wrote it, or load into a new warehouse."
            )
        return current

    def create(self, reset: bool = False) -> None:
        """Create the table if it does not exist. `reset` recreates it empty, regardless of its stored definition."""
        current = _read_version(self._folder) if reset else self.version()
        if reset or current.number == 0:
            self._publish(TableVersion(current.number))
        if reset:
            self.remove_own_retired()

    def is_empty(self) -> bool:
        return not self.version().folders or self.read().isEmpty()

    def periods(self) -> list[int]:
        """Return the sorted distinct values of the first partition column."""
        return sorted({_parse_period(folder) for folder in self.version().folders})

    def pieces(self) -> set[tuple[int, str]]:
        """Return the (period, batch id) pairs that contain rows."""
        return {
            (_parse_period(name), _parse_batch_id(name).partition("=")[2])
            for name in self.version().folders
        }

    def read(
        self, periods: Collection[int] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the partitions for `periods`, or the whole table, with the declared schema.

        `with_batch` adds a `batch` column with the id of the write that stored each row.
        """
        columns = {**self.spec.columns, "batch": "string"}
        folders = [
            name for name in self.version().folders if _is_in_periods(name, periods)
        ]
        if folders:
            schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*(f"{self.path}/{name}" for name in folders))
        else:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            ]
            df = self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return df.selectExpr(*(columns if with_batch else self.spec.columns))

    def append(
        self, df: DataFrame, based_on: TableVersion | None = None, num_tasks: int = 0
    ) -> str:
        """Append `df` and return the batch id."""
        return self.overwrite(df, (), based_on, num_tasks)

    def overwrite(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        based_on: TableVersion | None = None,
        num_tasks: int = 0,
    ) -> str:
        """Atomically overwrite the partitions for `periods`, or the whole table, with `df`.

        `df` may be derived from the table itself; the write fails if the table has changed since
        the `based_on` version. Optional columns may be omitted. Returns the batch id.
        Set `num_tasks` to distribute partitions that are known to be small across that many tasks.
        """
        current = based_on or self.version()
        batch_id = uuid.uuid4().hex
        typed_df = df.selectExpr(*self.spec.typed(df.columns))
        partition_cols = self.spec.partition_by
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        balanced_df = (
            typed_df.repartition(num_tasks, *partition_cols)
            if num_tasks
            else typed_df.hint("rebalance", *partition_cols)
        )
        # Sorting on the leading key lets queries that filter on one protocol or feed skip most row groups.
        sorted_df = balanced_df.sortWithinPartitions(
            *self.spec.partition_by, self.spec.key[0]
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/batch={batch_id}", compression=PARQUET_CODEC
        )
        new_folders = self._folders_of(batch_id)
        if new_folders:
            self._written_here.update([f"batch={batch_id}", *new_folders])
        else:
            self._folder.remove(f"batch={batch_id}")
        retained_folders = [
            name for name in current.folders if not _is_in_periods(name, periods)
        ]
        if retained_folders + new_folders != current.folders or current.number == 0:
            self._publish(replace(current, folders=retained_folders + new_folders))
        return batch_id

    def drop(self, periods: Collection[int]) -> None:
        """Drop the partitions for `periods` without reading them."""
        current = self.version()
        retained_folders = [
            name for name in current.folders if not _is_in_periods(name, periods)
        ]
        self._publish(replace(current, folders=retained_folders))

    def compact(self, max_batches: int = 1) -> None:
        """Rewrite each period that spans more than `max_batches` batches into a single batch."""
        current = self.version()
        if not self.spec.partition_by:
            if len(current.folders) > max_batches:
                self.overwrite(self.read(), based_on=current)
            return
        batch_counts = Counter(period for period, _ in self.pieces())
        if fragmented_periods := {
            period for period, count in batch_counts.items() if count > max_batches
        }:
            self.overwrite(self.read(fragmented_periods), fragmented_periods, current)

    def reserve_ids(self, max_id: int) -> None:
        """Reserve surrogate keys up to `max_id` so that the dimension does not assign them."""
        current = self.version()
        if current.reserved_id is None or current.reserved_id < max_id:
            self._publish(replace(current, reserved_id=max_id))

    def retired_folders(self) -> list[str]:
        """List the paths of overwritten, expired or uncommitted data."""
        active_folders = self.version().folders
        active_batches = set(map(_parse_batch_id, active_folders))
        partition_folders = [
            name
            for name in self._folders_of("*")
            if _parse_batch_id(name) in active_batches
        ]
        unreferenced = {*self._folder.find("batch=*"), *partition_folders} - {
            *active_batches,
            *active_folders,
        }
        return [f"{self.path}/{name}" for name in sorted(unreferenced)]

    def remove_own_retired(self) -> None:
        """Delete the folders and manifests written by this run that are no longer referenced."""
        current = self.version()
        in_use = {
            current.file_name,
            *current.folders,
            *map(_parse_batch_id, current.folders),
        }
        for name in self._written_here - in_use:
            self._folder.remove(name)
            self._written_here.remove(name)

    def _folders_of(self, batch_id: str) -> list[str]:
        glob_segments = [
            f"batch={batch_id}",
            *(f"{name}=*" for name in self.spec.partition_by),
        ]
        return self._folder.find("/".join(glob_segments))

    def _publish(self, pending: TableVersion) -> None:
        """Commit a modified copy of the current version as the next one. Raises if another job committed first."""
        next_version = replace(
            pending, number=pending.number + 1, spec=asdict(self.spec)
        )
        is_current = _read_version(self._folder).number == pending.number
        if not (
            is_current
            and self._folder.publish_text(
                next_version.file_name, json.dumps(asdict(next_version))
            )
        ):
            raise WriteConflict(f"{self.path} was changed by another job.")
        self._written_here.add(next_version.file_name)


def _read_version(folder: HadoopFolder) -> TableVersion:
    name = folder.find_last("_versions/*.json")
    return (
        TableVersion(**json.loads(folder.read_text(name))) if name else TableVersion()
    )


def _describe_layout_differences(stored_spec: dict, declared_spec: dict) -> list[str]:
    def flatten_spec(spec: dict) -> dict[str, str]:
        columns = {f"column {name}": dtype for name, dtype in spec["columns"].items()}
        return columns | {
            attr: f"({', '.join(spec[attr])})"
            for attr in ("key", "optional", "partition_by")
        }

    actual = flatten_spec(stored_spec)
    expected = flatten_spec(declared_spec)
    mismatched = [
        attr for attr in expected | actual if actual.get(attr) != expected.get(attr)
    ]
    return [
        f"{attr} is {actual.get(attr, 'absent')} instead of {expected.get(attr, 'absent')}"
        for attr in mismatched
    ]


def _parse_batch_id(folder: str) -> str:
    return folder.split("/")[0]


def _parse_period(folder: str) -> int:
    return int(folder.split("/")[1].partition("=")[2])


def _is_in_periods(folder: str, periods: Collection[int] | None) -> bool:
    return periods is None or (len(periods) > 0 and _parse_period(folder) in periods)

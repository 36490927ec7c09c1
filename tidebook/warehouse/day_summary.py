"""Materialized daily aggregates of a fact table, so that full-history jobs scan only the days that changed.

Each summary row records the ids of the writes it was computed from. If any job later appends to, overwrites or
expires that day, the write ids no longer match and the row is treated as stale. Aggregates and write ids are
committed atomically, so a failure cannot leave them out of sync.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidebook.functions.dates import month_id, time_id
from tidebook.operators.keyed import union_all
from tidebook.warehouse.history import as_snapshots
from tidebook.warehouse.schema import MONTH_PARTITION_COLUMNS, TableSpec
from tidebook.warehouse.store import Warehouse

_KEY_SCHEMA = {"protocol_id": "bigint", "snapshot_date": "date"}
_METADATA_SCHEMA = {"writes": "string", "month_id": "int"}


@dataclass(frozen=True)
class DailySummary:
    """An incrementally refreshed daily summary of the `facts` table.

    `summarize` aggregates snapshots to one row per protocol and day. `figures` is the schema of the aggregate columns.
    """

    name: str
    facts: TableSpec
    figures: Mapping[str, str]
    summarize: Callable[[DataFrame], DataFrame]

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            self.name,
            {**_KEY_SCHEMA, **self.figures, **_METADATA_SCHEMA},
            key=tuple(_KEY_SCHEMA),
            partition_by=MONTH_PARTITION_COLUMNS,
        )

    def refresh(self, warehouse: Warehouse) -> list[int]:
        """Incrementally refresh the stored summary and return the days that were updated."""
        table = warehouse.table(self.spec)
        read_version = table.version()
        day_id = time_id("snapshot_date")
        if changed_days := self._changed_days(
            warehouse, table.read() if read_version.folders else None
        ):
            map_entries = ", ".join(
                f"{day}, '{write_ids}'" for day, write_ids in changed_days.items()
            )
            recomputed = self._from_facts(warehouse, changed_days).withColumns(
                {
                    "writes": expr(f"map({map_entries})")[day_id],
                    "month_id": month_id("snapshot_date"),
                }
            )
            months = {day // 100 for day in changed_days}
            table.overwrite(
                union_all(
                    table.read(months).filter(~day_id.isin(list(changed_days))),
                    recomputed,
                ),
                months,
                read_version,
            )
        return list(changed_days)

    def stored(self, warehouse: Warehouse) -> DataFrame:
        """Return the summary rows as of the last `refresh`."""
        return warehouse.read(self.spec).drop(*_METADATA_SCHEMA)

    def still_valid(self, warehouse: Warehouse) -> tuple[DataFrame, list[int]]:
        """Return the stored rows for unchanged days, and the days that must be recomputed from facts."""
        table = warehouse.table(self.spec)
        is_materialized = bool(table.version().folders)
        summary = table.read(None if is_materialized else ())
        changed_days = self._changed_days(
            warehouse, summary if is_materialized else None
        )
        valid_rows = summary.filter(
            ~time_id("snapshot_date").isin(list(changed_days))
        ).drop(*_METADATA_SCHEMA)
        return valid_rows, [day for day, write_ids in changed_days.items() if write_ids]

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return an up-to-date summary of all facts, recomputing stale or missing days. Nothing is written."""
        valid_rows, missing_days = self.still_valid(warehouse)
        return union_all(valid_rows, self._from_facts(warehouse, missing_days))

    def _from_facts(self, warehouse: Warehouse, days: Collection[int]) -> DataFrame:
        return self.summarize(as_snapshots(warehouse.table(self.facts).read(days)))

    def _changed_days(
        self, warehouse: Warehouse, summary: DataFrame | None
    ) -> dict[int, str]:
        """Map each day that is stale or missing in `summary` to its current write ids (empty for expired days)."""
        pieces_by_day = groupby(
            sorted(warehouse.table(self.facts).pieces()), itemgetter(0)
        )
        current_ids = {
            day: ",".join(write_id for _, write_id in pieces)
            for day, pieces in pieces_by_day
        }
        stored_ids = (
            {}
            if summary is None
            else dict(
                summary.select(time_id("snapshot_date"), "writes").distinct().collect()
            )
        )
        return {
            day: current_ids.get(day, "")
            for day in sorted(current_ids | stored_ids)
            if current_ids.get(day) != stored_ids.get(day)
        }

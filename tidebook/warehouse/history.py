"""Conversion between the warehouse's tables and the flat history tables that analyses read.

An analysis that uses only the tables exposed by `read_history` can run against an input folder or a warehouse.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tidebook.functions.dates import time_id_to_date, start_of_day, time_id, utc_day
from tidebook.operators.keyed import filter_by_ids
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.warehouse.dimensions import (
    add_days,
    seed_dimensions,
    read_asset_dimension,
    read_protocol_dimension,
)
from tidebook.warehouse.schema import (
    DIM_ASSET,
    DIM_DATE,
    DIM_PROTOCOL,
    FACT_RISK,
    FACT_TVL,
    FACT_WALLET,
    RAW_PRICES,
    TableSpec,
)
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.writes import (
    LOAD_JOIN_RATIO,
    BatchStats,
    compute_batch_stats,
    insert_missing,
)

SNAPSHOT_TABLES = {"tvl_snapshots": FACT_TVL, "wallet_snapshots": FACT_WALLET}

# Date partitions of imported TVL history that contain rows observed on a later day, `observed_id`.
BACKDATED_PARTITIONS = TableSpec(
    "backdated_days",
    {"time_id": "int", "observed_id": "int"},
    key=("time_id", "observed_id"),
)


def import_folder(warehouse: Warehouse, input_dir: str) -> None:
    """Import an input folder's dimensions, TVL and wallet history, and price log.

    The history keeps its source ids, so a ValueError is raised if any member has a different id in the warehouse.
    """
    protocols, tokens = read_inputs(warehouse.spark, input_dir, "protocols", "tokens")
    seed_dimensions(warehouse, protocols, tokens)
    for source, spec in ((protocols, DIM_PROTOCOL), (tokens, DIM_ASSET)):
        join_keys = list(spec.columns)[:2]
        if mismatch := source.join(
            warehouse.read(spec), join_keys, "left_anti"
        ).first():
            raise ValueError(
                f"{mismatch[1]!r} does not have the id {mismatch[0]} in {spec.name}."
            )
    for name, spec in SNAPSHOT_TABLES.items():
        import_snapshots(warehouse, spec, read_input(warehouse.spark, input_dir, name))
    import_ticks(warehouse, read_input(warehouse.spark, input_dir, "price_ticks"))


def import_snapshots(
    warehouse: Warehouse, spec: TableSpec, snapshots: DataFrame
) -> str:
    """Import TVL or wallet history into its fact table as is, including duplicate keys and unknown ids.

    Rows are matched by key and `snapshot_id`, so the import is idempotent. All ids in the
    history are reserved, so that a member added later cannot inherit unrelated rows with the same id.
    Returns the write id.
    """
    facts = snapshots.withColumnRenamed("snapshot_id", "seq").withColumns(
        {"time_id": time_id("snapshot_date"), "priced": lit(None)}
    )
    if "observed_at" not in facts.columns:
        facts = facts.withColumn("observed_at", start_of_day("snapshot_date"))

    id_columns = {"protocol_id": DIM_PROTOCOL, "asset_id": DIM_ASSET}
    max_ids = [F.max(name).alias(name) for name in id_columns]
    last_observed = time_id(utc_day(F.max("observed_at"))).alias("observed_id")
    daily_stats = (
        facts.groupBy("time_id")
        .agg(count("*").alias("rows"), last_observed, *max_ids)
        .collect()
    )
    if spec is FACT_TVL and (
        backdated := [
            day.asDict() for day in daily_stats if (day.observed_id or 0) > day.time_id
        ]
    ):
        backdated_rows = pa.Table.from_pylist(backdated).select(
            list(BACKDATED_PARTITIONS.columns)
        )
        insert_missing(
            warehouse.table(BACKDATED_PARTITIONS),
            warehouse.spark.createDataFrame(backdated_rows),
        )
    for name, dimension in id_columns.items():
        if ids := [day[name] for day in daily_stats if day[name] is not None]:
            warehouse.table(dimension).reserve_ids(max(ids))
    batch_stats = BatchStats(
        sum(day.rows for day in daily_stats), [day.time_id for day in daily_stats]
    )
    add_days(warehouse, batch_stats.periods)
    return insert_missing(
        warehouse.table(spec), facts, batch_stats, key=(*spec.key, "seq")
    )


def import_ticks(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Append ticks to the raw price log. Ticks with equal values are all kept, but no tick id is stored twice."""
    log_rows = ticks.withColumnRenamed("tick_id", "seq").withColumn(
        "time_id", time_id(utc_day("observed_at"))
    )
    batch_stats = compute_batch_stats(log_rows, RAW_PRICES)
    add_days(warehouse, batch_stats.periods)
    insert_missing(
        warehouse.table(RAW_PRICES), log_rows, batch_stats, join_ratio=LOAD_JOIN_RATIO
    )


def get_last_observed_days(warehouse: Warehouse) -> dict[int, int]:
    """Map each TVL date partition to an upper bound on its observation dates (the same day for regular loads)."""
    backdated = warehouse.table(BACKDATED_PARTITIONS)
    last_observed = (
        dict(sorted(backdated.read().collect())) if backdated.version().folders else {}
    )
    return {
        day: last_observed.get(day, day) for day in warehouse.table(FACT_TVL).periods()
    }


def as_snapshots(facts: DataFrame) -> DataFrame:
    """Return fact rows with the `snapshot_id` and `snapshot_date` columns used by the history tables."""
    return facts.withColumnRenamed("seq", "snapshot_id").withColumn(
        "snapshot_date", time_id_to_date()
    )


def read_enriched_facts(
    warehouse: Warehouse, spec: TableSpec, with_batch: bool = False
) -> DataFrame:
    """Read a fact table with its date and dimension attributes. Attributes are null for unknown ids.

    An asset that was first seen by symbol has that symbol as its `unit`.
    """
    return with_dimension_attributes(
        warehouse, warehouse.table(spec).read(with_batch=with_batch)
    )


def with_dimension_attributes(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Add the date and dimension attributes to any rows with a `time_id`, as in `read_enriched_facts`."""
    facts = as_snapshots(rows)
    if "protocol_id" in rows.columns:
        facts = facts.join(read_protocol_dimension(warehouse), "protocol_id", "left")
    if "asset_id" in rows.columns:
        assets = read_asset_dimension(warehouse).withColumn(
            "unit", coalesce("unit", "asset_symbol")
        )
        facts = facts.join(assets, "asset_id", "left")
    return facts


def read_history(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the warehouse's data for an input table, using that table's column names."""
    match name:
        case "protocols":
            return read_protocol_dimension(warehouse)
        case "tokens":
            return read_asset_dimension(warehouse)
        case "tvl_snapshots" | "wallet_snapshots":
            return as_snapshots(warehouse.read(SNAPSHOT_TABLES[name]))
        case "price_ticks":
            return warehouse.read(RAW_PRICES).withColumnRenamed("seq", "tick_id")
        case "risk_readings":
            column_mapping = {
                "snapshot_id": "reading_id",
                "observed_at": "collected_at",
            }
            return read_enriched_facts(warehouse, FACT_RISK).withColumnsRenamed(
                column_mapping
            )
    raise ValueError(f"The warehouse keeps no history of {name!r}.")


def select_facts(
    warehouse: Warehouse,
    table: TableSpec | str,
    date_predicate: Column | None = None,
    protocols: DataFrame | None = None,
) -> DataFrame:
    """Read facts, optionally filtered by a predicate on the date dimension and by protocol name.

    The predicate is resolved to days first, so all other date partitions are pruned. `protocols` has a
    `protocol_name` column; names must match exactly, and an unknown name matches no rows.
    """
    fact_table = warehouse.table(table)
    days = None
    if date_predicate is not None:
        days = compute_batch_stats(
            warehouse.read(DIM_DATE).filter(date_predicate), fact_table.spec
        ).periods
    rows = fact_table.read(days)
    if protocols is None:
        return rows
    selected_protocols = warehouse.read(DIM_PROTOCOL).join(
        protocols, "protocol_name", "left_semi"
    )
    return filter_by_ids(rows, selected_protocols, "protocol_id")

"""Warehouse maintenance operations exposed as predefined queries over an input folder.

Each query copies its inputs into a new scratch warehouse, runs the operation and reads back the result.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tidebook.defaults import AS_OF, RETENTION_DAYS_BY_SEGMENT
from tidebook.functions.dates import time_id_to_date
from tidebook.functions.names import NATIVE_UNIT
from tidebook.operators.constraints import (
    Constraints,
    accepted,
    get_rejected_rows,
    with_violations,
)
from tidebook.operators.keyed import join_salted, union_all
from tidebook.session import checkpointed, run_concurrently
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.warehouse import dimensions, schema
from tidebook.warehouse.history import as_snapshots, import_snapshots, import_ticks
from tidebook.warehouse.retention import (
    FEED_CLOSES,
    expire_tvl_by_segment,
    trim_price_log,
)
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.writes import quarantine


def warehouse_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts for the nine tables after the initial load, after reinitializing and after a reset."""
    protocols, tokens, ticks = read_inputs(
        spark, sf_dir, "protocols", "tokens", "price_ticks"
    )
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: dimensions.seed_dimensions(warehouse, protocols, tokens),
        lambda: import_ticks(warehouse, ticks),
    )
    if date_range := _get_calendar_range(warehouse):
        dimensions.fill_calendar(warehouse, *date_range)

    initial_counts = _collect_row_counts(warehouse, "rows_loaded")
    warehouse.initialize()
    reinit_counts = _collect_row_counts(warehouse, "rows_after_repeat")
    warehouse.initialize(reset=True)
    reset_counts = _collect_row_counts(warehouse, "rows_after_reset")
    return initial_counts.join(reinit_counts, "table_name").join(
        reset_counts, "table_name"
    )


def calendar_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date dimension, populated for the full calendar years that the price log spans."""
    warehouse = Warehouse.scratch(spark)
    dimensions.resolve_dates(warehouse, read_input(spark, sf_dir, "price_ticks"))
    if date_range := _get_calendar_range(warehouse):
        dimensions.fill_calendar(
            warehouse, date(date_range[0].year, 1, 1), date(date_range[1].year, 12, 31)
        )
    attributes = [name for name in schema.DIM_DATE.columns if name != "date"]
    return warehouse.read(schema.DIM_DATE).selectExpr(
        "date AS calendar_date", *attributes
    )


def resolve_date_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each risk reading with its UTC date key and date dimension attributes."""
    warehouse = Warehouse.scratch(spark)
    readings = read_input(spark, sf_dir, "risk_readings")
    keyed = dimensions.resolve_dates(warehouse, readings, "collected_at")
    return keyed.join(warehouse.read(schema.DIM_DATE), "time_id").selectExpr(
        "reading_id", "time_id", "date AS calendar_date", "day_name", "week_of_year"
    )


def protocol_key_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the protocol dimension after resolving every name in the incoming observations to an id."""
    protocols, observations = read_inputs(
        spark, sf_dir, "protocols", "tvl_observations"
    )
    warehouse = Warehouse.scratch(spark)
    dimensions.seed_dimensions(warehouse, protocols)
    protocol_names = observations.select(
        "observation_id", "protocol_name", "protocol_segment", "observed_at"
    )
    validated = with_violations(
        protocol_names, Constraints(required=("protocol_name",))
    )
    id_lookup = dimensions.protocol_ids(
        warehouse, accepted(validated), ["observed_at", "observation_id"]
    )
    _write_resolved_rows(
        warehouse, "keyed_observations", validated, id_lookup, "protocol_name"
    )
    protocol_dimension = dimensions.read_protocol_dimension(warehouse)
    return _flag_new_members(protocol_dimension, protocols, "protocol_name").drop(
        "chain_name"
    )


def asset_key_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the asset dimension after resolving every unit in the polled holdings to an id."""
    tokens, holdings = read_inputs(spark, sf_dir, "tokens", "address_holdings")
    warehouse = Warehouse.scratch(spark)
    dimensions.seed_dimensions(warehouse, tokens=tokens)
    units = holdings.select("holding_id", "unit", "observed_at")
    validated = with_violations(units, Constraints(required=("unit",)))
    id_lookup = dimensions.unit_ids(warehouse, accepted(validated), accept_symbols=True)
    _write_resolved_rows(warehouse, "keyed_holdings", validated, id_lookup, "unit")
    assets = _flag_new_members(
        dimensions.read_asset_dimension(warehouse), tokens, "asset_symbol"
    )
    return assets.select("asset_symbol", "asset_id", "asset_name", "unit", "is_new")


def tvl_retention_prune(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = AS_OF,
    days_by_segment: Mapping[str, int] = RETENTION_DAYS_BY_SEGMENT,
) -> DataFrame:
    """Apply each segment's retention policy and count the deleted and retained TVL rows per protocol."""
    snapshots, protocols = read_inputs(spark, sf_dir, "tvl_snapshots", "protocols")
    warehouse = Warehouse.scratch(spark)
    dimensions.seed_dimensions(warehouse, protocols)
    import_snapshots(warehouse, schema.FACT_TVL, snapshots)

    deleted_counts = expire_tvl_by_segment(warehouse, protocols, as_of, days_by_segment)
    retained_rows = as_snapshots(warehouse.read(schema.FACT_TVL)).select(
        "protocol_id", "snapshot_date"
    )
    return (
        union_all(deleted_counts, retained_rows)
        .groupBy("protocol_id")
        .agg(
            expr("coalesce(sum(rows_deleted), 0) AS rows_deleted"),
            count("snapshot_date").alias("rows_kept"),
            F.min("snapshot_date").alias("oldest_kept"),
        )
    )


def price_log_retention(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Apply retention and return the saved closing price and deleted and retained tick counts per feed and day."""
    warehouse = Warehouse.scratch(spark)
    import_ticks(warehouse, read_input(spark, sf_dir, "price_ticks"))
    deleted_counts = trim_price_log(warehouse, as_of, days)
    join_keys = list(FEED_CLOSES.key)
    retained_counts = warehouse.read(schema.RAW_PRICES).groupBy(*join_keys).count()
    return (
        warehouse.read(FEED_CLOSES)
        .join(deleted_counts, join_keys, "left")
        .join(retained_counts, join_keys, "left")
        .select(
            "feed_id",
            time_id_to_date().alias("price_date"),
            col("price_usd").alias("close_usd"),
            expr("coalesce(rows_deleted, 0) AS ticks_deleted"),
            expr("coalesce(count, 0) AS ticks_kept"),
        )
    )


def _get_calendar_range(warehouse: Warehouse) -> tuple[date, date] | None:
    min_date, max_date = (
        warehouse.read(schema.DIM_DATE).agg(F.min("date"), F.max("date")).first()
    )
    return (min_date, max_date) if min_date else None


def _collect_row_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Count each table's rows eagerly, so that later writes do not affect the result."""
    counts = [
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", f"count(*) AS {count_column}"
        )
        for spec in schema.STAR_SCHEMA
    ]
    return checkpointed(union_all(*counts))


def _write_resolved_rows(
    warehouse: Warehouse,
    job: str,
    validated: DataFrame,
    id_lookup: DataFrame,
    join_key: str,
) -> None:
    """Write the valid rows with their ids to the job's folder, and quarantine the invalid rows."""
    keyed = join_salted(accepted(validated), id_lookup, join_key, NATIVE_UNIT)
    run_concurrently(
        warehouse.spark,
        lambda: keyed.write.parquet(f"{warehouse.location}/{job}"),
        lambda: quarantine(warehouse, job, get_rejected_rows(validated)),
    )


def _flag_new_members(
    members: DataFrame, existing_members: DataFrame, join_key: str
) -> DataFrame:
    existing_keys = existing_members.selectExpr(join_key, "false AS is_new")
    return members.join(existing_keys, join_key, "left").fillna({"is_new": True})

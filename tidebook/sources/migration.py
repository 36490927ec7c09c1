"""Migrate a nine-table relational warehouse that has its own surrogate keys for protocols, assets and dates.

Source ids are not valid in the file warehouse. Each is resolved to its natural key (name, symbol or date) and replaced
with the matching target id. Dimension lookups are applied as the facts are read, and each table is loaded in a single
write, so an interrupted migration is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length

from tidebook.functions.dates import time_id_to_date, start_of_day, time_id, utc_day
from tidebook.operators.constraints import (
    MAX_TEXT_LENGTH,
    Constraints,
    accepted,
    get_rejected_rows,
    with_violations,
)
from tidebook.operators.keyed import prepare_lookup, union_all
from tidebook.session import run_concurrently, staged
from tidebook.sources.jdbc import read_sql_table
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.dimensions import add_days, add_members
from tidebook.warehouse.facts import LoadReport
from tidebook.warehouse.history import with_dimension_attributes
from tidebook.warehouse.schema import TableSpec
from tidebook.warehouse.writes import BatchStats, insert_missing, quarantine


class ExportedTable(NamedTuple):
    """A relational table's migration target and column DDL, with the row id as the first column."""

    target: TableSpec
    columns: str


# Table and column names match the relational warehouse. Its 32-bit ids are widened to 64 bits on read.
EXPORTED_DIMENSIONS = {
    "dim_time_dm": ExportedTable(
        schema.DIM_DATE,
        "time_id bigint, date date, year smallint, month smallint, day smallint, day_of_week smallint,"
        " day_name string, month_name string, quarter smallint, week_of_year smallint",
    ),
    "dim_protocol_dm": ExportedTable(
        schema.DIM_PROTOCOL,
        "protocol_id bigint, protocol_name string, protocol_segment string, chain string",
    ),
    "dim_asset_dm": ExportedTable(
        schema.DIM_ASSET,
        "asset_id bigint, asset_symbol string, asset_name string, asset_policy_id string, asset_fingerprint string",
    ),
}
EXPORTED_FACTS = {
    "ods_coingecko_prices_hm": ExportedTable(
        schema.RAW_PRICES,
        "id bigint, coingecko_id string, price_usd decimal(20,8), timestamp timestamp",
    ),
    "dws_tvl_snapshots_dm": ExportedTable(
        schema.FACT_TVL,
        "tvl_snapshot_id bigint, protocol_id bigint, asset_id bigint, time_id bigint, address string,"
        " tvl_usd decimal(38,8), data_source string",
    ),
    "dws_token_prices_dm": ExportedTable(
        schema.FACT_PRICE,
        "token_price_id bigint, asset_id bigint, time_id bigint, price_usd decimal(20,8), data_source string",
    ),
    "dws_apy_snapshots_dm": ExportedTable(
        schema.FACT_APY,
        "apy_snapshot_id bigint, protocol_id bigint, asset_id bigint, time_id bigint, pool_name string,"
        " apy_value decimal(10,8), data_source string",
    ),
    "dws_top_wallets_dm": ExportedTable(
        schema.FACT_WALLET,
        "top_wallet_id bigint, protocol_id bigint, asset_id bigint, time_id bigint, wallet_address string,"
        " balance_usd decimal(20,8), data_source string",
    ),
    "dws_risk_metrics_dm": ExportedTable(
        schema.FACT_RISK,
        "risk_metric_id bigint, protocol_id bigint, time_id bigint, metric_name string,"
        " metric_value decimal(20,8), data_source string",
    ),
}
EXPORTED_TABLES = EXPORTED_DIMENSIONS | EXPORTED_FACTS
TICK_COLUMNS = {"coingecko_id": "feed_id", "timestamp": "observed_at"}

# Rows without a date are quarantined in the month partition of the Unix epoch.
_EPOCH_TIMESTAMP_SQL = "timestamp_seconds(0)"


def read_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the nine tables at `<folder>/<table>.parquet` with their declared schemas. Raise if a column is missing."""
    export = {}
    for name, table in EXPORTED_TABLES.items():
        path = f"{folder}/{name}.parquet"
        export[name] = spark.read.schema(table.columns).parquet(path)
        file_columns = {column.lower() for column in spark.read.parquet(path).columns}
        if missing_columns := [
            column for column in export[name].columns if column not in file_columns
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    return export


def read_database(
    spark: SparkSession, connection: Mapping[str, str], connections: int = 8
) -> dict[str, DataFrame]:
    """Read the nine tables over JDBC with `read_sql_table`, staging each so that it is read only once.

    Facts are read first. Dimension rows are never deleted, so no fact is orphaned even during a concurrent load.
    """
    tables = EXPORTED_FACTS | EXPORTED_DIMENSIONS
    return {
        name: staged(
            read_sql_table(spark, connection, name, tables[name].columns, connections)
        )
        for name in tables
    }


def migrate(warehouse: Warehouse, export: Mapping[str, DataFrame]) -> list[LoadReport]:
    """Load the nine tables into a warehouse and return a report for the raw price log and each fact table.

    New dimension members are inserted first; existing ones keep their ids and attributes. Facts whose key already
    exists in the warehouse are skipped, but duplicate keys within the export are all inserted. Exported facts have
    no time of day, so they are treated as observed at midnight.

    A row is quarantined with its original values if it lacks a required value, has overlong text, or has an
    `unknown` id, meaning one that matches no valid row of the exported dimension. Duplicate dimension ids raise
    an error.
    """
    tasks = [
        partial(_migrate_dimension, warehouse, name, export[name])
        for name in EXPORTED_DIMENSIONS
    ]
    id_mappings = {
        mapping_df.columns[0]: mapping_df
        for mapping_df in run_concurrently(warehouse.spark, *tasks)
    }
    tasks = [
        partial(_migrate_facts, warehouse, name, export[name], id_mappings)
        for name in EXPORTED_FACTS
    ]
    return run_concurrently(warehouse.spark, *tasks)


def compute_reconciliation_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and exact sums per table, protocol, asset, day and label, to reconcile with the source."""
    specs = [table.target for table in EXPORTED_FACTS.values()]
    facts_df = union_all(
        *(
            warehouse.read(spec).selectExpr(*schema.to_common_fact_exprs(spec))
            for spec in specs
        )
    )
    agg_exprs = [count("*").alias("row_count"), F.sum("value").alias("value_total")]
    return with_dimension_attributes(
        warehouse, facts_df.groupBy(*schema.COMMON_FACT_KEY).agg(*agg_exprs)
    ).select(
        "table_name",
        "protocol_name",
        "asset_symbol",
        "snapshot_date",
        "label",
        "row_count",
        "value_total",
    )


def get_member_names(name: str, members: DataFrame) -> DataFrame:
    """Return the id and natural key of each exported member with a valid natural key. Raise on duplicate ids."""
    id_column = members.columns[0]
    natural_key = EXPORTED_DIMENSIONS[name].target.key[0]
    if (
        duplicate := members.dropna(subset=id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{name} has several rows with the {id_column} {duplicate[0]}."
        )
    return members.select(id_column, natural_key).filter(
        length(natural_key) <= MAX_TEXT_LENGTH
    )


def validate_exported_facts(
    spec: TableSpec, rows: DataFrame, own_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `observed_at`, `violations` and each foreign key's target id (`own_<id>`), looked up in `own_ids`."""
    references = {
        column: f"own_{column}" for column in own_ids if column in rows.columns
    }
    joined_df = rows
    for column in references:
        joined_df = joined_df.join(own_ids[column], column, "left")
    if spec is schema.RAW_PRICES:
        observed_at = col("timestamp")
        joined_df = joined_df.withColumn("own_time_id", time_id(utc_day(observed_at)))
    else:
        observed_at = start_of_day(time_id_to_date("own_time_id"))
    required = tuple(column for column in rows.columns if column not in spec.optional)
    return with_violations(
        joined_df.withColumn("observed_at", observed_at),
        Constraints(required, references=references),
    )


def to_warehouse_schema(checked_df: DataFrame, id_column: str) -> DataFrame:
    """Map the output of `validate_exported_facts` to the target warehouse's ids and column names."""
    column_map = {"seq": id_column} | {
        name.removeprefix("own_"): name
        for name in checked_df.columns
        if name.startswith("own_")
    }
    column_map |= {
        target: source
        for source, target in TICK_COLUMNS.items()
        if source in checked_df.columns
    }
    return checked_df.withColumns(
        {target: col(source) for target, source in column_map.items()}
    )


def _migrate_dimension(
    warehouse: Warehouse, name: str, members: DataFrame
) -> DataFrame:
    """Insert new dimension members and return a mapping from each source id to its target id (`own_<id>`)."""
    spec = EXPORTED_DIMENSIONS[name].target
    id_column = members.columns[0]
    natural_key = spec.key[0]
    source_keys_df = get_member_names(name, members)
    checked_df = with_violations(
        members, Constraints(required=(id_column, natural_key))
    )
    if not get_rejected_rows(checked_df).isEmpty():
        quarantine(
            warehouse,
            f"migration of {name}",
            get_rejected_rows(checked_df),
            expr(_EPOCH_TIMESTAMP_SQL),
        )
    valid_df = accepted(checked_df).drop(id_column)
    if spec is schema.DIM_DATE:
        add_days(
            warehouse,
            [day for (day,) in valid_df.select(time_id("date")).distinct().collect()],
        )
    elif spec is schema.DIM_ASSET:
        # Placeholder assets store the full unit as the policy id and have no hex name.
        hex_name = expr(
            "coalesce(asset_fingerprint, if(asset_policy_id IS NULL, NULL, ''))"
        )
        add_members(warehouse, spec, valid_df.withColumn("asset_fingerprint", hex_name))
    else:
        add_members(warehouse, spec, valid_df)

    target_keys_df = warehouse.read(spec).selectExpr(
        natural_key, f"{id_column} AS own_{id_column}"
    )
    return prepare_lookup(
        source_keys_df.join(target_keys_df, natural_key).drop(natural_key)
    )


def _migrate_facts(
    warehouse: Warehouse, name: str, rows: DataFrame, own_ids: Mapping[str, DataFrame]
) -> LoadReport:
    spec = EXPORTED_FACTS[name].target
    job = f"migration of {name}"
    checked_df = validate_exported_facts(spec, rows, own_ids)
    counts_by_day = dict(
        checked_df.groupBy(expr("if(size(violations) = 0, own_time_id, NULL)"))
        .count()
        .collect()
    )
    if rejected_count := counts_by_day.pop(None, 0):
        rejected_df = get_rejected_rows(checked_df).withColumn(
            "observed_at", coalesce("observed_at", expr(_EPOCH_TIMESTAMP_SQL))
        )
        quarantine(
            warehouse,
            job,
            rejected_df.select(*rows.columns, "observed_at", "violations"),
        )

    batch_stats = BatchStats(sum(counts_by_day.values()), sorted(counts_by_day))
    if batch_stats.rows:
        add_days(warehouse, batch_stats.periods)
        insert_missing(
            warehouse.table(spec),
            to_warehouse_schema(accepted(checked_df), rows.columns[0]),
            batch_stats,
        )
    return LoadReport(
        job, spec.name, batch_stats.rows, rejected_count, len(counts_by_day)
    )

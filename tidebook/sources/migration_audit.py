"""Reconcile every row of a relational warehouse's export before that warehouse is decommissioned.

Exported and stored rows are unioned and counted per row, then per key and then per day. There are no fact-to-fact
joins, and each count is partially aggregated before its shuffle, so heavily duplicated keys are safe.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from tidebook.functions.dates import time_id_to_date, time_id
from tidebook.operators.keyed import prepare_lookup, union_all
from tidebook.session import run_concurrently
from tidebook.sources.migration import (
    EXPORTED_DIMENSIONS,
    EXPORTED_FACTS,
    to_warehouse_schema,
    validate_exported_facts,
    get_member_names,
)
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.asset_merges import ASSET_MERGES

# Id for dimension members that are in the export but not in the warehouse. It never matches a stored fact.
_MISSING_ID_SENTINEL = -(2**63)


def audit_migration(warehouse: Warehouse, export: Mapping[str, DataFrame]) -> DataFrame:
    """Count `exported_rows` per `table_name` and `snapshot_date`, broken down into four categories.

    - `stored_rows` match a warehouse row on key, row id, value and data source.
    - `superseded_rows` have no exact match, but their key belongs to a pre-existing row or a later correction.
    - `unusable_rows` are those that a migration quarantines. Their date is null if it is unknown.
    - `missing_rows` have no stored row with their key. Unless their day has expired, the migration is incomplete.

    Placeholder assets that were merged into a token are matched by that token's id. The audit is read-only and scans
    only the days in the export, so it also works as a dry run that shows what a migration would insert.
    """
    spark = warehouse.spark
    key_columns = [*schema.COMMON_FACT_KEY, "tick"]
    tasks = [
        partial(_build_id_mapping, warehouse, name, export[name])
        for name in EXPORTED_DIMENSIONS
    ]
    id_mappings = {
        mapping_df.columns[0]: mapping_df
        for mapping_df in run_concurrently(spark, *tasks)
    }
    tasks = [
        partial(_align_exported_and_stored, warehouse, name, export[name], id_mappings)
        for name in EXPORTED_FACTS
    ]
    key_counts_df = (
        union_all(*run_concurrently(spark, *tasks))
        .groupBy(*key_columns, "seq", "value", "data_source")
        .agg(
            *(
                expr(f"count_if(side = '{side}') AS {side}")
                for side in ("usable", "unusable", "stored")
            )
        )
        .withColumn("unmatched", expr("greatest(usable - stored, 0)"))
        .groupBy(*key_columns)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("usable", "unusable", "stored", "unmatched")
            )
        )
    )
    return (
        key_counts_df.filter("usable + unusable > 0")
        .groupBy("table_name", time_id_to_date().alias("snapshot_date"))
        .agg(
            expr("sum(usable + unusable) AS exported_rows"),
            expr("sum(usable - unmatched) AS stored_rows"),
            expr("sum(if(stored > 0, unmatched, 0)) AS superseded_rows"),
            expr("sum(unusable) AS unusable_rows"),
            expr("sum(if(stored = 0, unmatched, 0)) AS missing_rows"),
        )
    )


def _build_id_mapping(warehouse: Warehouse, name: str, members: DataFrame) -> DataFrame:
    """Map each valid id of an exported dimension to the id (`own_<id>`) that its facts use in the warehouse."""
    spec = EXPORTED_DIMENSIONS[name].target
    source_keys_df = get_member_names(name, members)
    id_column, natural_key = source_keys_df.columns
    if spec is schema.DIM_DATE:
        return prepare_lookup(
            source_keys_df.select(id_column, time_id("date").alias("own_time_id"))
        )
    target_keys_df = warehouse.read(spec).selectExpr(
        natural_key, f"{id_column} AS own_id"
    )
    if spec is schema.DIM_ASSET:
        merges_by_symbol = warehouse.read(ASSET_MERGES).groupBy(
            col("placeholder_symbol").alias(natural_key)
        )
        merge_targets_df = merges_by_symbol.agg(
            max_by("asset_id", "placeholder_id").alias("own_id")
        )
        target_keys_df = target_keys_df.union(
            merge_targets_df.join(target_keys_df, natural_key, "left_anti")
        )
    target_id = coalesce("own_id", lit(_MISSING_ID_SENTINEL)).alias(f"own_{id_column}")
    return prepare_lookup(
        source_keys_df.join(target_keys_df, natural_key, "left").select(
            id_column, target_id
        )
    )


def _align_exported_and_stored(
    warehouse: Warehouse, name: str, rows: DataFrame, own_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Union an exported table with the stored rows for the same days. `tick` completes the raw price log's key."""
    spec = EXPORTED_FACTS[name].target
    exported_df = to_warehouse_schema(
        validate_exported_facts(spec, rows, own_ids), rows.columns[0]
    )
    days = [
        day for (day,) in exported_df.select("time_id").dropna().distinct().collect()
    ]
    extra_column = (
        "struct(observed_at, seq) AS tick"
        if spec is schema.RAW_PRICES
        else "data_source"
    )
    columns = [*schema.to_common_fact_exprs(spec), "seq", extra_column]
    return union_all(
        exported_df.selectExpr(
            *columns, "if(size(violations) = 0, 'usable', 'unusable') AS side"
        ),
        warehouse.table(spec).read(days).selectExpr(*columns, "'stored' AS side"),
    )

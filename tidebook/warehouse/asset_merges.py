"""Reassign facts from placeholder assets to the tokens they resolve to.

Each step is logged before it is applied, and each table is updated in a single write. Rerunning after an
interruption is a no-op for tables that were already updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, expr, first, when

from tidebook.functions.amounts import USD_TYPE
from tidebook.functions.dates import time_id_to_date
from tidebook.operators.keyed import prepare_lookup, union_all
from tidebook.session import staged
from tidebook.warehouse.schema import (
    COMMON_FACT_KEY,
    MONTH_PARTITION_COLUMNS,
    FACT_PRICE,
    FACTS,
    TableSpec,
    to_common_fact_exprs,
)
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.table import Table
from tidebook.warehouse.writes import (
    compute_batch_stats,
    insert_missing,
    append_audit_records,
)

# Maps each placeholder to the token it was merged into. If the two ids are equal, no facts needed reassigning.
ASSET_MERGES = TableSpec(
    "asset_merges",
    {
        "placeholder_id": "bigint",
        "placeholder_symbol": "string",
        "asset_id": "bigint",
        "asset_symbol": "string",
        "unit": "string",
    },
    key=("placeholder_id",),
)

# Audit table of facts dropped because their position existed under both ids. `former_id` is the pre-merge asset id.
DROPPED_FACTS = TableSpec(
    "dropped_facts",
    {
        **COMMON_FACT_KEY,
        "former_id": "bigint",
        "value": USD_TYPE,
        "data_source": "string",
        "observed_at": "timestamp",
        "seq": "bigint",
        "month_id": "int",
    },
    key=(*COMMON_FACT_KEY, "former_id", "seq"),
    optional=("protocol_id", "label", "data_source"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

_ASSET_FACTS = [spec for spec in FACTS if "asset_id" in spec.columns]


def merge_assets(warehouse: Warehouse, merges: DataFrame) -> None:
    """Record `merges`, which has the `ASSET_MERGES` schema, and reassign each placeholder's facts to its token.

    Values are unchanged. On a key conflict, the earliest observation is kept (the latest for prices), as if both
    facts had been loaded under one id. Ties go to the fact that already had the token's id. Only days with facts
    to reassign are rewritten.
    """
    insert_missing(warehouse.table(ASSET_MERGES), merges)
    id_mapping = _build_merge_id_mapping(merges.filter("placeholder_id <> asset_id"))
    if not id_mapping.isEmpty():
        for spec in _ASSET_FACTS:
            _reassign_facts(warehouse, warehouse.table(spec), id_mapping)


def preview_asset_merges(warehouse: Warehouse, merges: DataFrame) -> DataFrame:
    """Dry-run `merge_assets`, returning one row per `table_name`, token and day on which a placeholder has facts.

    `renamed_facts` counts the placeholder facts. `dropped_facts` counts the facts under either id that would be
    dropped, and `dropped_value` sums their values. `rewrites_day` is false if the token reuses the placeholder's id.
    """
    id_mapping = _build_merge_id_mapping(merges)
    merge_exprs = ["former_id", "former_id <> winner_id AS is_dropped"]
    resolved_dfs = [
        _resolve_merge_conflicts(warehouse.read(spec), spec, id_mapping).selectExpr(
            *to_common_fact_exprs(spec), *merge_exprs
        )
        for spec in _ASSET_FACTS
    ]
    grouped = union_all(*resolved_dfs).groupBy(
        "table_name", "asset_id", "former_id", "time_id", "is_dropped"
    )
    return (
        grouped.agg(
            count("*").alias("facts"),
            F.sum(when(col("is_dropped"), col("value"))).alias("lost"),
        )
        .join(merges.select("asset_id", "asset_symbol").distinct(), "asset_id")
        .join(
            merges.selectExpr("placeholder_id AS former_id", "true AS is_renamed"),
            "former_id",
            "left",
        )
        .groupBy("table_name", "asset_symbol", time_id_to_date().alias("snapshot_date"))
        .agg(
            expr("sum(if(is_renamed, facts, 0)) AS renamed_facts"),
            expr("sum(if(is_dropped, facts, 0)) AS dropped_facts"),
            expr("coalesce(sum(lost), 0) AS dropped_value"),
            expr("bool_or(former_id <> asset_id) AS rewrites_day"),
        )
        .filter("renamed_facts > 0")
    )


def with_current_ids(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Map merged placeholder ids to their token ids, since records keep the `asset_id` they were written with."""
    id_mapping = warehouse.read(ASSET_MERGES).selectExpr(
        "placeholder_id AS asset_id", "asset_id AS _heir_id"
    )
    joined = records.join(id_mapping, "asset_id", "left")
    return joined.withColumn("asset_id", coalesce("_heir_id", "asset_id")).select(
        *records.columns
    )


def _build_merge_id_mapping(merges: DataFrame) -> DataFrame:
    """Map the `asset_id` of each placeholder and token to its post-merge id, `united_id`."""
    unpivot_expr = "stack(2, placeholder_id, asset_id, asset_id, asset_id) AS (asset_id, united_id)"
    return prepare_lookup(merges.selectExpr(unpivot_expr).distinct())


def _resolve_merge_conflicts(
    facts: DataFrame, spec: TableSpec, id_mapping: DataFrame
) -> DataFrame:
    """Return the mapped assets' facts under their post-merge id, with `former_id` and each key's `winner_id`."""
    id_columns = {"former_id": col("asset_id"), "asset_id": col("united_id")}
    remapped = facts.join(id_mapping, "asset_id").withColumns(id_columns)
    time_order = desc("observed_at") if spec is FACT_PRICE else asc("observed_at")
    key_window = Window.partitionBy(*spec.key).orderBy(
        time_order, expr("former_id <> asset_id"), "former_id"
    )
    # Imported history may have duplicate keys under one id, so pick a winning id per key and keep all its rows.
    return remapped.withColumn("winner_id", first("former_id").over(key_window))


def _reassign_facts(warehouse: Warehouse, table: Table, id_mapping: DataFrame) -> None:
    read_version, spec = table.version(), table.spec
    placeholder_facts = table.read().join(
        id_mapping.filter("asset_id <> united_id"), "asset_id", "left_semi"
    )
    if not read_version.folders or not (
        affected_days := compute_batch_stats(placeholder_facts, spec).periods
    ):
        return
    existing = table.read(affected_days)
    resolved = staged(
        _resolve_merge_conflicts(existing, spec, id_mapping).withColumn(
            "stays", expr("former_id = winner_id")
        ),
        ["stays"],
    )

    dropped = resolved.filter("NOT stays")
    audit_columns = ["former_id", "data_source", "observed_at", "seq"]
    append_audit_records(
        warehouse.table(DROPPED_FACTS),
        dropped.selectExpr(*to_common_fact_exprs(spec), *audit_columns),
        "observed_at",
    )
    unaffected = existing.join(id_mapping, "asset_id", "left_anti")
    table.overwrite(
        union_all(unaffected, resolved.filter("stays")), affected_days, read_version
    )

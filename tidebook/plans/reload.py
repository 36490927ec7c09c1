"""Reprocessing of days affected by late-arriving responses.

The first value of each day wins, so a regular load cannot correct a position with a missing page, a price with a
missing quote, or a top ten from a partial listing. A reload recomputes those days and overwrites those that changed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from tidebook.functions.amounts import USD_TYPE
from tidebook.functions.dates import date_key, utc_day
from tidebook.operators.keyed import (
    broadcast_if_small,
    join_null_safe,
    last_per_key,
    union_all,
)
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.prices import quotes_to_ticks, get_daily_prices
from tidebook.plans.tvl import DEX, protocols_in, union_feeds
from tidebook.plans.wallets import build_wallet_facts
from tidebook.quality.responses import find_unquoted_tokens
from tidebook.session import run_concurrently, staged_with
from tidebook.sources.responses import POOLS, PRICES, SOURCES, filter_answered
from tidebook.warehouse import Warehouse
from tidebook.warehouse.asset_merges import with_current_ids
from tidebook.warehouse.dimensions import read_id_lookup
from tidebook.warehouse.facts import resolve_facts
from tidebook.warehouse.history import import_ticks, with_dimension_attributes
from tidebook.warehouse.schema import (
    COMMON_FACT_KEY,
    MONTH_PARTITION_COLUMNS,
    FACT_PRICE,
    FACT_TVL,
    FACT_WALLET,
    FAILED_REQUESTS,
    MISSING_QUOTES,
    TableSpec,
    to_common_fact_exprs,
    from_common_fact_exprs,
)
from tidebook.warehouse.table import Table, TableVersion
from tidebook.warehouse.writes import (
    BatchStats,
    insert_missing,
    append_audit_records,
    delete_stale_audit_records,
)

# Change log of facts inserted, deleted or revalued by a reload. The value is null where the fact was absent.
RELOAD_CHANGES = TableSpec(
    "reload_changes",
    {
        **COMMON_FACT_KEY,
        "previous_usd": USD_TYPE,
        "value_usd": USD_TYPE,
        "month_id": "int",
    },
    key=(*COMMON_FACT_KEY, "previous_usd", "value_usd"),
    optional=("protocol_id", "asset_id", "label", "previous_usd", "value_usd"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

_LOAD_LABELS = [labels.PRICE_FEED, labels.ON_CHAIN, labels.TVL_VENDOR, labels.MANUAL]


def get_arrival_watermarks(responses: DataFrame) -> DataFrame:
    """Return each day's `last_id` and `overtaken_at`, the lowest ID of any later day. Higher IDs arrived late."""
    daily_id_ranges = responses.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.min("response_id").alias("first_id"), F.max("response_id").alias("last_id")
    )
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily_id_ranges.select(
        "day",
        "last_id",
        F.min("first_id").over(later_days_window).alias("overtaken_at"),
    )


def find_days_with_late_responses(responses: DataFrame) -> list[date]:
    """Return the days with a response that arrived after a response for a later day."""
    return sorted(
        row.day
        for row in get_arrival_watermarks(responses)
        .filter("last_id > overtaken_at")
        .collect()
    )


def reload_days(
    inputs: LoadInputs, warehouse: Warehouse, days: Collection[date]
) -> None:
    """Recompute the price, TVL and top wallet facts for `days` from all their responses.

    `inputs` must contain every response for these days, since only facts traced to one of them are replaced. Facts
    from other jobs are preserved and win key conflicts. Restatements are reverted, so rerun them afterwards.

    Changes are logged to `RELOAD_CHANGES` before each table write, so a failure in between loses nothing. Unchanged
    days are not rewritten. Requests that succeeded on a late retry are removed from `FAILED_REQUESTS`.
    """
    if not days:
        return
    inputs = inputs.on_days(days)
    inputs.prepare(*SOURCES, seed=warehouse)
    ticks = quotes_to_ticks(inputs.quotes)
    # Resolve sequentially, since each call may add dimension members.
    rebuilt = {
        FACT_TVL.name: resolve_facts(
            warehouse, FACT_TVL, union_feeds(inputs), "tvl_load"
        ),
        FACT_WALLET.name: resolve_facts(
            warehouse, FACT_WALLET, build_wallet_facts(inputs), "top_wallets_load"
        ),
        FACT_PRICE.name: resolve_facts(
            warehouse,
            FACT_PRICE,
            get_daily_prices(ticks, inputs.tokens),
            "token_price_load",
            last_per_key,
        ),
    }

    def sync_audit_records(spec: TableSpec, records: DataFrame) -> None:
        append_audit_records(warehouse.table(spec), records, "fetched_at")
        delete_stale_audit_records(warehouse.table(spec), records, "fetched_at", days)

    run_concurrently(
        warehouse.spark,
        lambda: _replace_days(inputs, warehouse, rebuilt, set(map(date_key, days))),
        lambda: import_ticks(warehouse, ticks),
        lambda: sync_audit_records(FAILED_REQUESTS, inputs.failures(*SOURCES)),
        lambda: sync_audit_records(
            MISSING_QUOTES, find_unquoted_tokens(inputs.requests(PRICES), inputs.tokens)
        ),
    )


def read_reload_changes(warehouse: Warehouse) -> DataFrame:
    """Read the reload change log with dimension attributes. `address` is a position or wallet address."""
    return with_dimension_attributes(
        warehouse, with_current_ids(warehouse, warehouse.read(RELOAD_CHANGES))
    ).selectExpr(
        "table_name",
        "protocol_name",
        "asset_symbol",
        "snapshot_date",
        "label AS address",
        "previous_usd",
        "value_usd",
    )


def _replace_days(
    inputs: LoadInputs,
    warehouse: Warehouse,
    rebuilt: Mapping[str, DataFrame],
    time_ids: Collection[int],
) -> None:
    """Match the existing facts of all `rebuilt` tables to their responses in one join, then replace them per table."""
    tables = {name: warehouse.table(name) for name in rebuilt}
    read_versions = {name: table.version() for name, table in tables.items()}

    def read_existing_facts(table: Table) -> DataFrame:
        lineage_cols = [
            name
            for name in ("priced", "data_source", "observed_at", "seq")
            if name in table.spec.columns
        ]
        return table.read(time_ids).selectExpr(
            *to_common_fact_exprs(table.spec), *lineage_cols
        )

    existing, preserved_counts = staged_with(
        _with_is_loaded(
            inputs, warehouse, union_all(*map(read_existing_facts, tables.values()))
        ),
        ["table_name", "is_loaded"],
        **{
            name: count_if((col("table_name") == name) & ~col("is_loaded"))
            for name in tables
        },
    )

    def replace_table_facts(name: str) -> None:
        facts = existing.filter(col("table_name") == name).selectExpr(
            *from_common_fact_exprs(tables[name].spec), "is_loaded"
        )
        _replace_facts(
            warehouse,
            tables[name],
            read_versions[name],
            facts,
            preserved_counts[name],
            rebuilt[name],
        )

    run_concurrently(
        warehouse.spark, *(partial(replace_table_facts, name) for name in tables)
    )


def _replace_facts(
    warehouse: Warehouse,
    table: Table,
    read_version: TableVersion,
    existing: DataFrame,
    preserved_count: int,
    rebuilt: DataFrame,
) -> None:
    change_log = warehouse.table(RELOAD_CHANGES)
    spec = table.spec
    preserved = existing.filter("NOT is_loaded")
    rebuilt = join_null_safe(
        rebuilt,
        broadcast_if_small(preserved.select(*spec.key), preserved_count),
        spec.key,
        "left_anti",
    )

    def to_row_images(facts: DataFrame, side: str) -> DataFrame:
        non_key_cols = [column for column in spec.columns if column not in spec.key]
        common_facts = facts.selectExpr(
            *to_common_fact_exprs(spec), f"struct({', '.join(non_key_cols)}) AS details"
        )
        return common_facts.selectExpr(
            *COMMON_FACT_KEY, f"struct(value, details) AS {side}"
        )

    diff, diff_stats = staged_with(
        union_all(
            to_row_images(existing.filter("is_loaded"), "before"),
            to_row_images(rebuilt, "after"),
        )
        .groupBy(*COMMON_FACT_KEY)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("NOT before <=> after"),
        rows=count("*"),
        days=collect_set("time_id"),
    )
    if not diff_stats.rows:
        return
    value_changes = diff.filter("NOT before.value <=> after.value").selectExpr(
        *COMMON_FACT_KEY,
        "before.value AS previous_usd",
        "after.value AS value_usd",
        "time_id DIV 100 AS month_id",
    )
    with change_log.lock:
        insert_missing(
            change_log,
            value_changes,
            BatchStats(diff_stats.rows, {day // 100 for day in diff_stats.days}),
        )
    table.overwrite(
        union_all(preserved, rebuilt).filter(col("time_id").isin(diff_stats.days)),
        diff_stats.days,
        read_version,
    )


def _with_is_loaded(
    inputs: LoadInputs, warehouse: Warehouse, facts: DataFrame
) -> DataFrame:
    """Add `is_loaded`, flagging facts with a load's `data_source` label and the ID and timestamp of a response.

    The pool discovery gap-fill job sets these too, but only in runs without a DEX pool list, so those are excluded.
    """
    response_keys = inputs.responses.selectExpr(
        "response_id AS seq", "fetched_at AS observed_at", "true AS is_landed"
    )
    exchanges = protocols_in(inputs, DEX).join(
        read_id_lookup(warehouse, "protocol_name"), "protocol_name"
    )
    pool_lists = filter_answered(inputs.requests(POOLS)).selectExpr(
        "request_key AS protocol_name", "fetched_at AS observed_at"
    )
    runs_with_pool_list = pool_lists.join(exchanges, "protocol_name").selectExpr(
        "protocol_id AS tvl_of", "observed_at"
    )
    flagged = (
        facts.join(response_keys.distinct(), ["seq", "observed_at"], "left")
        .withColumn(
            "tvl_of", when(col("table_name") == FACT_TVL.name, col("protocol_id"))
        )
        .join(
            exchanges.selectExpr("protocol_id AS tvl_of", "true AS is_exchange"),
            "tvl_of",
            "left",
        )
        .join(
            runs_with_pool_list.withColumn("is_listed", lit(True)),
            ["tvl_of", "observed_at"],
            "left",
        )
    )
    is_loaded = col("is_landed") & col("data_source").isin(_LOAD_LABELS)
    is_loaded &= expr("priced IS NULL OR is_exchange IS NULL OR is_listed")
    return flagged.select(*facts.columns, is_loaded.eqNullSafe(True).alias("is_loaded"))

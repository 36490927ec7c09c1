"""The date, protocol and asset dimensions.

A member is inserted when it is first seen, and its surrogate key never changes. Members are written before any fact
references them, so ids are stable when an interrupted job is rerun. An inferred member, inserted by name only, gets
its attributes when the configuration is loaded, and a unit's placeholder is then merged with its token, so job
order cannot produce duplicate members.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    when,
)

from tidebook.functions.dates import (
    calendar_parts,
    date_key,
    time_id_to_date,
    time_id,
    utc_day,
)
from tidebook.functions.names import NATIVE_SYMBOL, NATIVE_UNIT, name_hex, policy_id
from tidebook.operators.keyed import first_per_key, join_salted, union_all
from tidebook.operators.slices import range_partition
from tidebook.session import run_concurrently, staged
from tidebook.sources.tokens import deduplicate_tokens_by_unit
from tidebook.warehouse.asset_merges import preview_asset_merges, merge_assets
from tidebook.warehouse.schema import (
    DIM_ASSET,
    DIM_DATE,
    DIM_PROTOCOL,
    UNIT_ALIASES,
    TableSpec,
)
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.table import Table
from tidebook.warehouse.writes import OBSERVATION_ORDER, upsert_by_key


def read_protocol_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the protocol dimension with the column names of the `protocols` input."""
    return warehouse.read(DIM_PROTOCOL).withColumnRenamed("chain", "chain_name")


def read_asset_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the asset dimension with the column names of the `tokens` input."""
    unit_expr = "concat(asset_policy_id, asset_fingerprint) AS unit"
    config_columns = ["decimals", "feed_id", "peg_usd"]
    return warehouse.read(DIM_ASSET).selectExpr(
        "asset_id", "asset_symbol", "asset_name", unit_expr, *config_columns
    )


def seed_dimensions(
    warehouse: Warehouse,
    protocols: DataFrame | None = None,
    tokens: DataFrame | None = None,
) -> None:
    """Load the configured protocols and tokens. Their source ids are preserved if the dimension is empty."""
    tasks = []
    if protocols is not None:
        tasks.append(lambda: _seed_protocols(warehouse.table(DIM_PROTOCOL), protocols))
    if tokens is not None:
        tasks.append(lambda: onboard_tokens(warehouse, tokens, new_units_only=True))
    run_concurrently(warehouse.spark, *tasks)


def onboard_tokens(
    warehouse: Warehouse, tokens: DataFrame, new_units_only: bool = False
) -> None:
    """Start tracking tokens, so that each unit and its token's symbol resolve to one asset across all history.

    A token inherits its symbol's id, falling back to that of its unit's placeholder. If both exist, the
    placeholder's facts are reassigned (see `merge_assets`) and its id is never reused. Other assets keep
    their ids, and tokens that are already configured keep their settings and units.

    A job that treats symbols literally can create a placeholder for a unit that already has a token. `new_units_only`
    skips these placeholders. The dimension is updated last, so a rerun after an interruption finds the same work.
    """
    table = warehouse.table(DIM_ASSET)
    unit = col("unit")
    base_version = table.version()
    token_configs = tokens.withColumns(
        {"asset_policy_id": policy_id(unit), "asset_fingerprint": name_hex(unit)}
    )
    if table.is_empty():
        table.append(token_configs, base_version)
        return

    pending_tokens = _find_pending_tokens(warehouse, token_configs)
    if new_units_only and pending_tokens.isEmpty():
        return
    tracked_units = unit_tokens(warehouse)
    new_units = _find_new_units(tokens, pending_tokens, tracked_units)
    merges = staged(
        _plan_placeholder_merges(
            warehouse, new_units if new_units_only else new_units.union(tracked_units)
        )
    )
    if not merges.isEmpty():
        merge_assets(warehouse, merges)
        table.reserve_ids(merges.agg(F.max("placeholder_id")).first()[0])
    elif pending_tokens.isEmpty():
        return
    upsert_by_key(warehouse.table(UNIT_ALIASES), new_units)
    _update_asset_dimension(table, pending_tokens, merges)
    _add_members(table, token_configs.drop("asset_id"), "asset_id", few=True)


def preview_onboarding(warehouse: Warehouse, tokens: DataFrame) -> DataFrame:
    """Dry-run `onboard_tokens`, counting the facts it would reassign or drop. See `preview_asset_merges`."""
    tracked_units = unit_tokens(warehouse)
    new_units = _find_new_units(
        tokens, _find_pending_tokens(warehouse, tokens), tracked_units
    )
    return preview_asset_merges(
        warehouse,
        staged(_plan_placeholder_merges(warehouse, new_units.union(tracked_units))),
    )


def unit_tokens(warehouse: Warehouse) -> DataFrame:
    """Return each `unit` that has a configured token, with its canonical `asset_symbol`."""
    configured = read_asset_dimension(warehouse).filter(
        "decimals IS NOT NULL AND unit IS NOT NULL"
    )
    aliases = warehouse.read(UNIT_ALIASES).withColumn("is_chosen", lit(True))
    candidates = configured.join(aliases, list(UNIT_ALIASES.columns), "left")
    return first_per_key(
        candidates, ["unit"], [isnull("is_chosen"), "asset_id"]
    ).select(*UNIT_ALIASES.columns)


def with_token_symbols(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Replace each `asset_symbol` that is a configured unit with its token's symbol."""
    # Stage the small lookup so Spark knows its size; otherwise it plans a large join and shuffles the rows.
    symbols = staged(
        unit_tokens(warehouse).selectExpr(
            "unit AS asset_symbol", "asset_symbol AS _token"
        )
    )
    joined = join_salted(rows, symbols, "asset_symbol", NATIVE_UNIT, NATIVE_SYMBOL)
    return joined.withColumn("asset_symbol", coalesce("_token", "asset_symbol")).drop(
        "_token"
    )


def add_members(warehouse: Warehouse, spec: TableSpec, members: DataFrame) -> None:
    """Insert protocols or assets with their attributes and new ids, skipping names that already exist."""
    _add_members(
        warehouse.table(spec),
        first_per_key(members, spec.key, members.columns),
        next(iter(spec.columns)),
    )


def add_days(warehouse: Warehouse, time_ids: Collection[int]) -> None:
    """Insert the given date keys into the date dimension, skipping existing ones."""
    table = warehouse.table(DIM_DATE)
    with table.lock:
        base_version = table.version()
        existing_ids = {row.time_id for row in table.read().select("time_id").collect()}
        if missing_ids := sorted(set(time_ids) - existing_ids):
            keys = warehouse.spark.createDataFrame(pa.table({"time_id": missing_ids}))
            table.append(
                keys.withColumn("date", time_id_to_date()).withColumns(
                    calendar_parts("date")
                ),
                base_version,
            )


def fill_calendar(warehouse: Warehouse, start: date, end: date) -> None:
    """Add every day from `start` to `end`, inclusive. A reversed range adds nothing."""
    add_days(
        warehouse,
        [date_key(start + timedelta(days=n)) for n in range((end - start).days + 1)],
    )


def resolve_dates(
    warehouse: Warehouse, rows: DataFrame, time: str = "observed_at"
) -> DataFrame:
    """Add each row's UTC date key as `time_id`, and insert missing days into the date dimension."""
    keyed = rows.withColumn("time_id", time_id(utc_day(time)))
    add_days(
        warehouse, [row.time_id for row in keyed.select("time_id").distinct().collect()]
    )
    return keyed


def read_id_lookup(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the id lookup for the natural key `name`: `protocol_name`, `asset_symbol` or `unit`."""
    if name == "protocol_name":
        return warehouse.read(DIM_PROTOCOL).select(name, "protocol_id")
    if name == "asset_symbol":
        return warehouse.read(DIM_ASSET).select(name, "asset_id")
    return _read_unit_lookup(warehouse, accept_symbols=False)


def protocol_ids(
    warehouse: Warehouse,
    rows: DataFrame,
    order: Sequence[str] = OBSERVATION_ORDER,
    few: bool = False,
) -> DataFrame:
    """Insert new protocol names from `rows`, and return the full name-to-`protocol_id` lookup.

    If the rows have a `protocol_segment`, a new protocol takes it from its first row by `order`. Here and
    below, callers that know the row count is small can set `few` to skip the extra pass for bulk id assignment.
    """
    if "protocol_segment" in rows.columns:
        members = first_per_key(rows, ["protocol_name"], order)
    else:
        members = rows.selectExpr(
            "protocol_name", "string(NULL) AS protocol_segment"
        ).distinct()
    members = members.selectExpr(
        "protocol_name", "protocol_segment", "string(NULL) AS chain"
    )
    _add_members(warehouse.table(DIM_PROTOCOL), members, "protocol_id", few)
    return read_id_lookup(warehouse, "protocol_name")


def symbol_ids(warehouse: Warehouse, rows: DataFrame, few: bool = False) -> DataFrame:
    """Insert new asset symbols from `rows`, and return the full symbol-to-`asset_id` lookup."""
    is_native = col("asset_symbol") == NATIVE_SYMBOL
    members = rows.select("asset_symbol").dropna().distinct()
    members = members.withColumns(
        {
            "asset_name": col("asset_symbol"),
            "asset_policy_id": when(is_native, NATIVE_UNIT),
            "asset_fingerprint": when(is_native, ""),
        }
    )
    _add_members(warehouse.table(DIM_ASSET), members, "asset_id", few)
    return read_id_lookup(warehouse, "asset_symbol")


def unit_ids(
    warehouse: Warehouse,
    rows: DataFrame,
    accept_symbols: bool = False,
    few: bool = False,
) -> DataFrame:
    """Insert placeholders for unknown units in `rows`, and return the full unit-to-`asset_id` lookup.

    A placeholder uses the unit as its symbol, name and policy id. If `accept_symbols` is set, a unit
    that matches another asset's symbol resolves to that asset. Otherwise it is stored separately under
    the symbol `unit:<unit>`, so that it cannot impersonate that asset, and the native
    coin gets its standard symbol.
    """
    new_units = rows.select("unit").dropna().distinct()
    new_units = new_units.join(
        _read_unit_lookup(warehouse, accept_symbols), "unit", "left_anti"
    )
    is_native = (col("unit") == NATIVE_UNIT) & lit(not accept_symbols)
    new_units = new_units.withColumn(
        "asset_symbol", when(is_native, NATIVE_SYMBOL).otherwise(col("unit"))
    )
    existing_symbols = warehouse.read(DIM_ASSET).selectExpr(
        "asset_symbol", "true AS is_taken"
    )
    members = new_units.join(existing_symbols, "asset_symbol", "left").selectExpr(
        "if(is_taken, concat('unit:', unit), asset_symbol) AS asset_symbol",
        "unit AS asset_name",
        "unit AS asset_policy_id",
        "'' AS asset_fingerprint",
    )
    _add_members(warehouse.table(DIM_ASSET), members, "asset_id", few)
    return _read_unit_lookup(warehouse, accept_symbols)


def _read_unit_lookup(warehouse: Warehouse, accept_symbols: bool) -> DataFrame:
    """Map each known unit to an asset, preferring its alias, then the lowest id with that unit, then a symbol match."""
    assets = read_asset_dimension(warehouse)
    aliases = warehouse.table(UNIT_ALIASES)
    symbol_candidates = assets if accept_symbols else assets.filter("unit IS NULL")
    matches = [
        assets.filter("unit IS NOT NULL").selectExpr("unit", "asset_id", "1 AS choice"),
        symbol_candidates.selectExpr("asset_symbol AS unit", "asset_id", "2 AS choice"),
    ]
    if aliases.version().folders:
        aliased = assets.join(aliases.read(), list(UNIT_ALIASES.columns), "left_semi")
        matches.append(aliased.selectExpr("unit", "asset_id", "0 AS choice"))
    min_id_exprs = ", ".join(
        f"min(if(choice = {priority}, asset_id, NULL))" for priority in range(3)
    )
    return (
        union_all(*matches)
        .groupBy("unit")
        .agg(expr(f"coalesce({min_id_exprs}) AS asset_id"))
    )


def _find_pending_tokens(warehouse: Warehouse, tokens: DataFrame) -> DataFrame:
    """Return tokens whose settings are not stored yet, with their symbol's existing `asset_id`, if any."""
    existing_columns = ["decimals AS had_decimals", "unit AS had_unit"]
    existing = read_asset_dimension(warehouse).selectExpr(
        "asset_symbol", "asset_id", *existing_columns
    )
    joined = tokens.drop("asset_id").join(existing, "asset_symbol", "left")
    return joined.filter(
        "asset_id IS NULL OR had_decimals IS NULL AND decimals IS NOT NULL OR had_unit IS NULL AND unit IS NOT NULL"
    )


def _find_new_units(
    tokens: DataFrame, pending_tokens: DataFrame, tracked_units: DataFrame
) -> DataFrame:
    """Return the units being mapped to a token for the first time, with the schema of `tracked_units`."""
    incoming = deduplicate_tokens_by_unit(tokens).join(
        pending_tokens.select("asset_symbol"), "asset_symbol", "left_semi"
    )
    return incoming.select(*tracked_units.columns).join(
        tracked_units, "unit", "left_anti"
    )


def _plan_placeholder_merges(warehouse: Warehouse, units: DataFrame) -> DataFrame:
    """Return the placeholders for `units`, each with the target symbol and id of its token."""
    assets = read_asset_dimension(warehouse)
    inferred_assets = assets.filter("decimals IS NULL").selectExpr(
        "coalesce(unit, asset_symbol) AS unit",
        "asset_id AS placeholder_id",
        "asset_symbol AS placeholder_symbol",
    )
    default_symbol = f"if(unit = '{NATIVE_UNIT}', '{NATIVE_SYMBOL}', unit)"
    placeholders = inferred_assets.join(units, "unit").filter(
        f"placeholder_symbol <> asset_symbol AND placeholder_symbol IN (unit, concat('unit:', unit), {default_symbol})"
    )
    other_assets = assets.join(
        placeholders.selectExpr("placeholder_id AS asset_id"), "asset_id", "left_anti"
    )
    min_id = F.min("placeholder_id").over(Window.partitionBy("unit"))
    existing_ids = other_assets.select("asset_symbol", "asset_id")
    return placeholders.join(existing_ids, "asset_symbol", "left").withColumn(
        "asset_id", coalesce("asset_id", min_id)
    )


def _update_asset_dimension(table: Table, tokens: DataFrame, merges: DataFrame) -> None:
    """Delete merged placeholders and store the settings of tokens that inherit an id, in a single write."""
    base_version = table.version()
    placeholder_ids = merges.selectExpr("placeholder_id AS asset_id")
    targets = merges.select("asset_symbol", "asset_id").distinct()
    symbol_matches = tokens.dropna(subset="asset_id").join(
        placeholder_ids, "asset_id", "left_anti"
    )
    updates = union_all(
        tokens.drop("asset_id").join(targets, "asset_symbol"),
        symbol_matches.join(targets, "asset_symbol", "left_anti"),
    )
    replaced_ids = union_all(placeholder_ids, updates.select("asset_id"))
    table.overwrite(
        union_all(table.read().join(replaced_ids, "asset_id", "left_anti"), updates),
        based_on=base_version,
    )


def _seed_protocols(table: Table, protocols: DataFrame) -> None:
    """Insert new configured protocols, and backfill the attributes of those stored without a chain."""
    base_version = table.version()
    members = protocols.withColumnRenamed("chain_name", "chain")
    if table.is_empty():
        table.append(members, base_version)
        return
    existing = table.read().selectExpr(
        "protocol_name", "protocol_id", "chain IS NULL AS is_bare"
    )
    is_new = isnull("protocol_id")
    needs_update = expr("is_bare AND chain IS NOT NULL")
    joined = members.drop("protocol_id").join(existing, "protocol_name", "left")
    insert_count, update_count = joined.agg(
        count_if(is_new), count_if(needs_update)
    ).first()
    if update_count:
        upsert_by_key(table, joined.filter(needs_update), base_version)
    if insert_count:
        _add_members(table, members.drop("protocol_id"), "protocol_id", few=True)


def _add_members(
    table: Table, members: DataFrame, id_column: str, few: bool = False
) -> None:
    """Append new members, assigning sequential ids in natural key order after the highest used or reserved id."""
    base_version = table.version()
    existing = table.read()
    natural_key = list(table.spec.key)
    new_rows = members.join(existing, natural_key, "left_anti")
    if few:
        max_id = coalesce(
            greatest(
                existing.agg(F.max(id_column)).scalar(), lit(base_version.reserved_id)
            ),
            lit(0),
        )
        table.append(
            new_rows.withColumn(
                id_column, max_id + row_number().over(Window.orderBy(*natural_key))
            ),
            base_version,
        )
        return
    new_rows = range_partition(new_rows, natural_key)
    # Aggregate to one row per range partition of the new members, plus one for the existing members.
    grouped = union_all(
        new_rows.select("_slice", "_row"), existing.select(id_column)
    ).groupBy("_slice")
    partition_stats = grouped.agg(count("*"), F.min("_row"), F.max(id_column)).collect()
    used_ids = [base_version.reserved_id, *(max_id for *_, max_id in partition_stats)]
    next_id = max((value for value in used_ids if value is not None), default=0) + 1
    offsets = []
    for partition_id, row_count, first_row, _ in sorted(
        stats for stats in partition_stats if stats._slice is not None
    ):
        offsets.append(f"{partition_id}, {next_id - first_row}L")
        next_id += row_count
    if offsets:
        table.append(
            new_rows.withColumn(
                id_column, expr(f"_row + map({', '.join(offsets)})[_slice]")
            ),
            base_version,
        )

"""Streaming jobs for address holdings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from tidebook.functions.amounts import (
    USD_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    WHOLE_NUMBER_TYPE,
    parse_quantity,
)
from tidebook.functions.dates import month_id, time_id, utc_day
from tidebook.functions.names import NATIVE_DECIMALS, NATIVE_UNIT
from tidebook.operators.keyed import last_per_key, top_per_key, union_all
from tidebook.plans.valuation import with_run_value
from tidebook.session import run_concurrently, staged
from tidebook.sources.responses import (
    PRICES,
    UTXOS,
    filter_answered,
    decode_requests,
    parse_quoted_price,
)
from tidebook.sources.tokens import deduplicate_tokens_by_unit
from tidebook.streaming.runner import StreamJob
from tidebook.warehouse import Warehouse
from tidebook.warehouse.schema import (
    DAY_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    TableSpec,
)
from tidebook.warehouse.writes import BatchStats, insert_missing

# Native coin quantity per successfully fetched UTXO page; null if the page has no native coins.
NATIVE_PAGES = TableSpec(
    "native_pages",
    {
        "fetched_at": "timestamp",
        "address": "string",
        "page": "int",
        "quantity": WHOLE_NUMBER_TYPE,
        "time_id": "int",
    },
    key=("fetched_at", "address", "page"),
    optional=("quantity",),
    partition_by=DAY_PARTITION_COLUMNS,
)

# Native coin quote per run with a successful price request; null if the response omitted the quote.
NATIVE_QUOTES = TableSpec(
    "native_quotes",
    {"fetched_at": "timestamp", "price_usd": PRICE_TYPE, "month_id": "int"},
    key=("fetched_at",),
    optional=("price_usd",),
    partition_by=MONTH_PARTITION_COLUMNS,
)

# Corrections are appended with a higher `revision`; `read_current_collateral` returns the latest values.
COLLATERAL_VALUES = TableSpec(
    "collateral_values",
    {
        "fetched_at": "timestamp",
        "address": "string",
        "quantity": WHOLE_NUMBER_TYPE,
        "value_usd": USD_TYPE,
        "priced": "boolean",
        "revision": "bigint",
        "time_id": "int",
    },
    key=("fetched_at", "address", "revision"),
    partition_by=DAY_PARTITION_COLUMNS,
)

_BALANCE_SCHEMA = {
    "unit": "string",
    "address": "string",
    "quantity": QUANTITY_TYPE,
    "observed_at": "timestamp",
}

# Append-only log of each updated holder's latest balance after every batch.
BALANCE_LOG = TableSpec(
    "balance_log",
    {**_BALANCE_SCHEMA, "holding_id": "bigint", "time_id": "int"},
    key=("unit", "address", "holding_id"),
    partition_by=DAY_PARTITION_COLUMNS,
)

# All holders ranked above a token's `cutoff`, or all with a positive balance if `cutoff` is null.
HOLDER_SHORTLIST = TableSpec(
    "holder_shortlist",
    {
        **_BALANCE_SCHEMA,
        "cutoff": f"struct<shortfall: {QUANTITY_TYPE}, address: string>",
    },
    key=("unit", "address"),
    optional=("cutoff",),
)

TOP_HOLDERS = TableSpec(
    "top_holders",
    {
        "unit": "string",
        "holder_rank": "int",
        "address": "string",
        "quantity": QUANTITY_TYPE,
        "observed_at": "timestamp",
    },
    key=("unit", "holder_rank"),
)


def collateral_value(warehouse: Warehouse, tokens: DataFrame) -> StreamJob:
    """Build a job that values each address's native coins at the quote from the same run.

    UTXO pages and quotes are both persisted, so either can arrive first. A new page revalues its address,
    and a new quote revalues its whole run.
    """
    native_token = (
        deduplicate_tokens_by_unit(tokens).filter(col("unit") == NATIVE_UNIT).first()
    )
    store_batch = partial(
        _store_collateral, warehouse, native_token.feed_id if native_token else None
    )

    def filter_utxo_and_price_responses(responses: DataFrame) -> DataFrame:
        return responses.filter(col("source_name").isin(UTXOS.name, PRICES.name))

    return StreamJob(
        "collateral_value",
        "api_responses",
        warehouse,
        filter_utxo_and_price_responses,
        store_batch,
    )


def read_current_collateral(warehouse: Warehouse) -> DataFrame:
    """Read the output of `collateral_value`, keeping the latest revision per run and address."""
    latest = last_per_key(
        warehouse.read(COLLATERAL_VALUES),
        ["time_id", "fetched_at", "address"],
        ["revision"],
    )
    return latest.drop("revision")


def top_holders(
    warehouse: Warehouse,
    tokens: DataFrame,
    count: int = 10,
    reserve: int = 500,
    state_partitions: int | None = None,
) -> StreamJob:
    """Build a job that maintains the top `count` holders of every known token.

    The state store keeps each holder's latest balance and emits only those updated by a batch. These are
    merged into a shortlist of up to `count + reserve` holders. A token's holders are fully re-ranked only
    when balance decreases have exhausted its reserve.
    """

    def get_latest_balances(holdings: DataFrame) -> DataFrame:
        return (
            holdings.filter("quantity IS NOT NULL")
            .join(tokens.select("unit"), "unit", "left_semi")
            .groupBy("unit", "address")
            .agg(F.max(struct("observed_at", "holding_id", "quantity")).alias("latest"))
            .select("unit", "address", "latest.*")
        )

    store_batch = partial(_store_balances, warehouse, count, count + reserve)
    return StreamJob(
        "top_holders",
        "address_holdings",
        warehouse,
        get_latest_balances,
        store_batch,
        "update",
        state_partitions,
    )


def _store_balances(
    warehouse: Warehouse, count: int, depth: int, balances: DataFrame
) -> None:
    log = warehouse.table(BALANCE_LOG)
    shortlist = warehouse.table(HOLDER_SHORTLIST)
    balances = staged(balances)
    log.append(balances.withColumn("time_id", time_id(utc_day("observed_at"))))

    # Sort by quantity descending, breaking ties by address.
    sort_key = struct((-col("quantity")).alias("shortfall"), "address")
    cutoffs = shortlist.read().select("unit", "cutoff").dropna().distinct()
    candidates = staged(
        union_all(
            shortlist.read()
            .join(balances, ["unit", "address"], "left_anti")
            .drop("cutoff"),
            balances,
        )
        .join(cutoffs, "unit", "left")
        .filter((col("quantity") > 0) & coalesce(sort_key < col("cutoff"), lit(True)))
    )
    units_with_enough_holders = (
        candidates.groupBy("unit").count().filter(col("count") >= count)
    )
    if depleted_units := [
        row.unit
        for row in cutoffs.join(
            units_with_enough_holders, "unit", "left_anti"
        ).collect()
    ]:
        is_depleted = col("unit").isin(depleted_units)
        all_holders = last_per_key(
            log.read().filter(is_depleted),
            ["unit", "address"],
            ["observed_at", "holding_id"],
        )
        candidates = union_all(
            candidates.filter(~is_depleted), all_holders.filter("quantity > 0")
        )

    new_cutoff = F.max(when(col("position") > depth, sort_key)).over(
        Window.partitionBy("unit")
    )
    ranked = top_per_key(candidates, ["unit"], [sort_key], depth + 1)
    shortlist.overwrite(
        ranked.withColumn("cutoff", coalesce(new_cutoff, "cutoff")).filter(
            f"position <= {depth}"
        )
    )
    warehouse.table(TOP_HOLDERS).overwrite(
        top_per_key(shortlist.read(), ["unit"], [sort_key], count, "holder_rank")
    )


def _store_collateral(
    warehouse: Warehouse, native_feed: str | None, responses: DataFrame
) -> None:
    page_table = warehouse.table(NATIVE_PAGES)
    value_table = warehouse.table(COLLATERAL_VALUES)
    day = utc_day("fetched_at")

    def insert_new_rows(spec: TableSpec, df: DataFrame) -> tuple[DataFrame, BatchStats]:
        df = staged(
            df.withColumns({"time_id": time_id(day), "month_id": month_id(day)})
        )
        stats = _get_run_extent(df)
        insert_missing(
            warehouse.table(spec),
            df,
            stats if spec.partition_by == DAY_PARTITION_COLUMNS else None,
        )
        return df, stats

    (pages, page_stats), (_, quote_stats) = run_concurrently(
        warehouse.spark,
        lambda: insert_new_rows(NATIVE_PAGES, _extract_native_pages(responses)),
        lambda: insert_new_rows(
            NATIVE_QUOTES, _extract_native_quotes(responses, native_feed)
        ),
    )
    addresses = (
        pages.filter(~quote_stats.among).select("fetched_at", "address").distinct()
    )
    affected_pages = union_all(
        quote_stats.stored_in(page_table),
        page_stats.stored_in(page_table).join(
            addresses, ["fetched_at", "address"], "left_semi"
        ),
    )
    native_columns = {"unit": lit(NATIVE_UNIT)}
    holdings = (
        affected_pages.filter("quantity IS NOT NULL")
        .groupBy("fetched_at", "address", "time_id")
        .agg(F.sum("quantity").alias("quantity"))
        .withColumns(native_columns)
    )
    months = {day_key // 100 for day_key in (*page_stats.periods, *quote_stats.periods)}
    quotes = warehouse.table(NATIVE_QUOTES).read(months)
    valuations = with_run_value(
        holdings,
        quotes.withColumns({**native_columns, "decimals": lit(NATIVE_DECIMALS)}),
    )
    base_version = value_table.version()
    value_table.append(
        valuations.withColumn("revision", lit(base_version.number + 1)), base_version
    )


def _get_run_extent(batch: DataFrame) -> BatchStats:
    """Collect a batch's days and runs. Files are sorted by run, so the run filter enables data skipping."""
    runs = collect_set(unix_micros("fetched_at"))
    row_count, days, run_micros = batch.agg(
        F.count("*"), collect_set("time_id"), runs
    ).first()
    in_list = ", ".join(f"timestamp_micros({micros})" for micros in run_micros)
    return BatchStats(
        row_count,
        days,
        among=expr(f"fetched_at IN ({in_list})" if row_count else "false"),
    )


def _extract_native_pages(responses: DataFrame) -> DataFrame:
    amounts = expr(
        f"filter(flatten(array_compact(payload.amount)), a -> a.unit = '{NATIVE_UNIT}')"
    )
    valid_quantities = array_compact(
        transform(amounts, lambda amount: parse_quantity(amount["quantity"]))
    )
    total = aggregate(
        valid_quantities,
        lit(None).cast(WHOLE_NUMBER_TYPE),
        lambda acc, x: coalesce(acc + x, x),
    )
    return filter_answered(decode_requests(responses, UTXOS)).select(
        "fetched_at",
        col("request_key").alias("address"),
        "page",
        total.alias("quantity"),
    )


def _extract_native_quotes(responses: DataFrame, native_feed: str | None) -> DataFrame:
    native_entry = col("payload")[lit(native_feed).cast("string")]
    valid_responses = filter_answered(decode_requests(responses, PRICES))
    return valid_responses.select(
        "fetched_at", parse_quoted_price(native_entry).alias("price_usd")
    )

"""Restate stored TVL rows that have a placeholder value because their run had no price quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    timestamp_seconds,
    unix_date,
    xxhash64,
)

from tidebook.functions.amounts import USD_TYPE, usd_value
from tidebook.functions.dates import DAY_SECONDS, date_of_key, month_id, utc_day
from tidebook.operators.keyed import (
    filter_by_ids,
    last_per_key,
    prepare_lookup,
    with_bloom_filter_flag,
)
from tidebook.operators.timeline import asof_join
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.valuation import join_utxo_amounts
from tidebook.quality.plausibility import exclude_outlier_ticks
from tidebook.session import staged, staged_with
from tidebook.sources.responses import UTXOS, decode_requests
from tidebook.sources.tokens import deduplicate_tokens_by_unit
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import read_asset_dimension
from tidebook.warehouse.schema import MONTH_PARTITION_COLUMNS, FACT_TVL, TableSpec
from tidebook.warehouse.writes import upsert_by_key

# Imported history may contain duplicate fact keys, so `observed_at` and `seq` are needed to identify a row.
FACT_ROW = [*FACT_TVL.key, "observed_at", "seq"]
_HOLDING = ["address", "observed_at", "unit"]

RESTATEMENTS = TableSpec(
    "tvl_restatements",
    {
        **{name: FACT_TVL.columns[name] for name in FACT_ROW},
        "previous_usd": USD_TYPE,
        "restated_usd": USD_TYPE,
        "tick_id": "bigint",
        "month_id": "int",
    },
    key=tuple(FACT_ROW),
    partition_by=MONTH_PARTITION_COLUMNS,
)


def restate_unpriced(inputs: LoadInputs, warehouse: Warehouse) -> None:
    """Revalue each unpriced row using the latest non-outlier tick of its token's feed as of the row's run.

    Rows with no token, feed or tick are left unchanged, as are rows whose value would overflow. Each change is
    written to `RESTATEMENTS` before it is applied, so a failure between the two writes loses no data. Only days
    with a restated row are rewritten.

    The inputs are filtered in stages: rows whose feed already had a tick, then the ticks of those feeds, then the
    responses for rows that matched a price. Rows that can never be priced only cost a scan.
    """
    fact_table = warehouse.table(FACT_TVL)
    read_version = fact_table.version()
    ticks = inputs.table("price_ticks")
    first_ticks = (
        ticks.filter("price_usd > 0")
        .groupBy("feed_id")
        .agg(F.min("observed_at").alias("first_tick"))
    )
    tokens = (
        deduplicate_tokens_by_unit(inputs.tokens)
        .drop("asset_symbol")
        .join(first_ticks, "feed_id")
    )
    priceable_assets = prepare_lookup(
        read_asset_dimension(warehouse).select("asset_id", "unit").join(tokens, "unit")
    )
    unpriced, stats = staged_with(
        fact_table.read()
        .filter("NOT priced")
        .join(priceable_assets, "asset_id")
        .filter("observed_at >= first_tick"),
        last_day=F.max(unix_date(utc_day("observed_at"))),
    )
    if stats.last_day is None:
        return

    cutoff = timestamp_seconds(lit((stats.last_day + 1) * DAY_SECONDS))
    feed_ticks = filter_by_ids(
        ticks.filter(col("observed_at") < cutoff),
        unpriced.select("feed_id").distinct(),
        "feed_id",
    )
    prices = staged(
        last_per_key(
            exclude_outlier_ticks(feed_ticks), ["feed_id", "observed_at"], ["tick_id"]
        )
    )
    priced_rows, stats = staged_with(
        asof_join(unpriced, prices, ["feed_id"], "observed_at").filter(
            "tick_id IS NOT NULL"
        ),
        days=collect_set("time_id"),
    )
    if not stats.days:
        return

    restated = staged(
        priced_rows.join(
            _get_held_quantities(
                inputs.on_days(list(map(date_of_key, stats.days))), priced_rows
            ),
            _HOLDING,
        )
        .withColumn(
            "restated_usd",
            usd_value(col("quantity"), col("decimals"), col("price_usd")),
        )
        .filter("restated_usd IS NOT NULL")
    )
    audit_rows = restated.withColumns(
        {"previous_usd": col("tvl_usd"), "month_id": month_id(utc_day("observed_at"))}
    )
    upsert_by_key(warehouse.table(RESTATEMENTS), audit_rows)
    upsert_by_key(
        fact_table,
        restated.withColumns({"tvl_usd": col("restated_usd"), "priced": lit(True)}),
        read_version,
        FACT_ROW,
    )


def get_unpriced_or_restated_rows(warehouse: Warehouse) -> DataFrame:
    """Return unpriced or restated TVL rows with their `previous_usd` and the `tick_id` used, if any.

    A Bloom filter prunes rows that were always priced before the join with the restatements table.
    """
    facts = warehouse.read(FACT_TVL)
    restatements = warehouse.read(RESTATEMENTS)
    row_hash = xxhash64(*FACT_ROW).alias("row")
    flagged_facts = with_bloom_filter_flag(
        facts.select("*", row_hash),
        restatements.select(row_hash),
        "row",
        "may_be_restated",
    )
    return (
        flagged_facts.filter("may_be_restated OR NOT priced")
        .join(restatements, FACT_ROW, "left")
        .filter("tick_id IS NOT NULL OR NOT priced")
        .select(
            *facts.columns,
            coalesce("previous_usd", "tvl_usd").alias("previous_usd"),
            "tick_id",
        )
    )


def _get_held_quantities(inputs: LoadInputs, rows: DataFrame) -> DataFrame:
    """Sum holdings by unit for each address and run in `rows`. A Bloom filter avoids decoding unrelated responses."""
    request_keys = rows.selectExpr("address", "observed_at AS fetched_at").distinct()
    pages = inputs.responses.filter(col("source_name") == UTXOS.name)
    flagged_pages = with_bloom_filter_flag(
        pages.withColumn("request", xxhash64("request_key", "fetched_at")),
        request_keys.select(xxhash64("address", "fetched_at").alias("request")),
        "request",
        "is_wanted",
    )
    amounts = join_utxo_amounts(
        request_keys, decode_requests(flagged_pages.filter("is_wanted"), UTXOS)
    )
    observed_amounts = amounts.withColumnRenamed("fetched_at", "observed_at")
    return observed_amounts.groupBy(*_HOLDING).agg(F.sum("quantity").alias("quantity"))

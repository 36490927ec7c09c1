"""Token prices: the raw log of every tracked quote, and each token's latest price per day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidebook.functions.dates import utc_day
from tidebook.operators.keyed import last_per_key
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.quality.responses import find_unquoted_tokens
from tidebook.session import run_concurrently
from tidebook.sources.responses import PRICES
from tidebook.sources.tokens import join_prices_to_tokens
from tidebook.warehouse import Warehouse
from tidebook.warehouse.facts import LoadReport, upsert_facts
from tidebook.warehouse.history import import_ticks
from tidebook.warehouse.retention import drop_expired_partitions
from tidebook.warehouse.schema import FACT_PRICE, MISSING_QUOTES
from tidebook.warehouse.writes import append_audit_records


def quotes_to_ticks(quotes: DataFrame) -> DataFrame:
    """Convert quotes to price log ticks, using the response ID and run timestamp."""
    return quotes.selectExpr(
        "response_id AS tick_id", "feed_id", "price_usd", "fetched_at AS observed_at"
    )


def get_daily_prices(ticks: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the latest tick per token and day as price fact rows."""
    latest_ticks = last_per_key(
        ticks, ["feed_id", utc_day("observed_at")], ["observed_at", "tick_id"]
    )
    return join_prices_to_tokens(latest_ticks, tokens).select(
        "asset_symbol",
        "price_usd",
        lit(labels.PRICE_FEED).alias("data_source"),
        "observed_at",
        col("tick_id").alias("seq"),
    )


def upsert_daily_prices(
    warehouse: Warehouse, ticks: DataFrame, tokens: DataFrame
) -> LoadReport:
    """Upsert each token's daily price from its latest tick. Other days are unchanged."""
    return upsert_facts(
        warehouse, FACT_PRICE, get_daily_prices(ticks, tokens), "token_price_load"
    )


def classify_upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each daily price after an upsert as 'inserted', 'updated' or 'kept'."""
    previous_ticks = before.selectExpr(
        *FACT_PRICE.key, "struct(observed_at, seq) AS earlier_tick"
    )
    outcome_expr = """CASE WHEN earlier_tick IS NULL THEN 'inserted'
                      WHEN earlier_tick = struct(observed_at, seq) THEN 'kept'
                      ELSE 'updated' END AS outcome"""
    return after.join(previous_ticks, list(FACT_PRICE.key), "left").selectExpr(
        *after.columns, outcome_expr
    )


def load_token_prices(
    inputs: LoadInputs, warehouse: Warehouse, as_of: datetime, retention_days: int = 0
) -> LoadReport:
    """Append tracked quotes to the price log, upsert daily prices and record missing quotes."""
    inputs.prepare(PRICES, seed=warehouse)
    ticks = quotes_to_ticks(inputs.quotes)
    unquoted_tokens = find_unquoted_tokens(inputs.requests(PRICES), inputs.tokens)
    report, *_ = run_concurrently(
        warehouse.spark,
        lambda: upsert_daily_prices(warehouse, ticks, inputs.tokens),
        lambda: import_ticks(warehouse, ticks),
        lambda: inputs.report_failures(warehouse, PRICES),
        lambda: append_audit_records(
            warehouse.table(MISSING_QUOTES), unquoted_tokens, "fetched_at"
        ),
    )
    if retention_days > 0:
        drop_expired_partitions(warehouse.table(FACT_PRICE), as_of, retention_days)
    return report

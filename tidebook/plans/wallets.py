"""Rank and load the top holders of each protocol's token."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tidebook.operators.keyed import top_per_key, with_bloom_filter_flag
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.valuation import with_run_value
from tidebook.session import run_concurrently
from tidebook.sources.responses import HOLDERS, PRICES, deduplicate_holders
from tidebook.warehouse import Warehouse
from tidebook.warehouse.facts import LoadReport, insert_facts
from tidebook.warehouse.retention import drop_expired_partitions
from tidebook.warehouse.schema import FACT_WALLET


def get_top_holders(inputs: LoadInputs, top_n: int = 10) -> DataFrame:
    """Return the top marker token holders per protocol and run. The USD balance is 0 if there is no quote."""
    inputs.prepare(HOLDERS, PRICES)
    holders = deduplicate_holders(inputs.listings.filter("quantity IS NOT NULL"))
    top_holders = top_per_key(
        holders,
        ["unit", "fetched_at"],
        [desc("quantity"), "address"],
        top_n,
        "holder_rank",
    )
    marker_units = inputs.protocols.selectExpr("protocol_name", "marker_unit AS unit")
    # Most quotes belong to runs with no holder listings, so filter them out before the shuffle.
    quotes = with_bloom_filter_flag(
        inputs.unit_quotes, inputs.requests(HOLDERS), "fetched_at", "is_wanted"
    )
    return with_run_value(
        top_holders.join(marker_units, "unit"), quotes.filter("is_wanted")
    ).selectExpr(
        "protocol_name",
        "fetched_at AS observed_at",
        "holder_rank",
        "address AS wallet_address",
        "unit",
        "value_usd AS balance_usd",
        "response_id AS seq",
    )


def build_wallet_facts(inputs: LoadInputs) -> DataFrame:
    """Build wallet fact rows from `get_top_holders`."""
    return get_top_holders(inputs).withColumn("data_source", lit(labels.ON_CHAIN))


def load_top_wallets(
    inputs: LoadInputs, warehouse: Warehouse, as_of: datetime, retention_days: int = 0
) -> LoadReport:
    """Store each run's top ten holders. Later runs that day insert new wallets but never update existing rows."""
    inputs.prepare(HOLDERS, PRICES, seed=warehouse)
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: insert_facts(
            warehouse, FACT_WALLET, build_wallet_facts(inputs), "top_wallets_load"
        ),
        lambda: inputs.report_failures(warehouse, HOLDERS, PRICES),
    )
    if retention_days > 0:
        drop_expired_partitions(warehouse.table(FACT_WALLET), as_of, retention_days)
    return report

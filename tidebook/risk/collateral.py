"""Collateral ratios for collateralized debt positions (CDPs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidebook.functions.amounts import safe_ratio
from tidebook.functions.dates import utc_day
from tidebook.operators.keyed import last_per_key
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.tvl import CDP, protocols_in
from tidebook.plans.valuation import (
    join_utxo_amounts,
    aggregate_position_amounts,
    with_run_value,
    exclude_debt_units,
)
from tidebook.session import staged
from tidebook.sources.responses import (
    HOLDERS,
    PRICES,
    UTXOS,
    filter_answered,
    deduplicate_holders,
)

_POSITION_RUN_KEY = ["protocol_name", "address", "fetched_at"]


def compute_collateral_ratios(inputs: LoadInputs) -> DataFrame:
    """Compute each position's daily collateral-to-debt ratio from the day's last run that fetched both.

    The debt is the address's listed quantity of the protocol's debt asset, which must have a quote. Unlike
    in the TVL load, every quoted unit is valued at its price and unquoted units at zero, so the ratio
    is a lower bound when `unpriced_units` is above 0. A valid response with no collateral gives a ratio of 0.
    """
    inputs.prepare(HOLDERS, UTXOS, PRICES)
    holders = deduplicate_holders(inputs.listings.filter("quantity IS NOT NULL"))
    fetched_addresses = (
        filter_answered(inputs.requests(UTXOS))
        .selectExpr("request_key AS address", "fetched_at")
        .distinct()
    )
    debts = staged(
        with_run_value(holders, inputs.unit_quotes)
        .filter("value_usd > 0")
        .selectExpr(
            "unit AS marker_unit", "address", "fetched_at", "value_usd AS debt_usd"
        )
        .join(protocols_in(inputs, CDP), "marker_unit")
        .join(fetched_addresses, ["address", "fetched_at"], "left_semi")
    )
    amounts = exclude_debt_units(
        join_utxo_amounts(debts.drop("debt_usd"), inputs.requests(UTXOS))
    )
    collateral = (
        with_run_value(aggregate_position_amounts(amounts), inputs.unit_quotes)
        .groupBy(*_POSITION_RUN_KEY)
        .agg(
            expr("sum(value_usd) AS collateral_usd"),
            expr("count_if(NOT priced) AS unpriced_units"),
        )
    )
    positions = debts.join(collateral, _POSITION_RUN_KEY, "left").fillna(
        0, ["collateral_usd", "unpriced_units"]
    )
    positions = positions.withColumn("snapshot_date", utc_day("fetched_at"))
    return last_per_key(
        positions, ["protocol_name", "snapshot_date", "address"], ["fetched_at"]
    ).select(
        "protocol_name",
        "snapshot_date",
        "address",
        col("fetched_at").alias("observed_at"),
        "debt_usd",
        "collateral_usd",
        "unpriced_units",
        safe_ratio(col("collateral_usd"), col("debt_usd")).alias("collateral_ratio"),
    )

"""Load supply and borrow APYs for lending pools."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.warehouse import Warehouse
from tidebook.warehouse.facts import LoadReport, insert_facts
from tidebook.warehouse.retention import expire_protocol_rows
from tidebook.warehouse.schema import FACT_APY


def unpivot_lending_rates(lending_rates: DataFrame) -> DataFrame:
    """Unpivot each observation into '<pool> - Supply' and '<pool> - Borrow' rows, to be validated independently."""
    unpivoted_rates = lending_rates.unpivot(
        ["rate_id", "protocol_name", "asset_symbol", "pool_name", "observed_at"],
        [col("supply_apy").alias("Supply"), col("borrow_apy").alias("Borrow")],
        "side",
        "apy_value",
    )
    return unpivoted_rates.select(
        "protocol_name",
        "asset_symbol",
        concat("pool_name", lit(" - "), "side").alias("pool_name"),
        "apy_value",
        lit(labels.ESTIMATED).alias("data_source"),
        "observed_at",
        col("rate_id").alias("seq"),
    )


def load_apy_snapshots(
    inputs: LoadInputs, warehouse: Warehouse, as_of: datetime, retention_days: int = 0
) -> LoadReport:
    """Store each pool's first valid supply and borrow rate of the day.

    Protocols and assets are looked up by name, so this load needs no settings.
    """
    rates = inputs.table("lending_rates")
    report = insert_facts(
        warehouse,
        FACT_APY,
        unpivot_lending_rates(rates),
        "apy_snapshot_load",
        also_required=["pool_name"],
    )
    if retention_days > 0:
        policy = rates.select(
            "protocol_name", lit(retention_days).alias("retention_days")
        )
        expire_protocol_rows(
            warehouse, warehouse.table(FACT_APY), as_of, policy.distinct()
        )
    return report

"""Load the daily risk metrics into the warehouse."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidebook.functions.dates import start_of_day
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.risk.metrics import (
    METRIC_NAMES,
    join_protocol_metrics,
    compute_concentration_from_summary,
    compute_risk_metrics_as_of,
    compute_risk_metrics_by_day,
    compute_volatility,
)
from tidebook.risk.summary import refresh_wallet_summary
from tidebook.session import checkpointed
from tidebook.warehouse import Warehouse
from tidebook.warehouse.facts import LoadReport, insert_facts
from tidebook.warehouse.history import read_history
from tidebook.warehouse.retention import drop_expired_partitions
from tidebook.warehouse.schema import FACT_RISK

# Whether metrics are computed from the warehouse fact tables or from the input history tables.
FactSource = Literal["warehouse", "inputs"]


def store_risk_metrics(warehouse: Warehouse, metrics: DataFrame) -> LoadReport:
    """Store one row per metric with its data source. `metrics` has one row per protocol and `observed_at`."""
    fact_rows = metrics.unpivot(
        ["protocol_name", "observed_at"], METRIC_NAMES, "metric_name", "metric_value"
    ).withColumns({"data_source": lit(labels.CALCULATED), "seq": lit(0)})
    return insert_facts(warehouse, FACT_RISK, fact_rows, "risk_metrics_load")


def with_as_of_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set `observed_at` to `as_of` on every row, treating a naive datetime as UTC."""
    return df.withColumn("observed_at", lit(as_of.replace(tzinfo=as_of.tzinfo or UTC)))


def load_risk_metrics(
    inputs: LoadInputs,
    warehouse: Warehouse,
    as_of: datetime,
    retention_days: int = 0,
    facts_from: FactSource = "warehouse",
) -> LoadReport:
    """Compute and store the metrics for every configured protocol on the as-of date.

    When using warehouse facts, read only the last week of TVL and the wallet days that changed since the last run.
    """
    protocols, snapshots, wallets = _read_history(inputs, warehouse, facts_from)
    if facts_from == "warehouse":
        concentration = compute_concentration_from_summary(
            refresh_wallet_summary(warehouse), as_of
        )
        metrics = join_protocol_metrics(
            protocols, compute_volatility(snapshots, as_of), concentration
        )
    else:
        metrics = compute_risk_metrics_as_of(protocols, snapshots, wallets, as_of)
    report = store_risk_metrics(warehouse, with_as_of_timestamp(metrics, as_of))
    if retention_days > 0:
        drop_expired_partitions(warehouse.table(FACT_RISK), as_of, retention_days)
    return report


def backfill_risk_metrics(
    inputs: LoadInputs, warehouse: Warehouse, facts_from: FactSource = "warehouse"
) -> DataFrame:
    """Backfill missing days in the risk table and return the unrounded metrics for all days."""
    metrics = checkpointed(
        compute_risk_metrics_by_day(*_read_history(inputs, warehouse, facts_from))
    )
    store_risk_metrics(
        warehouse, metrics.withColumn("observed_at", start_of_day("snapshot_date"))
    )
    return metrics


def _read_history(
    inputs: LoadInputs, warehouse: Warehouse, facts_from: FactSource
) -> list[DataFrame]:
    """Read the configured protocols, TVL facts and wallet facts with consistent protocol IDs."""
    inputs.seed(warehouse, "protocols")
    read_table = {
        "warehouse": partial(read_history, warehouse),
        "inputs": inputs.table,
    }[facts_from]
    protocols = read_table("protocols").join(
        inputs.protocols, "protocol_name", "left_semi"
    )
    return [protocols, read_table("tvl_snapshots"), read_table("wallet_snapshots")]

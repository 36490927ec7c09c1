"""Integrity checks that a database would enforce: constraints, foreign keys and unique keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tidebook.functions.amounts import exact_difference
from tidebook.operators.constraints import (
    Constraints,
    accepted,
    get_rejected_rows,
    with_violations,
)
from tidebook.session import checkpointed, run_concurrently
from tidebook.warehouse import Warehouse
from tidebook.warehouse.schema import FACT_APY
from tidebook.warehouse.writes import quarantine

INCOMING_CONSTRAINTS = {
    "tvl_observations": Constraints(required=("protocol_name", "tvl_usd")),
    "lending_rates": Constraints(
        required=("protocol_name", "pool_name", "supply_apy", "borrow_apy"),
        ranges=dict.fromkeys(
            ("supply_apy", "borrow_apy"), FACT_APY.columns["apy_value"]
        ),
    ),
}


def validate_incoming_rows(
    warehouse: Warehouse, table: str, df: DataFrame, accepted_path: str
) -> DataFrame:
    """Write an incoming table's valid rows to a new directory and quarantine the invalid rows.

    Both outputs are deduplicated. Returns the rejected rows with their `violations`.
    """
    validated = with_violations(df, INCOMING_CONSTRAINTS[table])
    rejected = checkpointed(get_rejected_rows(validated).distinct())
    run_concurrently(
        warehouse.spark,
        lambda: accepted(validated).distinct().write.parquet(accepted_path),
        lambda: quarantine(warehouse, f"screen_{table}", rejected),
    )
    return rejected


def with_missing_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `missing_keys`, an array of (column_name, missing_id) for each orphaned foreign key.

    `dimensions` maps foreign key columns to their dimension tables. Null keys are not reported.
    """
    foreign_keys = [key for key in dimensions if key in facts.columns]
    joined = facts
    for key in foreign_keys:
        joined = joined.join(
            dimensions[key].selectExpr(key, f"true AS _has_{key}"), key, "left"
        )
    missing_key_exprs = ", ".join(
        f"if({key} IS NOT NULL AND _has_{key} IS NULL,"
        f" array(struct('{key}' AS column_name, bigint({key}) AS missing_id)), array())"
        for key in foreign_keys
    )
    return joined.selectExpr(
        *facts.columns, f"concat({missing_key_exprs}) AS missing_keys"
    )


def find_duplicate_keys(
    facts: DataFrame, key_cols: Sequence[str], measure_col: str
) -> DataFrame:
    """Return each duplicate key's row count, earliest snapshot ID and the total value of its later rows."""
    earliest_row = F.min(struct("observed_at", "snapshot_id", measure_col))
    return (
        facts.groupBy(*key_cols)
        .agg(
            count("*").alias("row_count"),
            earliest_row["snapshot_id"].alias("first_snapshot_id"),
            exact_difference(F.sum(measure_col), earliest_row[measure_col]).alias(
                "excess_usd"
            ),
        )
        .filter("row_count > 1")
    )

"""Tests for restatement reporting and the size of the files a restatement rewrites. Addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql.functions import lit

from tests.builders import collect_sorted_rows
from tidebook.plans.restatement import RESTATEMENTS, get_unpriced_or_restated_rows
from tidebook.warehouse.schema import FACT_TVL


def positions(spark, count):
    """Build TVL rows for a single day, with only the first row unpriced."""
    key_exprs = [
        "1 AS protocol_id",
        "1 AS asset_id",
        "20250709 AS time_id",
        "sha2(string(id), 256) AS address",
    ]
    value_exprs = [
        "7 AS tvl_usd",
        "id > 0 AS priced",
        "timestamp_seconds(0) AS observed_at",
        "id AS seq",
    ]
    return spark.range(count).selectExpr(*key_exprs, *value_exprs)


def test_only_unpriced_and_restated_rows_are_reported(spark, warehouse):
    positions_df = positions(spark, 100)
    restatement_values = {
        "previous_usd": 3,
        "restated_usd": 7,
        "tick_id": 42,
        "month_id": 202507,
    }
    warehouse.table(FACT_TVL).append(positions_df)
    restatement_df = positions_df.filter("seq = 1").withColumns(
        {name: lit(value) for name, value in restatement_values.items()}
    )
    warehouse.table(RESTATEMENTS).append(restatement_df)
    reported_rows = collect_sorted_rows(
        get_unpriced_or_restated_rows(warehouse),
        "seq",
        "previous_usd",
        "tvl_usd",
        "tick_id",
    )
    assert reported_rows == [(0, 7, 7, None), (1, 3, 7, 42)]


def test_fact_files_compress_below_raw_address_size(spark, warehouse):
    table = warehouse.table(FACT_TVL)
    table.append(positions(spark, 10_000))
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 0.7 * 64 * 10_000
    )

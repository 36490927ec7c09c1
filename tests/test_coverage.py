"""Tests for the `calendar` SQL table function and gap detection in daily snapshots."""

from __future__ import annotations

import pytest

from tests.builders import day, create_df, collect_sorted_rows, add_row_ids
from tidebook.functions.dates import register_calendar
from tidebook.quality.coverage import compute_daily_coverage
from tidebook.serving.views import register_views
from tidebook.warehouse import schema
from tidebook.warehouse.dimensions import fill_calendar


def test_calendar_function_generates_date_dimension_without_stored_rows(
    spark, warehouse
):
    register_views(warehouse)
    calendar_df = spark.sql("SELECT * FROM calendar(DATE '2023-12-25', '2025-01-05')")
    days = collect_sorted_rows(
        calendar_df.withColumnRenamed("calendar_date", "date"), *schema.DIM_DATE.columns
    )
    assert (
        20241230,
        day("2024-12-30"),
        2024,
        12,
        30,
        1,
        "Monday",
        "December",
        4,
        1,
    ) in days
    fill_calendar(warehouse, day("2023-12-25"), day("2025-01-05"))
    assert days == collect_sorted_rows(warehouse.read(schema.DIM_DATE))


@pytest.mark.parametrize(
    ("arguments", "days"),
    [
        ("'2025-01', '2025-01'", 1),
        ("'2025-01-02', '2025-01-01'", 0),
        ("NULL, '2025-01'", 0),
        ("'2025-01', NULL", 0),
    ],
)
def test_calendar_is_empty_for_reversed_range_or_null_date(spark, arguments, days):
    register_calendar(spark)
    assert spark.sql(f"SELECT * FROM calendar({arguments})").count() == days


def test_days_without_snapshots_have_zero_counts(spark):
    protocols_df = create_df(
        spark, "protocols", [(1, "Tarn"), (2, "Later"), (3, "Idle")]
    )
    rows = [
        (1, 99, "2025-01-10", address)
        for address in ("Overall", "Overall", "overall", None)
    ]
    rows += [(2, 1, "2025-01-11", "a"), (7, 1, "2025-01-01", "a")]
    snapshots_df = create_df(spark, "tvl_snapshots", add_row_ids(rows))
    wallets_df = create_df(spark, "wallet_snapshots", [(1, 1, 1, "2025-01-08")])
    coverage_df = compute_daily_coverage(
        protocols_df, snapshots_df, wallets_df, day("2025-01-10")
    )
    assert collect_sorted_rows(
        coverage_df,
        "time_id",
        "protocol_name",
        "overall_rows",
        "detail_rows",
        "wallet_rows",
    ) == [
        (20250108, "Tarn", 0, 0, 1),
        (20250109, "Tarn", 0, 0, 0),
        (20250110, "Tarn", 2, 2, 0),
    ]

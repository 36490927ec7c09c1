"""Tests for serving and publishing loaded data, with hand-calculated expected values."""

from __future__ import annotations

from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.builders import at, create_df, collect_sorted_rows, add_row_ids
from tests.interruptions import Stopped
from tidebook.folders import HadoopFolder
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.prices import upsert_daily_prices
from tidebook.plans.yields import load_apy_snapshots
from tidebook.serving.publication import publish_tables
from tidebook.serving.series import build_apy_series, build_price_series
from tidebook.warehouse.dimensions import seed_dimensions, unit_ids
from tidebook.warehouse.history import import_snapshots
from tidebook.warehouse.schema import FACT_TVL


@pytest.fixture
def store_prices(spark, warehouse):
    tokens_df = create_df(
        spark,
        "tokens",
        [(1, "ADA", "Coin", "lovelace", 6, "coin"), (2, "ada", None, None, 6, "coin")],
    )
    seed_dimensions(warehouse, tokens=tokens_df)

    def upsert_prices(prices):
        ticks = add_row_ids(
            ("coin", usd, f"2025-07-{time}") for time, usd in prices.items()
        )
        upsert_daily_prices(
            warehouse, create_df(spark, "price_ticks", ticks), tokens_df
        )

    return upsert_prices


def test_price_changes_use_exact_one_and_seven_day_lags(warehouse, store_prices):
    store_prices({"01": 2, "02": 0, "03": 4, "08": 3, "09": 6})
    assert build_price_series(warehouse).count() == 10
    assert collect_sorted_rows(
        build_price_series(warehouse, "ADA"),
        "position",
        "feed_id",
        "change_1d",
        "change_7d",
    ) == [
        (1, "coin", None, None),
        (2, "coin", -1, None),
        (3, "coin", None, None),
        (4, "coin", None, 0.5),
        (5, "coin", 1, None),
    ]


def test_supply_and_borrow_apy_are_joined_and_averaged_over_calendar_days(
    spark, warehouse
):
    apys_by_day = {"01": ("0.25", None), "07": ("0.75", "0.5"), "08": (None, "-0.25")}
    rates = add_row_ids(
        ("Lend", None, "Main - Borrow", *apys, f"2025-07-{day}")
        for day, apys in apys_by_day.items()
    )
    inputs = LoadInputs.from_frames(
        lending_rates=create_df(spark, "lending_rates", rates)
    )
    load_apy_snapshots(inputs, warehouse, at("2025-07-10"))
    series_df = build_apy_series(warehouse, "Lend")
    assert collect_sorted_rows(
        series_df,
        "position",
        "pool_name",
        "supply_apy",
        "supply_mean_7d",
        "borrow_mean_7d",
    ) == [
        (1, "Main - Borrow", Decimal("0.25"), 0.25, None),
        (2, "Main - Borrow", Decimal("0.75"), 0.5, 0.5),
        (3, "Main - Borrow", None, 0.75, 0.125),
    ]
    assert build_apy_series(warehouse, "lend").isEmpty()


def test_publication_exposes_current_facts_to_plain_parquet_reader(
    warehouse, store_prices, tmp_path
):
    def read_published_prices(folders):
        return pq.read_table(folders["price"])["price_usd"].to_pylist()

    output_dir = str(tmp_path / "dashboard")
    store_prices({"01 09:00": 2})
    initial_folders = publish_tables(warehouse, output_dir)
    assert publish_tables(warehouse, output_dir) == initial_folders

    store_prices({"01 11:00": 3})
    with mock.patch.object(
        HadoopFolder, "publish_text", side_effect=Stopped
    ), pytest.raises(Stopped):
        publish_tables(warehouse, output_dir)
    assert read_published_prices(publish_tables(warehouse, output_dir)) == [3, 3]
    assert read_published_prices(initial_folders) == [2, 2]


def test_republishes_only_tables_with_changed_facts_or_dimension_names(
    spark, warehouse, store_prices, tmp_path
):
    latest_folders = {}

    def publish_and_list_changed():
        folders = publish_tables(warehouse, str(tmp_path / "dashboard"))
        changed_tables = [
            name
            for name, folder in folders.items()
            if folder != latest_folders.get(name)
        ]
        latest_folders.update(folders)
        return changed_tables

    assert len(publish_and_list_changed()) == 5
    store_prices({"01": 2})
    assert publish_and_list_changed() == ["price"]
    unit_ids(warehouse, create_df(spark, "unit string", [("gem",)]))
    assert publish_and_list_changed() == []
    seed_dimensions(
        warehouse, tokens=create_df(spark, "tokens", [(3, "GEM", None, "gem", 0)])
    )
    assert publish_and_list_changed() == ["tvl", "wallet", "price", "apy"]


def test_new_facts_are_appended_incrementally_to_current_publication(
    spark, warehouse, store_prices, tmp_path
):
    def publish():
        folder = publish_tables(warehouse, str(tmp_path / "dashboard"))["price"]
        rows = collect_sorted_rows(
            spark.read.parquet(folder).filter("asset_symbol = 'ADA'"),
            "price_usd",
            "increment",
        )
        assert pq.read_table(folder).num_rows == 2 * len(rows)
        return folder, rows

    def publish_with_crash(method_name):
        with mock.patch.object(
            HadoopFolder, method_name, side_effect=Stopped
        ), pytest.raises(Stopped):
            publish()

    store_prices({"01": 1})
    first_folder, _ = publish()
    store_prices({"02": 2})
    publish_with_crash("publish_folder")
    assert pq.read_table(first_folder).num_rows == 2
    store_prices({"03": 3})
    assert publish() == publish() == (first_folder, [(1, 0), (2, 1), (3, 1)])

    store_prices({"04": 4})
    publish_with_crash("publish_text")
    second_folder, rows = publish()
    assert second_folder > first_folder and rows == [(usd, 0) for usd in (1, 2, 3, 4)]
    warehouse.table("fact_price").drop([20250701])
    third_folder, rows = publish()
    assert third_folder > second_folder and rows == [(usd, 0) for usd in (2, 3, 4)]


def test_late_arriving_fact_is_published_without_rewriting_its_day(
    spark, warehouse, tmp_path
):
    seed_dimensions(warehouse, create_df(spark, "protocols", [(1, "Tarn")]))
    for row_id, address in enumerate("ab"):
        snapshot = (row_id, 1, None, "2025-07-01", address, 5, None, "2025-07-01")
        import_snapshots(
            warehouse, FACT_TVL, create_df(spark, "tvl_snapshots", [snapshot])
        )
        folder = publish_tables(warehouse, str(tmp_path / "dashboard"))["tvl"]
    assert collect_sorted_rows(spark.read.parquet(folder), "address", "increment") == [
        ("a", 0),
        ("b", 1),
    ]

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    at,
    day,
    create_df,
    collect_sorted_rows,
    add_row_ids,
    write_inputs,
)
from tests.comparison import plan_of
from tests.interruptions import run_with_injected_failures
from tidebook.plans.observations import merge_observations
from tidebook.plans.prices import upsert_daily_prices
from tidebook.risk.metrics import compute_volatility
from tidebook.warehouse import Warehouse, dimensions, history, retention, schema
from tidebook.warehouse.table import WriteConflict

AS_OF = at("2025-07-10 12:00")
PROTOCOLS = [(1, "Tarn", "CDP"), (2, "Velm", "DEX")]
TOKENS = [(1, "ADA", "Native coin", "lovelace", 6, "coin")]


def seed(spark, warehouse):
    protocols_df = create_df(spark, "protocols", PROTOCOLS)
    tokens_df = create_df(spark, "tokens", TOKENS)
    dimensions.seed_dimensions(warehouse, protocols_df, tokens_df)


def store_tvl(spark, warehouse, *protocol_days, first_id=1):
    rows = [
        (protocol_id, 1, date, "addr", 1, None, date)
        for protocol_id, date in protocol_days
    ]
    snapshots_df = create_df(spark, "tvl_snapshots", add_row_ids(rows, first_id))
    history.import_snapshots(warehouse, schema.FACT_TVL, snapshots_df)


def list_day_partitions(table):
    return sorted({file.parent.name for file in Path(table.path).rglob("*.parquet")})


def test_empty_tables_match_declared_schema(warehouse):
    for spec in schema.STAR_SCHEMA:
        assert warehouse.read(spec.name).dtypes == list(spec.columns.items())
        assert warehouse.read(spec.name).isEmpty()


def test_rejects_unknown_tables_and_locations(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="Unknown table"):
        warehouse.read("../fact_tvl")
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "mistyped"))


def test_reset_empties_tables_without_deleting_files_from_previous_runs(
    spark, warehouse
):
    store_tvl(spark, warehouse, (1, "2025-07-01"))
    assert Warehouse.create(spark, warehouse.location).read("fact_tvl").count() == 1

    table = Warehouse.create(spark, warehouse.location, reset=True).table("fact_tvl")
    assert table.read().isEmpty()
    (retired_folder,) = table.retired_folders()
    assert (Path(retired_folder) / "time_id=20250701").is_dir()
    assert list_day_partitions(table) == ["time_id=20250701"]


def test_append_based_on_stale_version_raises_write_conflict(spark, warehouse):
    concurrent_table = Warehouse.open(spark, warehouse.location).table("fact_tvl")
    stale_version = concurrent_table.version()
    store_tvl(spark, warehouse, (1, "2025-07-01"))
    store_tvl(spark, warehouse, (1, "2025-07-02"))
    warehouse.table("fact_tvl").remove_own_retired()
    with pytest.raises(WriteConflict):
        concurrent_table.append(concurrent_table.read(), based_on=stale_version)
    assert concurrent_table.read().count() == 2


def test_compaction_merges_fragments_and_preserves_rows(spark, warehouse):
    store_tvl(spark, warehouse, (1, "2025-07-01"), (1, "2025-07-02"))
    store_tvl(spark, warehouse, (2, "2025-07-02"), first_id=5)
    table = warehouse.table("fact_tvl")
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert (len(table.version().folders), collect_sorted_rows(table.read())) == (
        2,
        rows_before,
    )
    retired_folders = table.retired_folders()
    assert len(retired_folders) == 2
    assert not any(
        folder in file
        for folder in retired_folders
        for file in table.read().inputFiles()
    )


def test_fill_calendar_skips_existing_dates_and_reversed_ranges(warehouse):
    ranges = [
        ("2024-02-28", "2024-03-01"),
        ("2024-01-01", "2024-12-31"),
        ("2026-02-01", "2026-01-01"),
    ]
    for start, end in ranges:
        dimensions.fill_calendar(warehouse, day(start), day(end))
    days = collect_sorted_rows(warehouse.read("dim_date"), "date")
    assert len(days) == len(set(days)) == 366


@pytest.mark.parametrize("few", [False, True])
def test_assigns_new_protocol_ids_in_name_order_and_preserves_existing_rows(
    spark, warehouse, few
):
    seed(spark, warehouse)
    rows = add_row_ids(
        [("Tarn", "Other"), ("Zed", None), ("Zed", "DEX"), ("Ash", "CDP")]
    )
    incoming_df = create_df(spark, "tvl_observations", rows).withColumnRenamed(
        "observation_id", "seq"
    )
    for _ in range(2):
        dimensions.protocol_ids(warehouse, incoming_df, few=few)
        stored_protocols = collect_sorted_rows(
            warehouse.read("dim_protocol").drop("chain")
        )
        assert stored_protocols == [*PROTOCOLS, (3, "Ash", "CDP"), (4, "Zed", None)]


def test_reseeding_dimensions_does_not_reuse_assigned_ids(spark, warehouse):
    seed(spark, warehouse)
    dimensions.seed_dimensions(
        warehouse, create_df(spark, "protocols", [(2, "Late"), (9, "Tarn")])
    )
    stored_protocols = collect_sorted_rows(
        warehouse.read("dim_protocol"), "protocol_id", "protocol_name"
    )
    assert stored_protocols == [(1, "Tarn"), (2, "Velm"), (3, "Late")]


def test_unit_matches_asset_symbol_only_with_accept_symbols(spark, warehouse):
    seed(spark, warehouse)
    units_df = create_df(spark, "unit string", [("ADA",), ("lovelace",)])
    symbol_matched_df = dimensions.unit_ids(warehouse, units_df, accept_symbols=True)
    assert collect_sorted_rows(symbol_matched_df) == [("ADA", 1), ("lovelace", 1)]
    assert collect_sorted_rows(dimensions.unit_ids(warehouse, units_df)) == [
        ("ADA", 2),
        ("lovelace", 1),
    ]


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(spark, warehouse):
    seed(spark, warehouse)
    store_tvl(spark, warehouse, (3, "2025-07-10"))
    new_protocol_row = (7, "New", None, "ADA", "addr", 5, None, AS_OF)
    merge_observations(
        warehouse, create_df(spark, "tvl_observations", [new_protocol_row])
    )
    facts_df = history.read_enriched_facts(warehouse, schema.FACT_TVL)
    assert collect_sorted_rows(facts_df, "protocol_name", "tvl_usd") == [
        (None, 1),
        ("New", 5),
    ]


def test_history_import_rejects_mismatched_dimension_ids(spark, warehouse, tmp_path):
    seed(spark, warehouse)
    with pytest.raises(ValueError, match="'Tarn' does not have the id 2"):
        history.import_folder(
            warehouse, write_inputs(tmp_path / "other", protocols=[(2, "Tarn")])
        )


def test_merge_preserves_existing_rows_and_quarantines_invalid_rows_intact(
    spark, warehouse
):
    def merge(*rows):
        return merge_observations(warehouse, create_df(spark, "tvl_observations", rows))

    merge((1, "Tarn", None, None, "Overall", 100, None, "2025-07-10 09:00"))
    invalid_row = (
        3,
        None,
        None,
        None,
        "x" * 256,
        "0.00000001",
        None,
        "2025-07-10 09:00:00.000001",
    )
    for _ in range(2):
        report = merge(
            (2, "Tarn", None, None, "Overall", 200, None, "2025-07-10 08:00"),
            invalid_row,
            invalid_row,
        )
        assert (report.keys, report.set_aside, report.days) == (1, 1, 1)
    assert collect_sorted_rows(warehouse.read("fact_tvl"), "tvl_usd") == [(100,)]

    ((record, violations),) = collect_sorted_rows(
        warehouse.read("quarantine"), "record", "violations"
    )
    record = json.loads(record, parse_float=Decimal)
    assert (record["tvl_usd"], record["observed_at"]) == (
        Decimal("1e-8"),
        "2025-07-10T09:00:00.000001Z",
    )
    reasons = [tuple(violation.values()) for violation in violations]
    assert reasons == [("protocol_name", "missing"), ("address", "too_long")]


def test_upsert_keeps_latest_tick_without_rewriting_other_partitions(spark, warehouse):
    def upsert(*ticks):
        upsert_daily_prices(
            warehouse,
            create_df(spark, "price_ticks", ticks),
            create_df(spark, "tokens", TOKENS),
        )

    earlier_tick = (2, "coin", "0.50", "2025-07-10 09:00")
    later_tick = (3, "coin", "0.55", "2025-07-10 11:00")
    upsert((1, "coin", "0.40", "2025-07-09"), earlier_tick)
    table = warehouse.table("fact_price")
    previous_day_files = table.read([20250709]).inputFiles()
    assert run_with_injected_failures(lambda: upsert(later_tick)) == 1
    committed_version = table.version()
    upsert(earlier_tick, later_tick)
    assert table.version() == committed_version
    assert collect_sorted_rows(table.read(), "price_usd") == [
        (Decimal("0.40"),),
        (Decimal("0.55"),),
    ]
    assert table.read([20250709]).inputFiles() == previous_day_files


def test_retention_deletes_only_target_protocol_rows_strictly_before_cutoff(
    spark, warehouse
):
    seed(spark, warehouse)
    store_tvl(
        spark,
        warehouse,
        (1, "2025-07-01"),
        (1, "2025-07-02"),
        (1, "2025-07-03"),
        (2, "2025-07-02"),
    )
    table = warehouse.table("fact_tvl")
    deleted_counts = []

    def apply_retention(protocol_name, retention_days):
        policy_df = create_df(
            spark,
            "protocol_name string, retention_days int",
            [(protocol_name, retention_days)],
        )
        counts_df = retention.expire_protocol_rows(warehouse, table, AS_OF, policy_df)
        deleted_counts.append(
            sum(count for (count,) in collect_sorted_rows(counts_df, "rows_deleted"))
        )

    apply_retention("Tarn", 0)
    apply_retention("tarn", 7)
    assert run_with_injected_failures(lambda: apply_retention("Tarn", 7)) == 1
    apply_retention("Tarn", 7)
    assert deleted_counts == [0, 0, 2, 0]
    assert collect_sorted_rows(table.read(), "protocol_id", "time_id") == [
        (1, 20250703),
        (2, 20250702),
    ]
    assert list_day_partitions(table) == ["time_id=20250702", "time_id=20250703"]


def test_trim_price_log_preserves_closing_prices(spark, warehouse):
    ticks = [
        ("coin", 1, "2025-07-02 01:00"),
        ("coin", 0, "2025-07-02 02:00"),
        ("coin", 3, "2025-07-03"),
    ]
    history.import_ticks(warehouse, create_df(spark, "price_ticks", add_row_ids(ticks)))
    assert (
        run_with_injected_failures(
            lambda: retention.trim_price_log(warehouse, AS_OF, 7)
        )
        == 3
    )
    assert retention.trim_price_log(warehouse, AS_OF, 7).isEmpty()
    assert list_day_partitions(warehouse.table("raw_prices")) == ["time_id=20250703"]
    closing_prices_df = Warehouse.open(spark, warehouse.location).read("feed_closes")
    assert collect_sorted_rows(closing_prices_df, "time_id", "price_usd") == [
        (20250702, 0),
        (20250703, 3),
    ]


def test_monthly_partition_is_dropped_only_when_fully_expired(spark, warehouse):
    invalid_rows = [
        (None, None, None, None, 1, None, time) for time in ("2025-06-30", "2025-07-01")
    ]
    merge_observations(
        warehouse, create_df(spark, "tvl_observations", add_row_ids(invalid_rows))
    )
    assert collect_sorted_rows(
        retention.drop_expired_partitions(warehouse.table("quarantine"), AS_OF, 7)
    ) == [(202506, 1)]
    assert collect_sorted_rows(warehouse.read("quarantine"), "month_id") == [(202507,)]


def test_retention_rejects_dimension_tables(warehouse):
    with pytest.raises(ValueError, match="has no retention"):
        retention.drop_expired_partitions(warehouse.table("dim_asset"), AS_OF, 7)


def test_reads_apply_partition_pruning(spark, warehouse):
    store_tvl(spark, warehouse, (1, "2025-07-04"), (1, "2025-07-05"))
    saturdays_df = history.select_facts(
        warehouse, "fact_tvl", expr("day_name = 'Saturday'")
    )
    assert [Path(file).parent.name for file in saturdays_df.inputFiles()] == [
        "time_id=20250705"
    ]
    plan = plan_of(
        compute_volatility(history.read_history(warehouse, "tvl_snapshots"), AS_OF)
    )
    assert "time_id" in plan.split("PartitionFilters")[1]


def test_load_appends_only_to_dimensions_with_missing_members(spark, warehouse):
    seed(spark, warehouse)
    # The row with a null TVL is quarantined, so its protocol is not added to the dimension.
    observations = [
        ("Tarn", "ADA", 1),
        ("Tarn", "NEW", 2),
        ("Velm", None, 3),
        ("Unheard", "ADA", None),
    ]
    rows = [
        (name, None, symbol, "addr", value, "poll", "2025-07-10 09:00")
        for name, symbol, value in observations
    ]
    with mock.patch.object(
        dimensions, "_add_members", wraps=dimensions._add_members
    ) as add_members_spy:
        report = merge_observations(
            warehouse, create_df(spark, "tvl_observations", add_row_ids(rows))
        )
    assert [call.args[0].spec for call in add_members_spy.call_args_list] == [
        schema.DIM_ASSET
    ]
    assert (report.keys, report.set_aside, report.days) == (3, 1, 1)
    facts = collect_sorted_rows(
        warehouse.read(schema.FACT_TVL), "protocol_id", "asset_id", "tvl_usd"
    )
    assert facts == [(1, 1, 1), (1, 2, 2), (2, None, 3)]

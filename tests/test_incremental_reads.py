"""Tests that jobs avoid full history scans by using the key index, daily summaries and latest-TVL lookup."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from unittest import mock

import pytest

from tests.builders import at, create_df, collect_sorted_rows, add_row_ids
from tests.comparison import plan_of
from tests.interruptions import Stopped, run_with_injected_failures
from tidebook.folders import HadoopFolder
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.risk import load_risk_metrics
from tidebook.risk.metrics import (
    compute_concentration,
    compute_concentration_from_summary,
)
from tidebook.risk.summary import refresh_wallet_summary
from tidebook.serving.endpoints import get_latest_tvl
from tidebook.serving.newest import read_latest_tvl
from tidebook.session import overridden
from tidebook.trends.summary import TVL_DAILY_SUMMARY, read_daily_totals
from tidebook.trends.totals import compute_daily_totals
from tidebook.warehouse import Warehouse, schema, writes
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.history import (
    import_snapshots,
    read_enriched_facts,
    read_history,
)
from tidebook.warehouse.key_index import find_stale_index_folders
from tidebook.warehouse.retention import drop_expired_partitions
from tidebook.warehouse.table import LayoutMismatch, Table

PROTOCOLS = [(1, "Tarn"), (2, "Velm"), (3, "Idle")]


@contextmanager
def noting_days_read(table):
    scanned_days, original_read = set(), table.read

    def read_spy(periods=None, **options):
        scanned_days.update(
            table.periods() if periods is None else set(periods) & set(table.periods())
        )
        return original_read(periods, **options)

    with mock.patch.object(table, "read", read_spy):
        yield scanned_days


def positions(spark, start, end):
    """Build TVL rows across two daily partitions. Even IDs have a null asset, and ID 0 has a null address."""
    key_exprs = [
        "1 AS protocol_id",
        "nullif(id % 2, 0) AS asset_id",
        "20250709 + id % 4 DIV 2 AS time_id",
    ]
    detail_exprs = [
        "string(nullif(id, 0)) AS address",
        "1 AS tvl_usd",
        "timestamp_seconds(0) AS observed_at",
        "id AS seq",
    ]
    return spark.range(start, end).selectExpr(*key_exprs, *detail_exprs)


def test_large_insert_uses_bucketed_index_without_reshuffling_existing_rows(
    spark, tmp_path
):
    table = Warehouse.create(spark, str(tmp_path / "it's here")).table(schema.FACT_TVL)
    writes.insert_missing(table, positions(spark, 0, 1_000))
    batch_size = writes.BROADCAST_ROW_LIMIT + 1
    plans = []
    original_append = table.append

    def append_spy(rows, based_on):
        plans.append(plan_of(rows))
        return original_append(rows, based_on)

    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), mock.patch.object(table, "append", append_spy):
        for _ in range(2):
            writes.insert_missing(table, positions(spark, 0, batch_size))
        with noting_days_read(table) as scanned_days:
            writes.insert_missing(table, positions(spark, 500, batch_size + 500))
    assert scanned_days == set()
    assert all(
        "Bucketed: true" in plan and plan.count("Exchange") == 1 for plan in plans
    )
    assert (
        table.read().count()
        == table.read().select(*table.spec.key).distinct().count()
        == batch_size + 500
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("key_index")
    ]


def test_ignores_incomplete_and_stale_key_indexes(spark, warehouse):
    table = warehouse.table(schema.FACT_TVL)
    writes.insert_missing(table, positions(spark, 0, 8))
    with mock.patch.object(
        HadoopFolder, "publish_text", side_effect=Stopped
    ), pytest.raises(Stopped):
        writes.insert_missing(table, positions(spark, 0, 8), bulk=True)
    writes.insert_missing(table, positions(spark, 0, 8), bulk=True)
    table.drop([20250709])
    writes.insert_missing(table, positions(spark, 0, 10), bulk=True)
    assert collect_sorted_rows(table.read(), "seq") == [(n,) for n in range(10)]
    stale_folders = find_stale_index_folders(table)
    assert len(stale_folders) == 3 and set(stale_folders) < set(
        warehouse.retired_folders()
    )


def test_wallet_summary_refreshes_incrementally_for_new_late_and_expired_data(
    spark, warehouse
):
    as_of = at("2025-07-02")
    fact_table = warehouse.table(schema.FACT_WALLET)

    def import_balances(*balances):
        rows = add_row_ids(
            (protocol, 1, day, f"wallet{usd}", usd) for protocol, day, usd in balances
        )
        import_snapshots(
            warehouse, schema.FACT_WALLET, create_df(spark, "wallet_snapshots", rows)
        )

    def refresh_and_get_scanned_days():
        with noting_days_read(fact_table) as scanned_days:
            run_with_injected_failures(lambda: refresh_wallet_summary(warehouse))
            actual = collect_sorted_rows(
                compute_concentration_from_summary(
                    refresh_wallet_summary(warehouse), as_of
                )
            )
        assert actual == collect_sorted_rows(
            compute_concentration(read_history(warehouse, "wallet_snapshots"), as_of)
        )
        return sorted(scanned_days)

    import_balances(
        *(
            (1, day, usd)
            for day in ("2025-06-29", "2025-06-30", "2025-07-01")
            for usd in range(1, 15)
        )
    )
    assert refresh_and_get_scanned_days() == [20250629, 20250630, 20250701]
    import_balances(
        (1, "2025-06-30", 90), (2, "2025-07-02", -5), (1, "2025-07-03", 1_000)
    )
    assert refresh_and_get_scanned_days() == [20250630, 20250702, 20250703]
    drop_expired_partitions(fact_table, as_of, 2)
    assert refresh_and_get_scanned_days() == []

    inputs = LoadInputs.from_frames(protocols=create_df(spark, "protocols", PROTOCOLS))
    with mock.patch.object(fact_table, "read", return_value=fact_table.read(())):
        load_risk_metrics(inputs, warehouse, as_of)
    concentration_df = read_enriched_facts(warehouse, schema.FACT_RISK).filter(
        "metric_name = 'whale_concentration_pct'"
    )
    # The top ten rows sum to 90 + 2 * (14 + 13 + 12 + 11) + 10 USD, out of a total of 2 * 105 + 90.
    shares = {
        name: float(value)
        for name, value in collect_sorted_rows(
            concentration_df, "protocol_name", "metric_value"
        )
    }
    assert shares == {"Tarn": 66.66666667, "Velm": 0, "Idle": 0}


def test_latest_tvl_lookup_prunes_old_partitions(spark, warehouse):
    def query_latest_tvl(pattern):
        with noting_days_read(warehouse.table(schema.FACT_TVL)) as scanned_days:
            latest_df = read_latest_tvl(warehouse, pattern)
        history_dfs = [
            read_history(warehouse, name) for name in ("tvl_snapshots", "protocols")
        ]
        assert collect_sorted_rows(latest_df) == collect_sorted_rows(
            get_latest_tvl(*history_dfs, pattern)
        )
        return collect_sorted_rows(latest_df, "tvl"), len(scanned_days)

    seed_dimensions(warehouse, create_df(spark, "protocols", PROTOCOLS))
    rows = [
        (1, None, f"2025-07-{n:02}", "a", n, None, f"2025-07-{n:02}")
        for n in range(1, 21)
    ]
    rows += [
        (2, None, "2025-07-18", "a", usd, None, "2025-07-18 09:00") for usd in (31, 32)
    ]
    # This row is in the latest partition but has a much older observation timestamp.
    rows.append((2, None, "2025-07-20", "a", 33, None, "2025-07-02"))
    import_snapshots(
        warehouse, schema.FACT_TVL, create_df(spark, "tvl_snapshots", add_row_ids(rows))
    )
    assert query_latest_tvl("tarn") == ([(20,)], 1)
    assert query_latest_tvl("velm") == ([(31,)], 3)
    assert query_latest_tvl("%") == ([(20,), (31,)], 20)

    backdated_row = (99, 1, None, "2025-07-03", "b", 34, None, "2025-07-25")
    import_snapshots(
        warehouse, schema.FACT_TVL, create_df(spark, "tvl_snapshots", [backdated_row])
    )
    assert query_latest_tvl("tarn") == ([(34,)], 1)


def test_daily_totals_and_latest_tvl_scan_only_partitions_changed_since_summary_refresh(
    spark, warehouse
):
    fact_table = warehouse.table(schema.FACT_TVL)

    def import_rows(*rows):
        import_snapshots(
            warehouse, schema.FACT_TVL, create_df(spark, "tvl_snapshots", rows)
        )

    def query_and_verify():
        initial_version = warehouse.table(TVL_DAILY_SUMMARY.spec).version()
        with noting_days_read(fact_table) as scanned_days:
            totals_df = read_daily_totals(warehouse)
            latest_df = read_latest_tvl(warehouse)
        snapshots_df, protocols_df = (
            read_history(warehouse, name) for name in ("tvl_snapshots", "protocols")
        )
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(
            compute_daily_totals(snapshots_df)
        )
        assert collect_sorted_rows(latest_df) == collect_sorted_rows(
            get_latest_tvl(snapshots_df, protocols_df)
        )
        assert warehouse.table(TVL_DAILY_SUMMARY.spec).version() == initial_version
        return dict(collect_sorted_rows(latest_df, "protocol_name", "tvl")), sorted(
            scanned_days
        )

    seed_dimensions(warehouse, create_df(spark, "protocols", PROTOCOLS))
    daily_rows = [
        (n, 1, None, f"2025-07-0{n}", "Overall", n, None, f"2025-07-0{n}")
        for n in range(1, 5)
    ]
    import_rows(
        *daily_rows,
        *(
            (n, 2, None, "2025-06-29", None, n, None, "2025-06-29 09:00")
            for n in (31, 32)
        ),
    )
    assert len(TVL_DAILY_SUMMARY.refresh(warehouse)) == 5
    assert query_and_verify() == ({"Tarn": 4, "Velm": 31}, [])

    import_rows(
        (40, 1, 7, "2025-07-02", "a", 40, None, "2025-07-06"),
        (41, 1, 7, "2025-07-05", "a", 41, None, "2025-07-05"),
    )
    fact_table.drop([20250629])
    assert query_and_verify() == ({"Tarn": 40}, [20250702, 20250705])
    with noting_days_read(fact_table) as scanned_days:
        assert (
            run_with_injected_failures(lambda: TVL_DAILY_SUMMARY.refresh(warehouse))
            == 1
        )
    assert (sorted(scanned_days), TVL_DAILY_SUMMARY.refresh(warehouse)) == (
        [20250702, 20250705],
        [],
    )
    assert query_and_verify() == ({"Tarn": 40}, [])


def test_schema_mismatch_raises_until_table_is_reset(spark, warehouse):
    columns = schema.FACT_RISK.columns | {"metric_value": "double", "note": "string"}
    Table(spark, warehouse.location, replace(schema.FACT_RISK, columns=columns)).create(
        reset=True
    )
    message = r"fact_risk .* metric_value is double instead of decimal\(20,8\); column note is string instead of absent"
    for entry_point in (Warehouse.open, Warehouse.create):
        with pytest.raises(LayoutMismatch, match=message):
            entry_point(spark, warehouse.location)
    assert (
        Warehouse.create(spark, warehouse.location, reset=True)
        .read(schema.FACT_RISK)
        .isEmpty()
    )

"""Micro-batch tests for streaming jobs, covering late data, redelivery and crash recovery. Payloads are synthetic."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, create_df, response, collect_sorted_rows
from tests.interruptions import run_with_injected_failures
from tidebook.cli import main
from tidebook.folders import HadoopFolder
from tidebook.session import get_shared_dir, staged
from tidebook.streaming import holdings, monitor, prices, runner, tvl
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import seed_dimensions

RUN = "2025-07-10 09:00"
OTHER_RUN = "2025-07-10 11:00"


@pytest.fixture
def tokens(spark):
    return create_df(spark, "tokens", [(1, "ADA", None, "lovelace", 6, "coin")])


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that runs a job on one batch. With `inject_failures`, the job also crashes once per table."""

    def deliver_batch(job, *rows, inject_failures=False):
        create_df(spark, job.input_table, rows).write.mode("append").parquet(inbox)
        if inject_failures:
            assert (
                run_with_injected_failures(lambda: runner.run_available_now(job, inbox))
                > 0
            )
        else:
            runner.run_available_now(job, inbox)

    return deliver_batch


def make_observation(row_id, address, tvl_usd, observed_at):
    return row_id, "Tarn", None, None, address, tvl_usd, None, observed_at


def test_snapshot_ingest_keeps_first_observation_by_arrival_order(warehouse, deliver):
    job = tvl.snapshot_ingest(warehouse)
    first_row = make_observation(1, "a", 10, OTHER_RUN)
    deliver(
        job,
        first_row,
        make_observation(2, "a", 11, RUN),
        make_observation(3, "b", None, RUN),
        inject_failures=True,
    )
    deliver(
        job,
        first_row,
        make_observation(4, "a", 12, RUN),
        make_observation(5, "a", 13, "2024-01-01"),
    )
    assert collect_sorted_rows(warehouse.read("fact_tvl"), "seq") == [(1,), (5,)]
    assert warehouse.read("quarantine").count() == 1


def test_current_tvl_sums_latest_observation_per_position(warehouse, deliver):
    job = tvl.current_tvl(warehouse)

    def read_totals():
        return collect_sorted_rows(
            warehouse.read(tvl.CURRENT_TVL), "tvl_usd", "positions", "updated_at"
        )

    deliver(job, make_observation(1, "a", 10, RUN), make_observation(2, "b", 5, RUN))
    assert read_totals() == [(15, 2, at(RUN))]
    newer_row = make_observation(3, "a", "0.00000001", OTHER_RUN)
    older_row = make_observation(4, "b", 99, "2025-07-10 01:00")
    deliver(
        job,
        newer_row,
        older_row,
        make_observation(1, "a", 10, RUN),
        inject_failures=True,
    )
    assert read_totals() == [(Decimal("5.00000001"), 2, at(OTHER_RUN))]


def test_backfill_counts_late_observations_for_closed_days_once(
    spark, warehouse, deliver, inbox
):
    job = tvl.current_tvl(warehouse, state_partitions=2, open_days=2)
    table = warehouse.table(tvl.CURRENT_TVL)

    def read_totals():
        return [
            (day.day, *total)
            for day, *total in collect_sorted_rows(
                table.read(), "snapshot_date", "tvl_usd", "positions"
            )
        ]

    def run_backfill(*options):
        main(
            [
                "catch-up-tvl",
                "--inbox",
                inbox,
                "--warehouse",
                warehouse.location,
                *options,
            ],
            spark,
        )

    deliver(
        job,
        make_observation(1, "a", 1, "2025-07-08"),
        make_observation(2, "a", 2, RUN),
        inject_failures=True,
    )
    late_rows = [
        make_observation(3, "a", 4, "2025-07-08 23:59"),
        make_observation(4, "b", 8, "2025-07-01"),
    ]
    deliver(job, *late_rows, make_observation(5, "a", 16, "2025-07-09"))
    assert read_totals() == [(8, 1, 1), (9, 16, 1), (10, 2, 1)]

    create_df(
        spark, job.input_table, [make_observation(6, "b", 32, "2025-07-09")]
    ).write.mode("append").parquet(inbox)
    run_backfill("--since", "2025-07-08")
    assert read_totals() == [(8, 4, 1), (9, 16, 1), (10, 2, 1)]
    deliver(job, *late_rows)
    run_backfill()
    assert read_totals() == [(1, 8, 1), (8, 4, 1), (9, 48, 2), (10, 2, 1)]
    version = table.version()
    run_backfill()
    assert table.version() == version
    with pytest.raises(ValueError, match="has closed days"):
        tvl.current_tvl(warehouse)


def test_state_store_retains_only_positions_for_open_days(spark, warehouse, inbox):
    rows = [
        make_observation(n, f"addr{n % 5}", 1, f"2025-07-{1 + n // 5:02}")
        for n in range(100)
    ]
    create_df(spark, "tvl_observations", rows).write.parquet(inbox)
    query = runner.start(
        tvl.current_tvl(warehouse, state_partitions=2, open_days=3), inbox
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3 * 5
    assert (
        collect_sorted_rows(warehouse.read(tvl.CURRENT_TVL), "tvl_usd") == [(5,)] * 20
    )


def test_state_updates_and_evictions_stay_bounded_with_many_positions(
    spark, warehouse, inbox
):
    rows = [
        make_observation(n, f"addr{n // 2}", 1, ("2025-07-01", RUN)[n % 2])
        for n in range(4_000)
    ]
    create_df(spark, "tvl_observations", rows).write.parquet(inbox)
    query = runner.start(
        tvl.current_tvl(warehouse, state_partitions=2, open_days=2), inbox
    )
    query.awaitTermination()
    state_metrics = [progress["stateOperators"][0] for progress in query.recentProgress]
    assert sum(metrics["numRowsUpdated"] for metrics in state_metrics) <= 2 * 256
    assert 0 < sum(metrics["numRowsRemoved"] for metrics in state_metrics) <= 256
    assert (
        collect_sorted_rows(warehouse.read(tvl.CURRENT_TVL), "tvl_usd", "positions")
        == [(2_000, 2_000)] * 2
    )


def test_backfill_recovers_late_ticks_dropped_by_stream(
    warehouse, deliver, tokens, inbox
):
    job = prices.daily_price(warehouse, tokens)

    def read_prices():
        return collect_sorted_rows(warehouse.read("fact_price"), "time_id", "price_usd")

    deliver(
        job,
        (1, "coin", 1, "2025-07-01 08:00"),
        (2, "coin", 2, OTHER_RUN),
        inject_failures=True,
    )
    deliver(
        job,
        (3, "coin", 3, "2025-07-01 09:00"),
        (4, "coin", 4, RUN),
        (5, "coin", 5, "2025-07-09"),
    )
    assert read_prices() == [(20250701, 1), (20250709, 5), (20250710, 2)]
    prices.backfill_daily_prices(warehouse, tokens, inbox)
    assert read_prices() == [(20250701, 3), (20250709, 5), (20250710, 2)]


def test_active_query_runs_in_caller_session_and_keeps_state_only_for_open_days(
    spark, warehouse, tokens, inbox
):
    ticks = [(1, "coin", 1, "2025-06-01"), (2, "coin", 2, RUN)]
    create_df(spark, "price_ticks", ticks).write.parquet(inbox)
    query = runner.start(
        prices.daily_price(warehouse, tokens), inbox, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.id in [active_query.id for active_query in spark.streams.active]
        (state_metrics,) = query.lastProgress["stateOperators"]
    finally:
        query.stop()
    assert (state_metrics["numRowsTotal"], state_metrics["numShufflePartitions"]) == (
        1,
        4,
    )
    assert (
        warehouse.read("fact_price").count(),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (2, "8")


def test_first_valid_response_per_run_is_logged_once(warehouse, deliver, tokens):
    def make_price_response(row_id, run_time, body):
        return row_id, *response("prices", "usd", run_time, body)

    job = prices.raw_price_log(warehouse, tokens)
    first_row = make_price_response(1, RUN, {"coin": {"usd": 1}})
    higher_quote = {"coin": {"usd": 2}}
    deliver(
        job,
        first_row,
        make_price_response(2, OTHER_RUN, {}),
        make_price_response(3, "2025-06-01", "<html>"),
        inject_failures=True,
    )
    deliver(
        job,
        first_row,
        make_price_response(4, RUN, higher_quote),
        make_price_response(5, OTHER_RUN, higher_quote),
        make_price_response(6, "2025-06-01", higher_quote),
    )
    logged_prices = collect_sorted_rows(
        warehouse.read("raw_prices"), "observed_at", "price_usd"
    )
    assert logged_prices == [(at("2025-06-01"), 2), (at(RUN), 1)]


def test_emitted_alerts_are_immutable(spark, warehouse, deliver):
    job = prices.price_alerts(
        warehouse,
        create_df(spark, "alert_rules", [(1, "price_usd", "coin", "below", 5)]),
    )
    deliver(
        job,
        (1, "coin", 0, RUN),
        (2, "coin", 5, RUN),
        (3, "coin", 4, OTHER_RUN),
        inject_failures=True,
    )
    deliver(job, (4, "coin", 1, RUN), (5, "coin", 1, "2024-01-01"))
    assert collect_sorted_rows(warehouse.read(prices.PRICE_ALERTS), "tick_id") == [
        (3,),
        (5,),
    ]


def test_collateral_is_corrected_by_late_quotes_and_pages(warehouse, deliver, tokens):
    def make_utxo_response(row_id, page_number, lovelace):
        body = [{"amount": [{"unit": "lovelace", "quantity": str(lovelace)}]}]
        return row_id, *response("utxos", "vault", RUN, body, page_number)

    def make_price_response(row_id, run_time, usd):
        return row_id, *response("prices", "usd", run_time, {"coin": {"usd": usd}})

    def read_collateral():
        return collect_sorted_rows(
            holdings.read_current_collateral(warehouse),
            "quantity",
            "value_usd",
            "priced",
        )

    job = holdings.collateral_value(warehouse, tokens)
    deliver(
        job, make_utxo_response(1, 1, 2_000_000), make_price_response(2, OTHER_RUN, 9)
    )
    assert read_collateral() == [(2_000_000, 0, False)]
    deliver(job, make_price_response(3, RUN, 0.5), inject_failures=True)
    assert read_collateral() == [(2_000_000, 1, True)]
    deliver(
        job,
        make_utxo_response(4, 1, 7),
        make_utxo_response(5, 2, 6_000_000),
        make_price_response(6, RUN, 3),
        inject_failures=True,
    )
    assert read_collateral() == [(8_000_000, 4, True)]


def test_late_page_appends_one_correction_without_rewriting_data(
    warehouse, deliver, tokens
):
    body = [{"amount": [{"unit": "lovelace", "quantity": "5"}]}]
    job = holdings.collateral_value(warehouse, tokens)
    table = warehouse.table(holdings.COLLATERAL_VALUES)
    deliver(job, *((n, *response("utxos", f"addr{n}", RUN, body)) for n in range(200)))
    fragments_before = table.pieces()
    deliver(job, (200, *response("utxos", "addr7", RUN, body, page=2)))
    assert fragments_before < table.pieces()
    assert collect_sorted_rows(
        table.read().filter("revision > 1"), "address", "quantity"
    ) == [("addr7", 10)]
    assert holdings.read_current_collateral(warehouse).count() == 200


def test_large_batch_updates_total_without_reading_stored_positions(warehouse, deliver):
    batch_sizes, num_rows = [], 50_000
    job = record_batch_sizes(tvl.current_tvl(warehouse), batch_sizes)
    deliver(job, *(make_observation(n, f"addr{n}", 1, RUN) for n in range(200)))
    deliver(
        job,
        *(
            make_observation(n, f"addr{n}", 2, OTHER_RUN)
            for n in range(100, num_rows + 100)
        ),
    )
    deliver(
        job,
        *(make_observation(n, "addr7", 5, OTHER_RUN) for n in range(num_rows)),
        make_observation(8, "addr8", 1, RUN),
    )
    assert collect_sorted_rows(
        warehouse.read(tvl.CURRENT_TVL), "tvl_usd", "positions"
    ) == [(2 * num_rows + 104, num_rows + 100)]
    assert batch_sizes == [200, num_rows, 1]
    assert [
        name for name in warehouse.table_names() if not warehouse.table(name).is_empty()
    ] == ["current_tvl"]


def test_positions_sharing_a_state_key_update_independently(
    spark, warehouse, deliver, inbox
):
    job = tvl.current_tvl(warehouse, state_partitions=2)
    assets = (None, "", "null")
    deliver(
        job,
        *(
            (n, "Tarn", None, assets[n % 3], f"addr{n // 3}", 1, None, RUN)
            for n in range(3_000)
        ),
    )
    rows = [
        make_observation(
            3_000 + n, f"addr{n}", 5, (OTHER_RUN, "2025-07-10 01:00")[n % 2]
        )
        for n in range(1_000)
    ]
    create_df(spark, job.input_table, rows).write.mode("append").parquet(inbox)
    query = runner.start(job, inbox)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 256
    assert collect_sorted_rows(
        warehouse.read(tvl.CURRENT_TVL), "tvl_usd", "positions"
    ) == [(3_000 + 4 * 500, 3_000)]


def test_rejects_updates_when_totals_are_ahead_of_checkpoint(warehouse, deliver):
    job = tvl.current_tvl(warehouse, state_partitions=2)
    for row_id in range(2):
        deliver(job, make_observation(row_id, "a", 10, RUN))
    with pytest.raises(
        StreamingQueryException, match="ahead of the stream's checkpoint"
    ):
        deliver(replace(job, name="without_its_checkpoint"))
    assert collect_sorted_rows(warehouse.read(tvl.CURRENT_TVL), "tvl_usd") == [(10,)]


def record_batch_sizes(job, batch_sizes):
    """Return a copy of the job whose sink appends each micro-batch's row count to `batch_sizes`."""

    def record_and_store(batch_df):
        batch_df = staged(batch_df)
        batch_sizes.append(batch_df.count())
        job.store(batch_df)

    return replace(job, store=record_and_store)


def test_api_call_updates_only_its_four_sliding_windows(warehouse, deliver):
    batch_sizes = []
    job = record_batch_sizes(
        monitor.failure_monitor(warehouse, state_partitions=2), batch_sizes
    )
    deliver(
        job,
        *(
            (hour, *response("utxos", "a", f"2025-07-10 {hour:02}:00", None))
            for hour in range(24)
        ),
    )
    deliver(job, (24, *response("utxos", "a", RUN, None)))
    assert (batch_sizes, warehouse.read(monitor.FAILURE_PERIODS).count()) == (
        [96, 4],
        96,
    )


def test_top_holders_emits_only_updated_holders_and_maintains_ranking(
    warehouse, deliver, tokens
):
    batch_sizes, balances, row_ids = [], {}, count()
    job = record_batch_sizes(
        holdings.top_holders(warehouse, tokens, count=2, reserve=1, state_partitions=2),
        batch_sizes,
    )
    batches = [
        dict(a=9, b=8, c=7, d=7, e=7, f=1),
        dict(a=2),
        dict(b=0, f=6),
        dict(g=7, c=0, d=0, e=0),
    ]
    for batch in batches:
        deliver(
            job,
            *(
                (next(row_ids), address, "lovelace", balance, RUN)
                for address, balance in batch.items()
            ),
        )
        balances |= batch
        expected = sorted(balances, key=lambda address: (-balances[address], address))[
            :2
        ]
        assert collect_sorted_rows(
            warehouse.read(holdings.TOP_HOLDERS), "holder_rank", "address"
        ) == [*enumerate(expected, 1)]
    assert batch_sizes == [len(batch) for batch in batches]


def test_unchanged_holder_enters_ranking_when_top_holder_sells(
    warehouse, deliver, tokens
):
    job = holdings.top_holders(warehouse, tokens, count=2, reserve=0)
    deliver(
        job, *((n, address, "lovelace", 9 - n, RUN) for n, address in enumerate("abc"))
    )
    deliver(
        job,
        (5, "a", "lovelace", 0, OTHER_RUN),
        (6, "c", "lovelace", 99, "2025-07-01"),
        inject_failures=True,
    )
    ranking = collect_sorted_rows(
        warehouse.read(holdings.TOP_HOLDERS), "holder_rank", "address", "quantity"
    )
    assert ranking == [(1, "b", 8), (2, "c", 7)]


def test_windows_spanning_midnight_count_each_call_once(warehouse, deliver):
    def make_response(row_id, run_time, status):
        return row_id, *response("utxos", "a", run_time, None, status=status)

    job = monitor.failure_monitor(warehouse)
    before_midnight = make_response(1, "2025-06-30 23:50", 200)
    deliver(job, before_midnight)
    deliver(
        job,
        make_response(2, "2025-07-01 00:00", 429),
        before_midnight,
        inject_failures=True,
    )
    deliver(job, make_response(3, "2025-07-02 12:00", 504))
    windows = collect_sorted_rows(
        warehouse.read(monitor.FAILURE_PERIODS), "period_start", "responses", "is_alert"
    )
    assert windows[0][0] == at("2025-06-30 23:00")
    assert [window[1:] for window in windows] == [(1, False)] + [(2, True)] * 3 + [
        (1, True)
    ] * 5


def test_batch_is_retried_after_dimension_write_conflict(
    spark, warehouse, deliver, monkeypatch
):
    table = warehouse.table("dim_protocol")
    concurrent_warehouse = Warehouse.open(spark, warehouse.location)
    original_append = table.append

    def append_after_concurrent_write(df, based_on):
        seed_dimensions(
            concurrent_warehouse, create_df(spark, "protocols", [(1, "Rival")])
        )
        return original_append(df, based_on)

    monkeypatch.setattr(table, "append", append_after_concurrent_write)
    deliver(tvl.snapshot_ingest(warehouse), make_observation(1, "a", 10, RUN))
    assert collect_sorted_rows(table.read(), "protocol_id", "protocol_name") == [
        (1, "Rival"),
        (2, "Tarn"),
    ]
    assert collect_sorted_rows(warehouse.read("fact_tvl"), "protocol_id") == [(2,)]


def test_running_stream_compacts_tables_and_removes_obsolete_files(
    spark, warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PIECES", 1)
    rows = [make_observation(n, f"addr{n}", 1, RUN) for n in range(4)]
    create_df(spark, "tvl_observations", rows).write.option(
        "maxRecordsPerFile", 1
    ).parquet(inbox)
    shared_dir = HadoopFolder(spark, get_shared_dir(spark))
    staged_before = shared_dir.find("staged-*")

    runner.run_available_now(tvl.snapshot_ingest(warehouse), inbox, files_per_batch=1)
    table = warehouse.table("fact_tvl")
    assert (table.read().count(), len(table.version().folders)) == (4, 2)
    assert len(table.retired_folders()) <= 2
    assert len(list(Path(table.path).glob("batch=*"))) <= 4
    assert shared_dir.find("staged-*") == staged_before

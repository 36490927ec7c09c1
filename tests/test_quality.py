"""Tests for data quality check output. All response bodies are synthetic, and several are deliberately malformed."""

from __future__ import annotations

import json

from tests.builders import at, create_df, response, collect_sorted_rows, add_row_ids
from tidebook.quality import integrity, plausibility, responses

RUN_TIME = "2025-07-10 09:00"


def test_every_distinct_row_is_accepted_or_quarantined(spark, warehouse, tmp_path):
    boundary_row = ("Lend", None, "😀" * 255, "99.99999999", -1, RUN_TIME)
    rows = add_row_ids([boundary_row, (None, None, "p" * 256, -100, None, RUN_TIME)])
    rates_df = create_df(spark, "lending_rates", rows * 2)
    integrity.validate_incoming_rows(
        warehouse, "lending_rates", rates_df, str(tmp_path / "accepted")
    )

    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "accepted")))
        == collect_sorted_rows(rates_df.filter("rate_id = 1"))[:1]
    )
    ((record, violations),) = collect_sorted_rows(
        warehouse.read("quarantine"), "record", "violations"
    )
    assert list(json.loads(record)) == rates_df.columns
    assert {
        violation["column_name"]: violation["violation"] for violation in violations
    } == {
        "protocol_name": "missing",
        "borrow_apy": "missing",
        "pool_name": "too_long",
        "supply_apy": "out_of_range",
    }


def test_unusable_responses_are_quarantined_with_their_outcome(spark, warehouse):
    raw_responses = [
        response("utxos", "a", RUN_TIME, body)
        for body in ("", "[] x", "{}", "[]", "[1]")
    ]
    raw_responses.append(response("utxos", "a", RUN_TIME, "[]", status=429))
    classified_df = responses.classify_responses(
        create_df(spark, "api_responses", add_row_ids(raw_responses) * 2)
    )
    responses.quarantine_responses(warehouse, classified_df)

    records = [
        json.loads(record)
        for (record,) in collect_sorted_rows(warehouse.read("quarantine"), "record")
    ]
    assert [(record["outcome"], record["body"]) for record in records] == [
        ("no_body", ""),
        ("not_json", "[] x"),
        ("wrong_shape", "{}"),
        ("superseded", None),
        ("http_error", "[]"),
    ]


def test_feed_gap_must_exceed_one_day(spark):
    timestamps = ["2025-07-01", "2025-07-02", "2025-07-03 00:00:00.000001"]
    outage_tick = ("coin", 0, "2025-07-09")
    ticks_df = create_df(
        spark,
        "price_ticks",
        add_row_ids([*(("coin", 1, time) for time in timestamps), outage_tick]),
    )
    tokens_df = create_df(
        spark,
        "tokens",
        [(1, "ADA", None, None, 6, "coin"), (2, "X", None, None, 6, "dead")],
    )
    assert collect_sorted_rows(plausibility.find_feed_gaps(ticks_df, tokens_df)) == [
        ("coin", at(timestamps[1]), at(timestamps[2]), False),
        ("coin", at(timestamps[2]), at("2025-07-09"), True),
        ("dead", at(timestamps[0]), at("2025-07-09"), True),
    ]


def test_tvl_reconciliation_has_inclusive_five_percent_tolerance(spark):
    detail_totals = {1: "105", 2: "105.00000001", 3: "95", 4: "94.99999999"}
    rows = [
        (protocol, None, "2025-07-10", "Overall", 100) for protocol in detail_totals
    ]
    rows += [
        (protocol, None, "2025-07-10", None, usd)
        for protocol, usd in detail_totals.items()
    ]
    result_df = plausibility.reconcile_tvl(
        create_df(spark, "tvl_snapshots", add_row_ids(rows))
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(result_df, "protocol_id", "verdict")
    ] == ["agrees", "differs"] * 2

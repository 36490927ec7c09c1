"""Tests for response decoding, landing and import. All test data is synthetic, and much is deliberately malformed."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests.builders import (
    at,
    day,
    create_df,
    response,
    collect_sorted_rows,
    add_row_ids,
)
from tests.comparison import plan_of
from tidebook.plans.inputs import LoadInputs
from tidebook.sources import responses
from tidebook.sources.inputs import read_input
from tidebook.sources.landing import ingest_response_files, read_landed_responses
from tidebook.warehouse import schema
from tidebook.warehouse.history import read_history

RUN_TIME = "2025-07-10 09:00"


def decode_source_requests(spark, source, *response_rows):
    return responses.decode_requests(
        create_df(spark, "api_responses", add_row_ids(response_rows)), source
    )


def holders(*addresses):
    return [{"address": address, "quantity": "1"} for address in addresses]


def test_uses_first_valid_response_per_request(spark):
    requests_df = decode_source_requests(
        spark,
        responses.PROTOCOL_TVL,
        response("protocol_tvl", "retried", RUN_TIME, "1", status=429),
        response("protocol_tvl", "retried", RUN_TIME, {"error": "busy"}),
        response("protocol_tvl", "retried", RUN_TIME, " 2.5e1\n", page=2),
        response("protocol_tvl", "retried", RUN_TIME, "4"),
        response("protocol_tvl", "lost", RUN_TIME, "5 dollars"),
    )
    assert collect_sorted_rows(
        responses.vendor_totals(requests_df), "tvl_slug", "tvl_usd"
    ) == [("retried", 25)]
    assert collect_sorted_rows(responses.failed(requests_df), "request_key") == [
        ("lost",)
    ]


def test_price_parsing_preserves_precision_and_skips_only_invalid_quotes(spark):
    body = """{"long": {"usd": 1.23456789012123456785e11}, "zero": {"usd": 0}, "text": {"usd": "1"},
               "huge": {"usd": 1e12}, "bare": 7, "twice": {"usd": 1}, "twice": {"usd": 2}}"""
    requests_df = decode_source_requests(
        spark, responses.PRICES, response("prices", "usd", RUN_TIME, body)
    )
    assert collect_sorted_rows(
        responses.extract_price_quotes(requests_df), "feed_id", "price_usd"
    ) == [
        ("long", Decimal("123456789012.12345679")),
        ("twice", 2),
        ("zero", 0),
    ]


def test_price_parsing_handles_escaped_keys_and_skips_non_numeric_values(spark):
    body = r"""{"nested": {"usd": {"digits": "5"}}, "escaped": {"\u0075sd": 2}, "say \"usd\": 1": {"usd": 3}}"""
    requests_df = decode_source_requests(
        spark, responses.PRICES, response("prices", "usd", RUN_TIME, body)
    )
    quotes = collect_sorted_rows(
        responses.extract_price_quotes(requests_df), "feed_id", "price_usd"
    )
    assert quotes == [("escaped", 2), ('say "usd": 1', 3)]


def test_skips_non_string_addresses(spark):
    requests_df = decode_source_requests(
        spark,
        responses.HOLDERS,
        response("holders", "u", RUN_TIME, holders({"a": 1}, 5, "b")),
    )
    assert collect_sorted_rows(
        responses.extract_listing_entries(requests_df), "address", "position"
    ) == [("b", 3)]


def test_failed_requests_include_non_usd_currencies(spark):
    response_rows = [
        response("prices", "eur", RUN_TIME, {}, status=429),
        response("prices", "usd", RUN_TIME, {}, status=429),
        response("prices", "usd", RUN_TIME, {}, page=2),
        response("utxos", "a", RUN_TIME, []),
        response("utxos", "a", RUN_TIME, {"error": "busy"}, page=2),
    ]
    failures_df = responses.find_failed_requests(
        create_df(spark, "api_responses", add_row_ids(response_rows))
    )
    assert collect_sorted_rows(failures_df, "request_key", "page", "status") == [
        ("a", 2, 200),
        ("eur", 1, 429),
    ]


def test_pagination_stops_at_first_empty_failed_or_missing_page(spark):
    pages = {
        "empty": {1: holders("a", "b"), 2: holders("b", "c"), 3: [], 4: holders("d")},
        "failed": {1: holders("a"), 2: {"error": "busy"}, 3: holders("d")},
        "gap": {0: holders("z"), 1: holders("a"), 3: holders("d")},
        "headless": {2: holders("d"), 2**31 - 1: holders("e")},
    }
    requests_df = decode_source_requests(
        spark,
        responses.HOLDERS,
        *(
            response("holders", unit, RUN_TIME, body, n)
            for unit in pages
            for n, body in pages[unit].items()
        ),
    )
    assert collect_sorted_rows(
        responses.find_listing_stop_pages(requests_df),
        "unit",
        "stop_page",
        "stop_reason",
    ) == [
        ("empty", 3, "empty"),
        ("failed", 2, "failed"),
        ("gap", 2, "missing"),
        ("headless", 1, "missing"),
    ]
    holders_df = responses.deduplicate_holders(
        responses.extract_listing_entries(requests_df)
    )
    assert collect_sorted_rows(holders_df, "unit", "address", "page", "position") == [
        ("empty", "a", 1, 1),
        ("empty", "b", 1, 2),
        ("empty", "c", 2, 2),
        ("failed", "a", 1, 1),
        ("gap", "a", 1, 1),
    ]


def test_key_filter_empties_unmatched_payloads_but_preserves_failures(spark):
    outputs = [{"amount": [{"unit": "lovelace", "quantity": "5"}]}] * 2
    response_rows = [
        response("utxos", key, RUN_TIME, outputs) for key in ("wanted", "other")
    ]
    response_rows += [response("utxos", "broken", RUN_TIME, "<html>")]
    keys_df = create_df(
        spark, "request_key string", [("wanted",), ("wanted",), (None,)]
    )
    requests_df = responses.decode_requests(
        create_df(spark, "api_responses", add_row_ids(response_rows)),
        responses.UTXOS,
        keys_df,
    )
    payload_sizes_df = requests_df.selectExpr("request_key", "array_size(payload)")
    assert collect_sorted_rows(payload_sizes_df) == [
        ("broken", None),
        ("other", 0),
        ("wanted", 2),
    ]


def test_bodies_are_parsed_once_and_never_shuffled(spark, sample_dir):
    responses_df = read_input(spark, sample_dir, "api_responses")
    plan = plan_of(
        responses.extract_utxo_amounts(
            responses.decode_requests(responses_df, responses.UTXOS)
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "body" not in after_shuffle
    assert before_shuffle.count("parseJson") == 1
    assert "EqualTo(source_name,utxos)" in before_shuffle


def test_bulk_decoding_matches_default_and_ranks_only_duplicate_requests(
    spark, monkeypatch
):
    outputs = [{"amount": [{"unit": "lovelace", "quantity": "5"}]}]
    ranked_counts = []
    original_first_per_key = responses.first_per_key
    rows = [
        response("utxos", "addr0", RUN_TIME, "", status=504),
        response("utxos", "broken", RUN_TIME, "<html>"),
    ]
    rows += [response("utxos", f"addr{n}", RUN_TIME, outputs) for n in range(200)]
    rows += [
        response("utxos", "addr1", RUN_TIME, []),
        response("utxos", "addr2", RUN_TIME, [], page=2),
    ]
    responses_df = create_df(
        spark, "api_responses", [*add_row_ids(rows), add_row_ids(rows)[9]]
    )
    expected = collect_sorted_rows(
        responses.decode_requests(responses_df, responses.UTXOS)
    )

    def first_per_key_spy(df, key, order):
        ranked_counts.append(df.count())
        return original_first_per_key(df, key, order)

    monkeypatch.setattr(responses, "first_per_key", first_per_key_spy)
    monkeypatch.setattr("tidebook.plans.inputs.BULK_BYTES", 0)
    assert (
        collect_sorted_rows(
            LoadInputs.from_frames(api_responses=responses_df).requests(responses.UTXOS)
        )
        == expected
    )
    assert (len(expected), ranked_counts) == (202, [6])


def test_rejects_unknown_input_table(spark, sample_dir):
    with pytest.raises(ValueError, match="Unknown input table"):
        read_input(spark, sample_dir, "prices")


def test_response_ingestion_is_idempotent_and_preserves_content(
    spark, warehouse, tmp_path
):
    envelope = {"source_name": "utxos", "request_key": "k", "page": 1, "status": 200}
    envelope["fetched_at"] = "2025-07-10T23:59:59.000600"
    bodies = ['say "hi"\r\n 😀\\', "", None]
    valid_lines = [
        json.dumps({"response_id": n, **envelope, "body": body})
        for n, body in enumerate(bodies)
    ]
    other_source_line = json.dumps({"response_id": 9, **envelope, "source_name": ""})
    malformed_lines = [
        "not a response",
        f"[{valid_lines[0]}]",
        f"{valid_lines[0]} trailing",
        json.dumps(envelope),
    ]
    folder = tmp_path / "captured"
    (folder / "redelivered").mkdir(parents=True)
    (folder / "first.json").write_text(
        "\n".join([*valid_lines, other_source_line, *malformed_lines])
    )
    (folder / "redelivered" / "again.json").write_text(valid_lines[0])

    for _ in range(2):
        ingest_response_files(warehouse, str(folder))
        fetched_at = at(envelope["fetched_at"])
        assert collect_sorted_rows(
            warehouse.read("landing"),
            "response_id",
            "source_name",
            "fetched_at",
            "body",
        ) == [
            *((n, "utxos", fetched_at, body) for n, body in enumerate(bodies)),
            (9, "", fetched_at, None),
        ]
        records = collect_sorted_rows(warehouse.read("quarantine"), "record")
        assert sorted(json.loads(record)["line"] for (record,) in records) == sorted(
            malformed_lines
        )

    utxos_df = read_landed_responses(warehouse).filter("source_name = 'utxos'")
    assert utxos_df.count() == 3
    assert "source_group" in plan_of(utxos_df).split("PartitionFilters")[1]
    assert read_landed_responses(warehouse, since=day("2025-07-11")).isEmpty()

"""Test that a load's sources share response scans. All response bodies, including malformed ones, are synthetic."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import isnotnull, struct, to_json, when

from tests.builders import (
    create_df,
    response,
    collect_sorted_rows,
    add_row_ids,
    write_inputs,
)
from tests.scans import count_scanned_rows
from tests.test_loads import FIRST, RESPONSES, SECOND, TOKENS, make_utxos
from tidebook.operators.keyed import union_all
from tidebook.plans import inputs
from tidebook.plans.inputs import LoadInputs
from tidebook.sources.responses import SOURCES, decode_requests

EDGE_CASE_RESPONSES = [
    # Requests whose keys differ only by source.
    response("protocol_tvl", "debt", FIRST, "12"),
    response("pools", "debt", FIRST, [{"address": "of another source's shape"}]),
    # A retry with a different page number counts as the same request only for unpaginated sources.
    response("protocol_tvl", "velm", FIRST, "70", page=2),
    response("holders", "debt", FIRST, [], page=2),
    response("holders", None, SECOND, None, page=None),
    response("holders", None, SECOND, [{"address": "found"}], page=None),
    response("pools", None, SECOND, '{"data": ['),
    response("utxos", "vault", FIRST, make_utxos({"lovelace": 1})),
    response("utxos", "busy", FIRST, "", status=None),
    response("prices", "eur", FIRST, {"coin": {"usd": 7}}),
    response(None, "vault", FIRST, []),
]
UNRELATED_RESPONSES = [
    response("weather", f"town{n}", FIRST, "{}") for n in range(2000)
]


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    raw_responses = add_row_ids(
        [*RESPONSES, *EDGE_CASE_RESPONSES, *UNRELATED_RESPONSES]
    )
    return write_inputs(
        tmp_path_factory.mktemp("input"),
        tokens=TOKENS,
        api_responses=[*raw_responses, *raw_responses[:4]],
    )


def collect_all_requests(get_requests):
    payload_json = when(isnotnull("payload"), to_json(struct("payload")))
    return collect_sorted_rows(
        union_all(
            *(
                get_requests(source).withColumn("payload", payload_json)
                for source in SOURCES
            )
        )
    )


@pytest.mark.parametrize(("bulk_bytes", "scans"), [(inputs.BULK_BYTES, 2), (0, 3)])
def test_sources_share_scans_and_match_per_source_decoding(
    spark, input_dir, monkeypatch, bulk_bytes, scans
):
    monkeypatch.setattr(inputs, "BULK_BYTES", bulk_bytes)
    shared_inputs = LoadInputs.from_folder(spark, input_dir)
    assert (
        count_scanned_rows(spark, partial(shared_inputs.prepare, *SOURCES))
        // len(UNRELATED_RESPONSES)
        == scans
    )

    per_source_rows = collect_all_requests(
        partial(decode_requests, shared_inputs.responses)
    )
    assert collect_all_requests(shared_inputs.requests) == per_source_rows
    failures_df = shared_inputs.failures(*SOURCES)
    assert collect_sorted_rows(failures_df) == [
        row[:-1] for row in per_source_rows if row[-1] is None
    ]
    assert count_scanned_rows(spark, failures_df.collect) == 3


def test_empty_input_produces_no_requests(spark, monkeypatch):
    monkeypatch.setattr(inputs, "BULK_BYTES", 0)
    empty_inputs = LoadInputs.from_frames(
        api_responses=create_df(spark, "api_responses", []),
        tokens=create_df(spark, "tokens", []),
    )
    empty_inputs.prepare(*SOURCES)
    assert (
        collect_all_requests(empty_inputs.requests)
        == collect_sorted_rows(empty_inputs.failures(*SOURCES))
        == []
    )

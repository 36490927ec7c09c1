"""Test that consecutive loads reuse decoded responses. The market data is synthetic."""

from __future__ import annotations

from unittest import mock

from tests.builders import response, collect_sorted_rows, add_row_ids, write_inputs
from tests.test_loads import PROTOCOLS, RESPONSES, TOKENS, make_utxos
from tidebook.plans import inputs
from tidebook.plans.queries import stored_pool_tvl_load
from tidebook.sources.responses import UTXOS


def test_utxos_are_decoded_once_for_listed_and_stored_pools(
    spark, tmp_path, monkeypatch
):
    raw_responses = add_row_ids(
        [*RESPONSES, response("utxos", "pool", "2025-07-11", make_utxos({"tok": 9}))]
    )
    input_dir = write_inputs(
        tmp_path, protocols=PROTOCOLS, tokens=TOKENS, api_responses=raw_responses
    )
    monkeypatch.setattr(inputs, "NARROWING_BYTES", 0)
    with mock.patch.object(
        inputs, "decode_requests", wraps=inputs.decode_requests
    ) as decode_spy:
        inserted_df = stored_pool_tvl_load(spark, input_dir)
    assert [call.args[1] for call in decode_spy.call_args_list].count(UTXOS) == 1
    assert collect_sorted_rows(inserted_df, "address", "unit", "tvl_usd") == [
        ("pool", "tok", 9)
    ]

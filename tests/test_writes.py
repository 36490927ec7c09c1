"""Property-based test of keyed inserts and upserts against a dict reference model, over arbitrary batches."""

from __future__ import annotations

from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, collect_sorted_rows
from tidebook.warehouse import writes
from tidebook.warehouse.schema import DAY_PARTITION_COLUMNS, TableSpec
from tidebook.warehouse.table import Table

SPEC = TableSpec(
    "readings",
    {"name": "string", "time_id": "int", "seq": "int"},
    key=("name", "time_id"),
    optional=("name",),
    partition_by=DAY_PARTITION_COLUMNS,
)
ROWS = st.tuples(
    st.sampled_from([None, "", "a"]),
    st.sampled_from([20250709, 20250710]),
    st.integers(0, 9),
)


@pytest.mark.parametrize("broadcast_limit", [0, writes.BROADCAST_ROW_LIMIT])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(st.lists(ROWS, min_size=4, max_size=12), min_size=2, max_size=2)
)
def test_insert_and_upsert_match_reference_after_replay(
    spark, tmp_path_factory, broadcast_limit, batches
):
    insert_table, upsert_table = (
        Table(spark, str(tmp_path_factory.mktemp("table")), SPEC) for _ in range(2)
    )
    expected_first, expected_last = {}, {}
    with mock.patch.object(writes, "BROADCAST_ROW_LIMIT", broadcast_limit):
        for batch in [*batches, batches[0]]:
            batch_df = create_df(spark, "name string, time_id int, seq int", batch)
            writes.insert_first_wins(insert_table, batch_df, order=["seq"])
            writes.upsert_last_wins(upsert_table, batch_df, order=["seq"])
            for name, time_id, seq in sorted(batch, key=lambda row: row[2]):
                expected_first.setdefault((name, time_id), seq)
                expected_last[name, time_id] = max(
                    seq, expected_last.get((name, time_id), seq)
                )

    for table, expected in (
        (insert_table, expected_first),
        (upsert_table, expected_last),
    ):
        actual_rows = collect_sorted_rows(table.read())
        assert len(actual_rows) == len(expected)
        assert {(name, time_id): seq for name, time_id, seq in actual_rows} == expected

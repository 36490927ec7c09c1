"""Tests for upserts whose key count exceeds the broadcast limit."""

from __future__ import annotations

from tests.builders import collect_sorted_rows
from tidebook.operators.keyed import join_null_safe
from tidebook.warehouse import schema, writes


def positions(ids_df, usd, epoch_seconds):
    """Build TVL rows in one daily partition. Even IDs have a null asset, and ID 0 has a null address."""
    key_exprs = [
        "1 AS protocol_id",
        "nullif(id % 2, 0) AS asset_id",
        "20250709 AS time_id",
    ]
    detail_exprs = [
        f"{usd} AS tvl_usd",
        "true AS priced",
        "'chain' AS data_source",
        "id AS seq",
    ]
    address_expr = "string(nullif(id, 0)) AS address"
    timestamp_expr = f"timestamp_seconds({epoch_seconds}) AS observed_at"
    return ids_df.selectExpr(*key_exprs, address_expr, timestamp_expr, *detail_exprs)


def test_large_upsert_prefilters_existing_rows_before_join(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(schema.FACT_TVL)
    join_input_counts = []

    def join_spy(left, right, key, how):
        join_input_counts.extend([left.count(), right.count()])
        return join_null_safe(left, right, key, how)

    table.append(positions(spark.range(30_000), 1, 10))
    monkeypatch.setattr(writes, "BROADCAST_ROW_LIMIT", 10)
    monkeypatch.setattr(writes, "join_null_safe", join_spy)
    # 30 keys are new. Of the 100 matching keys, the first 60 arrive with a newer timestamp, the rest with an older one.
    writes.upsert_last_wins(
        table, positions(spark.range(-30, 100), 2, "if(id < 60, 20, 5)")
    )
    assert len(join_input_counts) == 4 and max(join_input_counts) < 200
    assert collect_sorted_rows(table.read().filter("tvl_usd = 2"), "seq") == [
        (n,) for n in range(-30, 60)
    ]
    assert collect_sorted_rows(table.read(), "seq") == [
        (n,) for n in range(-30, 30_000)
    ]

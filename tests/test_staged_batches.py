"""Tests that each load step scans only the staged partitions it needs. All observations are synthetic."""

from __future__ import annotations

from tests.builders import create_df, collect_sorted_rows, add_row_ids
from tests.scans import count_scanned_rows
from tests.test_loads import FIRST, PROTOCOLS, TOKENS
from tidebook.plans.observations import merge_observations
from tidebook.session import staged
from tidebook.warehouse import schema
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.history import read_enriched_facts


def test_partitioned_staging_preserves_schema_nulls_duplicates_and_empty_input(spark):
    input_df = create_df(
        spark,
        "flag boolean, label string",
        [(True, "a"), (True, "a"), (False, None), (None, "b")],
    )
    staged_df = staged(input_df, ["flag"])
    assert staged_df.dtypes == input_df.dtypes and collect_sorted_rows(
        staged_df
    ) == collect_sorted_rows(input_df)
    assert count_scanned_rows(spark, staged_df.filter("NOT flag").collect) == 1
    assert (
        collect_sorted_rows(staged(input_df.filter("false"), ["flag"]).filter("flag"))
        == []
    )


def test_new_members_and_invalid_rows_do_not_trigger_full_batch_rescan(
    spark, warehouse
):
    seed_dimensions(
        warehouse,
        create_df(spark, "protocols", PROTOCOLS),
        create_df(spark, "tokens", TOKENS),
    )
    regular_rows = [
        ("Tarn", None, "ADA", f"vault{n}", 1, None, FIRST) for n in range(1000)
    ]
    edge_case_rows = [
        ("Newcomer", None, "ADA", "a", 2, None, FIRST),
        ("Tarn", None, "NEW", None, 3, None, FIRST),
        ("Newcomer", None, "NEW", "b", 4, None, FIRST),
        ("Tarn", None, None, None, 5, None, FIRST),
        (None, None, "UNUSED", "c", 6, None, FIRST),
    ]
    observations_df = create_df(
        spark, "tvl_observations", 2 * add_row_ids([*regular_rows, *edge_case_rows])
    )

    assert (
        len(regular_rows)
        <= count_scanned_rows(
            spark, lambda: merge_observations(warehouse, observations_df)
        )
        < 2 * len(regular_rows)
    )
    facts_df = read_enriched_facts(warehouse, schema.FACT_TVL)
    assert facts_df.count() == len(regular_rows) + 4
    assert collect_sorted_rows(
        facts_df.filter("tvl_usd > 1"),
        "tvl_usd",
        "protocol_name",
        "asset_symbol",
        "address",
    ) == [
        (2, "Newcomer", "ADA", "a"),
        (3, "Tarn", "NEW", None),
        (4, "Newcomer", "NEW", "b"),
        (5, "Tarn", None, None),
    ]
    assert warehouse.read(schema.QUARANTINE).count() == 1
    assert collect_sorted_rows(warehouse.read(schema.DIM_ASSET), "asset_symbol") == [
        ("ADA",),
        ("DEBT",),
        ("NEW",),
    ]

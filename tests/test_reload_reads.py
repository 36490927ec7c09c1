"""Test how many times a reload scans the responses. Stored facts and response bodies are synthetic."""

from __future__ import annotations

from tests.builders import (
    day,
    create_df,
    response,
    collect_sorted_rows,
    add_row_ids,
    write_inputs,
)
from tests.scans import count_scanned_rows
from tests.test_loads import FIRST, PROTOCOLS, TOKENS
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.reload import read_reload_changes, reload_days
from tidebook.warehouse import schema

UNRELATED_RESPONSES = [
    response("weather", f"town{n}", FIRST, "{}") for n in range(2000)
]
# A fact belongs to a load only if it has the load's source label and a response ID.
# No response reproduces the load-owned facts below, so the reload deletes them.
STORED_ROWS = {
    schema.FACT_TVL.name: [
        (1, None, 20250710, None, 1, None, labels.ON_CHAIN, FIRST, 1),
        (1, 1, 20250710, None, 2, None, None, FIRST, 2),
        (2, 1, 20250710, "unlisted pool", 3, True, labels.ON_CHAIN, FIRST, 3),
    ],
    schema.FACT_PRICE.name: [
        (1, 20250710, 4, labels.PRICE_FEED, FIRST, 4),
        (2, 20250710, 5, labels.PRICE_FEED, FIRST, None),
    ],
    schema.FACT_WALLET.name: [
        (2, 2, 20250710, "gone", 6, labels.ON_CHAIN, FIRST, 5),
        *2 * [(2, 2, 20250710, "imported twice", 7, labels.ON_CHAIN, FIRST, -1)],
    ],
}


def test_reload_traces_lineage_of_all_fact_tables_in_one_scan(
    spark, warehouse, tmp_path
):
    raw_responses = add_row_ids(UNRELATED_RESPONSES)
    input_dir = write_inputs(
        tmp_path / "in",
        protocols=PROTOCOLS,
        tokens=TOKENS,
        api_responses=[*raw_responses, *raw_responses[:5]],
    )
    for name, rows in STORED_ROWS.items():
        schema_ddl = ", ".join(
            f"{column} {data_type}"
            for column, data_type in schema.TABLES[name].columns.items()
        )
        warehouse.table(name).append(create_df(spark, schema_ddl, rows))
    inputs = LoadInputs.from_folder(spark, input_dir)

    # The decoding scans filter out these responses by source, so only the lineage scan reads them.
    assert (
        count_scanned_rows(
            spark, lambda: reload_days(inputs, warehouse, [day("2025-07-10")])
        )
        // len(UNRELATED_RESPONSES)
        == 1
    )
    assert collect_sorted_rows(
        read_reload_changes(warehouse),
        "table_name",
        "address",
        "previous_usd",
        "value_usd",
    ) == [
        ("fact_price", None, 4, None),
        ("fact_tvl", None, 1, None),
        ("fact_wallet", "gone", 6, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_TVL), "tvl_usd", "priced"
    ) == [(2, None), (3, True)]
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_PRICE), "price_usd", "seq"
    ) == [(5, None)]
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_WALLET), "wallet_address", "balance_usd"
    ) == 2 * [("imported twice", 7)]

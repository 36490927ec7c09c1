"""Tests for migrating a small synthetic relational warehouse whose surrogate keys all differ from the target's."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import at, day, create_df, collect_sorted_rows
from tests.interruptions import run_with_injected_failures
from tidebook.cli import main
from tidebook.plans.observations import merge_observations
from tidebook.sources.migration import (
    EXPORTED_TABLES,
    migrate,
    read_database,
    read_export,
    compute_reconciliation_totals,
)
from tidebook.sources.migration_audit import audit_migration
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.dimensions import (
    onboard_tokens,
    seed_dimensions,
    read_asset_dimension,
)

NINTH = day("2025-07-09")
TENTH = day("2025-07-10")
TICK_TIME = "2025-07-11 09:00:00.000001"
HIGH_PRECISION_AMOUNT = Decimal("123456789012345678901234567890.00000001")
ROWS = {
    "dim_date": [(1, TENTH), (2, NINTH), (3, day("2020-02-29"))],
    "dim_protocol": [
        (1, "Velm", "Other", "Side"),
        (2, "Tarn"),
        (3, "New", "DEX", "Main"),
        (4, "n" * 256),
    ],
    "dim_asset": [
        (1, "GEM", "Gem", "policy", "0a"),
        (2, "ADA", "Renamed"),
        (3, "unit", "unit", "unit"),
    ],
    "raw_prices": [(1, "coin", 2, TICK_TIME), (2, "coin", 2, TICK_TIME), (3, "c", 1)],
    "fact_tvl": [
        (1, 2, 2, 1, "held", 1, "poll"),
        (2, 2, 2, 2, "twice", 2, "poll"),
        (3, 2, 2, 2, "twice", 3, "poll"),
        (4, 3, None, 1, "Overall", HIGH_PRECISION_AMOUNT, "vendor"),
        (5, 9, 9, 9, "orphan", 5),
        (6, 4, 1, 1, "x" * 256, 6),
    ],
    "fact_price": [(1, 1, 2, 7, "feed")],
    "fact_apy": [(1, 1, None, 1, "Main - Supply", "0.5", "rate")],
    "fact_wallet": [(1, 1, 3, 1, "whale", 8, "chain"), (2, 1, None, 1, "no asset", 9)],
    "fact_risk": [(1, 2, 2, "debt", 10, "sum")],
}


def write_export(spark, output_dir, rows_by_table):
    """Write the export tables as Parquet, using 32-bit IDs to match a database export."""
    for name, (target, schema_ddl) in EXPORTED_TABLES.items():
        df = create_df(
            spark,
            schema_ddl.replace("bigint", "int"),
            rows_by_table.get(target.name, []),
        )
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def export_dir(spark, tmp_path_factory):
    return write_export(spark, tmp_path_factory.mktemp("export"), ROWS)


@pytest.fixture(scope="module")
def migrated(spark, export_dir, tmp_path_factory):
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("migrated")))
    protocols_df = create_df(
        spark, "protocols", [(1, "Tarn", "CDP", "Main"), (2, "Velm", "DEX", "Main")]
    )
    seed_dimensions(
        warehouse,
        protocols_df,
        create_df(spark, "tokens", [(1, "ADA", "Coin", "lovelace", 6)]),
    )
    existing_row = (1, "Tarn", None, "ADA", "held", 99, "own", "2025-07-10")
    merge_observations(warehouse, create_df(spark, "tvl_observations", [existing_row]))
    export = read_export(spark, export_dir)
    assert (
        run_with_injected_failures(
            lambda: migrate(Warehouse.open(spark, warehouse.location), export)
        )
        >= 2
    )
    return warehouse


def test_remaps_foreign_keys_without_overwriting_existing_facts(migrated):
    assert collect_sorted_rows(compute_reconciliation_totals(migrated)) == [
        ("fact_apy", "Velm", None, TENTH, "Main - Supply", 1, 0.5),
        ("fact_price", None, "GEM", NINTH, None, 1, 7),
        ("fact_risk", "Tarn", None, NINTH, "debt", 1, 10),
        ("fact_tvl", "New", None, TENTH, "Overall", 1, HIGH_PRECISION_AMOUNT),
        ("fact_tvl", "Tarn", "ADA", NINTH, "twice", 2, 5),
        ("fact_tvl", "Tarn", "ADA", TENTH, "held", 1, 99),
        ("fact_wallet", "Velm", "unit", TENTH, "whale", 1, 8),
        ("raw_prices", None, None, day("2025-07-11"), "coin", 2, 4),
    ]
    assert collect_sorted_rows(migrated.read(schema.FACT_TVL), "data_source") == [
        ("own",),
        ("poll",),
        ("poll",),
        ("vendor",),
    ]
    assert set(
        collect_sorted_rows(migrated.read(schema.RAW_PRICES), "observed_at")
    ) == {(at(TICK_TIME),)}


def test_preserves_existing_dimension_members_and_inserts_new_ones_with_attributes(
    migrated,
):
    protocols = [
        (1, "Tarn", "CDP", "Main"),
        (2, "Velm", "DEX", "Main"),
        (3, "New", "DEX", "Main"),
    ]
    assert collect_sorted_rows(migrated.read(schema.DIM_PROTOCOL)) == protocols
    assets = collect_sorted_rows(
        read_asset_dimension(migrated), "asset_id", "asset_name", "unit"
    )
    assert assets == [
        (1, "Coin", "lovelace"),
        (2, "Gem", "policy0a"),
        (3, "unit", "unit"),
    ]
    assert collect_sorted_rows(migrated.read(schema.DIM_DATE), "time_id") == [
        (20200229,),
        (20250709,),
        (20250710,),
        (20250711,),
    ]


def test_quarantines_invalid_source_rows_with_all_violations(migrated):
    violations_by_id = {
        next(iter(json.loads(row.record).items())): [
            " ".join(violation) for violation in row.violations
        ]
        for row in migrated.read(schema.QUARANTINE).collect()
    }
    assert violations_by_id == {
        ("protocol_id", 4): ["protocol_name too_long"],
        ("id", 3): ["timestamp missing"],
        ("tvl_snapshot_id", 5): [
            "time_id unknown",
            "protocol_id unknown",
            "asset_id unknown",
        ],
        ("tvl_snapshot_id", 6): ["address too_long", "protocol_id unknown"],
        ("top_wallet_id", 2): ["asset_id missing"],
    }


def test_migration_is_idempotent(spark, migrated, export_dir, capsys):
    versions = [migrated.table(name).version() for name in schema.TABLES]
    main(["migrate", "--export", export_dir, "--warehouse", migrated.location], spark)
    assert [migrated.table(name).version() for name in schema.TABLES] == versions
    assert [
        json.loads(line)["set_aside"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 2, 0, 0, 1, 0]


def test_audit_accounts_for_every_exported_row(spark, migrated, export_dir, tmp_path):
    output_path = str(tmp_path / "audit")
    main(
        [
            "audit-migration",
            "--export",
            export_dir,
            "--warehouse",
            migrated.location,
            "--output",
            output_path,
        ],
        spark,
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("fact_apy", TENTH, 1, 1, 0, 0, 0),
        ("fact_price", NINTH, 1, 1, 0, 0, 0),
        ("fact_risk", NINTH, 1, 1, 0, 0, 0),
        ("fact_tvl", None, 1, 0, 0, 1, 0),
        ("fact_tvl", NINTH, 2, 2, 0, 0, 0),
        ("fact_tvl", TENTH, 3, 1, 1, 1, 0),
        ("fact_wallet", TENTH, 2, 1, 0, 1, 0),
        ("raw_prices", None, 1, 0, 0, 1, 0),
        ("raw_prices", day("2025-07-11"), 2, 2, 0, 0, 0),
    ]


def test_audit_of_unmigrated_warehouse_fails_without_writing(
    spark, warehouse, export_dir
):
    with pytest.raises(SystemExit, match="10 exported rows are missing"):
        main(
            [
                "audit-migration",
                "--export",
                export_dir,
                "--warehouse",
                warehouse.location,
            ],
            spark,
        )
    assert not any(
        warehouse.table(name).version().folders for name in warehouse.table_names()
    )


def test_audit_detects_missing_and_modified_rows_and_resolves_newly_onboarded_token(
    spark, warehouse, export_dir
):
    export = read_export(spark, export_dir)
    tvl_table = warehouse.table(schema.FACT_TVL)
    migrate(warehouse, export)
    onboard_tokens(
        warehouse, create_df(spark, "tokens", [(7, "ORE", "Ore", "unit", 0)])
    )
    tvl_table.overwrite(
        tvl_table.read().filter("address <> 'held'").replace("vendor", "edited")
    )
    discrepancies_df = audit_migration(warehouse, export).filter(
        "superseded_rows + missing_rows > 0"
    )
    assert collect_sorted_rows(discrepancies_df) == [("fact_tvl", TENTH, 3, 0, 1, 1, 1)]


def test_rejects_duplicate_id_and_missing_column(spark, warehouse, tmp_path):
    invalid_export_dir = write_export(
        spark, tmp_path, {"dim_protocol": [(1, "Tarn"), (1, "Velm")]}
    )
    with pytest.raises(ValueError, match="several rows with the protocol_id 1"):
        migrate(warehouse, read_export(spark, invalid_export_dir))
    path = f"{invalid_export_dir}/{next(iter(EXPORTED_TABLES))}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("date"), path)
    with pytest.raises(ValueError, match="lacks the columns date"):
        read_export(spark, invalid_export_dir)


def test_jdbc_read_matches_parquet_export(spark, export_dir):
    # Embedded Derby runs in-process and does not open a port.
    spark.sparkContext._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_options, export = {
        "url": "jdbc:derby:memory:migration;create=true"
    }, read_export(spark, export_dir)
    # Derby limits decimal precision to 31 digits.
    export = {
        name: df.filter("tvl_usd < 100") if "tvl_usd" in df.columns else df
        for name, df in export.items()
    }
    for name, df in export.items():
        df.write.format("jdbc").options(**jdbc_options, dbtable=name).save()
    for name, df in read_database(spark, jdbc_options, connections=2).items():
        assert (df.dtypes, collect_sorted_rows(df)) == (
            export[name].dtypes,
            collect_sorted_rows(export[name]),
        )

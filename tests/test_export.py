"""Tests for the relational warehouse export. Rows are synthetic, and some deliberately violate key constraints."""

from __future__ import annotations

import json

import duckdb
import pytest

from tests.builders import collect_sorted_rows, write_inputs
from tests.interruptions import Stopped
from tests.test_migration import ROWS, write_export
from tidebook.cli import main
from tidebook.sources import export
from tidebook.sources.export import LEFT_OUT, export_warehouse
from tidebook.sources.migration import (
    EXPORTED_DIMENSIONS,
    EXPORTED_TABLES,
    migrate,
    read_export,
    compute_reconciliation_totals,
)
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.history import import_folder


def load_with_enforced_keys(export_dir):
    """Load the export into an in-memory DuckDB database with primary key, unique and foreign key constraints."""
    conn = duckdb.connect()
    dimensions = {
        columns.split()[0]: name for name, (_, columns) in EXPORTED_DIMENSIONS.items()
    }
    for name, (spec, columns) in EXPORTED_TABLES.items():
        constraints = [f"PRIMARY KEY ({columns.split()[0]})"]
        if spec in schema.FACTS:
            constraints.append(f"UNIQUE ({', '.join(spec.key)})")
            constraints += [
                f"FOREIGN KEY ({key}) REFERENCES {dimensions[key]}"
                for key in spec.key
                if key in dimensions
            ]
        conn.sql(f"CREATE TABLE {name} ({columns}, {', '.join(constraints)})")
        conn.sql(f"INSERT INTO {name} FROM '{export_dir}/{name}.parquet/*.parquet'")
        conn.sql(f"CREATE VIEW {spec.name} AS FROM {name}")
    return conn


def test_export_round_trip_preserves_facts(spark, warehouse, tmp_path):
    unique_rows = ROWS | {"fact_tvl": [row for row in ROWS["fact_tvl"] if row[0] != 3]}
    migrate(warehouse, read_export(spark, write_export(spark, tmp_path, unique_rows)))
    export_dir = str(tmp_path / "out")
    target_warehouse = Warehouse.create(spark, str(tmp_path / "copy"))
    main(["export", "--warehouse", warehouse.location, "--output", export_dir], spark)

    migrate(target_warehouse, read_export(spark, export_dir))
    totals = collect_sorted_rows(compute_reconciliation_totals(target_warehouse))
    assert totals == collect_sorted_rows(compute_reconciliation_totals(warehouse))
    assert len({row[0] for row in totals}) == 6
    assert spark.read.parquet(f"{export_dir}/{LEFT_OUT}.parquet").isEmpty()
    with pytest.raises(FileExistsError):
        export_warehouse(warehouse, export_dir)


def test_rejected_rows_are_reported_with_constraint_violations(
    spark, warehouse, tmp_path, many_partitions
):
    def make_snapshot(
        row_id, protocol_id, asset_id, address, timestamp="2025-07-10 09:00"
    ):
        return (
            row_id,
            protocol_id,
            asset_id,
            timestamp[:10],
            address,
            row_id,
            "poll",
            timestamp,
        )

    snapshots = [
        *(
            make_snapshot(1, 1, 1, "twice", "2025-07-10 11:00"),
            make_snapshot(2, 1, 1, "twice"),
        ),
        *(
            make_snapshot(3, 1, None, None),
            make_snapshot(4, 1, None, None),
            make_snapshot(5, 1, 1, "twice", "2025-07-09"),
        ),
        *(
            make_snapshot(6, 9, 9, "orphan"),
            make_snapshot(7, 1, 1, "x" * 256),
            make_snapshot(8, 2, 1, "a"),
        ),
    ]
    reference_tables = {
        "protocols": [(1, "Tarn"), (2, "n" * 256)],
        "tokens": [(1, "ADA", "Coin", "lovelace", 6)],
    }
    import_folder(
        warehouse,
        write_inputs(tmp_path / "in", tvl_snapshots=snapshots, **reference_tables),
    )
    export_dir = str(tmp_path / "out")
    export_warehouse(warehouse, export_dir)

    conn = load_with_enforced_keys(export_dir)
    loaded = conn.sql("SELECT tvl_snapshot_id, tvl_usd FROM fact_tvl ORDER BY 1")
    assert loaded.fetchall() == [(1, 5), (2, 2), (3, 3)]
    rejection_reasons = {
        (row.table_name, json.loads(row.record).get("seq")): [
            " ".join(violation) for violation in row.violations
        ]
        for row in spark.read.parquet(f"{export_dir}/{LEFT_OUT}.parquet").collect()
    }
    assert rejection_reasons == {
        ("dim_protocol", None): ["protocol_name too_long"],
        ("fact_tvl", 1): ["key repeated"],
        ("fact_tvl", 4): ["key repeated"],
        ("fact_tvl", 6): ["protocol_id unknown", "asset_id unknown"],
        ("fact_tvl", 7): ["address too_long"],
        ("fact_tvl", 8): ["protocol_id unknown"],
    }


def test_failed_export_leaves_no_output_and_can_be_retried(
    warehouse, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise Stopped

    export_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(export, "_write_facts", simulate_crash)
        export_warehouse(warehouse, str(export_dir))
    assert not export_dir.exists()
    export_warehouse(warehouse, str(export_dir))
    conn = load_with_enforced_keys(export_dir)
    assert conn.sql("FROM fact_tvl").fetchall() == []

from __future__ import annotations

import json
from decimal import Decimal

from tests.builders import create_df, collect_sorted_rows, add_row_ids
from tests.comparison import plan_of
from tidebook.operators import keyed
from tidebook.serving import endpoints, queries

PROTOCOLS = [(1, "TarnSwap"), (2, "TARNSWAP"), (3, "Velm")]


def read_json_lines(output_dir):
    files = sorted(output_dir.glob("part-*"))
    return [
        json.loads(line, parse_float=Decimal)
        for file in files
        for line in file.read_text().splitlines()
    ]


def test_series_are_written_in_order_across_files(spark, tmp_path, many_partitions):
    timestamps = [f"2025-07-10T00:{minute:02}:00" for minute in range(60)]
    rows = [
        (1 + n % 2, 1, "2025-07-10", "a", f"{n}.00000001", None, time)
        for n, time in enumerate(timestamps)
    ]
    snapshots_df = create_df(spark, "tvl_snapshots", add_row_ids(reversed(rows)))
    history_df = endpoints.get_tvl_history(
        snapshots_df, create_df(spark, "protocols", PROTOCOLS), ["%swap", "nope"]
    )
    endpoints.write_tvl_records(history_df, str(tmp_path / "series"))

    assert len(list((tmp_path / "series").glob("part-*"))) > 1
    assert read_json_lines(tmp_path / "series") == [
        {
            "request": "%swap",
            "timestamp": f"{time}+00:00",
            "tvl": Decimal(f"{n}.00000001"),
        }
        for n, time in enumerate(timestamps)
    ]


def test_latest_tvl_filters_by_protocol_name_pattern(spark):
    rows = [
        (p, 1, "2025-07-10", None, 1, None, f"2025-07-10 0{h}:00")
        for p in (1, 3)
        for h in (2, 2, 1)
    ]
    snapshots_df = create_df(spark, "tvl_snapshots", add_row_ids(rows))
    latest_df = endpoints.get_latest_tvl(
        snapshots_df, create_df(spark, "protocols", PROTOCOLS), "v_LM"
    )
    assert collect_sorted_rows(latest_df, "protocol_name", "snapshot_id") == [
        ("Velm", 4)
    ]


def test_name_pattern_is_pushed_down_as_protocol_id_filter(
    spark, sample_dir, monkeypatch
):
    pushdown_df = queries.latest_tvl(spark, sample_dir, "%swap")
    assert "PushedFilters: [In(protocol_id" in plan_of(pushdown_df)
    monkeypatch.setattr(keyed, "PUSHED_ID_LIMIT", 1)
    assert collect_sorted_rows(
        queries.latest_tvl(spark, sample_dir, "%swap")
    ) == collect_sorted_rows(pushdown_df)


def test_risk_document_contains_ten_latest_readings(spark, tmp_path):
    rows = [
        ("ÜRV", metric, d, f"2025-07-0{d}")
        for d in range(1, 7)
        for metric in ("lag", "debt")
    ]
    readings_df = create_df(
        spark, "risk_readings", add_row_ids([*rows, ("Ürv ", "lag", 9, "2025-07-09")])
    )
    endpoints.write_risk_documents(
        endpoints.get_latest_readings(readings_df, "Ürv"), str(tmp_path / "risk")
    )
    expected_metrics = [
        {"metric": metric, "value": d, "timestamp": f"2025-07-0{d}T00:00:00+00:00"}
        for d in range(6, 1, -1)
        for metric in ("debt", "lag")
    ]
    assert read_json_lines(tmp_path / "risk") == [
        {"protocol": "ürv", "metrics": expected_metrics}
    ]
    assert endpoints.get_latest_readings(readings_df, "ü%").isEmpty()


def test_response_records_deserialize_to_recent_risk_metrics(spark, sample_dir):
    parsed_rows = [
        (protocol, position, *entry.values())
        for protocol, document in collect_sorted_rows(
            queries.response_records(spark, sample_dir)
        )
        for position, entry in enumerate(json.loads(document)["metrics"], 1)
    ]
    assert parsed_rows == collect_sorted_rows(
        queries.recent_risk_metrics(spark, sample_dir)
    )


def test_serving_view_is_queryable_with_sql(spark, sample_dir):
    view_df = queries.tvl_serving_view(spark, sample_dir)
    assert (
        spark.sql("SELECT count(DISTINCT snapshot_id) FROM tvl_serving_view").first()[0]
        == view_df.count()
    )

"""End-to-end CLI tests, from file ingestion to serving queries. The API responses are synthetic."""

from __future__ import annotations

import json
import shlex

import pytest

from tests.builders import (
    create_df,
    response,
    collect_sorted_rows,
    add_row_ids,
    write_inputs,
)
from tidebook.cli import main
from tidebook.warehouse.writes import EXACT_JSON


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a runner that substitutes `{in}`, `{wh}` and `{tmp}`, runs the command and returns its stdout."""
    input_dir = write_inputs(
        tmp_path / "input",
        protocols=[(1, "Tarn", "DEX", "Main", "tarn")],
        tokens=[(1, "ADA", None, "lovelace", 6, "coin")],
        alert_rules=[(1, "price_usd", "coin", "above", 1)],
        tvl_snapshots=[(1, 1, 1, "2025-06-01", "old", 3, None, "2025-06-01")],
        price_ticks=[(1, "coin", 2, "2025-06-01")],
        tvl_observations=add_row_ids(
            ("Tarn", None, None, "new", usd, None, "2025-06-03") for usd in (7, None)
        ),
        api_responses=add_row_ids([response("prices", "usd", "2025-06-01", "<html>")]),
    )
    placeholders = {
        "in": f"--input {input_dir}",
        "wh": f"--warehouse {tmp_path}/warehouse",
        "tmp": tmp_path,
    }

    def run_command(command):
        main(shlex.split(command.format(**placeholders)), spark)
        return capsys.readouterr().out

    return run_command


def test_ingest_load_and_serve_end_to_end(spark, run, tmp_path):
    responses = [
        response("protocol_tvl", "tarn", f"2025-07-{d:02}", str(d * 100))
        for d in (8, 9, 10)
    ]
    create_df(spark, "api_responses", add_row_ids(responses)).write.options(
        **EXACT_JSON
    ).json(f"{tmp_path}/captured")
    run("init {wh} {in}")
    run("ingest-files --folder {tmp}/captured {wh}")
    load_command = "load {in} {wh} --as-of 2025-07-10 --landed-since 2025-07-09"
    output = run(f"{load_command} --only overall_tvl_load risk_metrics_load")
    assert [json.loads(line)["keys"] for line in output.splitlines()] == [2, 2]

    run("tvl-series t% {wh} --output {tmp}/series")
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/series"), "tvl") == [
        (900,),
        (1000,),
    ]
    run("recent-risk --protocol TARN {wh} --output {tmp}/risk")
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/risk"), "metrics.value"
    ) == [([70.71067812, 0],)]
    assert "1000.00000000" in run("latest-tvl --pattern tarn {wh}")
    assert "1900.00000000" in run("sql 'SELECT sum(tvl) FROM tvl_serving_view' {wh}")


def test_validate_merge_and_backfill_commands(run):
    assert json.loads(run("validate-responses {in} {wh}")) == {"not_json": 1}
    screen_output = run("screen {in} {wh} --output {tmp}/accepted")
    assert [json.loads(line)["set_aside"] for line in screen_output.splitlines()] == [
        1,
        0,
    ]
    assert json.loads(run("merge --input {tmp}/accepted {wh}"))["set_aside"] == 0
    run("backfill-risk {in} {wh}")
    summary = run("summary {wh}")
    assert "7.00000000" in summary and "fact_risk" in summary


def test_maintenance_commands(run):
    run("import-history {in} {wh}")
    prune_command = "prune {wh} --table fact_tvl --as-of 2025-07-10 --days 7"
    assert json.loads(run(f"{prune_command} --protocol Other")) == {
        "rows_deleted": 0,
        "folders_still_on_disk": [],
    }
    prune_result = json.loads(run(f"{prune_command} --protocol Tarn"))
    trim_result = json.loads(run("trim-price-log {wh} --as-of 2025-07-10 --days 7"))
    assert (prune_result["rows_deleted"], trim_result["rows_deleted"]) == (1, 1)
    retired_paths = run("retired {wh}").split()
    assert [path.split("/")[-2] for path in retired_paths] == ["fact_tvl", "raw_prices"]
    assert (
        prune_result["folders_still_on_disk"] + trim_result["folders_still_on_disk"]
        == retired_paths
    )


def test_scheduled_run_correction_and_publish_commands(spark, run):
    result = json.loads(
        run(
            "scheduled {in} {wh} --as-of 2025-07-10 --since 2025-06-02 --retention-days 60"
        )
    )
    assert (result["loads"][0]["keys"], result["rows_expired"]["fact_tvl"]) == (1, 0)
    assert json.loads(run("fill-pool-gaps {in} {wh} --as-of 2025-07-10"))["keys"] == 0
    run("restate {in} {wh}")
    assert "change_7d" in run("price-history --symbol ADA {wh}")
    assert "supply_mean_7d" in run("apy-history --protocol Tarn {wh}")
    run("onboard {in} {wh}")
    assert json.loads(run("summarize {wh}"))["tvl_days"] == []
    assert "7.00000000" in run("daily-tvl {wh}")
    assert "2025-06-05" in run("coverage {wh} --as-of 2025-06-05")
    output_dirs = json.loads(run("publish {wh} --output {tmp}/dashboard"))
    assert collect_sorted_rows(
        spark.read.parquet(output_dirs["tvl"]), "protocol_name", "tvl_usd"
    ) == [("Tarn", 7)]


def test_stream_sink_table_is_queryable(spark, run, tmp_path):
    create_df(spark, "price_ticks", [(4711, "coin", 2, "2025-07-10")]).write.parquet(
        f"{tmp_path}/inbox"
    )
    run("stream price_alerts --inbox {tmp}/inbox {in} {wh}")
    assert "4711" in run("sql 'SELECT tick_id FROM price_alerts' {wh}")


def test_query_does_not_overwrite_output_directory(spark, run, tmp_path):
    run("query protocol_daily_tvl {in} --output {tmp}/totals")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/totals"), "tvl_usd") == [
        (3,)
    ]
    with pytest.raises(Exception, match="already exists"):
        run("query protocol_daily_tvl {in} --output {tmp}/totals")

"""Ingest captured response files into the warehouse's landing table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    when,
)

from tidebook.functions.dates import date_key, time_id, utc_day
from tidebook.functions.payloads import json_value, with_parsed_json
from tidebook.session import run_concurrently, staged
from tidebook.sources.inputs import INPUT_SCHEMAS
from tidebook.sources.responses import SOURCES
from tidebook.warehouse import Warehouse
from tidebook.warehouse.schema import LANDING
from tidebook.warehouse.writes import compute_batch_stats, insert_first_wins, quarantine

_REQUIRED_FIELDS = (
    "response_id",
    "source_name",
    "request_key",
    "page",
    "fetched_at",
    "status",
)


def parse_response_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into a `response` struct using the envelope schema, and add its `violations`.

    The body is left as unparsed text. Timestamps without an offset are interpreted as UTC.
    """
    is_object = json_value("struct<status: int>").isNotNull()
    null_checks = [
        when(isnull(f"response.{name}"), _violation_struct(name, "missing"))
        for name in _REQUIRED_FIELDS
    ]
    envelope = from_json("line", INPUT_SCHEMAS["api_responses"], {"timeZone": "UTC"})
    return (
        with_parsed_json(lines_df, col("line"))
        .withColumn("response", envelope)
        .withColumn(
            "violations",
            when(is_object, array_compact(array(*null_checks))).otherwise(
                array(_violation_struct("line", "not_an_object"))
            ),
        )
        .select(*lines_df.columns, "response", "violations")
    )


def ingest_response_files(warehouse: Warehouse, input_dir: str) -> None:
    """Load responses from a folder of JSON Lines files, skipping duplicates and quarantining malformed lines."""
    raw_df = warehouse.spark.read.option("recursiveFileLookup", "true").text(input_dir)
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS file_time",
    ]
    parsed_df = parse_response_lines(
        raw_df.selectExpr("value AS line", *metadata_exprs)
    )
    parsed_df = staged(
        parsed_df.withColumn("line", expr("if(size(violations) > 0, line, NULL)"))
    )

    has_decoder = col("source_name").isin([source.name for source in SOURCES])
    responses = parsed_df.filter("line IS NULL").select(
        "response.*",
        time_id(utc_day("response.fetched_at")).alias("time_id"),
    )
    responses = responses.withColumn(
        "source_group", when(has_decoder, col("source_name")).otherwise("other")
    )
    batch_stats = compute_batch_stats(responses, LANDING)
    malformed_df = parsed_df.filter("line IS NOT NULL").drop("response")
    run_concurrently(
        warehouse.spark,
        lambda: insert_first_wins(
            warehouse.table(LANDING), responses, batch_stats, ["fetched_at"]
        ),
        lambda: quarantine(
            warehouse, "response_file_ingest", malformed_df, "file_time"
        ),
    )


def read_landed_responses(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Read the landed responses from `since` onward, in the schema that the loads expect.

    `source_name` is taken from the partition column, so filtering by source prunes the other sources' files.
    """
    table = warehouse.table(LANDING)
    landed_df = table.read([day for day in table.periods() if day >= date_key(since)])
    return landed_df.withColumn("source_name", col("source_group")).drop(
        "time_id", "source_group"
    )


def _violation_struct(column_name: str, violation: str) -> Column:
    return struct(
        lit(column_name).alias("column_name"), lit(violation).alias("violation")
    )

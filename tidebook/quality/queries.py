"""Predefined data quality queries over an input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidebook.defaults import AS_OF
from tidebook.functions.dates import utc_day
from tidebook.operators.keyed import union_all
from tidebook.quality import coverage, integrity, plausibility, responses
from tidebook.session import staged
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.sources.responses import HOLDERS, PRICES, decode_requests
from tidebook.warehouse import Warehouse


def response_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count responses by source, day and outcome, and quarantine those whose outcome is not 'answer'."""
    classified = responses.classify_responses(
        read_input(spark, sf_dir, "api_responses")
    )
    responses.quarantine_responses(Warehouse.scratch(spark), classified)
    return classified.groupBy(
        "source_name", utc_day("fetched_at").alias("fetch_date"), "outcome"
    ).agg(count("*").alias("responses"))


def missing_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tracked tokens missing a quote for each answered price request."""
    raw_responses, tokens = read_inputs(spark, sf_dir, "api_responses", "tokens")
    return responses.find_unquoted_tokens(
        decode_requests(raw_responses, PRICES), tokens
    )


def holder_listing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each holder listing's pagination stopped, to find runs whose TVL uses a truncated list."""
    pages = decode_requests(read_input(spark, sf_dir, "api_responses"), HOLDERS)
    return responses.audit_listings(staged(pages))


def approx_hot_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the addresses, assets and slugs that consume the most rate-limited API calls."""
    return responses.find_frequent_targets(read_input(spark, sf_dir, "api_responses"))


def constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report every constraint violation in the incoming TVL and rate rows, and quarantine the invalid rows."""
    warehouse = Warehouse.scratch(spark)
    reports = []
    for table, id_col in {
        "tvl_observations": "observation_id",
        "lending_rates": "rate_id",
    }.items():
        accepted_path = f"{warehouse.location}/accepted_{table}"
        df = read_input(spark, sf_dir, table)
        rejected = integrity.validate_incoming_rows(warehouse, table, df, accepted_path)
        reports.append(
            rejected.selectExpr(
                f"'{table}' AS table_name", f"{id_col} AS row_id", "inline(violations)"
            )
        )
    return union_all(*reports)


def foreign_key_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report stored TVL and wallet rows whose protocol or asset ID has no matching dimension row."""
    protocols, tokens = read_inputs(spark, sf_dir, "protocols", "tokens")
    dimensions = {"protocol_id": protocols, "asset_id": tokens}
    reports = [
        integrity.with_missing_keys(
            read_input(spark, sf_dir, table), dimensions
        ).selectExpr(f"'{table}' AS table_name", "snapshot_id", "inline(missing_keys)")
        for table in ("tvl_snapshots", "wallet_snapshots")
    ]
    return union_all(*reports)


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unique key violations in the TVL table and the value they double-count."""
    key_cols = ["protocol_id", "asset_id", "snapshot_date", "address"]
    return integrity.find_duplicate_keys(
        read_input(spark, sf_dir, "tvl_snapshots"), key_cols, "tvl_usd"
    )


def price_feed_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gaps longer than one day in the tracked price feeds."""
    return plausibility.find_feed_gaps(
        *read_inputs(spark, sf_dir, "price_ticks", "tokens")
    )


def price_outlier_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return price ticks that are outliers relative to their feed's daily median."""
    return plausibility.find_outlier_ticks(read_input(spark, sf_dir, "price_ticks"))


def tvl_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each protocol's daily vendor total against the sum of its address-level rows."""
    return plausibility.reconcile_tvl(read_input(spark, sf_dir, "tvl_snapshots"))


def snapshot_coverage(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each protocol's daily row counts since its first snapshot, including days with no data."""
    return coverage.compute_daily_coverage(
        *read_inputs(spark, sf_dir, "protocols", "tvl_snapshots", "wallet_snapshots"),
        as_of,
    )

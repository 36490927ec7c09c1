"""Predefined queries over an input folder, covering decoded responses and the relational export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidebook.functions.names import name_hex, policy_id, classify_unit
from tidebook.session import new_scratch_path, staged
from tidebook.sources import responses
from tidebook.sources.export import summarize_export, export_warehouse
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.sources.tokens import resolve_unit_identities, join_prices_to_tokens
from tidebook.warehouse import Warehouse
from tidebook.warehouse.history import import_folder


def asset_holder_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct holders per unit and run, up to the first missing, failed or empty page."""
    pages_df = staged(_requests(spark, sf_dir, responses.HOLDERS))
    holders_df = responses.deduplicate_holders(
        responses.extract_listing_entries(pages_df)
    )
    return holders_df.select(
        "unit", "fetched_at", "address", "page", "position", "quantity"
    )


def utxo_amount_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per address, run, UTXO and valid amount."""
    return responses.extract_utxo_amounts(_requests(spark, sf_dir, responses.UTXOS))


def price_quote_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the USD quote per feed and run, including untracked feeds."""
    return responses.extract_price_quotes(
        _requests(spark, sf_dir, responses.PRICES)
    ).drop("response_id")


def protocol_tvl_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vendor-reported TVL per slug and run, including slugs that match no protocol."""
    totals_df = responses.vendor_totals(
        _requests(spark, sf_dir, responses.PROTOCOL_TVL)
    )
    return totals_df.drop("response_id")


def pool_list_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pool addresses per exchange and run, with their list positions."""
    return responses.extract_pool_addresses(_requests(spark, sf_dir, responses.POOLS))


def tracked_quote_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tracked token's quote per run, with its policy id and hex name where applicable."""
    unit = col("unit")
    is_token = classify_unit(unit) == "token"
    quotes_df = join_prices_to_tokens(
        price_quote_scan(spark, sf_dir), read_input(spark, sf_dir, "tokens")
    )
    return quotes_df.select(
        "asset_symbol",
        "fetched_at",
        "price_usd",
        when(is_token, policy_id(unit)).alias("policy_id"),
        when(is_token, name_hex(unit)).alias("name_hex"),
    )


def failed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests with no valid response, for collectors to retry."""
    return responses.find_failed_requests(read_input(spark, sf_dir, "api_responses"))


def asset_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit in the polled holdings with its kind, policy id, hex name and symbol."""
    return resolve_unit_identities(
        *read_inputs(spark, sf_dir, "address_holdings", "tokens")
    )


def warehouse_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the history, export it as relational tables, and summarize the exported files per table and day."""
    warehouse = Warehouse.scratch(spark)
    export_dir = new_scratch_path(spark, "export")
    import_folder(warehouse, sf_dir)
    export_warehouse(warehouse, export_dir)
    return summarize_export(spark, export_dir)


def _requests(
    spark: SparkSession, input_dir: str, source: responses.Source
) -> DataFrame:
    return responses.decode_requests(
        read_input(spark, input_dir, "api_responses"), source
    )

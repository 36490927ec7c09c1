"""Predefined queries that run the dashboard's endpoints against an input directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tidebook.defaults import AS_OF, RETENTION_DAYS_BY_SEGMENT
from tidebook.operators.keyed import union_all
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.prices import load_token_prices
from tidebook.plans.refresh import run_loads
from tidebook.plans.yields import load_apy_snapshots
from tidebook.serving import endpoints, publication, series, views
from tidebook.serving.newest import read_latest_tvl
from tidebook.session import checkpointed, new_scratch_path
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.history import SNAPSHOT_TABLES, import_snapshots
from tidebook.warehouse.retention import expire_tvl_by_segment
from tidebook.warehouse.schema import FACT_TVL


def tvl_serving_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the TVL facts with protocol and asset names, and register them as the `tvl_serving_view` view."""
    view = views.build_tvl_view(
        *read_inputs(spark, sf_dir, "tvl_snapshots", "protocols", "tokens")
    )
    view.createOrReplaceTempView(views.TVL_VIEW)
    return view


def latest_tvl(spark: SparkSession, sf_dir: str, pattern: str = "%") -> DataFrame:
    """Return the latest TVL row for each protocol whose name matches `pattern`."""
    return endpoints.get_latest_tvl(
        *read_inputs(spark, sf_dir, "tvl_snapshots", "protocols"), pattern
    )


def stored_latest_tvl(
    spark: SparkSession, sf_dir: str, pattern: str = "%"
) -> DataFrame:
    """Return the same rows as `latest_tvl` by loading the history into a warehouse and scanning it newest first."""
    snapshots, protocols = read_inputs(spark, sf_dir, "tvl_snapshots", "protocols")
    warehouse = Warehouse.scratch(spark)
    seed_dimensions(warehouse, protocols)
    import_snapshots(warehouse, FACT_TVL, snapshots)
    return read_latest_tvl(warehouse, pattern)


def known_pool_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 50 stored addresses per protocol, so they can be polled without rerunning discovery."""
    return endpoints.get_protocol_addresses(
        *read_inputs(spark, sf_dir, "tvl_snapshots", "protocols")
    )


def recent_risk_metrics(
    spark: SparkSession, sf_dir: str, name: str | None = None
) -> DataFrame:
    """Return the ten latest risk readings per protocol, optionally filtered by `name`, and write them as JSON."""
    readings = read_input(spark, sf_dir, "risk_readings")
    latest_readings = checkpointed(endpoints.get_latest_readings(readings, name))
    endpoints.write_risk_documents(
        latest_readings, new_scratch_path(spark, "risk-documents")
    )
    return latest_readings


def response_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the risk endpoint's JSON response body for each protocol, for caching or static hosting."""
    readings = read_input(spark, sf_dir, "risk_readings")
    return endpoints.risk_documents(endpoints.get_latest_readings(readings))


def price_history(
    spark: SparkSession, sf_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return each token's stored daily prices and price changes, and register them as the `price_history` view."""
    warehouse = Warehouse.scratch(spark)
    load_token_prices(LoadInputs.from_folder(spark, sf_dir), warehouse, AS_OF)
    history = series.build_price_series(
        Warehouse.open(spark, warehouse.location), symbol
    )
    history.createOrReplaceTempView(views.PRICE_VIEW)
    return history


def apy_history(
    spark: SparkSession, sf_dir: str, protocol_name: str | None = None
) -> DataFrame:
    """Return each pool's stored supply and borrow APYs, and register them as the `apy_history` view."""
    warehouse = Warehouse.scratch(spark)
    load_apy_snapshots(LoadInputs.from_folder(spark, sf_dir), warehouse, AS_OF)
    history = series.build_apy_series(
        Warehouse.open(spark, warehouse.location), protocol_name
    )
    history.createOrReplaceTempView(views.APY_VIEW)
    return history


def dashboard_tables_publish(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load a warehouse, apply retention, publish it, and aggregate the output by table, protocol, asset and day."""
    inputs = LoadInputs.from_folder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    inputs.seed(warehouse, "protocols", "tokens")
    for name, spec in SNAPSHOT_TABLES.items():
        import_snapshots(warehouse, spec, inputs.table(name))
    run_loads(
        inputs,
        warehouse,
        as_of,
        names=["token_price_load", "apy_snapshot_load", "risk_metrics_load"],
    )
    expire_tvl_by_segment(warehouse, inputs.protocols, as_of, RETENTION_DAYS_BY_SEGMENT)

    reopened = Warehouse.open(spark, warehouse.location)
    paths = publication.publish_tables(reopened, new_scratch_path(spark, "dashboard"))
    published = [
        spark.read.parquet(path).withColumn("table_name", lit(name))
        for name, path in paths.items()
    ]
    value_col = coalesce("tvl_usd", "balance_usd", "price_usd", "apy_value")
    return (
        union_all(*published)
        .groupBy("table_name", "protocol_name", "asset_symbol", "snapshot_date")
        .agg(count("*").alias("row_count"), F.sum(value_col).alias("value_total"))
    )

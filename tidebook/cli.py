"""Command-line interface. Run with `python -m tidebook <command>` or through `spark-submit`."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tidebook.catalog import get_all_queries
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.observations import merge_observations
from tidebook.plans.refresh import (
    LOAD_NAMES,
    summarize_facts,
    run_loads,
    run_scheduled_loads,
)
from tidebook.plans.registry import publish_pool_registry
from tidebook.plans.reload import (
    find_days_with_late_responses,
    read_reload_changes,
    reload_days,
)
from tidebook.plans.restatement import restate_unpriced
from tidebook.plans.risk import backfill_risk_metrics
from tidebook.plans.tvl import load_stored_pools
from tidebook.quality.coverage import compute_daily_coverage
from tidebook.quality.integrity import INCOMING_CONSTRAINTS, validate_incoming_rows
from tidebook.quality.placeholders import summarize_placeholder_usage
from tidebook.quality.responses import classify_responses, quarantine_responses
from tidebook.risk.summary import WALLET_DAILY_SUMMARY
from tidebook.serving import endpoints, publication, series
from tidebook.serving.newest import read_latest_tvl
from tidebook.serving.views import register_views
from tidebook.session import build_session, staged
from tidebook.sources import migration, migration_audit
from tidebook.sources.export import summarize_export, export_warehouse
from tidebook.sources.inputs import read_input, read_inputs
from tidebook.sources.jdbc import import_sql_table
from tidebook.sources.landing import ingest_response_files, read_landed_responses
from tidebook.streaming import holdings, monitor, prices, runner, tvl
from tidebook.trends.summary import TVL_DAILY_SUMMARY, read_daily_totals
from tidebook.warehouse import Warehouse, dimensions, history, retention, schema
from tidebook.warehouse.table import Table

Handler = Callable[[SparkSession, Namespace], None]

# Maps each streaming job name to its factory and the config tables it requires.
STREAMS = {
    "snapshot_ingest": (tvl.snapshot_ingest, ()),
    "current_tvl": (tvl.current_tvl, ()),
    "daily_price": (prices.daily_price, ("tokens",)),
    "raw_price_log": (prices.raw_price_log, ("tokens",)),
    "price_alerts": (prices.price_alerts, ("alert_rules",)),
    "collateral_value": (holdings.collateral_value, ("tokens",)),
    "top_holders": (holdings.top_holders, ("tokens",)),
    "failure_monitor": (monitor.failure_monitor, ()),
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _option(
    name: str, help_text: str, **kwargs: object
) -> tuple[str, dict[str, object]]:
    return name, {"help": help_text, **kwargs}


_INPUT = _option("--input", "folder of input tables", required=True)
_WAREHOUSE = _option("--warehouse", "location of the warehouse", required=True)
_AS_OF = _option(
    "--as-of", "ISO date or time, UTC by default", type=_instant, required=True
)
_SINCE = _option("--since", "read only input from this time on", type=_instant)
_RETENTION = _option(
    "--retention-days", "days to keep; 0 keeps everything", type=int, default=0
)
_TABLE = _option("--table", "warehouse table", required=True)
_INBOX = _option("--inbox", "folder that Parquet files arrive in", required=True)
_JSON_OUTPUT = _option("--output", "new folder for the JSON files", required=True)
_PARQUET_OUTPUT = _option(
    "--output", "new folder for the result; without it, a preview is shown"
)
_SOURCE_OPTIONS = (
    _option("--input", "read this folder of input tables"),
    _option("--warehouse", "or read this warehouse"),
)
_EXPORT_OPTIONS = (
    _option("--export", "read this folder with the nine exported tables"),
    _option(
        "--connection",
        "or the database that this JSON file of JDBC options names",
        type=Path,
    ),
)
_COMMANDS: list[tuple[Handler, Sequence[tuple[str, dict[str, object]]]]] = []


def _command(*options: tuple[str, dict[str, object]]) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_command(
    _WAREHOUSE,
    _option("--reset", "recreate the nine tables empty", action="store_true"),
    _option("--input", "folder whose protocols and tokens fill the dimensions"),
)
def init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    warehouse = Warehouse.create(spark, args.warehouse, args.reset)
    if args.input:
        dimensions.seed_dimensions(
            warehouse, *read_inputs(spark, args.input, "protocols", "tokens")
        )


@_command(
    _WAREHOUSE,
    _option("--start", "first day", type=date.fromisoformat, required=True),
    _option("--end", "last day", type=date.fromisoformat, required=True),
)
def fill_calendar(spark: SparkSession, args: Namespace) -> None:
    """Add a range of days to the date dimension."""
    dimensions.fill_calendar(
        Warehouse.create(spark, args.warehouse), args.start, args.end
    )


@_command(_option("--folder", "folder of JSON-lines files", required=True), _WAREHOUSE)
def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest captured API responses into the landing table."""
    ingest_response_files(Warehouse.create(spark, args.warehouse), args.folder)


@_command(
    _option("--connection", "JSON file of JDBC options", type=Path, required=True),
    _option("--sql-table", "table or aliased query to read", required=True),
    _option(
        "--shape",
        "which history it holds",
        choices=history.SNAPSHOT_TABLES,
        required=True,
    ),
    _option("--connections", "ranges to read at once", type=int, default=8),
    _WAREHOUSE,
)
def import_sql(spark: SparkSession, args: Namespace) -> None:
    """Import TVL or wallet history from a SQL database."""
    jdbc_options = json.loads(args.connection.read_text())
    warehouse = Warehouse.create(spark, args.warehouse)
    import_sql_table(
        warehouse, jdbc_options, args.sql_table, args.shape, args.connections
    )


@_command(_INPUT, _WAREHOUSE)
def import_history(spark: SparkSession, args: Namespace) -> None:
    """Import dimensions, TVL and wallet history, and the price log from the input folder."""
    history.import_folder(Warehouse.create(spark, args.warehouse), args.input)


@_command(*_EXPORT_OPTIONS, _WAREHOUSE)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a relational warehouse that has its own surrogate keys."""
    tables = _read_relational_tables(spark, args)
    for report in migration.migrate(Warehouse.create(spark, args.warehouse), tables):
        print(json.dumps(asdict(report)))


@_command(*_EXPORT_OPTIONS, _WAREHOUSE, _PARQUET_OUTPUT)
def audit_migration(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the warehouse against its relational source, and fail if any source rows are missing."""
    warehouse = Warehouse.open(spark, args.warehouse)
    audit_df = staged(
        migration_audit.audit_migration(warehouse, _read_relational_tables(spark, args))
    )
    _write_or_show(
        audit_df.orderBy(desc("missing_rows"), "table_name", "snapshot_date"),
        args.output,
    )
    if missing_count := audit_df.agg(F.sum("missing_rows")).first()[0]:
        raise SystemExit(f"{missing_count} exported rows are missing.")


@_command(_WAREHOUSE, _option("--output", "new folder for the tables", required=True))
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse as nine relational tables, and print exported and excluded fact counts."""
    export_warehouse(Warehouse.open(spark, args.warehouse), args.output)
    sum_exprs = [F.sum(name).alias(name) for name in ("exported_rows", "left_out_rows")]
    for row in sorted(
        summarize_export(spark, args.output)
        .groupBy("table_name")
        .agg(*sum_exprs)
        .collect()
    ):
        print(json.dumps(row.asDict()))


@_command(_WAREHOUSE, _PARQUET_OUTPUT)
def placeholders(spark: SparkSession, args: Namespace) -> None:
    """List asset units with no matching token, by descending holder count."""
    _write_or_show(
        summarize_placeholder_usage(Warehouse.open(spark, args.warehouse)).orderBy(
            desc("holders"), "unit"
        ),
        args.output,
    )


@_command(_INPUT, _WAREHOUSE, _PARQUET_OUTPUT)
def preview_onboarding(spark: SparkSession, args: Namespace) -> None:
    """Dry-run onboarding of the input tokens, counting the facts that would be remapped or dropped."""
    warehouse = Warehouse.open(spark, args.warehouse)
    tokens_df = read_input(spark, args.input, "tokens")
    _write_or_show(
        dimensions.preview_onboarding(warehouse, tokens_df).orderBy(
            desc("dropped_facts")
        ),
        args.output,
    )


@_command(_INPUT, _WAREHOUSE)
def onboard(spark: SparkSession, args: Namespace) -> None:
    """Start tracking the input tokens, and merge them with their placeholder assets."""
    dimensions.onboard_tokens(
        Warehouse.open(spark, args.warehouse), read_input(spark, args.input, "tokens")
    )


@_command(
    _INPUT,
    _WAREHOUSE,
    _AS_OF,
    _option(
        "--only", "loads to run", nargs="+", choices=LOAD_NAMES, default=LOAD_NAMES
    ),
    _RETENTION,
    _SINCE,
    _option(
        "--landed-since",
        "read the landing table from this day on",
        type=date.fromisoformat,
    ),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Run all loads, or only the specified ones."""
    warehouse = Warehouse.create(spark, args.warehouse)
    overrides = {}
    if args.landed_since:
        overrides["api_responses"] = read_landed_responses(warehouse, args.landed_since)
    inputs = LoadInputs.from_folder(spark, args.input, **overrides).between(args.since)
    for report in run_loads(
        inputs, warehouse, args.as_of, args.retention_days, args.only
    ):
        print(json.dumps(asdict(report)))


@_command(_INPUT, _WAREHOUSE, _AS_OF, _SINCE, _RETENTION)
def scheduled(spark: SparkSession, args: Namespace) -> None:
    """Merge the observations, run all loads, and apply retention to every fact table."""
    inputs = LoadInputs.from_folder(spark, args.input).between(args.since)
    warehouse = Warehouse.create(spark, args.warehouse)
    reports, rows_expired = run_scheduled_loads(
        inputs, warehouse, args.as_of, args.retention_days
    )
    print(
        json.dumps(
            {
                "loads": [asdict(report) for report in reports],
                "rows_expired": rows_expired,
            }
        )
    )


@_command(_INPUT, _WAREHOUSE, _AS_OF, _SINCE, _RETENTION)
def fill_pool_gaps(spark: SparkSession, args: Namespace) -> None:
    """Load TVL from the stored pool addresses for runs that have no pool list."""
    inputs = LoadInputs.from_folder(spark, args.input).between(args.since)
    warehouse = Warehouse.open(spark, args.warehouse)
    print(
        json.dumps(
            asdict(
                load_stored_pools(inputs, warehouse, args.as_of, args.retention_days)
            )
        )
    )


@_command(
    _INPUT,
    _WAREHOUSE,
    _option(
        "--days",
        "days to rebuild; by default those with a late response",
        nargs="+",
        type=date.fromisoformat,
    ),
    _PARQUET_OUTPUT,
)
def reload(spark: SparkSession, args: Namespace) -> None:
    """Reprocess days from all their API responses, and output the change log."""
    inputs = LoadInputs.from_folder(spark, args.input)
    warehouse = Warehouse.open(spark, args.warehouse)
    days = args.days or find_days_with_late_responses(inputs.responses)
    reload_days(inputs, warehouse, days)
    _write_or_show(
        read_reload_changes(warehouse).filter(col("snapshot_date").isin(days)),
        args.output,
    )


@_command(_INPUT, _WAREHOUSE, _SINCE)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate unpriced TVL rows using the price log."""
    inputs = LoadInputs.from_folder(spark, args.input).between(args.since)
    restate_unpriced(inputs, Warehouse.open(spark, args.warehouse))


@_command(
    _INPUT,
    _WAREHOUSE,
    _option("--output", "new folder for the accepted rows", required=True),
)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming TVL and rate rows, and quarantine those that violate a constraint."""
    warehouse = Warehouse.create(spark, args.warehouse)
    for table_name in INCOMING_CONSTRAINTS:
        incoming_df = read_input(spark, args.input, table_name)
        failures_df = validate_incoming_rows(
            warehouse, table_name, incoming_df, f"{args.output}/{table_name}.parquet"
        )
        print(json.dumps({"table": table_name, "set_aside": failures_df.count()}))


@_command(_INPUT, _WAREHOUSE)
def validate_responses(spark: SparkSession, args: Namespace) -> None:
    """Classify the landed API responses, and quarantine the failed or invalid ones."""
    classified_df = classify_responses(read_input(spark, args.input, "api_responses"))
    quarantine_responses(Warehouse.create(spark, args.warehouse), classified_df)
    print(json.dumps(dict(classified_df.groupBy("outcome").count().collect())))


@_command(_WAREHOUSE, _PARQUET_OUTPUT)
def summary(spark: SparkSession, args: Namespace) -> None:
    """Report daily row counts, totals and orphan counts for every fact table."""
    _write_or_show(summarize_facts(Warehouse.open(spark, args.warehouse)), args.output)


@_command(_AS_OF, *_SOURCE_OPTIONS, _PARQUET_OUTPUT)
def coverage(spark: SparkSession, args: Namespace) -> None:
    """Count each protocol's snapshots per day since its first snapshot, to find coverage gaps."""
    tables = _read_history_tables(
        spark, args, "protocols", "tvl_snapshots", "wallet_snapshots"
    )
    _write_or_show(compute_daily_coverage(*tables, args.as_of), args.output)


@_command(
    _INPUT,
    _WAREHOUSE,
    _SINCE,
    _option("--bulk", "use the key index whatever the size", action="store_true"),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the input folder's TVL observations into the stored history."""
    inputs = LoadInputs.from_folder(spark, args.input).between(args.since)
    warehouse = Warehouse.create(spark, args.warehouse)
    print(
        json.dumps(
            asdict(
                merge_observations(
                    warehouse, inputs.table("tvl_observations"), bulk=args.bulk
                )
            )
        )
    )


@_command(_INPUT, _WAREHOUSE)
def backfill_risk(spark: SparkSession, args: Namespace) -> None:
    """Backfill risk metrics for past days that are missing them."""
    warehouse = Warehouse.open(spark, args.warehouse)
    inputs = LoadInputs.from_folder(spark, args.input)
    backfill_risk_metrics(inputs, warehouse)


@_command(_INPUT, _option("--output", "location of the registry", required=True))
def registry(spark: SparkSession, args: Namespace) -> None:
    """Publish each protocol's current list of pool addresses."""
    publish_pool_registry(
        *read_inputs(spark, args.input, "api_responses", "protocols"), args.output
    )


@_command(
    _WAREHOUSE,
    _TABLE,
    _AS_OF,
    _option("--days", "days to keep", type=int, required=True),
    _option("--protocol", "expire only this protocol's rows"),
)
def prune(spark: SparkSession, args: Namespace) -> None:
    """Delete a table's expired rows, and list the unreferenced folders left on disk."""
    warehouse = Warehouse.open(spark, args.warehouse)
    table = warehouse.table(args.table)
    if args.protocol is None:
        deleted_df = retention.drop_expired_partitions(table, args.as_of, args.days)
    else:
        protocol_df = warehouse.read(schema.DIM_PROTOCOL).filter(
            col("protocol_name") == args.protocol
        )
        policy_df = protocol_df.withColumn("retention_days", lit(args.days))
        deleted_df = retention.expire_protocol_rows(
            warehouse, table, args.as_of, policy_df
        )
    _print_deleted(deleted_df, table)


@_command(
    _WAREHOUSE, _AS_OF, _option("--days", "days to keep", type=int, required=True)
)
def trim_price_log(spark: SparkSession, args: Namespace) -> None:
    """Save the daily closing prices, then drop the raw price log's expired partitions."""
    warehouse = Warehouse.open(spark, args.warehouse)
    deleted_df = retention.trim_price_log(warehouse, args.as_of, args.days)
    _print_deleted(deleted_df, warehouse.table(schema.RAW_PRICES))


@_command(_WAREHOUSE, _TABLE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the table partitions that multiple loads have appended to."""
    Warehouse.open(spark, args.warehouse).table(args.table).compact()


@_command(_WAREHOUSE)
def retired(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table references. They can be deleted while no job is running."""
    for path in Warehouse.open(spark, args.warehouse).retired_folders():
        print(path)


@_command(
    _option("job", "streaming job", choices=STREAMS),
    _INBOX,
    _INPUT,
    _WAREHOUSE,
    _option("--interval", "such as '1 minute'; without it, the job stops when drained"),
    _option("--files-per-batch", "most files in one batch", type=int),
    _option(
        "--open-days",
        "for current_tvl, the days to keep in the state; all by default",
        type=int,
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    build_job, table_names = STREAMS[args.job]
    options = {} if args.open_days is None else {"open_days": args.open_days}
    if options and build_job is not tvl.current_tvl:
        raise SystemExit("Only current_tvl takes --open-days.")
    job = build_job(
        Warehouse.create(spark, args.warehouse),
        *read_inputs(spark, args.input, *table_names),
        **options,
    )
    runner.start(
        job, args.inbox, args.interval, args.files_per_batch
    ).awaitTermination()


@_command(
    _INBOX,
    _INPUT,
    _WAREHOUSE,
    _option("--since", "oldest tick to apply", type=_instant),
)
def catch_up_prices(spark: SparkSession, args: Namespace) -> None:
    """Backfill ticks that arrived too late for the daily price stream. Run while the stream is stopped."""
    warehouse = Warehouse.open(spark, args.warehouse)
    tokens_df = read_input(spark, args.input, "tokens")
    prices.backfill_daily_prices(warehouse, tokens_df, args.inbox, args.since)


@_command(
    _INBOX,
    _WAREHOUSE,
    _option("--since", "oldest day to total anew", type=date.fromisoformat),
)
def catch_up_tvl(spark: SparkSession, args: Namespace) -> None:
    """Backfill readings that arrived after the current TVL stream had finalized their day."""
    tvl.backfill_current_tvl(
        Warehouse.open(spark, args.warehouse), args.inbox, args.since
    )


@_command(
    _option("patterns", "name patterns", nargs="+"), *_SOURCE_OPTIONS, _JSON_OUTPUT
)
def tvl_series(spark: SparkSession, args: Namespace) -> None:
    """Write the TVL history of the protocols that match each pattern."""
    tables = _read_history_tables(spark, args, "tvl_snapshots", "protocols")
    endpoints.write_tvl_records(
        endpoints.get_tvl_history(*tables, args.patterns), args.output
    )


@_command(_WAREHOUSE)
def summarize(spark: SparkSession, args: Namespace) -> None:
    """Refresh the daily TVL and wallet summaries, and list the days that changed."""
    warehouse = Warehouse.open(spark, args.warehouse)
    print(
        json.dumps(
            {
                summary.name: summary.refresh(warehouse)
                for summary in (TVL_DAILY_SUMMARY, WALLET_DAILY_SUMMARY)
            }
        )
    )


@_command(_WAREHOUSE, _PARQUET_OUTPUT)
def daily_tvl(spark: SparkSession, args: Namespace) -> None:
    """Aggregate TVL by protocol and day, scanning only the days missing from the summary."""
    _write_or_show(
        read_daily_totals(Warehouse.open(spark, args.warehouse)), args.output
    )


@_command(
    _option("--pattern", "name pattern", default="%"), *_SOURCE_OPTIONS, _PARQUET_OUTPUT
)
def latest_tvl(spark: SparkSession, args: Namespace) -> None:
    """Output the latest TVL row for the matching protocols."""
    if args.warehouse and not args.input:
        latest_df = read_latest_tvl(Warehouse.open(spark, args.warehouse), args.pattern)
    else:
        latest_df = endpoints.get_latest_tvl(
            *_read_history_tables(spark, args, "tvl_snapshots", "protocols"),
            args.pattern,
        )
    _write_or_show(latest_df, args.output)


@_command(
    _option("--protocol", "one protocol; all by default"),
    *_SOURCE_OPTIONS,
    _JSON_OUTPUT,
)
def recent_risk(spark: SparkSession, args: Namespace) -> None:
    """Write each protocol's ten most recent risk readings."""
    (readings_df,) = _read_history_tables(spark, args, "risk_readings")
    endpoints.write_risk_documents(
        endpoints.get_latest_readings(readings_df, args.protocol), args.output
    )


@_command(_option("--symbol", "one token; all by default"), _WAREHOUSE, _PARQUET_OUTPUT)
def price_history(spark: SparkSession, args: Namespace) -> None:
    """Output the stored daily prices with their daily and weekly changes."""
    _write_or_show(
        series.build_price_series(Warehouse.open(spark, args.warehouse), args.symbol),
        args.output,
    )


@_command(
    _option("--protocol", "one protocol; all by default"), _WAREHOUSE, _PARQUET_OUTPUT
)
def apy_history(spark: SparkSession, args: Namespace) -> None:
    """Output the stored supply and borrow APYs with seven-day moving averages."""
    _write_or_show(
        series.build_apy_series(Warehouse.open(spark, args.warehouse), args.protocol),
        args.output,
    )


@_command(
    _WAREHOUSE, _option("--output", "location of the publications", required=True)
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the facts as plain Parquet tables, and print each table's path."""
    print(
        json.dumps(
            publication.publish_tables(
                Warehouse.open(spark, args.warehouse), args.output
            )
        )
    )


@_command(
    _option("name", "ready-made query", choices=get_all_queries()),
    _INPUT,
    _PARQUET_OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on an input folder."""
    _write_or_show(get_all_queries()[args.name](spark, args.input), args.output)


@_command(_option("statement", "Spark SQL"), _WAREHOUSE, _PARQUET_OUTPUT)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the warehouse's tables and serving views."""
    register_views(Warehouse.open(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.output)


def _read_relational_tables(
    spark: SparkSession, args: Namespace
) -> dict[str, DataFrame]:
    if bool(args.export) == bool(args.connection):
        raise SystemExit("Give either --export or --connection.")
    if args.export:
        return migration.read_export(spark, args.export)
    return migration.read_database(spark, json.loads(args.connection.read_text()))


def _read_history_tables(
    spark: SparkSession, args: Namespace, *table_names: str
) -> list[DataFrame]:
    if bool(args.input) == bool(args.warehouse):
        raise SystemExit("Give either --input or --warehouse.")
    if args.input:
        return read_inputs(spark, args.input, *table_names)
    warehouse = Warehouse.open(spark, args.warehouse)
    return [history.read_history(warehouse, name) for name in table_names]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=False)


def _print_deleted(deleted_df: DataFrame, table: Table) -> None:
    rows_deleted = deleted_df.agg(F.sum("rows_deleted")).first()[0] or 0
    print(
        json.dumps(
            {
                "rows_deleted": rows_deleted,
                "folders_still_on_disk": table.retired_folders(),
            }
        )
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tidebook", description="A DeFi analytics warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    args = parser.parse_args(argv)
    args.handler(spark or build_session(), args)

"""Export the warehouse as nine relational tables, for SQL consumers or to roll back a migration.

The tables can be loaded into a database that enforces key constraints, or read with `migration.read_export`. Dimension
ids are preserved, so they are stable across exports. Facts are numbered from 1 in date order, using range partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, to_json
from pyspark.sql.types import StructType

from tidebook.folders import HadoopFolder
from tidebook.functions.amounts import USD_TYPE
from tidebook.functions.dates import time_id_to_date, utc_day
from tidebook.operators.constraints import (
    Constraints,
    accepted,
    get_rejected_rows,
    with_violations,
)
from tidebook.operators.keyed import first_per_key, prepare_lookup, union_all
from tidebook.operators.ranking import with_row_number
from tidebook.session import run_concurrently, staging_scope
from tidebook.sources.migration import (
    EXPORTED_DIMENSIONS,
    EXPORTED_FACTS,
    EXPORTED_TABLES,
    TICK_COLUMNS,
    read_export,
)
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.schema import TableSpec
from tidebook.warehouse.writes import EXACT_JSON, OBSERVATION_ORDER

LEFT_OUT = "left_out"
_REPEATED_KEY = "array(struct('key' AS column_name, 'repeated' AS violation))"


def export_warehouse(warehouse: Warehouse, folder: str) -> None:
    """Write the nine tables to `<folder>/<table>.parquet`. The folder must not exist and is published atomically.

    Imported history may contain rows that violate database constraints: overlong text, unknown foreign keys or
    duplicate keys. The earliest observation per key is kept, with nulls treated as equal. Rejected rows are written
    to a tenth table, `left_out`, each as a full JSON `record` with its `violations`. The relational schema omits a
    fact's time of day and `priced` flag, and a token's decimals, feed and peg.
    """
    spark, (parent, slash, name) = warehouse.spark, folder.rstrip("/").rpartition("/")
    parent_dir = HadoopFolder(spark, f"{parent}{slash}.")
    temp_name = f"{name}.draft-{uuid.uuid4().hex}"
    if parent_dir.find(name):
        raise FileExistsError(f"{folder} exists already.")
    # Loads write dimensions before facts, so reading facts first avoids orphaned facts during a concurrent load.
    table_dfs = {
        table: warehouse.read(EXPORTED_TABLES[table].target)
        for table in EXPORTED_FACTS | EXPORTED_DIMENSIONS
    }
    path = parent_dir.full_path(temp_name)
    known_ids = {}
    rejected_dfs = []
    with staging_scope(spark):
        for table, (spec, _) in EXPORTED_DIMENSIONS.items():
            members, id_column = (
                with_violations(table_dfs[table], Constraints()),
                table_dfs[table].columns[0],
            )
            _write_export_table(accepted(members), path, table)
            known_ids[id_column] = prepare_lookup(
                accepted(members).selectExpr(id_column, f"true AS has_{id_column}")
            )
            rejected_dfs.append(_to_json_records(spec, get_rejected_rows(members)))
        tasks = [
            partial(_write_facts, table_dfs[table], path, table, known_ids)
            for table in EXPORTED_FACTS
        ]
        union_all(*run_concurrently(spark, *tasks), *rejected_dfs).write.parquet(
            f"{path}/{LEFT_OUT}.parquet"
        )
    if not parent_dir.publish_folder(temp_name, name):
        raise FileExistsError(
            f"{folder} was made by another job. This export is at {path}."
        )


def summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return an export's row count, id range, value total and rejected row count per fact table and day."""
    export, fact_dfs = read_export(spark, folder), []
    (date_dim_df,) = (
        export[name]
        for name, (spec, _) in EXPORTED_DIMENSIONS.items()
        if spec is schema.DIM_DATE
    )
    for name, (spec, _) in EXPORTED_FACTS.items():
        rows = export[name]
        (value_column,) = (
            column for column, dtype in rows.dtypes if dtype.startswith("decimal")
        )
        columns = [
            f"'{spec.name}' AS table_name",
            f"{rows.columns[0]} AS id",
            f"CAST({value_column} AS {USD_TYPE}) AS value",
        ]
        is_raw_prices = spec is schema.RAW_PRICES
        dated_df = (
            rows.withColumn("date", utc_day("timestamp"))
            if is_raw_prices
            else rows.join(date_dim_df, "time_id")
        )
        fact_dfs.append(dated_df.selectExpr(*columns, "date AS snapshot_date"))
    rejected_df = (
        spark.read.parquet(f"{folder}/{LEFT_OUT}.parquet")
        .select("table_name", "snapshot_date")
        .dropna()
    )
    return (
        union_all(*fact_dfs, rejected_df)
        .groupBy("table_name", "snapshot_date")
        .agg(
            expr("count(id) AS exported_rows"),
            expr("min(id) AS first_id"),
            expr("max(id) AS last_id"),
            expr("sum(value) AS value_total"),
            expr("count_if(id IS NULL) AS left_out_rows"),
        )
    )


def _write_facts(
    facts: DataFrame, folder: str, name: str, known_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the rows that satisfy the database constraints and return the rejected rows as JSON records."""
    spec, columns = EXPORTED_FACTS[name]
    is_raw_prices = spec is schema.RAW_PRICES
    references = {
        column: f"has_{column}"
        for column in known_ids
        if column in spec.columns and not is_raw_prices
    }
    joined_df = facts
    for column in references:
        joined_df = joined_df.join(known_ids[column], column, "left")
    checked_df = with_violations(joined_df, Constraints(references=references)).select(
        *spec.columns, "violations"
    )
    valid_df = accepted(checked_df)
    deduped_df = (
        valid_df
        if is_raw_prices
        else first_per_key(valid_df, spec.key, [*OBSERVATION_ORDER, *spec.columns])
    )
    export_df = with_row_number(
        deduped_df,
        [],
        list(dict.fromkeys(["time_id", *OBSERVATION_ORDER, *spec.key])),
        columns.split()[0],
    )
    _write_export_table(
        export_df.withColumnsRenamed(
            {internal: exported for exported, internal in TICK_COLUMNS.items()}
        ),
        folder,
        name,
    )

    if export_df.count() == facts.count():
        return _to_json_records(spec, checked_df.limit(0))
    duplicates_df = valid_df.exceptAll(export_df.select(*spec.columns)).withColumn(
        "violations", expr(_REPEATED_KEY)
    )
    return _to_json_records(
        spec, union_all(get_rejected_rows(checked_df), duplicates_df)
    )


def _write_export_table(rows: DataFrame, folder: str, name: str) -> None:
    fields = StructType.fromDDL(EXPORTED_TABLES[name].columns).fields
    typed_df = rows.select(*(col(field.name).cast(field.dataType) for field in fields))
    typed_df.write.parquet(f"{folder}/{name}.parquet")


def _to_json_records(spec: TableSpec, rows: DataFrame) -> DataFrame:
    return rows.select(
        lit(spec.name).alias("table_name"),
        (time_id_to_date() if spec.partition_by else lit(None).cast("date")).alias(
            "snapshot_date"
        ),
        to_json(struct(*spec.columns), EXACT_JSON).alias("record"),
        "violations",
    )

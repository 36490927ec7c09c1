"""Helpers for building small test tables. Timestamps, dates and decimals may be passed as strings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.sources.inputs import INPUT_SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def response(
    source: str, key: str, run_at: str, body: object, page: int = 1, status: int = 200
) -> tuple:
    """Build an API response row without an ID. List and dict bodies are serialized to JSON; strings are unchanged."""
    text = json.dumps(body) if isinstance(body, list | dict) else body
    return source, key, page, run_at, status, text


def add_row_ids(rows: Iterable[Sequence], first_id: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each row, in arrival order."""
    return [(row_id, *row) for row_id, row in enumerate(rows, first_id)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(arrow_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return at(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    return value

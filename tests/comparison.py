"""Helpers for inspecting query plans and comparing DataFrames with DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.sources.inputs import INPUT_SCHEMAS

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def validate_query_result(
    result: DataFrame, sql: str | None, input_dir: str
) -> pa.Table:
    """Assert that the plan has no unscalable operators and the rows match `sql`, if given. Return the rows."""
    plan = plan_of(result)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    actual = result.toArrow()
    if sql:
        assert_tables_equal(actual, connect(input_dir).sql(sql).to_arrow_table())
    return actual


def prefetch_results(request, run_case: Callable) -> Iterator[Callable]:
    """Call `run_case` with the parameters of each selected test that uses the requesting fixture.

    Calls run concurrently because each is too small to saturate the machine. Yields the fixture value:
    a function that blocks until the call with the given parameters finishes and returns its result.
    """
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        frozenset(item.callspec.params.items()): pool.submit(
            run_case, **item.callspec.params
        )
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only doubles use a tolerance."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected

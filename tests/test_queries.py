"""Run every catalog query against the sample tables and the edge-case tables.

If a package defines reference SQL for a query, the results must match. The remaining queries are only
smoke-tested here; their results are checked in the estimates, models, operators, risk and serving tests.
"""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_inputs
from tests.comparison import validate_query_result, prefetch_results
from tidebook.catalog import PACKAGES, get_all_queries

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name.lower(): statement
    for package in PACKAGES
    if find_spec(f"tidebook.{package}.sql")
    for name, statement in vars(import_module(f"tidebook.{package}.sql")).items()
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, tmp_path_factory):
    edge_case_dir = write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )

    def run_query(name, data):
        input_dir = {"sample": sample_dir, "awkward": edge_case_dir}[data]
        return validate_query_result(
            QUERIES[name](spark, input_dir), SQL_STATEMENTS.get(name), input_dir
        )

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query(results, name, data):
    assert results(name=name, data=data).num_rows > 0

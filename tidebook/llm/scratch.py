"""Materialize intermediate tables for jobs with corpus-sized shuffles."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.keyed import broadcast_if_small
from tidebook.session import overridden, staged, staging_scope

_WRITE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialized(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage with skew join optimization and shuffle file cleanup enabled."""
    with overridden(rows.sparkSession, _WRITE_SETTINGS):
        return staged(rows)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if its row count is small enough."""
    rows = materialized(rows)
    return broadcast_if_small(rows, rows.count())


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it staged."""
    outer_context = copy_context()
    with staging_scope(spark):
        return outer_context.run(materialized, build_df())

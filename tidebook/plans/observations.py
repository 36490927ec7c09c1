"""Ingestion of TVL observations already valued by external collectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.warehouse import Warehouse
from tidebook.warehouse.facts import LoadReport, insert_facts
from tidebook.warehouse.schema import FACT_TVL
from tidebook.warehouse.writes import OBSERVATION_ORDER


def merge_observations(
    warehouse: Warehouse,
    observations: DataFrame,
    order: Sequence[str] = OBSERVATION_ORDER,
    bulk: bool = False,
) -> LoadReport:
    """Insert the first valid observation for each key missing from the TVL table. Existing rows are unchanged.

    Symbols are used as is. With `bulk`, even small batches are matched against the table's key index.
    """
    df = observations.withColumnRenamed("observation_id", "seq")
    return insert_facts(warehouse, FACT_TVL, df, "tvl_observations", order, bulk=bulk)

"""The registry of pool addresses that collectors poll."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.operators.keyed import last_per_key
from tidebook.sources.responses import POOLS, filter_answered, decode_requests
from tidebook.warehouse.schema import TableSpec
from tidebook.warehouse.table import Table

POOL_REGISTRY = TableSpec(
    "pool_registry",
    {
        "protocol_name": "string",
        "fetched_at": "timestamp",
        "addresses": "array<string>",
    },
    key=("protocol_name",),
    optional=("fetched_at",),
)


def publish_pool_registry(
    responses: DataFrame, protocols: DataFrame, location: str
) -> DataFrame:
    """Overwrite the registry at `location` with each protocol's latest address list and return it.

    Order and duplicates are preserved. Protocols without a successful request get an empty list.
    Each list comes from a single response's array, so addresses need no aggregation across rows.
    """
    successful_requests = filter_answered(decode_requests(responses, POOLS))
    latest_requests = last_per_key(successful_requests, ["request_key"], ["fetched_at"])
    registry = protocols.join(
        latest_requests.withColumnRenamed("request_key", "protocol_name"),
        "protocol_name",
        "left",
    ).selectExpr(
        "protocol_name",
        "fetched_at",
        "coalesce(array_compact(payload.poolAddress), array()) AS addresses",
    )
    table = Table(responses.sparkSession, location, POOL_REGISTRY)
    table.overwrite(registry)
    return table.read()

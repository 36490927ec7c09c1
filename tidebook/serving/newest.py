"""Look up each protocol's latest TVL row in a warehouse without a full history scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.functions.dates import time_id, utc_day
from tidebook.functions.names import name_matches
from tidebook.operators.keyed import filter_by_ids
from tidebook.serving.endpoints import get_latest_per_protocol, get_latest_tvl
from tidebook.session import staged
from tidebook.trends.summary import LATEST_ROW_SCHEMA, TVL_DAILY_SUMMARY
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import read_protocol_dimension
from tidebook.warehouse.history import as_snapshots, get_last_observed_days
from tidebook.warehouse.schema import FACT_TVL


def read_latest_tvl(warehouse: Warehouse, pattern: str = "%") -> DataFrame:
    """Return the same rows as `get_latest_tvl` on the full TVL table, scanning day partitions newest first.

    Days covered by the daily summary are skipped, since it stores their latest rows. For the rest, a protocol
    is resolved once its latest row so far is newer than any row the unread days can contain. Each iteration
    reads twice as many days as the last, for unresolved protocols only. A protocol with no rows therefore
    requires scanning all days changed since the last summary refresh, in a logarithmic number of iterations.
    """
    table = warehouse.table(FACT_TVL)
    last_observed = get_last_observed_days(warehouse)
    summary, missing_days = TVL_DAILY_SUMMARY.still_valid(warehouse)
    unread_days = sorted(
        last_observed.keys() & missing_days, key=lambda day: (-last_observed[day], day)
    )
    protocols = unresolved = read_protocol_dimension(warehouse).filter(
        name_matches(col("protocol_name"), pattern)
    )
    candidates = summary.select("protocol_id", *LATEST_ROW_SCHEMA)
    batch_size = 1
    while unread_days and not unresolved.isEmpty():
        batch_days = unread_days[:batch_size]
        unread_days = unread_days[batch_size:]
        batch_size = 2 * batch_size
        snapshots = filter_by_ids(
            as_snapshots(table.read(batch_days)), unresolved, "protocol_id"
        )
        candidates = staged(
            get_latest_per_protocol(
                candidates.union(snapshots.select(*candidates.columns))
            )
        )
        if unread_days:
            resolved = candidates.filter(
                time_id(utc_day("observed_at")) > last_observed[unread_days[0]]
            )
            unresolved = protocols.join(resolved, "protocol_id", "left_anti")
    return get_latest_tvl(candidates, protocols)

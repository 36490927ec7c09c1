"""Publish the fact tables as plain Parquet directories, for dashboard tools that do not use this library.

    <output>/tvl/000002/increment=0/part-....parquet
    <output>/tvl/000002/increment=1/part-....parquet
    <output>/tvl/000002/_PUBLISHED
    <output>/tvl/000002/_PUBLISHED-000001

Each table is published independently, and only if it has changed. A publication gets the table's next version
number and is committed once its `_PUBLISHED` marker exists. Append-only changes extend the current version: new
facts are staged in a draft directory and published atomically as its next increment. The table is fully rewritten
only if published facts were replaced, removed or renamed. Nothing is deleted: the operator must clean up old
versions and drafts.
"""

from __future__ import annotations

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.folders import HadoopFolder
from tidebook.session import run_concurrently
from tidebook.warehouse import Warehouse, schema
from tidebook.warehouse.history import with_dimension_attributes
from tidebook.warehouse.table import WriteConflict

# Published table name -> (fact table, columns placed after snapshot_date and before observed_at and data_source).
FLAT_TABLES = {
    "tvl": (
        schema.FACT_TVL,
        ["protocol_name", "asset_symbol", "address", "priced", "tvl_usd"],
    ),
    "wallet": (
        schema.FACT_WALLET,
        ["protocol_name", "asset_symbol", "wallet_address", "balance_usd"],
    ),
    "price": (schema.FACT_PRICE, ["asset_symbol", "price_usd"]),
    "apy": (
        schema.FACT_APY,
        ["protocol_name", "asset_symbol", "pool_name", "apy_value"],
    ),
    "risk": (schema.FACT_RISK, ["protocol_name", "metric_name", "metric_value"]),
}
_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "[0-9]" * 6

# A publication's source state: its `facts` pieces, as "<day>-<batch>", and the directories of each dimension.
_PublicationState = dict[str, list[str]]


def build_flat_table(
    warehouse: Warehouse, name: str, facts: DataFrame | None = None
) -> DataFrame:
    """Denormalize `facts` (default: the whole table), replacing ids with names. Unknown protocols are dropped."""
    spec, columns = FLAT_TABLES[name]
    enriched = with_dimension_attributes(
        warehouse, warehouse.read(spec) if facts is None else facts
    )
    flat_df = enriched.select("snapshot_date", *columns, "observed_at", "data_source")
    return (
        flat_df.dropna(subset="protocol_name")
        if "protocol_name" in columns
        else flat_df
    )


def publish_tables(warehouse: Warehouse, output: str) -> dict[str, str]:
    """Publish the tables that changed since their latest publication, and return each table's current path."""
    paths = run_concurrently(
        warehouse.spark,
        *(partial(_publish, warehouse, output, name) for name in FLAT_TABLES),
    )
    return dict(zip(FLAT_TABLES, paths))


def _publish(warehouse: Warehouse, output: str, name: str) -> str:
    root = HadoopFolder(warehouse.spark, f"{output.rstrip('/')}/{name}")
    state = _get_source_state(warehouse, name)
    if marker := root.find_last(f"{_VERSION_GLOB}/{_PUBLISHED_MARKER}*"):
        version = marker.partition("/")[0]
        increment = int(marker.partition("-")[2] or 0) + 1
        new_pieces = _find_unpublished_pieces(json.loads(root.read_text(marker)), state)
        # An interrupted job can leave an increment without its marker. The version's contents are then unknown.
        if (
            new_pieces is not None
            and len(root.find(f"{version}/increment=*")) == increment
        ):
            if new_pieces:
                draft_dir = f"_draft-{uuid.uuid4().hex}"
                _write_flat_table(
                    warehouse, name, new_pieces, f"{root.path}/{draft_dir}"
                )
                if not root.publish_folder(
                    draft_dir, f"{version}/increment={increment}"
                ):
                    raise WriteConflict(f"{root.path} was changed by another job.")
                root.publish_text(
                    f"{version}/{_PUBLISHED_MARKER}-{increment:06d}", json.dumps(state)
                )
            return f"{root.path}/{version}"

    version = f"{int(root.find_last(_VERSION_GLOB) or 0) + 1:06d}"
    _write_flat_table(
        warehouse, name, set(state["facts"]), f"{root.path}/{version}/increment=0"
    )
    root.publish_text(f"{version}/{_PUBLISHED_MARKER}", json.dumps(state))
    return f"{root.path}/{version}"


def _get_source_state(warehouse: Warehouse, name: str) -> _PublicationState:
    fact_spec, columns = FLAT_TABLES[name]
    dimensions = [
        spec
        for spec in (schema.DIM_PROTOCOL, schema.DIM_ASSET)
        if spec.key[0] in columns
    ]
    pieces = sorted(
        f"{day}-{batch_id}" for day, batch_id in warehouse.table(fact_spec).pieces()
    )
    return {"facts": pieces} | {
        spec.name: sorted(warehouse.table(spec).version().folders)
        for spec in dimensions
    }


def _find_unpublished_pieces(
    published: _PublicationState, current: _PublicationState
) -> set[str] | None:
    """Return the unpublished fact pieces, or None if the publication is empty or may contain stale rows.

    Members appended to a dimension do not affect earlier facts, unless the dimension was previously empty.
    """
    for source, entries in current.items():
        if published.get(source) != entries and not set() < set(
            published.get(source, ())
        ) < set(entries):
            return None
    return set(current["facts"]) - set(published["facts"])


def _write_flat_table(
    warehouse: Warehouse, name: str, pieces: set[str], path: str
) -> None:
    """Write denormalized rows for `pieces` only, so a load that commits concurrently is not published twice."""
    days, batch_ids = (
        {piece.split("-")[index] for piece in pieces} for index in (0, 1)
    )
    facts = warehouse.table(FLAT_TABLES[name][0]).read(
        set(map(int, days)), with_batch=True
    )
    if not pieces <= set(_get_source_state(warehouse, name)["facts"]):
        raise WriteConflict(f"The facts of {name!r} were replaced by another job.")
    flat_df = build_flat_table(
        warehouse, name, facts.filter(col("batch").isin(sorted(batch_ids)))
    )
    flat_df.hint("rebalance", "snapshot_date").sortWithinPartitions(
        "snapshot_date"
    ).write.parquet(path)

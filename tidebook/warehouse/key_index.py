"""An index of a table's keys, stored as a bucketed Spark table, for batches that are too large to broadcast.

Without it, finding a large batch's new keys would shuffle all existing rows for its days on every load. A *piece*,
the rows that one write added to one period, is instead shuffled once, when a large batch first needs it. After that,
only incoming batches are shuffled to match the buckets. Pieces are immutable, so their keys cannot go stale.

    fact_tvl/key_index/<layout>-<id>/piece=20250110-<write>/part-..._00017.parquet
    fact_tvl/key_index/<layout>-<id>/_COMPLETE

The bucket count follows the session's shuffle partition count. If it changes, the keys are reindexed.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, to_json, unix_micros

from tidebook.folders import HadoopFolder
from tidebook.session import PARQUET_CODEC
from tidebook.warehouse.schema import TableSpec
from tidebook.warehouse.table import Table

_COMPLETE_MARKER = "_COMPLETE"
_BUCKET_SETTINGS = ("shuffle.partitions", "sources.bucketing.maxBuckets")


def key_text(spec: TableSpec, key: Sequence[str]) -> Column:
    """Serialize the key columns to a single string, because Spark cannot use bucketing for null-safe joins."""
    cast_columns = [F.col(name).cast(spec.columns[name]) for name in key]
    normalized = [
        unix_micros(col) if spec.columns[name] == "timestamp" else col
        for name, col in zip(key, cast_columns)
    ]
    return to_json(array(*(col.cast("string") for col in normalized)))


@contextmanager
def bucketed_keys(
    table: Table, periods: Collection[int], key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the `key_text` of all rows in `periods`, bucketed to avoid a join shuffle. Valid only inside the block."""
    spark, root = table.spark, _root(table)
    num_buckets = min(
        int(spark.conf.get(f"spark.sql.{setting}")) for setting in _BUCKET_SETTINGS
    )
    layout = f"{num_buckets}x{zlib.crc32(','.join(key).encode()):08x}"
    index_name = f"key_index_{uuid.uuid4().hex}"
    folder = f"{layout}-{uuid.uuid4().hex}"
    required = {
        f"{period}-{write_id}": period
        for period, write_id in table.pieces()
        if period in periods
    }
    indexed = {
        piece: path
        for path, piece in _list_indexed_pieces(root, layout).items()
        if piece in required
    }

    # The table is external, so dropping it does not delete the files.
    spark.sql(
        f"CREATE TABLE {index_name} (key_text string, piece string) USING parquet OPTIONS (compression '{PARQUET_CODEC}')"
        f" PARTITIONED BY (piece) CLUSTERED BY (key_text) INTO {num_buckets} BUCKETS"
        f" LOCATION {_quote_sql_literal(root.full_path(folder))}"
    )
    try:
        if missing := sorted(required.keys() - indexed.keys()):
            piece_expr = concat_ws("-", table.spec.partition_by[0], "batch")
            rows = table.read(
                {required[piece] for piece in missing}, with_batch=True
            ).filter(piece_expr.isin(missing))
            keys = rows.select(
                key_text(table.spec, key).alias("key_text"), piece_expr.alias("piece")
            )
            keys.repartition(num_buckets, "key_text").write.insertInto(index_name)
            root.publish_text(f"{folder}/{_COMPLETE_MARKER}", "")
        if indexed:
            partition_clauses = (
                f"PARTITION (piece = '{piece}') LOCATION {_quote_sql_literal(root.full_path(path))}"
                for piece, path in indexed.items()
            )
            spark.sql(f"ALTER TABLE {index_name} ADD {' '.join(partition_clauses)}")
        yield spark.table(index_name).select("key_text")
    finally:
        spark.sql(f"DROP TABLE {index_name}")


def find_stale_index_folders(table: Table) -> list[str]:
    """Return the paths of index partitions that are incomplete or whose piece is no longer in the table."""
    root = _root(table)
    if not (paths := root.find("*/piece=*")):
        return []
    live_pieces = {f"{period}-{write_id}" for period, write_id in table.pieces()}
    indexed = _list_indexed_pieces(root, "*")
    return [
        f"{root.path}/{path}" for path in paths if indexed.get(path) not in live_pieces
    ]


def _root(table: Table) -> HadoopFolder:
    return HadoopFolder(table.spark, f"{table.path}/key_index")


def _list_indexed_pieces(root: HadoopFolder, layout: str) -> dict[str, str]:
    """Map the path of each completed index partition to the piece it covers."""
    completed_folders = {
        marker.partition("/")[0]
        for marker in root.find(f"{layout}-*/{_COMPLETE_MARKER}")
    }
    paths = root.find(f"{layout}-*/piece=*")
    return {
        path: path.partition("=")[2]
        for path in paths
        if path.partition("/")[0] in completed_folders
    }


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Exact deduplication using Grace hashing.

Duplicate texts are first combined within each input batch, so each distinct text produces one record per
batch. Records are spilled to shared storage and hash-partitioned by content. Each bucket is then loaded into
an open-addressing hash table. Overflow records are spilled again and repartitioned with a different hash
until every bucket fits. Hashes are only used for routing; equality is checked on the full content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm.corpus import compute_num_partitions, select_rows_by_key, select_texts
from tidebook.llm.scratch import materialized, materialize_and_clean_up
from tidebook.operators.keyed import union_all

# Memory overhead per hash table entry, excluding its content.
_ENTRY_BYTES = 512

# Rows with `content` are pending records. Rows with `record` and `group` map a record to its group,
# and rows with `group_size` summarize a group.
_SPILL_SCHEMA = pa.schema(
    {
        "record": pa.int64(),
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "copies": pa.int64(),
        "entry_bytes": pa.int64(),
        "content": pa.binary(),
        "group": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "best_record": pa.int64(),
        "text_sha256": pa.string(),
    }
)


@dataclass(slots=True)
class DuplicateGroup:
    """Rows with identical content. Tracks their count (`copies`) and only the member with the largest id (`best`)."""

    content: bytes
    hash: int
    place: int
    copies: int = 0
    best: dict | None = None
    first_record: int | None = None

    def add(self, member: dict, copies: int = 1) -> None:
        if not self.copies:
            self.first_record = member.get("record")
        self.copies += copies
        if self.best is None or _precedence_key(member) > _precedence_key(self.best):
            self.best = member


class ContentHashTable:
    """An open-addressing hash table with linear probing that rejects new content once it reaches `max_bytes`."""

    def __init__(self, max_bytes: float = float("inf")):
        self.groups: list[DuplicateGroup] = []
        self._slots: list[DuplicateGroup | None] = [None] * 16
        self._free_bytes = max_bytes

    def group_of(self, content: bytes) -> DuplicateGroup | None:
        """Get or create the group for `content`. Return None if the content is new and the table is full."""
        content_hash = xxhash.xxh3_64_intdigest(content)
        slot = self._probe(content, content_hash)
        group = self._slots[slot]
        if group is None and self._free_bytes > 0:
            group = self._slots[slot] = DuplicateGroup(
                content, content_hash, len(self.groups)
            )
            self.groups.append(group)
            self._free_bytes -= len(content) + _ENTRY_BYTES
            if 2 * len(self.groups) > len(self._slots):
                self._grow()
        return group

    def _probe(self, content: bytes, content_hash: int) -> int:
        slot = content_hash % len(self._slots)
        while (group := self._slots[slot]) and (
            group.hash != content_hash or group.content != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for group in self.groups:
            self._slots[self._probe(group.content, group.hash)] = group


def find_duplicate_groups(
    docs: DataFrame, table_bytes: int = 32 << 20, max_buckets: int = 50_000
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_hash` for each row of `docs`.

    Texts are compared after ASCII lowercasing, and null text is treated as empty. Exactly one row per group is
    marked `kept`: the one with the largest id, even if that row is itself duplicated. Null ids rank lowest.
    Other columns are ignored, and empty input returns no rows.

    Each bucket's hash table is limited to `table_bytes`, but always accepts at least one text of any length.
    Each partitioning pass creates at most `max_buckets` buckets. Neither setting affects the result.
    """
    if table_bytes < 1:
        raise ValueError("A table needs room for at least one text.")
    schema = from_arrow_schema(_SPILL_SCHEMA)

    def build_groups() -> DataFrame:
        rows = spill = materialized(
            select_texts(docs).mapInArrow(_deduplicate_within_batches, schema)
        )
        level_results = [rows.limit(0)]
        for level in count():
            pending_bytes = spill.agg(F.sum("entry_bytes")).first()[0]
            if not pending_bytes:
                break
            num_buckets = min(
                compute_num_partitions(pending_bytes * 3 // 2, table_bytes), max_buckets
            )
            records = spill.where("copies > 0").select(
                "record", "doc_id", "row_hash", "copies", "content"
            )
            partitioned = records.repartition(
                num_buckets, xxhash64(lit(level), "content")
            )
            spill = materialized(
                partitioned.mapInArrow(
                    lambda bucket: _resolve_bucket_groups(bucket, table_bytes), schema
                )
            )
            level_results.append(spill.where("group IS NOT NULL"))
        resolved = union_all(*level_results)
        groups = resolved.where("group_size > 0").select(
            "group", "keep_id", "group_size", "best_record", "text_sha256"
        )
        records = (
            resolved.where("record IS NOT NULL")
            .select("record", "group")
            .join(groups, "group")
        )
        members = rows.selectExpr(
            "record", "doc_id", "row_hash", "copies IS NOT NULL AS is_best"
        )
        return members.join(records, "record").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "is_best AND record = best_record AS kept",
            "text_sha256",
            "row_hash",
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the full rows of `docs` that `find_duplicate_groups` marks as `kept`."""
    return select_rows_by_key(docs, find_duplicate_groups(docs).where("kept"))


def _precedence_key(member: dict) -> tuple[bool, int, int]:
    return member["doc_id"] is not None, member["doc_id"] or 0, member["row_hash"]


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign a shared record id to duplicates within each batch. Only the top-ranked row carries the content."""
    base_record_id = TaskContext.get().partitionId() << 36
    for batch in batches:
        table = ContentHashTable()
        rows = batch.drop_columns("text").to_pylist()
        for row, text in zip(rows, batch["text"].cast(pa.large_binary())):
            group = table.group_of(text.as_py().lower())
            row["record"] = base_record_id + group.place
            group.add(row)
        for group in table.groups:
            entry_bytes = len(group.content) + _ENTRY_BYTES
            group.best.update(
                copies=group.copies, entry_bytes=entry_bytes, content=group.content
            )
        base_record_id += len(table.groups)
        yield from _to_record_batches(rows)


def _resolve_bucket_groups(
    bucket: Iterable[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign a group to each record whose content fits in the hash table, and spill the rest.

    A full table still accepts records for existing groups, so a group is never split. Output is streamed,
    so the memory used per text does not depend on its number of records.
    """
    table = ContentHashTable(table_bytes)
    for batch in bucket:
        output_rows = []
        for record, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            content = content.as_py()
            if group := table.group_of(content):
                group.add(record, record["copies"])
                output_rows.append(
                    {"record": record["record"], "group": group.first_record}
                )
            else:
                output_rows.append(
                    record
                    | {"entry_bytes": len(content) + _ENTRY_BYTES, "content": content}
                )
        yield from _to_record_batches(output_rows)
    yield from _to_record_batches([_summarize_group(group) for group in table.groups])


def _summarize_group(group: DuplicateGroup) -> dict:
    return {
        "group": group.first_record,
        "keep_id": group.best["doc_id"],
        "group_size": group.copies,
        "best_record": group.best["record"],
        "text_sha256": hashlib.sha256(group.content).hexdigest(),
    }


def _to_record_batches(
    rows: list[dict], batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), batch_size):
        yield pa.RecordBatch.from_pylist(
            rows[start : start + batch_size], _SPILL_SCHEMA
        )

"""Document table helpers shared by all operators.

A document table has `doc_id` and `text` columns, both of which may contain duplicates and nulls. Null text is
treated as empty, and a row is identified by its id and `row_hash`, a hash of its id and text. Operators select
the columns they need first, so other column names cannot conflict.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tidebook.llm.scratch import materialized
from tidebook.operators.keyed import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 16 << 20

# Per-row memory overhead, excluding the text.
ROW_BYTES = 64

# Blocks may shrink to this size in order to reach the target block count.
_SMALL_BLOCK_BYTES, _WANTED_BLOCKS = 1 << 20, 192


class TextBlocks(NamedTuple):
    """Rows from `select_texts` grouped by `block`, an index in `range(count)`."""

    grouped: GroupedData
    count: int


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_hash(*extra_cols: str) -> Column:
    """Hash the id, text and `extra_cols` to distinguish rows that share an id."""
    return xxhash64(document_id(), document_text(), *extra_cols).alias("row_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `row_hash` and `text`, replacing null text with an empty string."""
    return docs.select(document_id(), row_hash(), document_text())


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the in-memory size of all documents in bytes."""
    return docs.agg(F.sum(_estimate_row_bytes())).first()[0] or 0


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def compute_num_blocks(total_bytes: int, block_bytes: int) -> int:
    """Return the number of blocks of up to `block_bytes`. Small corpora use smaller blocks to keep all cores busy."""
    return max(
        compute_num_partitions(total_bytes, block_bytes),
        min(compute_num_partitions(total_bytes, _SMALL_BLOCK_BYTES), _WANTED_BLOCKS),
    )


def partition_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
    """Hash-partition documents into blocks of up to roughly `block_bytes`.

    Partitioning by `row_hash` evenly distributes duplicate texts and documents from the same source, and is
    deterministic across task retries. Rows whose exact duplicates would fill a block are salted into several
    batches to avoid skew. A plan that reads the blocks multiple times shuffles the text only once.
    """
    rows = select_texts(docs)
    sizes = materialized(
        rows.groupBy("row_hash").agg(
            F.count("*").alias("n"), F.sum(_estimate_row_bytes()).alias("bytes")
        )
    )
    is_hot_key = expr(f"n > 1 AND bytes > {block_bytes // 4}")
    total_bytes, num_hot_keys = sizes.agg(
        expr("coalesce(sum(bytes), 0)"), count_if(is_hot_key)
    ).first()
    num_blocks = compute_num_blocks(total_bytes, block_bytes)

    salted_rows = rows.withColumn("turn", lit(0).cast("long"))
    if num_hot_keys:
        hot_keys = broadcast_if_small(sizes.filter(is_hot_key), num_hot_keys)
        salted_hot_rows = _assign_batches(
            rows.join(hot_keys, "row_hash", "left_semi"), block_bytes // 4
        )
        salted_rows = salted_rows.join(hot_keys, "row_hash", "left_anti").unionByName(
            salted_hot_rows
        )
    block_id = pmod(xxhash64("row_hash", "turn"), lit(num_blocks)).cast("int")
    return TextBlocks(
        salted_rows.withColumn("block", block_id).drop("turn").groupBy("block"),
        num_blocks,
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the full rows of `docs` that match `keys` on `doc_id` and `row_hash(*extra_cols)`.

    Each row is returned once per occurrence in `keys`, regardless of how often it appears in `docs`.
    """
    # A single non-null key lets the window and the join share one shuffle of the text.
    key_counts = keys.groupBy(concat_ws(":", "doc_id", "row_hash").alias("key")).agg(
        F.count("*").alias("times")
    )
    rows = docs.select(
        concat_ws(":", document_id(), row_hash(*extra_cols)).alias("key"),
        struct("*").alias("row"),
    )
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    return (
        rows.withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter("place = 1")
        .join(key_counts, "key")
        .select("row", explode(sequence(lit(1), "times")))
        .select("row.*")
    )


def _estimate_row_bytes() -> Column:
    return octet_length(document_text()) + ROW_BYTES


def _assign_batches(duplicates: DataFrame, batch_bytes: int) -> DataFrame:
    """Add a batch index (`turn`) to each row. Rows are counted and re-expanded, so input order is irrelevant."""
    return (
        duplicates.groupBy(*duplicates.columns)
        .count()
        .withColumn(
            "per_turn", greatest(floor(batch_bytes / _estimate_row_bytes()), lit(1))
        )
        .withColumn("turn", expr("explode(sequence(0L, (count - 1) DIV per_turn))"))
        .repartition("row_hash", "turn")
        .withColumn(
            "repeat",
            expr("explode(sequence(1L, least(per_turn, count - turn * per_turn)))"),
        )
        .select(*duplicates.columns, "turn")
    )

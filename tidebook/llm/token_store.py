"""Store a corpus as grammar-compressed token ids, with random access to individual documents.

A store is a directory of Parquet files with one row per shard. Each shard holds consecutive documents:

| Column | Content |
|---|---|
| `shard` | Shard id, increasing in document order |
| `first_doc_id`, `last_doc_id`, `n_tokens` | The shard's document id range and token count |
| `doc_ids`, `doc_ends` | Each document's id and its end token offset within the shard |
| `terminals`, `expansion_lengths` | `Grammar` fields, as little-endian 32-bit integers |
| `rules`, `sequence` | `Grammar` fields, as little-endian integers of the dtype given by `get_symbol_dtype` |

Spark writes the files, so any file system it supports will work, and task retries do not produce duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, exists, substring

from tidebook.llm.arrays import iter_chunk_slices, to_binary
from tidebook.llm.corpus import document_id, document_text
from tidebook.llm.grammar import Grammar, compress, get_symbol_dtype
from tidebook.llm.prefix_scan import prefix_scan
from tidebook.llm.tokenizer import Encoder
from tidebook.operators.keyed import prepare_lookup

_GRAMMAR_COLUMNS = ("terminals", "rules", "expansion_lengths", "sequence")
_SHARD_SCHEMA = (
    "n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)
_STORE_SCHEMA = f"shard long, first_doc_id long, last_doc_id long, {_SHARD_SCHEMA}"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

# Each row is an entire shard, so the Parquet writer must check its buffer size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 2 << 20,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new directory in ascending `doc_id` order.

    Each shard holds about `shard_bytes` of text, and documents are never split across shards. Null or empty text
    is stored as just `end_id`. Rows with duplicate ids are all stored, ordered by text, and null ids sort last.
    Empty input produces an empty store.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], shard_bytes):
                token_ids, doc_offsets = encoder.encode(
                    batch["text"][row_slice], end_id
                )
                grammar = compress(token_ids)
                yield pa.record_batch(
                    {
                        "n_tokens": [len(token_ids)],
                        "doc_ids": pa.array(
                            [batch["doc_id"][row_slice].to_pylist()],
                            pa.list_(pa.int64()),
                        ),
                        "doc_ends": [doc_offsets[1:]],
                        **{
                            name: [getattr(grammar, name).tobytes()]
                            for name in _GRAMMAR_COLUMNS
                        },
                    }
                )

    # Range partitioning collects a sample of the keys, so they must be short. The sort still uses the full text.
    doc_id_order = asc_nulls_last("doc_id")
    partitioned_df = docs.select(document_id(), document_text()).repartitionByRange(
        doc_id_order, substring("text", 1, 32)
    )
    shards_df = partitioned_df.sortWithinPartitions(doc_id_order, "text").mapInArrow(
        encode_shards, _SHARD_SCHEMA
    )
    shards_df.selectExpr(
        "monotonically_increasing_id() AS shard",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
        "*",
    ).write.options(**_WRITER_OPTIONS).parquet(path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the document's token offset in the corpus, and `token_ids` holds little-endian 32-bit integers.
    If `doc_ids` is given, only matching shards are decoded, and only those documents' symbols are expanded.
    """
    shards_df = spark.read.schema(_STORE_SCHEMA).parquet(path)
    offsets_df = prefix_scan(
        shards_df.select("shard", "n_tokens"),
        [],
        ["shard"],
        {"shard_start": "n_tokens"},
    )
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        min_id = min(requested_ids, default=0)
        max_id = max(requested_ids, default=0)
        shards_df = shards_df.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        shards_df = shards_df.filter(
            exists("doc_ids", lambda doc_id: doc_id.isin(*requested_ids))
        )

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _decode_shard_documents(
                    batch.slice(row_index, 1).to_pylist()[0], requested_ids
                )

    return shards_df.join(
        prepare_lookup(offsets_df.drop("n_tokens")), "shard"
    ).mapInArrow(decode_shards, _DOCUMENT_SCHEMA)


def _decode_shard_documents(
    shard: dict, requested_ids: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    lengths = np.frombuffer(shard["expansion_lengths"], "<u4")
    rules, sequence = (
        np.frombuffer(shard[name], get_symbol_dtype(len(lengths)))
        for name in ("rules", "sequence")
    )
    grammar = Grammar(
        np.frombuffer(shard["terminals"], "<u4"),
        rules.reshape(-1, 2),
        lengths,
        sequence,
    )
    doc_ids = shard["doc_ids"]
    doc_offsets = np.array([0, *shard["doc_ends"]])
    if requested_ids is None:
        doc_ranges = [(0, len(doc_ids))]
    else:
        doc_ranges = [
            (index, index + 1)
            for index, doc_id in enumerate(doc_ids)
            if doc_id in requested_ids
        ]
    for start, end in doc_ranges:
        offsets = doc_offsets[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[start:end], pa.int64()),
                "start": shard["shard_start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary(
                    grammar.extract(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )

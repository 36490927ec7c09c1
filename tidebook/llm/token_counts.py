"""Find document boundaries in unindexed flat token files.

Files are split into fixed-size blocks regardless of document boundaries, and each block is scanned independently
for the end-of-document id. A prefix scan over one summary row per block then gives each block the number of
preceding documents and the start offset of its first document, which may be in any earlier block or file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidebook.llm.corpus import compute_num_partitions
from tidebook.llm.prefix_scan import prefix_scan
from tidebook.llm.scratch import materialized

_BLOCKS_PER_TASK = 8


def count_document_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return `doc_index`, `start`, `n_tokens` and `terminated` for each document in the files at `path`.

    The files contain only token ids of NumPy dtype `id_type` and are read as a single stream in path order.
    `doc_index` is the document's index and `start` is its token offset, both zero-based. `n_tokens` includes
    `end_id`, so it is 1 for an empty document. Tokens after the last `end_id` form a final document with
    `terminated` set to false. Empty files are skipped, and a file truncated mid-id raises a ValueError.

    Tasks read their byte ranges through PyArrow, so files can be any size but must be on a file system
    that PyArrow supports: a shared mount, HDFS, S3, GCS or Azure.
    """
    itemsize = np.dtype(id_type).itemsize
    listing_df = spark.read.format("binaryFile").load(path).select("path", "length")
    total_bytes, corrupt_path = listing_df.selectExpr(
        "sum(length)", f"min(path) FILTER (WHERE length % {itemsize} > 0)"
    ).first()
    if corrupt_path:
        raise ValueError(
            f"{corrupt_path} does not hold a whole number of {itemsize}-byte ids."
        )
    total_tokens = (total_bytes or 0) // itemsize

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            filesystem, file_path = FileSystem.from_uri(
                quote(block["path"], safe=":/@")
            )
            with filesystem.open_input_file(file_path) as source:
                ids = np.frombuffer(
                    source.read_at(
                        block["tokens"] * itemsize, block["skipped"] * itemsize
                    ),
                    id_type,
                )
            start = block["file_start"] + block["skipped"]
            ends = start + np.flatnonzero(ids == end_id) + 1
            is_unterminated = bool(
                start + len(ids) == total_tokens and ids[-1] != end_id
            )
            ends = np.append(ends, total_tokens) if is_unterminated else ends
            yield pa.record_batch(
                {"block_start": [start], "ends": [ends], "cut_short": [is_unterminated]}
            )

    files_df = listing_df.filter("length > 0").selectExpr(
        "path", f"length DIV {itemsize} AS file_tokens"
    )
    blocks_df = (
        prefix_scan(files_df, [], ["path"], {"file_start": "file_tokens"})
        .withColumn(
            "skipped", expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}))")
        )
        .withColumn("tokens", expr(f"least(file_tokens - skipped, {block_tokens})"))
        .repartition(
            compute_num_partitions(total_tokens, block_tokens * _BLOCKS_PER_TASK),
            "path",
            "skipped",
        )
    )
    doc_ends_df = materialized(
        blocks_df.mapInArrow(
            find_document_ends, "block_start long, ends array<long>, cut_short boolean"
        )
    )
    return _stitch_blocks(doc_ends_df, total_tokens)


def _stitch_blocks(doc_ends_df: DataFrame, total_tokens: int) -> DataFrame:
    summaries_df = doc_ends_df.selectExpr(
        "block_start", "size(ends) AS documents", "array_max(ends) AS last_end"
    )
    cumulative_df = prefix_scan(
        summaries_df,
        [],
        ["block_start"],
        {"documents_before": "documents"},
        {"open_since": "last_end"},
    )
    return (
        doc_ends_df.join(cumulative_df, "block_start")
        .withColumn(
            "starts",
            expr("slice(array_prepend(ends, coalesce(open_since, 0)), 1, documents)"),
        )
        .selectExpr(
            "documents_before",
            "cut_short",
            "posexplode(arrays_zip(starts, ends)) AS (place, span)",
        )
        .selectExpr(
            "documents_before + place AS doc_index",
            "span.starts AS start",
            "span.ends - span.starts AS n_tokens",
            f"NOT (cut_short AND span.ends = {total_tokens}) AS terminated",
        )
    )

"""Write a corpus as flat token files, the format that many training loops memory-map.

    <folder>/content=tokens/part-00007-....txt      token ids only, with the end id after each document
    <folder>/content=documents/part-00007-....txt   the corresponding document ids, in the same order

One task writes both files from the same rows, so they stay consistent regardless of partitioning or retries.
Neither file stores document offsets; `token_counts` recovers them by scanning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tidebook.llm.arrays import iter_text_chunks, to_binary
from tidebook.llm.corpus import document_id, document_text
from tidebook.llm.token_counts import count_document_tokens
from tidebook.llm.tokenizer import Encoder
from tidebook.operators.ranking import with_row_number

_ENTRY_MARKER = "document,"


def write_flat_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_dtype: str = "<u2",
) -> None:
    """Tokenize `docs` and write the token ids to a new folder using the NumPy dtype `id_dtype`.

    `end_id` must be a special token so that no text encodes to it. Null or empty text is written as just `end_id`,
    and long text is never truncated. Rows with null or duplicate ids are written as ordinary documents, other
    columns are ignored, and empty input produces an empty folder.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path, literal_specials=True)
    if max(encoder.largest_id, end_id) > np.iinfo(id_dtype).max:
        raise ValueError(f"The vocabulary's ids do not fit the type {id_dtype}.")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            if (token_ids == end_id).any():
                raise ValueError(
                    f"A text encodes to the end id {end_id}, which would split it."
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary(token_ids.astype(id_dtype), offsets),
                }
            )

    encoded = docs.select(document_id(), document_text()).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
    entry_expr = (
        f"concat('\\n{_ENTRY_MARKER}', row, ',', coalesce(string(doc_id), ''), '\\n')"
    )
    rows = encoded.withColumn("row", monotonically_increasing_id()).selectExpr(
        "row",
        f"stack(2, 'tokens', CAST(ids AS string), 'documents', {entry_expr}) AS (content, value)",
    )
    # Spark's text writer passes bytes through unchanged, so the end id can be written as the line separator.
    line_sep = np.array(end_id, id_dtype).tobytes().decode("ISO-8859-1")
    writer = (
        rows.sortWithinPartitions("content", "row")
        .drop("row")
        .write.partitionBy("content")
    )
    writer.option("encoding", "ISO-8859-1").text(folder, lineSep=line_sep)


def count_flat_tokens(
    spark: SparkSession, folder: str, end_id: int, id_dtype: str = "<u2"
) -> DataFrame:
    """Run `count_document_tokens` on the output of `write_flat_tokens` and add each document's `doc_id`."""
    entries = (
        spark.read.schema("value string, content string")
        .text(folder)
        .filter("content = 'documents'")
        .filter(col("value").startswith(_ENTRY_MARKER))
    )
    if not entries.inputFiles():
        return spark.createDataFrame(
            [],
            "doc_index long, start long, n_tokens long, terminated boolean, doc_id long",
        )
    field_exprs = [
        "bigint(split_part(value, ',', 2)) AS row",
        "try_cast(split_part(value, ',', 3) AS long) AS doc_id",
    ]
    doc_ids = with_row_number(
        entries.selectExpr("_metadata.file_name", *field_exprs),
        [],
        ["file_name", "row"],
    )
    counts = count_document_tokens(spark, f"{folder}/content=tokens", end_id, id_dtype)
    return counts.join(
        doc_ids.selectExpr("position - 1 AS doc_index", "doc_id"), "doc_index", "left"
    )

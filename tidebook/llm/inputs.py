"""Schemas and reader for the corpus tables, each stored at `<input_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

CORPUS_COLUMNS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}
_OPTIONAL_COLUMNS = frozenset(["lang", "source", "n_chars", "url"])


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table and cast it to its schema. Column matching is case-insensitive; extra columns are dropped.

    Missing optional columns are filled with nulls. A missing id or content column raises `ValueError`.
    """
    raw_df = spark.read.parquet(f"{input_dir}/{name}.parquet")
    schema = CORPUS_COLUMNS[name]
    source_columns = {column.lower(): column for column in raw_df.columns}
    if missing_columns := [
        column
        for column in schema
        if column not in {*source_columns, *_OPTIONAL_COLUMNS}
    ]:
        raise ValueError(
            f"The table {name} in {input_dir} lacks the columns {', '.join(missing_columns)}."
        )
    return raw_df.select(
        *(
            (col(source_columns[column]) if column in source_columns else lit(None))
            .cast(data_type)
            .alias(column)
            for column, data_type in schema.items()
        )
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Every stage except
the last returns rows from its input and preserves all columns, regardless of their names. Null text is treated
as empty, very long text is evaluated without truncation, and empty input produces empty output.

`write_sequences` writes the tokens for a training run, and `run` returns the location of each document piece.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.llm.exact_dedup import drop_exact_duplicates
from tidebook.llm.inputs import read_corpus_table
from tidebook.llm.jaccard import drop_near_duplicates
from tidebook.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from tidebook.llm.packing import pack_documents, compute_piece_checksums
from tidebook.llm.quality import co_train, featurize_documents, drop_low_quality
from tidebook.llm.scratch import materialize_and_clean_up
from tidebook.llm.settings import PACKING_END_ID, PACKING_VOCABULARY, SOURCE_WEIGHTS
from tidebook.llm.tokenizer import resolve_vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier co-trained on the documents and their labels.

    Duplicate rows get the same prediction, and null metadata is treated as a regular value. Rows that score
    exactly at the threshold are kept, so nothing is dropped when there are no labels.
    """
    model = co_train(
        featurize_documents(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ID.

    Null IDs sort first, identical rows are kept once, and null and empty texts form a single duplicate group.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Null IDs sort last, and ties on ID are broken by hash. Texts with no words never match another text.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving document IDs.

    Null is treated as a regular source, duplicate rows count separately, and texts with no words are dropped.
    """
    return apply_mix(
        docs, mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null IDs, into sequences and return the document pieces.

    Empty text produces only the end token ID, and very long text is split into multiple pieces.
    """
    return compute_piece_checksums(_pack_sequences(docs))


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet for the next stage."""
    return _run_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but also write the sequences and their `token_ids` as Parquet to the new directory `output_dir`."""
    sequences = _pack_sequences(_run_stages(STAGES[:-1], spark, sf_dir))
    sequences.write.parquet(output_dir)
    return compute_piece_checksums(
        spark.read.schema(sequences.schema).parquet(output_dir)
    )


def _pack_sequences(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )


def _run_stages(
    stages: list[tuple[str, Callable[..., DataFrame]]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs

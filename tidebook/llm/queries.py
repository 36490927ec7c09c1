"""Predefined corpus queries. Each applies one operator with its standard settings to an entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.llm.character_models import train_randomness_model
from tidebook.llm.collocations import mine_collocations
from tidebook.llm.exact_dedup import find_duplicate_groups
from tidebook.llm.flat_files import count_flat_tokens, write_flat_tokens
from tidebook.llm.inputs import read_corpus_table
from tidebook.llm.jaccard import cluster_near_duplicates
from tidebook.llm.main_text import extract_main_text
from tidebook.llm.mixing import assign_cyclic_weights, mix_sources
from tidebook.llm.packing import pack_documents, compute_piece_checksums
from tidebook.llm.quality import co_train, featurize_documents, score_documents
from tidebook.llm.scratch import materialized
from tidebook.llm.settings import (
    FLAT_END_ID,
    PACKING_END_ID,
    PACKING_VOCABULARY,
    SOURCE_WEIGHTS,
    STORE_END_ID,
    STORE_VOCABULARY,
)
from tidebook.llm.substrings import remove_repeats
from tidebook.llm.token_store import read_token_store, write_token_store
from tidebook.llm.tokenizer import resolve_vocabulary_path
from tidebook.llm.top_k import quantize, top_inner_products
from tidebook.session import new_scratch_path


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on the labelled documents and return every document's probability of being good quality."""
    features_df = featurize_documents(read_corpus_table(spark, input_dir, "documents"))
    return score_documents(
        features_df,
        co_train(features_df, read_corpus_table(spark, input_dir, "labels")),
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export all documents to flat token files and count the tokens written for each, with and without the end token."""
    docs = read_corpus_table(spark, input_dir, "documents")
    output_dir = new_scratch_path(spark, "flat-tokens")
    write_flat_tokens(
        docs, output_dir, resolve_vocabulary_path(STORE_VOCABULARY), FLAT_END_ID
    )
    return count_flat_tokens(spark, output_dir, FLAT_END_ID).selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - 1 AS text_tokens",
        "doc_index",
        "start",
        "terminated",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return compute_piece_checksums(
        pack_documents(
            docs, resolve_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
        )
    )


def token_store_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents to a compressed token store, read them back, and return each one's offset and checksum."""
    docs = read_corpus_table(spark, input_dir, "documents")
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(
        docs, store_path, resolve_vocabulary_path(STORE_VOCABULARY), STORE_END_ID
    )
    return read_token_store(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    vectors = materialized(
        embeddings.select("vec_id", quantize(col("embedding"), 64).alias("vector"))
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, input_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return each document's removed word count and cleaned text hash."""
    cleaned = remove_repeats(read_corpus_table(spark, input_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def page_main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_corpus_table(spark, input_dir, "pages"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix sources by weight and return the number of words sampled from each document."""
    docs = read_corpus_table(spark, input_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the row retained from that group."""
    return find_duplicate_groups(read_corpus_table(spark, input_dir, "documents")).drop(
        "row_hash"
    )


def phrase_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return mine_collocations(read_corpus_table(spark, input_dir, "documents"))

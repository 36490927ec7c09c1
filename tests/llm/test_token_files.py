"""Tests for the compressed token store and the separator scan over flat token files."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from tidebook.llm.flat_files import count_flat_tokens, write_flat_tokens
from tidebook.llm.grammar import compress
from tidebook.llm.settings import FLAT_END_ID, STORE_VOCABULARY
from tidebook.llm.token_counts import count_document_tokens
from tidebook.llm.token_store import read_token_store, write_token_store
from tidebook.llm.tokenizer import resolve_vocabulary_path
from tidebook.session import overridden

PHRASES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1), st.integers(1, 40)
    ),
    min_size=1,
)


@settings(deadline=None)
@given(PHRASES, st.data())
def test_extract_decodes_any_range_of_a_shard(phrases, data):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = compress(np.array(ids, np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(start, stop).tolist() == ids[start:stop]
    assert grammar.extract(0, len(ids)).tolist() == ids


def test_compress_builds_nested_rules():
    grammar = compress(np.tile(np.arange(16, dtype=np.uint32), 1_000))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 200
    assert grammar.expansion_lengths.max() >= 16


@pytest.mark.parametrize("alphabet", [30_000, 70_000])
def test_compress_supports_symbol_ids_beyond_16_bits(alphabet):
    ids = np.tile(np.random.default_rng(0).permutation(alphabet * 2) % alphabet, 5)
    grammar = compress(ids)
    assert len(grammar.rules) > 0 and np.array_equal(grammar.extract(0, len(ids)), ids)


def test_token_store_reads_all_or_selected_documents(spark, tmp_path, many_partitions):
    rng, path = Random(6), str(tmp_path / "store")
    rows = [
        *((n * 37 % 101, generate_text(rng, n, vocabulary=9)) for n in range(101)),
        *make_edge_case_rows(),
    ]
    write_token_store(
        documents(spark, rows),
        path,
        resolve_vocabulary_path(STORE_VOCABULARY),
        2,
        shard_bytes=900,
    )

    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] or ""))
    encoded = [
        np.array([*encode_with_reference_tokenizer(STORE_VOCABULARY, text), 2], "<u4")
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, doc_id, len(ids), ids.tobytes())
        for start, (doc_id, _), ids in zip(starts, rows, encoded)
    ]
    columns = ("start", "doc_id", "n_tokens", "token_ids")
    assert collect_sorted_rows(read_token_store(spark, path), *columns) == expected
    assert collect_sorted_rows(
        read_token_store(spark, path, [3, 50, 777]), *columns
    ) == [r for r in expected if r[1] in (3, 50)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, []), path, resolve_vocabulary_path(STORE_VOCABULARY), 2
        )


@pytest.mark.parametrize(
    ("id_type", "block_tokens", "tail"), [("<u2", 7, 20), (">u4", 1_000, 0)]
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, many_partitions, id_type, block_tokens, tail
):
    lengths = [1, 1, 5, 7, 14, 100, 1, 2, 6, 33, 1]
    # A read misaligned by one byte would mistake two adjacent filler tokens for the separator.
    filler, separator = 0x0102, 0x0201
    ids = np.array(
        [token for n in lengths for token in [filler] * (n - 1) + [separator]]
        + [filler] * tail,
        id_type,
    )
    for shard_index, shard in enumerate(np.split(ids, [14, 14, 60, 61])):
        shard.tofile(tmp_path / f"shard {shard_index}%.bin")
    sizes = lengths + [tail] * bool(tail)
    assert collect_sorted_rows(
        count_document_tokens(spark, str(tmp_path), separator, id_type, block_tokens)
    ) == [
        (index, sum(sizes[:index]), size, index < len(lengths))
        for index, size in enumerate(sizes)
    ]


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(ValueError, match="cut.bin"):
        count_document_tokens(spark, str(tmp_path), 1)


def test_document_token_counts_are_independent_of_input_splits(
    spark, tmp_path, many_partitions
):
    # One text is longer than a scan block, and one edge-case row contains the literal end token.
    rows = [
        (0, "é " * 2_200_000),
        *((n * 7 % 50, "word " * n) for n in range(200)),
        *make_edge_case_rows(),
    ]
    documents(spark, rows, partitions=9).write.parquet(f"{tmp_path}/documents")
    vocab_path = resolve_vocabulary_path(STORE_VOCABULARY)
    output_dir = f"{tmp_path}/flat"
    with overridden(
        spark,
        {
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.files.maxRecordsPerFile": "20",
        },
    ):
        write_flat_tokens(
            spark.read.parquet(f"{tmp_path}/documents"),
            output_dir,
            vocab_path,
            FLAT_END_ID,
        )
    with overridden(spark, {"spark.sql.files.minPartitionNum": "3"}):
        token_counts = collect_sorted_rows(
            count_flat_tokens(spark, output_dir, FLAT_END_ID), "doc_id", "n_tokens"
        )
    tokenizer = Tokenizer.from_file(vocab_path)
    tokenizer.encode_special_tokens = True
    assert token_counts == sort_rows(
        (doc_id, len(tokenizer.encode(text or "")) + 1) for doc_id, text in rows
    )


def test_rejects_end_id_that_can_occur_in_encoded_text(spark, tmp_path):
    with pytest.raises(PythonException, match="end id 2"):
        write_flat_tokens(
            documents(spark, [(1, "#")]),
            f"{tmp_path}/flat",
            resolve_vocabulary_path(STORE_VOCABULARY),
            2,
        )

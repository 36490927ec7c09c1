from __future__ import annotations

from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    words_of,
)
from tidebook.llm.corpus import partition_texts
from tidebook.llm.inputs import read_corpus_table
from tidebook.llm.prefix_scan import prefix_scan
from tidebook.llm.settings import PACKING_VOCABULARY, STORE_VOCABULARY
from tidebook.llm.tokenizer import Encoder, resolve_vocabulary_path
from tidebook.llm.word_cache import WordCache
from tidebook.llm.words import split_words, window_fingerprints

FRAGMENTS = [
    *"ab.,!/'sZ1éÉ×ÿ ß\n\t\x00\x1c\x85\xa0́ ᠎  　Σ😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from([*FRAGMENTS, "x" * 31])).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
@example(EDGE_CASE_TEXTS, 1)
def test_window_fingerprints_match_iff_words_match(texts, width):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert words.joined(np.ones(len(words.starts), bool)).to_pylist() == [
        " ".join(doc) for doc in expected
    ]
    windows = [
        tuple(doc[start : start + width])
        for doc in expected
        for start in range(len(doc) - width + 1)
    ]
    fingerprints = window_fingerprints(words.fingerprints(), width)[
        words.window_starts(width)
    ].tolist()
    assert (
        len(set(zip(windows, fingerprints, strict=True)))
        == len(set(windows))
        == len(set(fingerprints))
    )


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, STORE_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    encoder = Encoder(spark, resolve_vocabulary_path(vocabulary))

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    @example(EDGE_CASE_TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        encoded = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert encoded == [
            [*encode_with_reference_tokenizer(vocabulary, text), 7] for text in texts
        ]

    assert_matches_reference()


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(st.binary(min_size=1, max_size=30), st.binary(max_size=45)),
        max_size=4,
    )
)
@example(
    [
        {b"a": b"1", b"a\0": b"2", b"x" * 23: b"y" * 39},
        {b"x" * 24: b"3", b"x" * 25: b"4", b"b": b"y" * 40},
    ]
)
def test_cache_slot_collisions_never_return_wrong_value(batches):
    cache, stored = WordCache(slots=5), {}
    for batch in batches:
        new_entries = {
            word: value for word, value in batch.items() if word not in stored
        }
        cache.store(
            pa.array(new_entries, pa.binary()),
            pa.array(new_entries.values(), pa.binary()),
        )
        stored |= new_entries
        hit_mask, values = cache.find(pa.array(stored, pa.binary()))
        assert values.to_pylist() == list(compress(stored.values(), hit_mask))


def test_encoder_uses_full_text_when_tokens_span_words(spark, tmp_path):
    path = str(tmp_path / "spanning.json")
    Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    ).save(path)
    assert Encoder(spark, path).encode(pa.array(["a a"]))[0].tolist() == [3]


def test_prefix_scan_accumulates_large_group_across_partitions(spark, many_partitions):
    amounts = {None: [n * 7 % 50 for n in range(300)], "small": [5, 2]}
    rows = [
        (key, position, amount)
        for key, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    df = create_df(spark, "name string, place int, amount long", rows)
    result_df = prefix_scan(
        df, ["name"], ["place"], {"total": "amount"}, {"peak": "amount"}
    )
    assert collect_sorted_rows(result_df, "name", "place", "total", "peak") == [
        (
            key,
            position,
            sum(values[:position]),
            [None, *accumulate(values, max)][position],
        )
        for key, values in amounts.items()
        for position in range(len(values))
    ]


def test_heavily_duplicated_rows_do_not_skew_blocks(spark):
    rows = [
        *((n, "own") for n in range(2_000)),
        *[(None, None)] * 3_001,
        *[(7, "again")] * 3_002,
    ]

    def count_rows(block: pa.Table) -> pa.Table:
        return pa.table({"n": [len(block)]})

    blocks = partition_texts(documents(spark, rows), block_bytes=16_000)
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            blocks.grouped.applyInArrow(count_rows, "n long")
        )
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 3 * len(rows) / blocks.count


def test_fingerprints_differ_for_crafted_multiplicative_hash_collision():
    assert (
        len(
            set(
                split_words(
                    pa.array(["jntxbqdvaaaaaaaa fbzubusc.dz4(swq"])
                ).fingerprints()
            )
        )
        == 2
    )


def test_columns_resolve_case_insensitively_and_missing_content_column_raises(
    spark, tmp_path
):
    create_df(spark, "DOC_ID int, Text string", [(1, "one")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, "page_id long, body string", [(1, "one")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted_rows(
        read_corpus_table(spark, str(tmp_path), "documents")
    ) == [(1, "one", None, None, None)]
    with pytest.raises(ValueError, match="lacks the columns html"):
        read_corpus_table(spark, str(tmp_path), "pages")

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from tidebook.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    compute_piece_checksums,
    place_items,
)
from tidebook.llm.settings import PACKING_VOCABULARY
from tidebook.llm.tokenizer import resolve_vocabulary_path


def run_packing(spark, rows, num_partitions=3, **options):
    return pack_documents(
        documents(spark, rows, num_partitions),
        resolve_vocabulary_path(PACKING_VOCABULARY),
        1,
        **options,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bins = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        candidate_bins = [
            items
            for items in bins
            if sum(lengths[n] for n in items) + lengths[item] <= 20
        ]
        if candidate_bins:
            candidate_bins[0].append(item)
        else:
            bins.append([item])
    assert first_fit_decreasing(lengths, 20) == bins


def test_splits_items_only_to_reduce_sequence_count():
    assert [
        placement.length for placement in place_items([6, 6], 10, max_padding=1)
    ] == [6, 6]
    placements = place_items([6, 6, 6, 9], 10, max_padding=1)
    assert placements == [
        (0, 3, 0, 9),
        (1, 0, 0, 6),
        (1, 1, 0, 4),
        (2, 1, 4, 2),
        (2, 2, 0, 6),
    ]


def test_packs_every_token_exactly_once_with_little_padding(spark):
    rng = Random(5)
    rows = [
        *enumerate(generate_text(rng, rng.randint(1, 150)) for _ in range(300)),
        *make_edge_case_rows(),
    ]
    sequences = run_packing(
        spark, rows, sequence_length=256, pad_id=9, max_padding=8, group_bytes=80_000
    ).collect()
    token_counts = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            indexed_tokens = enumerate(token_ids[piece.offset : offset], piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *indexed_token)
                for indexed_token in indexed_tokens
            )
        assert offset == sequence.n_tokens <= 256
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (256 - offset)
        )

    tokenized_docs = [
        (doc_id, [*encode_with_reference_tokenizer(PACKING_VOCABULARY, text), 1])
        for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in tokenized_docs
        for indexed_token in enumerate(token_ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert token_counts.total() > 0.985 * 256 * len(sequences)


def test_checksums_match_token_ids_of_each_piece(spark):
    texts = {1: "a b c d e", 2: None}
    token_ids = {
        doc_id: np.array(
            [*encode_with_reference_tokenizer(PACKING_VOCABULARY, text), 1], "<u4"
        )
        for doc_id, text in texts.items()
    }
    pieces = compute_piece_checksums(
        run_packing(spark, texts.items(), sequence_length=4)
    )
    assert collect_sorted_rows(pieces) == [
        (1, 0, 4, zlib.crc32(token_ids[1][:4]), 6, 0, 0),
        (1, 4, 2, zlib.crc32(token_ids[1][4:]), 6, 1, 0),
        (2, 0, 1, zlib.crc32(token_ids[2]), 1, 1, 2),
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(n, "same length") for n in range(40)]
    single_partition, multi_partition = (
        collect_sorted_rows(
            compute_piece_checksums(
                run_packing(spark, rows, n, sequence_length=9, group_bytes=900)
            )
        )
        for n in (1, 4)
    )
    assert single_partition == multi_partition

"""Remove duplicate passages using seed-and-extend matching.

Winnowing selects an *anchor* in every window of the threshold length: the word n-gram with the
smallest fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting", 2003). Identical windows select the same anchor, so joining on anchors finds every duplicate.

Each occurrence of a repeated anchor is a *seed*, which is shuffled together with its left and right context.
Seeds with the same anchor are extended pairwise in both directions. Matches that reach the threshold length
are shuffled back to their documents and merged into maximal duplicate spans.

High-frequency anchors would produce too many pairs, so their seeds are first expanded to full windows
and matched by equality instead. Windows duplicated within a block are resolved locally, before the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.llm.arrays import from_binary, find_run_offsets, sum_segments
from tidebook.llm.corpus import BLOCK_BYTES, partition_texts
from tidebook.llm.exchange import (
    CorpusCounts,
    pack,
    build_message_schema,
    unpack_field,
    with_corpus_counts,
)
from tidebook.llm.words import Words, split_words, mix_hashes, window_fingerprints

_SEED_SCHEMA = build_message_schema(
    "anchor", "place", "room", "flanks", "window", "window_start", "first", "last"
)
_MATCH_SCHEMA = build_message_schema("first", "last")
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start: long, end: long>>"


class WinnowedBlock(NamedTuple):
    """The anchors selected for a block of texts. `places` holds their word offsets from the start of the block."""

    words: Words
    word_fingerprints: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    # Window start positions in order, and the number of consecutive windows that selected each anchor.
    window_starts: np.ndarray
    windows_per_anchor: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 20,
    max_paired: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed`, `text` and `repeats` per input row.

    A word is removed if it is part of `min_words` consecutive words that also occur at another position in the
    input, even in the same document, so every occurrence is removed. `text` is the remaining words joined by
    single spaces. `repeats` lists the maximal removed spans as word ranges from `start` to `end` (exclusive).

    Null text is treated as empty. Rows with a null or duplicate id are separate documents, so duplicate rows
    match each other. Very long texts are not split. Other columns are ignored, and empty input returns no rows.

    Anchors are `anchor_words` long and are extended pairwise if they occur at most `max_paired` times; neither
    setting affects the result. Anchors and windows are compared by 64-bit fingerprints, single words by 32-bit ones.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("Repeats and anchors need at least one word.")
    anchor_words = min(anchor_words, min_words)
    blocks = partition_texts(docs, block_bytes)
    num_buckets = np.uint64((blocks.count + 1) // 2)

    def extract_anchors(block: pa.Table) -> np.ndarray:
        return winnow(split_words(block["text"]), min_words, anchor_words).anchors

    def emit_seeds(block: pa.Table, corpus_counts: CorpusCounts) -> pa.Table:
        block_id = block["block"][0].as_py()
        winnowed = winnow(
            split_words(_sort_deterministically(block)["text"]), min_words, anchor_words
        )
        counts = corpus_counts.of(winnowed.anchors)
        seeds = _build_seeds(
            winnowed, (counts > 1) & (counts <= max_paired), min_words, anchor_words
        )

        starts = winnowed.window_starts[
            np.repeat(counts > max_paired, winnowed.windows_per_anchor)
        ]
        window_hashes = window_fingerprints(winnowed.word_fingerprints, min_words)[
            starts
        ]
        is_local_duplicate, unique_indices = _repeated(window_hashes)
        span_starts, span_ends = _merge_windows(starts[is_local_duplicate], min_words)
        window_hashes = window_hashes[unique_indices]
        starts = starts[unique_indices].astype(np.uint32)
        messages = [
            pack(block_id, seeds["anchor"] % num_buckets, **seeds),
            pack(
                block_id,
                window_hashes % num_buckets,
                window=window_hashes,
                window_start=starts,
            ),
            pack(
                block_id,
                np.full(len(span_starts), block_id % num_buckets),
                first=span_starts,
                last=span_ends,
            ),
        ]
        return pa.concat_tables(messages, promote_options="default")

    def find_matches(messages: pa.Table) -> pa.Table:
        starts, block_ids = unpack_field(messages, "window_start", np.uint32)
        is_duplicate = _repeated(from_binary(messages["window"], np.uint64)[0])[0]
        resolved_starts, resolved_block_ids = unpack_field(messages, "first", np.uint32)
        matches = [
            _extend_seeds(messages, min_words, anchor_words),
            (
                block_ids[is_duplicate],
                starts[is_duplicate],
                starts[is_duplicate] + min_words,
            ),
            (
                resolved_block_ids,
                resolved_starts,
                from_binary(messages["last"], np.uint32)[0],
            ),
        ]
        targets, span_starts, span_ends = (
            np.concatenate(parts).astype(np.uint32) for parts in zip(*matches)
        )
        return pack(
            messages["target"][0].as_py(), targets, first=span_starts, last=span_ends
        )

    seeds_df = with_corpus_counts(blocks, extract_anchors, emit_seeds, _SEED_SCHEMA)
    matches_df = seeds_df.groupBy("target").applyInArrow(find_matches, _MATCH_SCHEMA)
    return blocks.grouped.cogroup(matches_df.groupBy("target")).applyInArrow(
        _remove_matched_spans, _RESULT_SCHEMA
    )


def winnow(words: Words, min_words: int, anchor_words: int) -> WinnowedBlock:
    """Select each window's anchor: the n-gram of `anchor_words` words with the smallest hash, leftmost on ties."""
    word_fingerprints = words.fingerprints()
    ngram_hashes = window_fingerprints(word_fingerprints, anchor_words)
    position_mask = np.uint64(0xFFFFFFFF)
    rolling_min = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    window_starts = words.window_starts(min_words)
    window_minima = rolling_min[window_starts]
    run_offsets = find_run_offsets(window_minima)
    positions = (window_minima[run_offsets[:-1]] & position_mask).astype(np.int64)
    # Rehash the minima: their leading bits are biased low, which would skew data toward the first buckets.
    return WinnowedBlock(
        words,
        word_fingerprints,
        mix_hashes(ngram_hashes[positions]),
        positions,
        window_starts,
        np.diff(run_offsets),
    )


def _sort_deterministically(block: pa.Table) -> pa.Table:
    """Sort the block so that word positions are stable across passes and retries, regardless of input row order."""
    return block.sort_by([("row_hash", "ascending"), ("doc_id", "ascending")])


def _build_seeds(
    winnowed: WinnowedBlock, anchor_mask: np.ndarray, min_words: int, anchor_words: int
) -> dict[str, np.ndarray]:
    """Build seeds for the selected anchors. `flanks` holds the left and right context word hashes, nearest first.

    `room` is the number of context words on each side that fall within the seed's own document.
    """
    context_size = min_words - anchor_words
    positions = winnowed.places[anchor_mask]
    doc_offsets = winnowed.words.bounds
    next_doc = np.searchsorted(doc_offsets, positions, "right")
    context_lengths = np.column_stack(
        [
            positions - doc_offsets[next_doc - 1],
            doc_offsets[next_doc] - positions - anchor_words,
        ]
    )
    context_offsets = np.concatenate(
        [-1 - np.arange(context_size), anchor_words + np.arange(context_size)]
    )
    return {
        "anchor": winnowed.anchors[anchor_mask],
        "place": positions.astype(np.uint32),
        "room": np.minimum(context_lengths, context_size).astype(np.uint16),
        "flanks": winnowed.word_fingerprints.astype(np.uint32).take(
            positions[:, None] + context_offsets, mode="clip"
        ),
    }


def _extend_seeds(
    messages: pa.Table, min_words: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Extend each anchor's seeds pairwise. Return the block id, start and end of matches of at least `min_words`."""
    context_size = min_words - anchor_words
    anchors, block_ids = unpack_field(messages, "anchor", np.uint64)
    positions = from_binary(messages["place"], np.uint32)[0]
    context_lengths = from_binary(messages["room"], np.uint16)[0].reshape(
        len(anchors), 2
    )
    context_hashes = from_binary(messages["flanks"], np.uint32)[0].reshape(
        len(anchors), 2, context_size
    )

    order = np.argsort(anchors)
    run_offsets = find_run_offsets(anchors[order])
    remaining_in_run = (
        np.repeat(run_offsets[1:], np.diff(run_offsets)) - np.arange(len(order)) - 1
    )
    max_extension = np.full((len(order), 2), -1)
    for gap in range(1, remaining_in_run.max(initial=0) + 1):
        pair_indices = np.flatnonzero(remaining_in_run >= gap)
        seeds_a = order[pair_indices]
        seeds_b = order[pair_indices + gap]
        is_mismatch = np.ones((len(pair_indices), 2, context_size + 1), bool)
        is_mismatch[:, :, :context_size] = (
            context_hashes[seeds_a] != context_hashes[seeds_b]
        )
        extension = np.minimum(
            is_mismatch.argmax(axis=2),
            np.minimum(context_lengths[seeds_a], context_lengths[seeds_b]),
        )
        meets_threshold = extension.sum(axis=1) >= context_size
        for seeds in (seeds_a[meets_threshold], seeds_b[meets_threshold]):
            max_extension[seeds] = np.maximum(
                max_extension[seeds], extension[meets_threshold]
            )
    is_matched = max_extension[:, 0] >= 0
    positions, (left, right) = positions[is_matched], max_extension[is_matched].T
    return block_ids[is_matched], positions - left, positions + anchor_words + right


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated values and the index of the first occurrence of each distinct value."""
    _, unique_indices, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1, unique_indices


def _merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows with consecutive `starts` into spans, and return the spans' start and end positions."""
    run_offsets = find_run_offsets(starts - np.arange(len(starts)))
    return starts[run_offsets[:-1]].astype(np.uint32), (
        starts[run_offsets[1:] - 1] + width
    ).astype(np.uint32)


def _remove_matched_spans(block: pa.Table, matches: pa.Table) -> pa.Table:
    block = _sort_deterministically(block)
    words = split_words(block["text"])
    start_counts, end_counts = (
        np.bincount(
            from_binary(matches[name], np.uint32)[0], minlength=len(words.starts) + 1
        )
        for name in ("first", "last")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    boundaries = np.union1d(find_run_offsets(is_removed), words.bounds)
    is_repeat = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_repeat]
    ends = boundaries[1:][is_repeat]
    doc_starts = words.bounds[np.searchsorted(words.bounds, starts, "right") - 1]
    repeats = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.per_text,
            "n_removed": sum_segments(is_removed, words.bounds),
            "text": words.joined(~is_removed),
            "repeats": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), repeats
            ),
        }
    )

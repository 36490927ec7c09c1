"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are tokenized, split into pieces no longer than a sequence, and randomly partitioned into groups of
bounded size. Each group is a representative sample of the piece lengths, so packing groups independently is
about as efficient as packing all pieces together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, xxhash64

from tidebook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    ranges,
    find_run_offsets,
    sum_segments,
    iter_text_chunks,
    to_binary,
)
from tidebook.llm.corpus import (
    estimate_corpus_bytes,
    compute_num_partitions,
    select_texts,
)
from tidebook.llm.tokenizer import Encoder
from tidebook.llm.words import mix_hashes

_PIECE_SCHEMA = (
    "group long, draw long, doc_id long, start long, doc_tokens long, ids binary"
)
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Placement(NamedTuple):
    """A slice of an item appended to a bin: `length` token ids starting at item offset `skipped`."""

    bin: int
    item: int
    skipped: int
    length: int


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def take(self, length: int) -> int:
        """Allocate `length` in the first bin with enough capacity, and return that bin's index."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        bin_index = node - self._first_leaf
        remaining[node] -= length
        while (node := node // 2) and remaining[node] != (
            child_max := max(remaining[2 * node], remaining[2 * node + 1])
        ):
            remaining[node] = child_max
        return bin_index


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, longest first, to the first bin that fits, and return the item indices in each bin."""
    tree = CapacityTree(len(lengths), capacity)
    bins = {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bins.setdefault(tree.take(lengths[item]), []).append(item)
    return list(bins.values())


def place_items(
    lengths: Sequence[int], capacity: int, max_padding: int
) -> list[Placement]:
    """Pack items with first-fit decreasing, and return placements ordered by bin and position within the bin.

    Bins with more than `max_padding` free space are concatenated and re-split if that saves a bin.
    """
    bins = first_fit_decreasing(lengths, capacity)
    free_space = [capacity - sum(lengths[item] for item in items) for items in bins]
    items_to_repack = []
    if sum(free for free in free_space if free > max_padding) >= capacity:
        items_to_repack = [
            item
            for items, free in zip(bins, free_space)
            if free > max_padding
            for item in items
        ]
        bins = [items for items, free in zip(bins, free_space) if free <= max_padding]

    placements = [
        Placement(bin_index, item, 0, lengths[item])
        for bin_index, items in enumerate(bins)
        for item in items
    ]
    position = len(bins) * capacity
    for item in items_to_repack:
        bin_index, used = divmod(position, capacity)
        head_length = min(lengths[item], capacity - used)
        placements.append(Placement(bin_index, item, 0, head_length))
        if head_length < lengths[item]:
            placements.append(
                Placement(bin_index + 1, item, head_length, lengths[item] - head_length)
            )
        position += lengths[item]
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    max_padding: int = 64,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    A document is encoded as its token ids followed by `end_id`, and each token belongs to exactly one piece.
    A piece has its document's `doc_id` and `doc_tokens`, its `start` in the document, its `length`, and its
    `offset` in the sequence. `token_ids` are little-endian 32-bit integers, padded to `sequence_length` with
    `pad_id` unless `n_tokens` is a power of two. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just `end_id`. Rows with a null or duplicate id are packed normally, and
    duplicate rows are spread across groups. A very long text spans several sequences. Other columns
    are ignored, and empty input produces no sequences.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    shuffle_dtype = np.min_scalar_type(max(encoder.largest_id, end_id))
    num_groups = compute_num_partitions(estimate_corpus_bytes(docs), group_bytes)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in iter_text_chunks(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            doc_tokens = np.diff(bounds)
            pieces_per_doc = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), pieces_per_doc)
            starts = (
                ranges(np.zeros_like(pieces_per_doc), pieces_per_doc) * sequence_length
            )
            draws = mix_hashes(
                _rehash_duplicate_draws(batch["draw"], seen_counts)[doc_indices]
                + starts.astype(np.uint64)
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "group": draws % num_groups,
                    "draw": draws,
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary(
                        ids.astype(shuffle_dtype),
                        np.append(bounds[doc_indices] + starts, len(ids)),
                    ),
                }
            )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        ids, bounds = from_binary(group["ids"], shuffle_dtype)
        placements = place_items(np.diff(bounds).tolist(), sequence_length, max_padding)
        return _build_sequences(group, ids, bounds, placements, sequence_length, pad_id)

    texts = select_texts(docs).select(
        "doc_id", "text", xxhash64("row_hash", lit(seed)).alias("draw")
    )
    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def compute_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Return one row per piece from `pack_documents`, with a CRC32 of its token ids as stored in the sequence."""
    return sequences.select("sequence_id", "token_ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(token_ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _rehash_duplicate_draws(draws: pa.Array, seen_counts: Counter) -> np.ndarray:
    """Salt each hash with its occurrence index, so duplicate rows within a task get distinct random values."""
    salts = []
    for draw in draws.to_pylist():
        salts.append(seen_counts[draw])
        seen_counts[draw] += 1
    return mix_hashes(draws.to_numpy().view(np.uint64) + np.array(salts, np.uint64))


def _build_sequences(
    group: pa.Table,
    ids: np.ndarray,
    bounds: np.ndarray,
    placements: list[Placement],
    capacity: int,
    pad_id: int,
) -> pa.Table:
    bins, items, item_offsets, lengths = np.array(placements, np.int64).T
    bin_bounds = find_run_offsets(bins)
    n_tokens = sum_segments(lengths, bin_bounds)
    offsets = lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(n_tokens)[bins]
    padded_bounds = lengths_to_offsets(
        np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
    )

    token_ids = np.full(padded_bounds[-1], pad_id, "<u4")
    for target, source, length in zip(
        padded_bounds[bins] + offsets, bounds[items] + item_offsets, lengths
    ):
        token_ids[target : target + length] = ids[source : source + length]

    metadata = (
        group.select(["doc_id", "start", "doc_tokens"])
        .take(items)
        .combine_chunks()
        .to_batches()[0]
    )
    pieces = pa.StructArray.from_arrays(
        [
            metadata["doc_id"],
            pc.add(metadata["start"], pa.array(item_offsets)),
            lengths,
            metadata["doc_tokens"],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.table(
        {
            "sequence_id": (group["group"][0].as_py() << 32) + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "token_ids": to_binary(token_ids, padded_bounds),
            "pieces": pa.ListArray.from_arrays(bin_bounds, pieces),
        }
    )

"""Shuffle billions of small entries as packed arrays, and use this to count fingerprints.

One Spark row per word would be several times larger than the corpus itself. Instead, each row is a
*message* containing all entries sent from one `origin` group to one `target` group, with one binary value per field.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidebook.llm.arrays import (
    from_binary,
    find_run_offsets,
    sort_with_indices,
    sum_segments,
    to_binary,
)
from tidebook.llm.corpus import TextBlocks

_MAX_COUNT = np.iinfo(np.uint32).max


def build_message_schema(*fields: str) -> str:
    return ", ".join(
        ["target int", "origin int", *(f"{name} binary" for name in fields)]
    )


def pack(origin: int, targets: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack entries into one message per target, routing entry `i` of every field to `targets[i]`."""
    targets, order = sort_with_indices(targets)
    offsets = find_run_offsets(targets)
    unique_targets = targets[offsets[:-1]].astype(np.int32)
    payloads = {
        name: to_binary(values[order], offsets) for name, values in fields.items()
    }
    return pa.table(
        {
            "target": unique_targets,
            "origin": np.full_like(unique_targets, origin),
            **payloads,
        }
    )


def unpack_field(
    messages: pa.Table, field: str, dtype: npt.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `field` from all messages, returning its values and the origin of each value."""
    values, offsets = from_binary(messages[field], dtype)
    return values, np.repeat(messages["origin"].to_numpy(), np.diff(offsets))


class WeightedFingerprints(NamedTuple):
    """Fingerprints weighted by their number of occurrences."""

    fingerprints: np.ndarray
    weights: np.ndarray


class CorpusCounts(NamedTuple):
    """Corpus-wide occurrence counts for the fingerprints in one block.

    Fingerprints are counted by prefix: the bucket bits plus the next 32 bits. Counts are therefore never
    underestimated, rarely overestimated, and consistent across blocks.
    """

    repeated: np.ndarray
    counts: np.ndarray
    dropped_bits: np.uint64

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        indices = pc.index_in(
            fingerprints >> self.dropped_bits, pa.array(self.repeated)
        )
        return np.append(self.counts, np.uint32(1))[
            pc.fill_null(indices, -1).to_numpy()
        ]


def with_corpus_counts(
    blocks: TextBlocks,
    extract_fingerprints: Callable[[pa.Table], np.ndarray | WeightedFingerprints],
    process_block: Callable[[pa.Table, CorpusCounts], pa.Table],
    schema: str,
    min_count: int = 2,
) -> DataFrame:
    """Count fingerprints across all blocks, then call `process_block` on each block with its fingerprints' counts.

    Counts are pre-aggregated per block, so even a hot key sends at most one entry per block to its bucket.
    Only counts of at least `min_count` are sent back to the blocks; all others default to 1.
    """
    bucket_bits = max((blocks.count - 1).bit_length() - 1, 0)
    dropped_bits = np.uint64(32 - bucket_bits)

    def count_block(block: pa.Table) -> pa.Table:
        keys, counts = _count_fingerprints(extract_fingerprints(block), dropped_bits)
        return pack(
            block["block"][0].as_py(),
            keys >> np.uint64(32),
            key=keys.astype(np.uint32),
            n=counts,
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        keys, origins = unpack_field(messages, "key", np.uint32)
        keys, order = sort_with_indices(keys)
        run_offsets = find_run_offsets(keys)
        totals = sum_segments(
            from_binary(messages["n"], np.uint32)[0][order], run_offsets
        )
        totals = np.repeat(
            np.minimum(totals, _MAX_COUNT).astype(np.uint32), np.diff(run_offsets)
        )
        frequent_indices = np.flatnonzero(totals >= min_count)
        fields = {
            "key": keys[frequent_indices].astype(np.uint32),
            "n": totals[frequent_indices],
        }
        return pack(
            messages["target"][0].as_py(), origins[order[frequent_indices]], **fields
        )

    def apply_counts(block: pa.Table, messages: pa.Table) -> pa.Table:
        keys, buckets = unpack_field(messages, "key", np.uint32)
        frequent_prefixes = buckets.astype(np.uint64) << np.uint64(32) | keys
        return process_block(
            block,
            CorpusCounts(
                frequent_prefixes,
                from_binary(messages["n"], np.uint32)[0],
                dropped_bits,
            ),
        )

    partial_counts = blocks.grouped.applyInArrow(
        count_block, build_message_schema("key", "n")
    )
    global_counts = partial_counts.groupBy("target").applyInArrow(
        merge_counts, build_message_schema("key", "n")
    )
    return blocks.grouped.cogroup(global_counts.groupBy("target")).applyInArrow(
        apply_counts, schema
    )


def _count_fingerprints(
    fingerprints: np.ndarray | WeightedFingerprints, dropped_bits: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fingerprint prefixes in one block and their counts."""
    if isinstance(fingerprints, WeightedFingerprints):
        keys, order = sort_with_indices(fingerprints.fingerprints >> dropped_bits)
        run_offsets = find_run_offsets(keys)
        counts = np.minimum(
            sum_segments(fingerprints.weights[order], run_offsets), _MAX_COUNT
        )
    else:
        keys = np.sort(fingerprints >> dropped_bits)
        run_offsets = find_run_offsets(keys)
        counts = np.diff(run_offsets)
    return keys[run_offsets[:-1]].view(np.uint64), counts.astype(np.uint32)

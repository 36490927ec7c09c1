"""A fixed-size key-value cache for short byte strings, with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidebook.llm.arrays import from_binary, to_binary
from tidebook.llm.words import mix_hashes

# A slot stores a word and its value, each zero-padded with its length in the last byte.
_WORD_BYTES, _VALUE_BYTES = 24, 40
_TOO_LONG_SENTINEL = 255


class WordCache:
    """A direct-mapped cache. A collision evicts the existing entry, and lookups compare the full key."""

    def __init__(self, slots: int = 1_500_000):
        self._slots = np.zeros((slots, _WORD_BYTES + _VALUE_BYTES), np.uint8)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache hit mask and the values of the hits. Each word must be non-empty."""
        keys = _pad_to_width(words, _WORD_BYTES).view(np.uint64)
        entries = self._slots.take(self._slot_numbers(keys), axis=0)
        key_diff = entries.view(np.uint64)[:, :3] ^ keys
        is_hit = (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) == 0
        value_starts = np.arange(len(entries)) * entries.shape[1] + _WORD_BYTES
        offsets = np.append(
            np.column_stack([value_starts, value_starts + entries[:, -1]]), entries.size
        )
        return is_hit, to_binary(entries.ravel(), offsets).take(
            2 * np.flatnonzero(is_hit)
        )

    def store(self, words: pa.Array, values: pa.Array) -> None:
        """Cache each word and its value, skipping entries where either is too long for a slot."""
        keys = _pad_to_width(words, _WORD_BYTES)
        entries = np.hstack([keys, _pad_to_width(values, _VALUE_BYTES)])
        fits = (keys[:, -1] != _TOO_LONG_SENTINEL) & (
            entries[:, -1] != _TOO_LONG_SENTINEL
        )
        slot_dtype = f"V{entries.shape[1]}"
        self._slots.view(slot_dtype)[self._slot_numbers(keys.view(np.uint64))[fits]] = (
            entries.view(slot_dtype)[fits]
        )

    def _slot_numbers(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix_hashes(
            mix_hashes(mix_hashes(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
        )
        return (hashes % np.uint64(len(self._slots))).view(np.int64)


def _pad_to_width(values: pa.Array, width: int) -> np.ndarray:
    data, offsets = from_binary(values)
    lengths = np.minimum(np.diff(offsets), width)
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        offsets[:-1]
    ]
    padded *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    padded[:, -1] = np.where(lengths < width, lengths, _TOO_LONG_SENTINEL)
    return padded

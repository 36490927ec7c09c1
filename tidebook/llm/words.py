"""Vectorized whitespace tokenization and 64-bit word fingerprints for batches of texts."""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidebook.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    from_binary,
    ranges,
    to_binary,
)

_SEED = 0x2545F4914F6CDD1D


class Words(NamedTuple):
    """Tokenized texts, with words indexed across the batch. Word `i` is `data[starts[i]:ends[i]]`, and text `t`
    contains the words from `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Tokenize the texts concatenated in `data`. Each text must end in whitespace."""
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows_per_text(self, width: int) -> np.ndarray:
        return np.maximum(self.per_text - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every `width`-word window that fits within a single text."""
        return ranges(self.bounds[:-1], self.windows_per_text(width))

    def fingerprints(self) -> np.ndarray:
        """Return a hash over all bytes of each word. Each distinct word is hashed once."""
        encoded = self._spelt(np.arange(len(self.starts))).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest,
            encoded.dictionary.to_numpy(zero_copy_only=False),
            repeat(_SEED),
        )
        return np.fromiter(hashes, np.uint64, len(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `mask`, joined with single spaces."""
        texts = pa.LargeListArray.from_arrays(
            lengths_to_offsets(mask)[self.bounds], self._spelt(np.flatnonzero(mask))
        )
        return pc.binary_join(texts, b" ").view(pa.string())

    def runs(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of consecutive words as bytes, joined with single spaces."""
        spans = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self._spelt(ranges(start_indices, lengths))
        )
        return pc.binary_join(spans, b" ")

    def _spelt(self, word_indices: np.ndarray) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary(self.data, offsets).take(2 * word_indices)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: ArrowColumn) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    return Words.of(
        *from_binary(pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" "))
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    result = hashes * np.uint64(0x9E3779B97F4A7C15)
    result ^= result >> np.uint64(29)
    return result


def window_fingerprints(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint every sliding window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        fingerprints = mix_hashes(fingerprints[:-step]) + fingerprints[step:]
        current_width += step
        # The halves may overlap, so add the width to keep `a b c` from colliding with `a b b c`.
        fingerprints += np.uint64(current_width)
    return fingerprints

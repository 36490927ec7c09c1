"""Two feature views of a document with disjoint inputs: text content and metadata."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, floor, greatest, lit, log2, pmod

from tidebook.llm.arrays import (
    ArrowColumn,
    iter_chunk_slices,
    from_binary,
    find_run_offsets,
    sum_segments,
    to_binary,
)
from tidebook.llm.corpus import document_text
from tidebook.llm.words import Words, split_words, window_fingerprints

METADATA_HASH_BUCKETS = 192
# Bucket counts for the hashed features at the end of the content view: byte bigrams, then words.
PAIR_SLOTS, WORD_SLOTS = 128, 96

_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    bytes(range(0x80, 0x100)),
    b".,;:?'\"()-",
    b"!#$%&*+<=>@[\\]^_`{|}~",
    *(char.encode() for char in string.punctuation),
]


def content_view() -> Column:
    """Return the `content_features` of the full `text`, quantized to one byte per feature."""

    def encode_features(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [content_features(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        return to_binary(
            np.rint(255 * features).astype(np.uint8), np.arange(len(features) + 1)
        )

    return arrow_udf(encode_features, "binary")(document_text())


def content_matrix(views: ArrowColumn) -> np.ndarray:
    """Decode `content_view` values into a feature matrix with one row per value."""
    return from_binary(views)[0].reshape(len(views), -1) / np.float32(255)


def metadata_view() -> Column:
    """Return hash bucket indices for a document's `source`, `lang` and reported `n_chars`. The text is not used."""
    length_bin = floor(2 * log2(greatest("n_chars", lit(1))))
    features = {
        "source": F.col("source"),
        "language": F.col("lang"),
        "length": length_bin,
    }
    return array(
        *(
            pmod(F.hash(lit(name), col), lit(METADATA_HASH_BUCKETS))
            for name, col in features.items()
        )
    )


def content_features(texts: pa.Array) -> np.ndarray:
    """Extract per-text features: byte classes, word lengths, repetition, line density, hashed bigrams and words.

    Every feature is the square root of a ratio, so it lies in [0, 1] regardless of text length.
    """
    data, offsets = from_binary(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    histograms = _histograms(data, offsets, 256)
    ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]

    words = split_words(texts)
    lengths = words.ends - words.starts
    fingerprints = words.fingerprints()
    n_words = np.maximum(words.per_text, 1)
    repeats_previous = np.append(False, fingerprints[1:] == fingerprints[:-1])
    repeats_previous[words.bounds[words.bounds < len(repeats_previous)]] = False
    for word_mask in (
        lengths == 1,
        lengths <= 3,
        lengths > 10,
        lengths > 25,
        repeats_previous,
    ):
        ratios.append(sum_segments(word_mask, words.bounds) / n_words)
    ratios += [_repeated_ngram_ratio(words, fingerprints, width) for width in (1, 3)]
    ratios.append(np.minimum((histograms[:, ord("\n")] + 1) / n_words, 1))

    ratios.append(
        _histograms(_hash_byte_bigrams(data, offsets), offsets, PAIR_SLOTS)
        / n_bytes[:, None]
    )
    word_buckets = (fingerprints % np.uint64(WORD_SLOTS)).astype(np.uint8)
    ratios.append(
        _histograms(word_buckets, words.bounds, WORD_SLOTS) / n_words[:, None]
    )
    return np.sqrt(np.column_stack(ratios), dtype=np.float32)


def _histograms(values: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    return np.array(
        [
            np.bincount(values[start:end], minlength=n_bins)
            for start, end in pairwise(offsets)
        ]
    )


def _hash_byte_bigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a hash bucket for each byte paired with the previous byte in the same text."""
    prev_bytes = np.roll(data, 1).astype(np.uint16)
    prev_bytes[offsets[offsets < len(data)]] = ord("\n")
    return (prev_bytes * np.uint16(0x9E37) + data * np.uint16(0x6A09)) // np.uint16(
        (1 << 16) // PAIR_SLOTS
    )


def _repeated_ngram_ratio(
    words: Words, fingerprints: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's `width`-word n-grams that duplicate an earlier one in that text."""
    ngram_counts = words.windows_per_text(width)
    text_indices = np.repeat(
        np.arange(len(ngram_counts), dtype=np.uint64), ngram_counts
    )
    ngram_hashes = window_fingerprints(fingerprints, width)[words.window_starts(width)]
    keys = np.sort(text_indices << np.uint64(40) | ngram_hashes >> np.uint64(24))
    distinct_counts = np.bincount(
        text_indices[find_run_offsets(keys)[:-1]].view(np.int64),
        minlength=len(ngram_counts),
    )
    return (ngram_counts - distinct_counts) / np.maximum(ngram_counts, 1)

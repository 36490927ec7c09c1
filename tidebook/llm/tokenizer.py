"""Tokenize texts with a pretrained vocabulary from the `tokenizers` library."""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tidebook.llm.arrays import ArrowColumn, lengths_to_offsets, from_binary, to_binary
from tidebook.llm.word_cache import WordCache
from tidebook.llm.words import is_space

_TEXTS_PER_CALL = 32

# The pre-tokenizer split pattern and normalizers used by BPE vocabularies with an end-of-word suffix.
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Matches UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_PLAIN_WORD_PATTERN = r"\A ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+\z"
# Matches special tokens that `_find_word_boundaries` never splits and that cannot occur within a plain word.
_UNSPLIT_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|]*>")

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer with a per-word cache. Produces the same ids as the library with `add_special_tokens=False`.

    The vocabulary file is read on the driver and broadcast, so executors do not need access to it. If tokens
    can cross word boundaries, whole texts are encoded instead of words. With `literal_specials`, special
    token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, literal_specials: bool = False):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._literal_specials = literal_specials
        self._by_word = _encodes_words_independently(json.loads(definition))
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: ArrowColumn, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        state = self._worker_state.value
        if "vocabulary" not in state:
            state["vocabulary"] = _WorkerTokenizer(
                state["definition"], self._literal_specials
            )
        tokenize = (
            state["vocabulary"].ids_of_words
            if self._by_word
            else state["vocabulary"].ids_of_texts
        )

        data, text_offsets = from_binary(texts)
        split_offsets = (
            _find_word_boundaries(data, text_offsets) if self._by_word else text_offsets
        )
        words = to_binary(data, split_offsets).dictionary_encode()
        ids, word_offsets = from_binary(
            tokenize(words.dictionary).take(words.indices), np.uint32
        )
        token_offsets = word_offsets[np.searchsorted(split_offsets, text_offsets)]
        if end_id is None:
            return ids, token_offsets
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )


class _WorkerTokenizer:
    """Per-worker tokenizer. Takes UTF-8 texts and returns each text's token ids as packed 32-bit integers."""

    def __init__(self, definition: str, literal_specials: bool):
        # Disable the library's parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.pre_tokenizer = CharDelimiterSplit(_BYTE_SYMBOLS[ord("\n")])
        self._cache = WordCache()

    def ids_of_texts(self, texts: pa.Array) -> pa.Array:
        return to_binary(
            *_encode_with_library(
                self._tokenizer,
                [text.decode(errors="replace") for text in texts.tolist()],
            )
        )

    def ids_of_words(self, words: pa.Array) -> pa.Array:
        is_cached, cached_ids = self._cache.find(words)
        uncached = words.filter(~is_cached)
        is_plain = pc.match_substring_regex(uncached, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        new_ids = _interleave_by_mask(
            is_plain,
            self._ids_of_plain(uncached.filter(is_plain)),
            self.ids_of_texts(uncached.filter(~is_plain)),
        )
        self._cache.store(uncached, new_ids)
        return _interleave_by_mask(is_cached, cached_ids, new_ids)

    def _ids_of_plain(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words with BPE merges alone, skipping pre-tokenization, the library's main cost."""
        lines = from_binary(pc.binary_join_element_wise(words, b"", b"\n"))[0].tobytes()
        if self._tokenizer.normalizer is not None:
            lines = lines.decode().lower().replace(" ", "").encode()
        line_offsets = np.append(
            0, np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1
        )
        symbols = codecs.charmap_decode(lines, "strict", _BYTE_SYMBOLS)[0]
        chunks = [
            symbols[start:end]
            for start, end in pairwise([*line_offsets[::_TEXTS_PER_CALL], len(lines)])
        ]
        ids = _encode_with_library(self._merges_only, chunks)[0]
        word_offsets = line_offsets - np.arange(len(line_offsets))
        return to_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix or ""
        lengths = np.zeros(max(vocab.values()) + 1, np.int32)
        lengths[list(vocab.values())] = [
            len(token.removesuffix(suffix)) for token in vocab
        ]
        return lengths


def _encode_with_library(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    batches = (
        texts[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        list(map(len, ids))
    )


def _interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Interleave two arrays, taking the next of `true_values` where `mask` is true and of `false_values` otherwise."""
    true_counts = np.cumsum(mask)
    indices = np.where(
        mask, true_counts - 1, len(true_values) + np.arange(len(mask)) - true_counts
    )
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of whitespace runs, punctuation (`!` to `/`) after a letter, and text boundaries."""
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[
            np.isin(data[after_multibyte - 2], _UNICODE_SPACE_PENULTIMATE_BYTES)
        ]
    ] = False
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(definition: dict) -> bool:
    """Check whether the tokenizer is a BPE that covers all bytes and splits wherever `_find_word_boundaries` does."""
    model, normalizer, pre_tokenizer = (
        definition[key] or {} for key in ("model", "normalizer", "pre_tokenizer")
    )
    if (
        model.get("type") != "BPE"
        or model.get("dropout")
        or model.get("continuing_subword_prefix")
    ):
        return False
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if any(
        symbol + suffix not in model["vocab"]
        for symbol in _BYTE_SYMBOLS
        for suffix in suffixes
    ):
        return False
    for token in definition["added_tokens"]:
        if (
            not _UNSPLIT_SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            or token["rstrip"]
            or token["single_word"]
        ):
            return False

    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if last_step.get("use_regex", True):
        return not normalizer and not earlier_steps
    return (
        earlier_steps == [_WORD_END_SPLIT]
        and normalizer.get("normalizers") == _WORD_END_NORMALIZERS
    )

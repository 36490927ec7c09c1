"""Count word n-grams using prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free
parsing for building big BWTs", 2019).

A window of words whose hash is divisible by a modulus is a *trigger*. A *chunk* spans from one trigger to the
end of the next, so adjacent chunks overlap by one window; text segment boundaries also end chunks.
Chunking is content-defined, so a repeated passage always produces the same chunks, and the *dictionary*
stores each once, with its frequency in the parse.

An n-gram is assigned to the chunk in which it starts before the closing trigger. With a window one word shorter
than the longest n-gram, it is fully contained in that chunk, and its count is weighted by the chunk's frequency.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tidebook.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    from_binary,
    find_run_offsets,
    iter_text_chunks,
    to_binary,
)
from tidebook.llm.corpus import (
    TextBlocks,
    compute_num_blocks,
    estimate_corpus_bytes,
    document_text,
)
from tidebook.llm.exchange import CorpusCounts, WeightedFingerprints, with_corpus_counts
from tidebook.llm.words import Words, split_words, mix_hashes, window_fingerprints

UNKNOWN_LANGUAGE = "und"

_IS_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
# Byte lookup table that lowercases A-Z and maps segment delimiters to spaces.
_NORMALIZED_BYTES = np.where(
    _IS_DELIMITER,
    np.uint8(ord(" ")),
    np.frombuffer(bytes(range(256)).lower(), np.uint8),
)

# A chunk is serialized as its words joined by single spaces, plus one of these terminators, which never occur in a word.
_AT_TRIGGER, _AT_PIECE_END = b"\r", b"\n"
_CHUNK_BATCH_SCHEMA = "block int, lang string, chunks binary, frequencies binary"


class ParsedChunks(NamedTuple):
    """The chunks of a batch of texts in order, each with its source text's index and a hash of its words."""

    chunks: pa.Array
    owners: np.ndarray
    hashes: np.ndarray


def parse_texts(texts: ArrowColumn, window: int, modulus: int) -> ParsedChunks:
    """Lowercase A-Z and split texts into chunks. A null text produces no chunks."""
    data, text_bounds = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    words = Words.of(_NORMALIZED_BYTES[data], text_bounds)
    fingerprints = words.fingerprints()
    num_words = len(words.starts)

    is_segment_start = np.zeros(num_words + 1, bool)
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(_IS_DELIMITER[data]))
    ] = True
    is_segment_start[0] = True
    segment_ids = np.cumsum(is_segment_start)
    triggers = np.flatnonzero(
        mix_hashes(window_fingerprints(fingerprints, window)) % np.uint64(modulus) == 0
    )
    is_chunk_start = is_segment_start.copy()
    is_chunk_start[
        triggers[segment_ids[triggers] == segment_ids[triggers + window - 1]]
    ] = True

    chunk_bounds = np.flatnonzero(is_chunk_start)
    starts = chunk_bounds[:-1]
    ends_segment = is_segment_start[chunk_bounds[1:]]
    lengths = np.diff(chunk_bounds) + np.where(ends_segment, 0, window)
    terminators = pc.if_else(pa.array(ends_segment), _AT_PIECE_END, _AT_TRIGGER)
    prefix_sums = np.append(np.uint64(0), np.cumsum(fingerprints))
    return ParsedChunks(
        pc.binary_join_element_wise(words.runs(starts, lengths), terminators, b""),
        np.searchsorted(words.bounds, starts, side="right") - 1,
        mix_hashes(
            mix_hashes(prefix_sums[starts + lengths] - prefix_sums[starts])
            + fingerprints[starts]
        ),
    )


class ChunkDictionary:
    """The distinct chunks of one block per language, with their corpus-wide frequencies."""

    def __init__(self, chunk_batches: pa.Table, window: int):
        data, _ = from_binary(chunk_batches["chunks"])
        frequencies, batch_bounds = from_binary(chunk_batches["frequencies"], np.uint32)
        languages = chunk_batches["lang"].combine_chunks().dictionary_encode()
        chunk_ends = (
            np.flatnonzero((data == ord(_AT_TRIGGER)) | (data == ord(_AT_PIECE_END)))
            + 1
        )
        entries = _sum_counts_by_key(
            frequencies,
            lang=np.repeat(languages.indices.to_numpy(), np.diff(batch_bounds)),
            chunk=to_binary(data, np.append(0, chunk_ends)),
        )
        self.languages = languages.dictionary
        self.words = split_words(entries["chunk"])
        self.lang = entries["lang"].to_numpy()
        self.frequencies = entries["n"].to_numpy()
        has_overlap = pc.ends_with(entries["chunk"], _AT_TRIGGER).to_numpy()
        self.own_words = self.words.per_text - window * has_overlap

        lang_codes = self.languages.cast(pa.binary()).tolist()
        salts = np.array(
            [xxhash.xxh3_64_intdigest(code) for code in lang_codes], np.uint64
        )
        self._fingerprints = self.words.fingerprints() ^ np.repeat(
            salts[self.lang], self.words.per_text
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk index, first word index and fingerprint of each n-gram assigned to a chunk."""
        ngram_counts = np.minimum(self.own_words, self.words.windows_per_text(length))
        chunk_ids = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        starts = (self.words.bounds[:-1] - lengths_to_offsets(ngram_counts)[:-1])[
            chunk_ids
        ] + np.arange(len(chunk_ids))
        return (
            chunk_ids,
            starts,
            window_fingerprints(self._fingerprints, length)[starts],
        )


def frequent_ngrams(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    modulus: int = 16,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Return all n-grams of up to `max_words` words that occur at least `min_count` times in a language of `docs`.

    Output columns are `lang`, `phrase`, `words` (the n-gram length) and `count`. Each language also has an empty
    phrase holding its total word count. A-Z are lowercased, texts are split into segments at line breaks and at
    `.,;:!?`, and n-grams never cross segment boundaries. A null language becomes 'und'.

    Fingerprints are counted first, which can only overestimate. Only n-grams that meet the threshold are decoded
    and recounted, so the result is exact. It depends on neither the trigger `modulus` nor `block_bytes`, the
    size of the dictionary block that one task holds.
    """
    window = max(max_words - 1, 1)
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.alias("lang"), document_text())
    num_blocks = compute_num_blocks(estimate_corpus_bytes(texts), block_bytes)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            yield _build_chunk_batches(
                parse_texts(batch["text"], window, modulus), batch["lang"], num_blocks
            )

    def compute_weighted_fingerprints(chunk_batches: pa.Table) -> WeightedFingerprints:
        dictionary = ChunkDictionary(chunk_batches, window)
        ngrams = map(dictionary.ngrams, range(1, max_words + 1))
        parts = [
            (fingerprints, dictionary.frequencies[chunk_ids])
            for chunk_ids, _, fingerprints in ngrams
        ]
        return WeightedFingerprints(*map(np.concatenate, zip(*parts)))

    def count_candidates(
        chunk_batches: pa.Table, corpus_counts: CorpusCounts
    ) -> pa.Table:
        dictionary = ChunkDictionary(chunk_batches, window)

        def count_phrases(
            length: int, chunk_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
        ) -> pa.Table:
            phrases = dictionary.words.runs(starts, np.full(len(starts), length)).view(
                pa.string()
            )
            sums = _sum_counts_by_key(
                counts, lang=dictionary.lang[chunk_ids], phrase=phrases
            )
            columns = [
                dictionary.languages.take(sums["lang"]),
                sums["phrase"],
                np.full(len(sums), length),
                sums["n"],
            ]
            return pa.table(columns, ["lang", "phrase", "words", "count"])

        all_chunk_ids = np.arange(len(dictionary.lang))
        tables = [
            count_phrases(
                0,
                all_chunk_ids,
                all_chunk_ids,
                dictionary.frequencies * dictionary.own_words,
            )
        ]
        for length in range(1, max_words + 1):
            chunk_ids, starts, fingerprints = dictionary.ngrams(length)
            mask = corpus_counts.of(fingerprints) >= min_count
            tables.append(
                count_phrases(
                    length,
                    chunk_ids[mask],
                    starts[mask],
                    dictionary.frequencies[chunk_ids[mask]],
                )
            )
        return pa.concat_tables(tables)

    blocks = TextBlocks(
        texts.mapInArrow(parse_batches, _CHUNK_BATCH_SCHEMA).groupBy("block"),
        num_blocks,
    )
    schema = "lang string, phrase string, words long, count long"
    return (
        with_corpus_counts(
            blocks, compute_weighted_fingerprints, count_candidates, schema, min_count
        )
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("count").alias("count"))
        .filter(f"count >= {min_count} OR words = 0")
    )


def _build_chunk_batches(
    parsed: ParsedChunks, languages: pa.Array, num_blocks: int
) -> pa.RecordBatch:
    """Build one row per dictionary block and language, deduplicating chunks within the batch."""
    languages = languages.dictionary_encode()
    target_blocks = (parsed.hashes % np.uint64(num_blocks)).astype(np.int64)
    batch_keys = target_blocks << 32 | languages.indices.to_numpy()[parsed.owners]
    entries = _sum_counts_by_key(
        np.ones_like(batch_keys), parcel=batch_keys, chunk=parsed.chunks
    ).sort_by("parcel")
    bounds = find_run_offsets(entries["parcel"].to_numpy())
    blocks, lang = np.divmod(entries["parcel"].to_numpy()[bounds[:-1]], 1 << 32)
    data, chunk_bounds = from_binary(entries["chunk"])
    return pa.record_batch(
        {
            "block": blocks.astype(np.int32),
            "lang": languages.dictionary.take(lang),
            "chunks": to_binary(data, chunk_bounds[bounds]),
            "frequencies": to_binary(entries["n"].to_numpy().astype(np.uint32), bounds),
        }
    )


def _sum_counts_by_key(counts: np.ndarray, **keys: np.ndarray | pa.Array) -> pa.Table:
    """Group by `keys` and sum `counts` into column `n`."""
    groups = pa.table({**keys, "n": counts.astype(np.int64)}).group_by(
        list(keys), use_threads=False
    )
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

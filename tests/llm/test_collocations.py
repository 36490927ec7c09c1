from __future__ import annotations

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import documents, ascii_lower, make_edge_case_rows, generate_text
from tidebook.llm import collocations
from tidebook.llm.collocations import mine_collocations
from tidebook.llm.prefix_free import frequent_ngrams, parse_texts


def reference_ngram_counts(rows, max_words):
    """Count the n-grams in each text segment by language. The empty n-gram holds the total word count."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for length in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + length]
                    ] += 1
    return counts


def reference_collocations(rows, min_count, per_language):
    counts = reference_ngram_counts(rows, 4)
    scored = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        is_subsumed = any(
            other_lang == lang
            and other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), other_count in candidates.items()
            if 100 * other_count >= 80 * count
        )
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left_count, right_count = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        if not is_subsumed:
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left_count,
                    right_count,
                    counts[lang, ()],
                    2_000_000 * count // (left_count + right_count),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *row in sorted(
        scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *row))
    return [row for row in ranked if row[1] <= per_language]


@pytest.fixture(scope="module")
def rows():
    rng = Random(13)
    phrases = "ab,ab,c,D,É,é,￮,😀,x\xa0y,New York,new york city,on the other hand,ha ha ha ha ha".split(
        ","
    )
    separators = [" "] * 14 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!", " ; "]
    passage = generate_text(rng, 80, vocabulary=60)
    texts = [
        "".join(
            phrase + rng.choice(separators) for phrase in rng.choices(phrases, k=n % 60)
        )
        for n in range(150)
    ]
    texts += [f"{generate_text(rng, n)} {passage}" for n in range(30)]
    rows = [
        (n, text, rng.choice(["en", "en", "de", "und", "", None]))
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[:9],
        *((*row, None) for row in make_edge_case_rows()),
        (0, "...", "wordless"),
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "modulus"),
    [(4, 1, 1), (4, 3, 4), (2, 2, 3), (6, 5, 10**9)],
)
def test_weighted_ngram_counts_from_distinct_chunks_match_reference(
    spark, rows, max_words, min_count, modulus
):
    ngrams_df = frequent_ngrams(
        documents(spark, rows), max_words, min_count, modulus, block_bytes=30_000
    )
    assert collect_sorted_rows(ngrams_df) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_ngram_counts(rows, max_words).items()
        if count >= min_count or not words
    )


def test_overlapping_chunks_are_independent_of_passage_offset():
    rng = Random(1)
    passage = generate_text(rng, 400)
    chunks = parse_texts(pa.array([passage]), window=3, modulus=8).chunks.to_pylist()
    chunk_words = [chunk.split() for chunk in chunks]
    assert (
        sum((words[:-3] for words in chunk_words[:-1]), []) + chunk_words[-1]
        == passage.encode().split()
    )
    assert not any(
        prefix != words and words[: len(prefix)] == prefix
        for prefix in chunk_words[1:-1]
        for words in chunk_words[1:-1]
    )
    shifted = parse_texts(
        pa.array([f"{generate_text(rng, n)} {passage}" for n in range(1, 9)]),
        window=3,
        modulus=8,
    )
    frequencies = Counter(shifted.chunks.to_pylist())
    assert len(chunks) > 20 and {frequencies[chunk] for chunk in chunks[1:]} == {8}


@pytest.mark.parametrize("per_language", [25, 2_000])
def test_collocations_match_reference(spark, rows, many_partitions, per_language):
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["phrase", "count", "a", "rank"], lit(0))
    )
    collocations_df = mine_collocations(docs, min_count=4, per_language=per_language)
    assert collect_sorted_rows(collocations_df) == reference_collocations(
        rows, 4, per_language
    )


def test_scores_are_exact_beyond_64_bits_and_use_first_lowest_scoring_split(
    spark, monkeypatch
):
    large_count = 4 * 10**18
    counts = {
        "": 2 * large_count,
        "a": large_count + 2,
        "b": 2 * large_count,
        "c": large_count + 1,
        "a b": large_count,
        "b c": large_count + 1,
        "a b c": large_count * 4 // 5,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    ngrams_df = create_df(
        spark, "lang string, phrase string, words long, count long", rows
    )
    monkeypatch.setattr(collocations, "frequent_ngrams", lambda *_: ngrams_df)
    assert collect_sorted_rows(
        mine_collocations(documents(spark, [])), "rank", "phrase", "l", "score"
    ) == [
        (1, "a b c", large_count + 2, 799_999),
        (2, "b c", 2 * large_count, 666_666),
    ]

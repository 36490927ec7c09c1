from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tidebook.llm.substrings import remove_repeats


def reference_duplicate_substrings(rows, window_size):
    tokenized_docs = [words_of(text) for _, text in rows]
    windows = [
        [tuple(words[n : n + window_size]) for n in range(len(words) - window_size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_positions = {
            start + n
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return sort_rows(result)


@pytest.fixture(scope="module")
def rows():
    """Build excerpts of rare and common passages near the length threshold, periodic texts and edge cases."""
    rng = Random(4)
    passages = [generate_text(rng, 70).split() for _ in range(25)]

    def sample_excerpt():
        passage = rng.choice([passages[0], rng.choice(passages)])
        start = rng.randrange(30)
        return " ".join(passage[start : start + rng.randint(25, 45)])

    texts = [
        "\n".join(
            [generate_text(rng, rng.randint(0, 9)), sample_excerpt(), sample_excerpt()]
        )
        for _ in range(120)
    ]
    texts += ["la " * length for length in (34, 35, 90)] + [
        "tick tock " * 18,
        "hey ho " * 19,
    ]
    texts += [generate_text(rng, 400, vocabulary=2) for _ in range(4)]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "options",
    [
        {"min_words": 35},
        {"min_words": 35, "max_paired": 500, "anchor_words": 4, "block_bytes": 20_000},
        {"min_words": 35, "max_paired": 1, "block_bytes": 20_000},
        {"min_words": 12, "anchor_words": 9, "block_bytes": 20_000},
        {"min_words": 3},
    ],
    ids=str,
)
def test_remove_repeats_matches_sliding_window_reference(spark, rows, options):
    cleaned = remove_repeats(documents(spark, rows), **options)
    assert collect_sorted_rows(
        cleaned.drop("repeats")
    ) == reference_duplicate_substrings(rows, options["min_words"])


def test_repeats_are_maximal_and_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "x a b c d y b c d"),
        (2, "a b c d"),
        (3, "A b c"),
        (4, "p q"),
        (5, "r p q"),
        (6, "r"),
    ]
    cleaned = remove_repeats(
        documents(spark, rows), min_words=3, anchor_words=2
    ).filter("n_removed > 0")
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "repeats.start", "repeats.end"
    ) == [
        (1, "x y", [1, 6], [5, 9]),
        (2, "", [0], [4]),
    ]

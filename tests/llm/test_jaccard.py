from __future__ import annotations

from itertools import product
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tidebook.llm import jaccard
from tidebook.llm.incidence import multiply_tiles, count_overlaps, compute_shingle_sets
from tidebook.llm.jaccard import drop_near_duplicates, cluster_near_duplicates


def reference_near_duplicates(rows, shingle_size=5, threshold_percent=75):
    """Return each row's ID, shingle count, component ID and link count by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = words_of(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size, 0) + bool(words))
            }
        )
    neighbours = [
        {
            n
            for n, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= threshold_percent * len(left | right)
        }
        - {row_index}
        for row_index, left in enumerate(shingle_sets)
    ]
    result = []
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = {row_index}, {row_index}
        while frontier := set().union(*(neighbours[n] for n in frontier)) - visited:
            visited |= frontier
        component_id = min(
            (rows[n][0] for n in visited if rows[n][0] is not None), default=None
        )
        result.append(
            (
                doc_id,
                len(shingle_sets[row_index]),
                component_id,
                len(neighbours[row_index]),
            )
        )
    return sort_rows(result)


def edited(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1, 10**9)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build sparse and dense clusters, a long chain, a shared passage, small-vocabulary texts and edge cases."""
    rng = Random(2)
    sparse_base = generate_text(rng, 70)
    dense_base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = generate_text(rng, 200).split()
    texts = [
        sparse_base,
        *(edited(rng, sparse_base, rng.randint(0, 3)) for _ in range(60)),
    ]
    texts += [edited(rng, dense_base, 1) for _ in range(30)] + [dense_base.upper()] * 3
    texts += [" ".join(chain[start : start + 50]) for start in range(0, 150, 5)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 9), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_clusters_match_all_pairs_reference(spark, rows):
    clusters = cluster_near_duplicates(
        documents(spark, rows), block_entries=900, block_bytes=20_000
    )
    assert collect_sorted_rows(clusters, "doc_id", "n_shingles", "component_id") == [
        row[:3] for row in reference_near_duplicates(rows)
    ]


def test_counts_links_once_with_custom_shingle_size_and_threshold(spark, rows):
    clusters = cluster_near_duplicates(
        documents(spark, rows), 3, 80, True, block_entries=900, block_bytes=50_000
    )
    assert collect_sorted_rows(
        clusters, "doc_id", "n_shingles", "component_id", "n_links"
    ) == reference_near_duplicates(rows, 3, 80)


def test_dedup_uses_inclusive_threshold_and_keeps_one_full_row_per_cluster(spark):
    rows = [
        (2, "a b c d e f g h"),
        (3, "A B C D E F G"),
        (4, "a b c d e f"),
        (5, "x y"),
        (5, "x y"),
        (5, "z"),
    ]
    docs = documents(spark, [*rows, (6, None), (7, " ")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        rows[0],
        rows[2],
        (5, "x y"),
        (5, "z"),
        (6, None),
        (7, " "),
    ]


def test_large_near_duplicate_cluster_is_multiplied_once_per_row(spark):
    rng, tile_row_counts = Random(3), []
    original = generate_text(rng, 100)
    docs = documents(
        spark, enumerate([original, *(edited(rng, original, 2) for _ in range(600))])
    )

    def spy_multiply_tiles(sides, *args):
        tile_row_counts.append(sides.count())
        return multiply_tiles(sides, *args)

    with mock.patch.object(jaccard, "multiply_tiles", spy_multiply_tiles):
        clusters = cluster_near_duplicates(docs, block_entries=2_000)
    assert collect_sorted_rows(clusters.select("component_id").distinct()) == [(0,)]
    assert sum(tile_row_counts) < 2 * 600


def test_short_texts_of_different_lengths_have_distinct_shingles():
    texts = [
        " ".join(words)
        for length in range(1, 6)
        for words in product("ab", repeat=length)
    ]
    assert len(set(np.concatenate(compute_shingle_sets(pa.array(texts), 5)))) == len(
        texts
    )


def test_overlaps_accumulate_over_panels():
    rng = np.random.default_rng(0)
    left, right = (
        [rng.permutation(9_000)[:size] for size in sizes]
        for sizes in ([7_000, 3, 0], [8_000, 50])
    )
    expected = [
        [len(set(left_shingles) & set(right_shingles)) for right_shingles in right]
        for left_shingles in left
    ]
    assert count_overlaps(left, right).tolist() == expected


@pytest.fixture(scope="module")
def form_letters():
    """Return rows from a five-slot template and their expected clusters. Rows have many candidates but few links."""
    rng = Random(6)
    parts = [generate_text(rng, 19) for _ in range(5)]
    rows = [
        (n, " ".join(f"{part} slot{rng.randrange(40)}" for part in parts))
        for n in range(900)
    ]
    return rows, reference_near_duplicates(rows)


@pytest.mark.parametrize("count_links", [False, True])
def test_packs_many_small_neighbouring_groups_into_few_tiles(
    spark, form_letters, count_links
):
    (rows, expected), tile_row_counts = form_letters, []

    def spy_multiply_tiles(sides, *args):
        tile_row_counts.append(sides.count())
        return multiply_tiles(sides, *args)

    with mock.patch.object(jaccard, "multiply_tiles", spy_multiply_tiles):
        clusters = cluster_near_duplicates(
            documents(spark, rows), count_links=count_links
        )
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    assert collect_sorted_rows(clusters, *columns) == [
        row[: len(columns)] for row in expected
    ]
    assert sum(tile_row_counts) <= 5 * len(rows)


def test_connects_sparse_cluster_in_rounds_and_skips_most_tiles(spark):
    rng, tile_row_counts = Random(4), []
    parts = [generate_text(rng, 19) for _ in range(5)]
    rows = [
        (n, " ".join(f"{part} slot{rng.randrange(5)}" for part in parts))
        for n in range(500)
    ]
    rows += [
        (500 + n, " ".join(f"{part} own{n // 2}" for part in parts)) for n in range(4)
    ]

    def spy_multiply_tiles(sides, *args):
        tile_row_counts.append(sides.count())
        return multiply_tiles(sides, *args)

    # With about three rows per block, computing every tile would replicate each row about 150 times.
    with mock.patch.object(jaccard, "multiply_tiles", spy_multiply_tiles):
        clusters = cluster_near_duplicates(documents(spark, rows), block_entries=300)
    assert collect_sorted_rows(clusters, "doc_id", "n_shingles", "component_id") == [
        row[:3] for row in reference_near_duplicates(rows)
    ]
    assert len(tile_row_counts) == 3 and sum(tile_row_counts) < 30 * len(rows)

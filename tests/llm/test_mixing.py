from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from tests.builders import create_df, collect_sorted_rows
from tests.comparison import plan_of
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tidebook.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from tidebook.llm.queries import source_mix

BLOCK_WORDS, SHARD_BLOCKS = 64, 50
WEIGHTS = {"B": 5, "a": 2, "b": 1, "c": 5, "wordless": 2, "é": 1, None: 5}


def reference_target_sizes(sizes, weights):
    """Compute target sizes by repeatedly capping at three times the source size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[s] for s in uncapped),
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if weights[s] * words_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weights[source] * words_per_weight for source in uncapped
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    counts = {"B": 2, "a": 200, "b": 25, "c": 80, "é": 150}
    rows = [
        (generate_text(rng, rng.randint(0, 90)), None, source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, ("", None, "wordless")])
    ]
    return rows + [(*row, None, None) for row in make_edge_case_rows()]


@pytest.fixture(scope="module")
def sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    return sizes


def build_mixing_plan(spark, rows, num_partitions, seed=0):
    docs = documents(spark, rows, num_partitions)
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), 3, BLOCK_WORDS, SHARD_BLOCKS, seed
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mixing_plan(spark, rows, 3)


def test_sources_approximate_targets_and_repeat_documents_evenly(mix, rows, sizes):
    result = mix.documents.collect()
    assert sort_rows((row.doc_id, row.size) for row in result) == sort_rows(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    for source, target in reference_target_sizes(sizes, WEIGHTS).items():
        source_rows = [row for row in result if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        # Each source's quota is rounded, and the other sources absorb the rounding error.
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= len(WEIGHTS) * BLOCK_WORDS / 2
        )
        epochs = target / max(source_rows[0].source_size, 1)
        assert all(
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
            for row in source_rows
        )
    assert not any(
        operator in plan_of(mix.documents)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_sampled_word_counts_match_sequential_block_allocation(mix, sizes):
    allocated_blocks, quotas = Counter(), Counter()
    for position in range(round(sizes.total() / BLOCK_WORDS)):
        eligible_sources = [
            source
            for source in WEIGHTS
            if allocated_blocks[source] * BLOCK_WORDS < 3 * sizes[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: Fraction(
                WEIGHTS[source], 2 * allocated_blocks[source] + 1
            ),
        )
        allocated_blocks[selected_source] += 1
        quotas[position // SHARD_BLOCKS, selected_source] += 1
    assert collect_sorted_rows(mix.quotas) == sort_rows(
        (*key, blocks) for key, blocks in quotas.items()
    )
    assert collect_sorted_rows(
        mix.documents.groupBy("source").sum("taken")
    ) == sort_rows(
        (source, min(allocated_blocks[source] * BLOCK_WORDS, 3 * sizes[source]))
        for source in WEIGHTS
    )
    blocks = mix.pieces.groupBy("place", "source").sum("length").collect()
    assert sorted(block.place for block in blocks) == list(range(quotas.total()))
    assert (
        max(
            Counter(
                source for _, source, num_words in blocks if num_words != BLOCK_WORDS
            ).values()
        )
        == 1
    )


def test_seed_changes_sampled_blocks_but_not_quotas(spark, mix, rows):
    reseeded_mix = build_mixing_plan(spark, rows, 3, seed=1)
    assert collect_sorted_rows(reseeded_mix.quotas) == collect_sorted_rows(mix.quotas)
    assert collect_sorted_rows(
        reseeded_mix.documents, "doc_id", "taken"
    ) != collect_sorted_rows(mix.documents, "doc_id", "taken")


def test_default_block_size_keeps_sample_sources_near_targets(spark, sample_dir):
    sources = (
        source_mix(spark, sample_dir).groupBy("source", "target").sum("taken").collect()
    )
    assert [sampled_words for *_, sampled_words in sources] == pytest.approx(
        [source.target for source in sources], rel=0.005
    )


def test_mix_is_independent_of_input_order_and_partitioning(
    spark, mix, rows, many_partitions
):
    assert collect_sorted_rows(
        build_mixing_plan(spark, rows[::-1], 5).documents
    ) == collect_sorted_rows(mix.documents)


def test_apply_mix_repeats_or_drops_whole_rows(spark):
    rows = [
        (1, "a b", None, "up"),
        (1, "a b", None, "up"),
        (1, "a b", None, "off"),
        (2, "c d e f g h", None, "off"),
    ]
    docs = documents(spark, [*rows, (3, None, None, "up")])
    weights = create_df(
        spark, "source string, weight double", [("up", 1.0), ("off", 0.0)]
    )
    mixed = apply_mix(docs, mix_sources(docs, weights))
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed, "doc_id", "source") == [(1, "up")] * 6

from __future__ import annotations

import hashlib
import tracemalloc
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
import xxhash

from tests.builders import collect_sorted_rows
from tests.comparison import plan_of
from tests.llm.corpora import (
    documents,
    sort_rows,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
)
from tidebook.llm.corpus import select_rows_by_key
from tidebook.llm.exact_dedup import (
    ContentHashTable,
    _resolve_bucket_groups,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from tidebook.llm.inputs import read_corpus_table
from tidebook.session import overridden


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append((doc_id,))
    return sort_rows(
        (
            doc_id,
            sort_rows(ids)[-1][0],
            len(ids),
            rank == len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, (doc_id,) in enumerate(sort_rows(ids), 1)
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"table_bytes": 6_000, "max_buckets": 2}],
    ids=["fits", "spills again"],
)
def test_duplicate_groups_match_reference(spark, limits):
    rng = Random(1)
    texts = (
        [generate_text(rng, 4) for _ in range(50)]
        + ["The same", "THE SAME", "the same "] * 40
        + ["É", "é"]
    )
    rows = [*enumerate(rng.choices(texts, k=300) + texts), *make_edge_case_rows()]
    assert collect_sorted_rows(
        find_duplicate_groups(documents(spark, rows), **limits).drop("row_hash")
    ) == reference_duplicate_groups(rows)


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", lambda content: 15)
    hash_table = ContentHashTable()
    groups = [hash_table.group_of(b"%d" % (n % 40)) for n in range(80)]
    assert len(hash_table.groups) == 40
    assert all(first is second for first, second in zip(groups, groups[40:]))


def test_full_hash_table_still_finds_existing_entries():
    hash_table = ContentHashTable(max_bytes=1)
    first_group = hash_table.group_of(b"longer than the table")
    assert hash_table.group_of(b"other") is None
    assert hash_table.group_of(b"longer than the table") is first_group is not None


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [
        (1, "a", "en"),
        (2, "A", "de"),
        (2, "A", "de"),
        (2, "b", "fr"),
        (None, "c", "es"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "lang", "key") == [
        (None, "c", "es", "key"),
        (2, "A", "de", "key"),
        (2, "b", "fr", "key"),
        (4, "", None, "key"),
    ]


def test_select_rows_by_key_shuffles_each_join_side_once(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            plan_of(
                select_rows_by_key(
                    docs, docs.selectExpr("doc_id", "n_chars AS row_hash")
                )
            ).count("Exchange")
            == 2
        )


def test_bucket_memory_does_not_grow_with_duplicate_count():
    def measure_peak_bytes(num_batches):
        def generate_batches():
            for first_id in range(0, 1_000 * num_batches, 1_000):
                id_columns = dict.fromkeys(
                    ["record", "doc_id", "row_hash"], range(first_id, first_id + 1_000)
                )
                yield pa.record_batch(
                    {
                        **id_columns,
                        "copies": [3] * 1_000,
                        "content": [b"common"] * 1_000,
                    }
                )

        tracemalloc.start()
        for batch in _resolve_bucket_groups(generate_batches(), table_bytes=1_000):
            group_size = batch["group_size"][-1].as_py()
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert group_size == 3_000 * num_batches
        return peak_bytes

    assert 2 * measure_peak_bytes(5) > measure_peak_bytes(100)

"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import (
    UNSCALABLE_OPERATORS,
    assert_tables_equal,
    plan_of,
    prefetch_results,
)
from tests.llm.corpora import (
    documents,
    encode_with_reference_tokenizer,
    ascii_lower,
    make_edge_case_rows,
)
from tidebook.catalog import get_public_functions
from tidebook.llm import queries, sql
from tidebook.llm.inputs import CORPUS_COLUMNS
from tidebook.llm.settings import PACKING_END_ID, PACKING_VOCABULARY

QUERIES = get_public_functions(queries) | {"pipeline": corpus_pipeline.run}
QUERIES_WITH_SQL = [name for name in QUERIES if hasattr(sql, name.upper())]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in CORPUS_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            empty_dir / f"{table}.parquet",
        )

    def run_query(name, data="sample"):
        result = QUERIES[name](
            spark, {"sample": sample_dir, "empty": str(empty_dir)}[data]
        )
        assert [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan_of(result)
        ] == []
        return result.toArrow()

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, sample_dir, name):
    connection = duckdb.connect()
    for table in CORPUS_COLUMNS:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert_tables_equal(
        results(name=name), connection.sql(getattr(sql, name.upper())).to_arrow_table()
    )


@pytest.mark.parametrize("name", ["page_main_text"])
def test_extracts_article_element_from_sample_pages(results, sample_dir, name):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
    assert {
        page["page_id"]: page["text"] for page in results(name=name).to_pylist()
    } == expected


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name, data):
    assert results(name=name, data=data).num_rows == 0


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    docs = input_docs = documents(
        spark, [*sample_rows, *sample_rows[:20], *make_edge_case_rows()]
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.toArrow()

    doc_ids = {
        name: Counter(table["doc_id"].to_pylist())
        for name, table in stage_outputs.items()
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in doc_ids["quality_filter"]) != label["quality"]
        for label in labels
    ) < 0.02 * len(labels)

    texts = {
        name: [ascii_lower(text) for text in stage_outputs[name]["text"].to_pylist()]
        for name in list(stage_outputs)[:-1]
    }
    assert sorted(texts["exact_dedup"]) == sorted(set(texts["quality_filter"]))

    connection = duckdb.connect()
    connection.from_arrow(
        stage_outputs["exact_dedup"].select(["doc_id", "text"])
    ).filter("doc_id >= 0").create_view("documents")
    component_ids = set(
        connection.sql(sql.NEAR_DUPLICATES).to_arrow_table()["component_id"].to_pylist()
    )
    assert (
        set(doc_ids["near_dedup"]) - {None, -1}
        == component_ids
        < set(doc_ids["exact_dedup"])
    )

    assert set(texts["source_mix"]) < set(texts["near_dedup"])
    assert 1 < max(Counter(texts["source_mix"]).values()) <= 3

    assert set(doc_ids["packing"]) == set(doc_ids["source_mix"])
    expected_token_count = sum(
        len(encode_with_reference_tokenizer(PACKING_VOCABULARY, text)) + 1
        for text in stage_outputs["source_mix"]["text"].to_pylist()
    )
    assert sum(stage_outputs["packing"]["length"].to_pylist()) == expected_token_count


@pytest.mark.parametrize("name", ["pipeline"])
def test_written_sequences_match_piece_metadata(
    spark, results, sample_dir, tmp_path, name
):
    pieces = corpus_pipeline.write_sequences(
        spark, sample_dir, str(tmp_path / "sequences")
    ).toArrow()
    assert_tables_equal(pieces, results(name=name))
    tokens_by_sequence = {
        row["sequence_id"]: row["token_ids"]
        for row in pq.read_table(tmp_path / "sequences").to_pylist()
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    for piece in pieces.to_pylist():
        stored_ids = np.frombuffer(
            tokens_by_sequence[piece["sequence_id"]],
            "<u4",
            piece["length"],
            4 * piece["offset"],
        )
        expected_ids = [
            *encode_with_reference_tokenizer(
                PACKING_VOCABULARY, texts[piece["doc_id"]]
            ),
            PACKING_END_ID,
        ]
        assert (
            stored_ids.tolist()
            == expected_ids[piece["start"] : piece["start"] + piece["length"]]
        )
        assert zlib.crc32(stored_ids) == piece["ids_crc32"]

"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

from __future__ import annotations

import hashlib
import re
import string

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.llm.corpora import documents
from tidebook.llm.character_models import train_randomness_model
from tidebook.llm.inputs import read_corpus_table

SAMPLES_SCHEMA = "sample string, is_random boolean"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "secret",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ],
    *["😀", "é"],
    *[
        "AKIA",
        "MADEUP123456",
        "MADEUP12345",
        "0123456789abcdef",
        "0123456789abcde",
        "a.b",
        "token=",
        "secret: ",
    ],
]
IDENTIFIERS = """
    getUserAccountBalance MAX_CONNECTION_RETRIES internationalization AbstractSingletonProxyFactoryBean
    convert_to_utf8_string src/main/resources/templates content-security-policy XMLHttpRequestUpload
    release-candidate-2024-11-05 Donaudampfschifffahrtsgesellschaft 4000123412341234 ----------------------
    aaaaaaaaaaaaaaaaaaaaaaaa test_parse_json_v2_response onBeforeUnloadHandler backup_20240131_235959
""".split()


@pytest.fixture(scope="module")
def sample_docs(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "documents")


def reference_digest(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rule_index == target_index for _, rule_index, _ in spans)
        for target_index in range(len(REFERENCE_RULES))
    ]
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_randomness_scores_follow_training_labels(spark):
    def train_and_score(samples):
        model = train_randomness_model(create_df(spark, SAMPLES_SCHEMA, samples))
        return (
            spark.range(1)
            .select(*(model.score(lit(text)) for text in ("ababab", "aabbaa", "")))
            .first()
        )

    invalid_samples = [(None, True), ("", False), ("aabb", None)]
    alternating_score, doubled_score, empty_score = train_and_score(
        [("abab" * 9, True), ("aabb" * 9, False), *invalid_samples]
    )
    assert alternating_score > 0 > doubled_score and empty_score == 0
    assert train_and_score([("abab" * 9, False), ("aabb" * 9, True)]) == pytest.approx(
        (-alternating_score, -doubled_score, 0)
    )
    assert train_and_score([]) == train_and_score(invalid_samples) == (0, 0, 0)

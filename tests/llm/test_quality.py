"""Tests for the co-trained quality classifier. All high- and low-quality texts are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tidebook.llm.inputs import read_corpus_table
from tidebook.llm.quality import (
    LinearModel,
    _select_pseudo_labels,
    co_train,
    featurize_documents,
    drop_low_quality,
    fit_logistic,
    score_documents,
)
from tidebook.llm.views import content_view, metadata_view

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_dir):
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    features = featurize_documents(docs)
    model = co_train(features, labels.where("doc_id % 2 = 0"), max_labelled=1_000)
    scored = score_documents(features, model)
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert scored.count() == docs.count()
    assert held_out["keep"][held_out["quality"] == 1].mean() > 0.99
    assert held_out["keep"][held_out["quality"] == 0].mean() < 0.03
    for score_column in ("quality_score", "content_score", "metadata_score"):
        assert held_out[score_column].mean() == pytest.approx(
            held_out["quality"].mean(), abs=0.03
        )


def test_rejects_most_low_quality_documents_with_eighty_labels(spark, large_sample_dir):
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    features = featurize_documents(docs)
    model = co_train(features, labels.where("doc_id % 2 = 0"), max_labelled=80)
    held_out = (
        score_documents(features, model)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert held_out["keep"][held_out["quality"] == 1].mean() > 0.99
    assert held_out["keep"][held_out["quality"] == 0].mean() < 0.1


def test_content_view_learns_unlabelled_spam_pattern_from_metadata_view(spark):
    rng = Random(9)

    def make_rows(count, source, suffix=""):
        return [
            (generate_text(rng, 40).replace(" ", f"{suffix} "), "en", source, 200)
            for _ in range(count)
        ]

    labelled = make_rows(200, "press") + make_rows(200, "farm", "!")
    unlabelled = make_rows(200, "press") + make_rows(200, "farm", "$")
    features = featurize_documents(
        documents(spark, [(n, *row) for n, row in enumerate(labelled + unlabelled)])
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n < 200)) for n in range(400)])
    unseen_source_features = featurize_documents(
        documents(spark, [(0, *row) for row in make_rows(20, "unknown", "$")])
    )

    def mean_content_score(model):
        return np.mean(
            collect_sorted_rows(
                score_documents(unseen_source_features, model), "content_score"
            )
        )

    baseline_model, co_trained_model = (
        co_train(features, labels, exchanges=exchanges) for exchanges in (0, 2)
    )
    assert min(co_trained_model.taught.values()) > 0
    assert mean_content_score(co_trained_model) < min(
        0.1, mean_content_score(baseline_model) / 2
    )


@pytest.mark.parametrize(
    "labels", [[], [(9_003, 1), (9_003, 0), (9_004, None), (None, 0), (5, 0)]], ids=len
)
def test_keeps_all_rows_without_negative_examples(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    features = featurize_documents(docs)
    model = co_train(features, create_df(spark, LABELS_SCHEMA, labels), exchanges=1)
    scores = collect_sorted_rows(score_documents(features, model), "quality_score")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0.5 <= score <= 1 for (score,) in scores
    )
    filtered = drop_low_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(
        filtered, "doc_id", "text", "content"
    ) == collect_sorted_rows(docs, "doc_id", "text", "content")


def test_learns_to_reject_random_letters_from_few_labels(spark, sample_dir):
    rng = Random(5)
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    positives = collect_sorted_rows(
        docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where(
            "n_chars > 300"
        )
    )
    scrambled = [
        (
            -1 - doc_id,
            re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text),
            *metadata,
        )
        for doc_id, text, *metadata in positives
    ]
    train_negatives = scrambled[:20]
    held_out = [*scrambled[-100:], *positives[-100:]]
    train_labels = labels.where(col("doc_id") < positives[-100][0]).union(
        create_df(spark, LABELS_SCHEMA, [(row[0], 0) for row in train_negatives])
    )
    model = co_train(
        featurize_documents(
            documents(spark, [*collect_sorted_rows(docs), *train_negatives])
        ),
        train_labels,
    )
    predictions = collect_sorted_rows(
        score_documents(featurize_documents(documents(spark, held_out)), model),
        "doc_id",
        "keep",
    )
    assert np.mean([keep == (doc_id >= 0) for doc_id, keep in predictions]) >= 0.98


def test_views_use_disjoint_input_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    assert (
        docs.select("text").select(content_view()).count()
        == docs.drop("text").select(metadata_view()).count()
    )


def test_fit_logistic_matches_gradient_descent():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 3))
    sample_weights = rng.uniform(0.2, 1, 60)
    labels = (features @ [2, -1, 0] + rng.normal(size=60) > 0).astype(float)
    design_matrix = np.column_stack([features, np.ones(60)])
    prior = np.array([1.0, 0, 0, -1])
    coefficients = prior
    for _ in range(5_000):
        errors = 1 / (1 + np.exp(-design_matrix @ coefficients)) - labels
        coefficients = coefficients - 0.02 * (
            design_matrix.T @ (sample_weights * errors) + 0.7 * (coefficients - prior)
        )
    model = fit_logistic(
        features, labels, LinearModel(prior[:3], prior[3]), 0.7, sample_weights
    )
    assert [*model.weights, model.bias] == pytest.approx(coefficients, abs=0.01)


def test_pseudo_label_selection_matches_full_sort(spark):
    rng = Random(4)
    rows = [
        (
            rng.getrandbits(64) - 2**63,
            rng.choice([None] * 9 + [1.0]),
            [0],
            rng.gauss(0, 3),
            rng.gauss(0, 3),
        )
        for _ in range(3_000)
    ]
    df = create_df(
        spark,
        "draw long, label double, metadata array<int>, own double, other double",
        rows,
    )
    pseudo_labels = _select_pseudo_labels(
        df.repartition(5), col("own"), expr("own + other"), 200, 0.75, 0.9
    )
    confident_rows = [
        row
        for row in rows
        if row[1] is None
        and abs(row[3]) >= np.log(9)
        and row[3] * (row[3] + row[4]) > 0
    ]
    confident_rows.sort(key=lambda row: (-int(abs(row[3]) * 16), row[0]))
    positives, negatives = (
        [(row[0], label) for row in confident_rows if (row[3] > 0) == label]
        for label in (1, 0)
    )
    assert sorted(
        zip(pseudo_labels["draw"].to_pylist(), pseudo_labels["label"].to_pylist())
    ) == sorted(positives[:150] + negatives[:50])

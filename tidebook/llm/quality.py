"""A document quality classifier learned by co-training (Blum and Mitchell, "Combining labeled and unlabeled
data with co-training", 1998).

One logistic model uses only content features and another only metadata features. In each round both score
every unlabelled document, and each passes its most confident predictions to the other as pseudo-labels,
unless the combined prediction disagrees. This stops a weak view from propagating its errors to a strong one.
Held-out labels are used to calibrate both models and to weight them in the final score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    desc,
    exp,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tidebook.llm.corpus import document_id, row_hash
from tidebook.llm.scratch import materialized
from tidebook.llm.views import (
    METADATA_HASH_BUCKETS,
    PAIR_SLOTS,
    WORD_SLOTS,
    content_matrix,
    content_view,
    metadata_view,
)

_TEACHER_VIEW = {"content": "metadata", "metadata": "content"}
_L2_PENALTIES = {"content": 0.2, "metadata": 5.0}
# Added to each content feature's standard deviation, so scaling does not amplify near-constant features. Hashed
# features are numerous and noisy, so they get a larger value to avoid overfitting when there are few labels.
_LEAST_SPREAD, _LEAST_HASHED_SPREAD = 0.03, 0.1
_PSEUDO_LABEL_WEIGHT = 0.25
_HOLDOUT_MODULUS = 4
# Bucket width in log-odds. Predictions in the same bucket are treated as equally confident.
_CONFIDENCE_STEP = 1 / 16


class LinearModel(NamedTuple):
    """A model that computes log-odds as a weighted sum of features plus a bias."""

    weights: np.ndarray
    bias: float

    def of(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


class QualityModel(NamedTuple):
    """The calibrated model of each view, and the model that combines their log-odds."""

    views: dict[str, LinearModel]
    combination: LinearModel
    # Number of pseudo-labels each view received in the last co-training round.
    taught: dict[str, int]

    def scores(self) -> dict[str, Column]:
        """Return per-view and combined probabilities of good quality, from the `content` and `metadata` columns."""
        log_odds = {view: _log_odds(view, model) for view, model in self.views.items()}
        weighted = [
            logit * float(weight)
            for logit, weight in zip(log_odds.values(), self.combination.weights)
        ]
        log_odds = {"quality": sum(weighted, lit(self.combination.bias)), **log_odds}
        return {
            f"{name}_score": 1 / (1 + exp(-logit)) for name, logit in log_odds.items()
        }


def featurize_documents(docs: DataFrame) -> DataFrame:
    """Compute both feature views for `docs`, which must have `doc_id`, `text`, `source`, `lang` and `n_chars`."""
    return materialized(docs.select(document_id(), row_hash(), *_view_columns()))


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    exchanges: int = 3,
    pseudo_labels_per_round: int = 1_000,
    min_confidence: float = 0.9,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on the output of `featurize_documents` and `labels` (`doc_id`, `quality` 0 or 1).

    The models are fitted on a seeded sample of at most `max_labelled` labelled documents, a quarter of which
    is held out for calibration until the final fit. In each of the `exchanges` rounds, a view may pass on
    `pseudo_labels_per_round` more predictions that meet `min_confidence`, capped at the number of true labels.

    Null labels and labels for unknown or null ids are ignored. Multiple labels for an id are resolved by majority
    vote, with ties counted as positive. Without any labels, every document scores 0.5.
    """
    majority_labels = labels.groupBy(document_id()).agg(
        F.round(avg(col("quality").cast("int"))).alias("label")
    )
    examples = features_df.join(majority_labels, "doc_id", "left").withColumn(
        "draw", xxhash64("row_hash", lit(seed))
    )
    examples = materialized(examples.select("draw", "label", *_TEACHER_VIEW))
    labelled = examples.filter("label IS NOT NULL")
    sample = _take_top_rows(
        labelled, lit(0), {0: labelled.count()}, max_labelled
    ).toArrow()
    if not len(sample):
        zero_model = LinearModel(np.zeros(METADATA_HASH_BUCKETS), 0.0)
        return QualityModel(
            dict.fromkeys(_TEACHER_VIEW, zero_model),
            zero_model,
            dict.fromkeys(_TEACHER_VIEW, 0),
        )

    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    is_held_out = np.arange(1, len(sample) + 1) % _HOLDOUT_MODULUS == 0
    training = sample.filter(~is_held_out)
    held_out = sample.filter(is_held_out)
    positive_rate = (sample["label"].to_numpy().sum() + 1) / (len(sample) + 2)

    pseudo_labels = dict.fromkeys(_TEACHER_VIEW, training[:0])
    models = {
        view: _fit_view(view, training, pseudo_labels[view], held_out)
        for view in _TEACHER_VIEW
    }
    for round_num in range(1, exchanges + 1):
        limit = min(
            round_num * pseudo_labels_per_round, round_num * len(training) // exchanges
        )
        view_log_odds = {view: _log_odds(view, model) for view, model in models.items()}
        combined_log_odds = sum(view_log_odds.values(), lit(-_logit(positive_rate)))
        pseudo_labels = {
            view: _select_pseudo_labels(
                examples,
                view_log_odds[teacher],
                combined_log_odds,
                limit,
                positive_rate,
                min_confidence,
            )
            for view, teacher in _TEACHER_VIEW.items()
        }
        models = {
            view: _fit_view(view, training, pseudo_labels[view], held_out)
            for view in _TEACHER_VIEW
        }

    # If the views were independent, their log-odds would add, with the shared class prior counted only once.
    independence_prior = LinearModel(np.ones(len(models)), -_logit(positive_rate))
    log_odds = np.column_stack(
        [
            model.of(_build_feature_matrix(view, sample))[is_held_out]
            for view, model in models.items()
        ]
    )
    combination = fit_logistic(
        log_odds, held_out["label"].to_numpy(), independence_prior
    )
    models = {
        view: _fit_view(view, training, pseudo_labels[view], held_out, final=True)
        for view in _TEACHER_VIEW
    }
    return QualityModel(
        models, combination, {view: len(table) for view, table in pseudo_labels.items()}
    )


def score_documents(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `quality_score`, each view's score and a `keep` flag for every featurized row.

    A null text is scored as empty, and a null source or language is its own category. Rows with a null or
    duplicate id are scored normally, and very long texts are featurized without truncation. A score equal to
    the threshold keeps the row. Other columns are ignored, and empty input produces no rows.
    """
    scores = [score.alias(name) for name, score in model.scores().items()]
    return features_df.select("doc_id", *scores).withColumn(
        "keep", col("quality_score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the full rows that `score_documents` would keep. Scoring is map-side, without a shuffle."""
    features_df = docs.select(struct("*").alias("row"), *_view_columns())
    return features_df.filter(model.scores()["quality_score"] >= threshold).select(
        "row.*"
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearModel,
    penalty: float = 1.0,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a logistic regression with damped Newton steps and an L2 `penalty` on the distance from `prior`."""
    design = np.column_stack([features, np.ones(len(features))])
    prior_coefs = coefs = np.append(prior.weights, prior.bias)

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        log_loss = np.sum(
            sample_weights * (np.logaddexp(0, log_odds) - labels * log_odds)
        )
        return log_loss + penalty * np.sum((candidate - prior_coefs) ** 2) / 2

    for _ in range(50):
        probabilities = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (sample_weights * (probabilities - labels)) + penalty * (
            coefs - prior_coefs
        )
        weighted_design = (
            design
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(coefs)), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
    return LinearModel(coefs[:-1], float(coefs[-1]))


def _view_columns() -> list[Column]:
    return [content_view().alias("content"), metadata_view().alias("metadata")]


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _build_feature_matrix(view: str, examples: pa.Table) -> np.ndarray:
    if view == "content":
        return content_matrix(examples[view])
    buckets = (
        examples[view].combine_chunks().flatten().to_numpy().reshape(len(examples), -1)
    )
    counts = np.zeros((len(examples), METADATA_HASH_BUCKETS), np.float32)
    np.add.at(counts, (np.arange(len(examples))[:, None], buckets), 1)
    return counts


def _log_odds(view: str, model: LinearModel) -> Column:
    def score_content(content: pa.Array) -> pa.Array:
        # Unlike a matrix product, this sum does not depend on the other rows in the batch.
        return pa.array(
            (content_matrix(content) * model.weights).sum(axis=1) + model.bias
        )

    if not model.weights.any():
        return lit(model.bias)
    if view == "content":
        return arrow_udf(score_content, "double")(view)
    weights = expr(
        f"array({', '.join(f'{weight!r}D' for weight in model.weights.tolist())})"
    )
    return aggregate(view, lit(model.bias), lambda acc, bucket: acc + weights[bucket])


def _fit_view(
    view: str,
    training: pa.Table,
    pseudo_labels: pa.Table,
    held_out: pa.Table,
    final: bool = False,
) -> LinearModel:
    """Fit on true labels and pseudo-labels, then calibrate the log-odds on the held-out labels.

    If `final` is set, the model is refitted with the held-out labels included once the calibration is fixed.
    """
    base_model = _fit_uncalibrated(view, training, pseudo_labels)
    log_odds = base_model.of(
        _build_feature_matrix(view, pa.concat_tables([training, held_out]))[
            len(training) :
        ]
    )
    calibrator = fit_logistic(
        log_odds[:, None], held_out["label"].to_numpy(), LinearModel(np.ones(1), 0.0)
    )
    if final:
        base_model = _fit_uncalibrated(
            view, pa.concat_tables([training, held_out]), pseudo_labels
        )
    return LinearModel(
        base_model.weights * calibrator.weights[0],
        float(base_model.bias * calibrator.weights[0] + calibrator.bias),
    )


def _fit_uncalibrated(
    view: str, labelled: pa.Table, pseudo_labels: pa.Table
) -> LinearModel:
    examples = pa.concat_tables([labelled, pseudo_labels], promote_options="default")
    features = _build_feature_matrix(view, examples)
    sample_weights = np.repeat(
        [1.0, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(pseudo_labels)]
    )
    zero_model = LinearModel(np.zeros(features.shape[1]), 0.0)
    mean, scale = _fit_scaler(view, features)
    features -= mean
    features /= scale
    scaled_model = fit_logistic(
        features,
        examples["label"].to_numpy(),
        zero_model,
        _L2_PENALTIES[view],
        sample_weights,
    )
    return LinearModel(
        scaled_model.weights / scale, float(scaled_model.of(-mean / scale))
    )


def _fit_scaler(view: str, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's centre and scale. Standardizing lets a rare symbol weigh as much as a common letter."""
    if view == "content":
        smoothing = np.full(features.shape[1], _LEAST_SPREAD)
        smoothing[-PAIR_SLOTS - WORD_SLOTS :] = _LEAST_HASHED_SPREAD
        return (
            features.mean(axis=0, dtype=float),
            features.std(axis=0, dtype=float) + smoothing,
        )
    return np.zeros(METADATA_HASH_BUCKETS), np.ones(METADATA_HASH_BUCKETS)


def _select_pseudo_labels(
    examples: DataFrame,
    log_odds: Column,
    combined_log_odds: Column,
    limit: int,
    positive_rate: float,
    min_confidence: float,
) -> pa.Table:
    """Pseudo-label up to `limit` unlabelled rows with the most confident predictions, stratified by `positive_rate`.

    A prediction qualifies only if its log-odds have the same sign as the `combined_log_odds` of both views.
    """
    # Filters are not pushed down through a generator, so each row is scored once and a task needs one Python worker.
    scores = inline(
        array(struct(log_odds.alias("odds"), combined_log_odds.alias("together")))
    )
    candidates = (
        examples.filter("label IS NULL")
        .select("*", scores)
        .filter((F.abs("odds") >= _logit(min_confidence)) & expr("odds * together > 0"))
        .drop("together")
        .withColumn("label", (col("odds") > 0).cast("double"))
    )
    bucket_col = floor(F.abs("odds") / _CONFIDENCE_STEP)
    histogram = candidates.groupBy("label", bucket_col).count().collect()

    def select_most_confident(label: int, fraction: float) -> DataFrame:
        bucket_sizes = {
            bucket: size
            for predicted_label, bucket, size in histogram
            if predicted_label == label
        }
        return _take_top_rows(
            candidates.filter(col("label") == label),
            bucket_col,
            bucket_sizes,
            round(limit * fraction),
        )

    return (
        select_most_confident(1, positive_rate)
        .union(select_most_confident(0, 1 - positive_rate))
        .drop("odds")
        .toArrow()
    )


def _take_top_rows(
    df: DataFrame, bucket_col: Column, bucket_sizes: dict[int, int], limit: int
) -> DataFrame:
    """Return the top `limit` rows, ordered by `bucket_col` descending and then by `draw`.

    A plain limit would make every task send that many rows to a single task. The bucket sizes locate the cutoff
    for a pre-filter, so all tasks combined send only about twice the limit.
    """
    remaining = limit
    for bucket, size in sorted(bucket_sizes.items(), reverse=True):
        if size >= remaining:
            is_sampled = col("draw") / 2.0**64 + 0.5 <= (2 * remaining + 100) / size
            df = df.filter(bucket_col >= when(is_sampled, bucket).otherwise(bucket + 1))
            break
        remaining -= size
    return (
        df.withColumn("level", bucket_col)
        .orderBy(desc("level"), "draw", "metadata")
        .limit(limit)
        .drop("level")
    )

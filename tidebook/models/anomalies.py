"""Multivariate anomaly detection on each protocol's daily signals.

Each signal is the log ratio of a daily metric to its median over the previous week. For each protocol,
a robust centre and scale per signal and a correlation matrix are estimated from the training days. With
few training days, scales are shrunk towards the global estimates, so new protocols can be scored too.

The score is the Mahalanobis distance normalized for the number of non-null signals, so it is about 1 on a
normal day. A TVL drop with a stable token price can thus be flagged even if neither is anomalous alone.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
)

from tidebook.functions.dates import day_window
from tidebook.functions.names import NATIVE_UNIT
from tidebook.functions.statistics import array_median
from tidebook.markets.prices import get_daily_closes
from tidebook.markets.yields import get_first_daily_rates
from tidebook.operators.keyed import union_all
from tidebook.session import checkpointed, register_module_by_value
from tidebook.sources.tokens import deduplicate_tokens_by_unit
from tidebook.trends.totals import PROTOCOL_DAY_KEY, compute_daily_totals

register_module_by_value(__name__)

SIGNALS = ["tvl", "price", "supply_apy", "wallet_usd", "wallet_count"]
ANOMALY_THRESHOLD = 4.0

# Weight of the global prior, in equivalent days of a protocol's own data. Without any training
# data, a signal's scale defaults to about 10%.
PRIOR_DAYS = 5
DEFAULT_SPREAD = 0.1

# Lower bound on a metric's ratio to its baseline, so that a drop to zero has a finite logarithm.
COLLAPSE_RATIO = 1e-3

# Scales have a floor of 1% per day, and correlations are shrunk towards zero by this weight.
MIN_SPREAD = 0.01
CORRELATION_WEIGHT = 0.7

# 80% of a normal distribution lies within 1.28 standard deviations of the mean.
_SPREAD_QUANTILE, _SPREAD_DEVIATIONS = 0.8, 1.2816

_SCORE_SCHEMA = (
    "protocol_name string, snapshot_date date, is_training boolean, signals int,"
    " anomaly_score double, main_signal string, main_signal_change double"
)


def build_daily_signals(
    protocols: DataFrame,
    tokens: DataFrame,
    snapshots: DataFrame,
    wallets: DataFrame,
    ticks: DataFrame,
    lending_rates: DataFrame,
) -> DataFrame:
    """Build one row per protocol and day with a column per signal, null where unavailable.

    Prices come from the protocol's marker token, falling back to the native coin if it has none. Wallet
    metrics are 0 on days when all wallets are empty.
    """
    protocol_names = protocols.select("protocol_id", "protocol_name")
    feeds = protocols.withColumn(
        "unit", coalesce("marker_unit", lit(NATIVE_UNIT))
    ).join(deduplicate_tokens_by_unit(tokens), "unit")
    valid_rates = lending_rates.where(
        "pool_name IS NOT NULL AND supply_apy BETWEEN 0 AND 1"
    )
    metrics = union_all(
        compute_daily_totals(snapshots)
        .withColumn("tvl", col("tvl_usd"))
        .join(protocol_names, "protocol_id"),
        get_daily_closes(ticks)
        .join(feeds, "feed_id")
        .selectExpr(
            "protocol_name", "price_date AS snapshot_date", "close_usd AS price"
        ),
        get_first_daily_rates(
            valid_rates.join(protocol_names, "protocol_name"),
            ["protocol_name", "pool_name"],
        )
        .groupBy("protocol_name", "snapshot_date")
        .agg(avg("supply_apy").alias("supply_apy")),
        wallets.groupBy(*PROTOCOL_DAY_KEY, "wallet_address")
        .agg(expr("greatest(sum(balance_usd), 0) AS held_usd"))
        .groupBy(*PROTOCOL_DAY_KEY)
        .agg(
            F.sum("held_usd").alias("wallet_usd"),
            expr("count_if(held_usd > 0) AS wallet_count"),
        )
        .join(protocol_names, "protocol_id"),
    ).unpivot(
        ["protocol_name", "snapshot_date"],
        [col(name).cast("double").alias(name) for name in SIGNALS],
        "signal",
        "figure",
    )

    previous_week_window = day_window(
        ["protocol_name", "signal"], "snapshot_date", -7, -1
    )
    return (
        metrics.where("figure IS NOT NULL")
        .withColumn(
            "usual", array_median(collect_list("figure").over(previous_week_window))
        )
        .where("usual > 0")
        .groupBy("protocol_name", "snapshot_date")
        .pivot("signal", SIGNALS)
        .agg(F.max(log(greatest(expr("figure / usual"), lit(COLLAPSE_RATIO)))))
    )


def score_days(signals: DataFrame, train_before: date) -> DataFrame:
    """Compute an anomaly score per protocol and day, training on the days before `train_before`.

    `main_signal` is the signal with the largest absolute z-score, and `main_signal_change` is its
    relative change. Each protocol's model is fitted in a single task, on one row per day.
    """
    daily_signals = checkpointed(
        signals.withColumn("is_training", col("snapshot_date") < train_before)
    )
    scale_exprs = [
        percentile_approx(F.abs(name), _SPREAD_QUANTILE) / _SPREAD_DEVIATIONS
        for name in SIGNALS
    ]
    scale_row = daily_signals.where("is_training").agg(*scale_exprs).first()
    global_scale = pd.Series(tuple(scale_row), SIGNALS, dtype=float).fillna(
        DEFAULT_SPREAD
    )
    return (
        daily_signals.groupBy("protocol_name")
        .applyInPandas(lambda pdf: _score_protocol(pdf, global_scale), _SCORE_SCHEMA)
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def _score_protocol(pdf: pd.DataFrame, global_scale: pd.Series) -> pd.DataFrame:
    pdf = pdf.sort_values("snapshot_date")
    training = pdf.loc[pdf["is_training"], SIGNALS]
    protocol_weight = training.count() / (training.count() + PRIOR_DAYS)
    centre = (protocol_weight * training.median()).fillna(0.0)
    protocol_scale = (training - centre).abs().quantile(
        _SPREAD_QUANTILE
    ) / _SPREAD_DEVIATIONS
    scale = (protocol_weight * protocol_scale).fillna(0.0) + (
        1 - protocol_weight
    ) * global_scale
    z_scores = (pdf[SIGNALS] - centre) / scale.clip(lower=MIN_SPREAD)
    correlation = _robust_correlation(z_scores[pdf["is_training"]])

    main_signal = z_scores.abs().idxmax(axis=1)
    return pdf[["protocol_name", "snapshot_date", "is_training"]].assign(
        signals=z_scores.count(axis=1),
        anomaly_score=[
            _mahalanobis_distance(row, correlation) for row in z_scores.to_numpy()
        ],
        main_signal=main_signal,
        main_signal_change=np.expm1(
            [pdf.at[index, name] for index, name in main_signal.items()]
        ),
    )


def _robust_correlation(z_scores: pd.DataFrame) -> np.ndarray:
    """Estimate the correlation matrix from clipped z-scores, with shrinkage towards the identity.

    Clipping limits the influence of past anomalies, and shrinkage keeps the matrix invertible.
    """
    clipped = z_scores.clip(-3, 3).fillna(0.0).to_numpy()
    norms = np.linalg.norm(clipped, axis=0)
    unit_vectors = clipped / np.where(norms > 0, norms, 1.0)
    correlation = CORRELATION_WEIGHT * unit_vectors.T @ unit_vectors
    np.fill_diagonal(correlation, 1.0)
    return correlation


def _mahalanobis_distance(z_scores: np.ndarray, correlation: np.ndarray) -> float:
    observed = ~np.isnan(z_scores)
    distance_sq = z_scores[observed] @ np.linalg.solve(
        correlation[np.ix_(observed, observed)], z_scores[observed]
    )
    return float(np.sqrt(distance_sq / observed.sum()))

"""Wallet behaviour models: exit (churn) prediction and holder segmentation."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnull,
    lag,
    last,
    least,
    lit,
    log,
    row_number,
    when,
)

from tidebook.functions.statistics import clamp
from tidebook.session import run_concurrently, staged

HOLDING_KEY = ["protocol_id", "asset_id", "wallet_address"]

# A holding has exited if it has no rows this many days or more after a snapshot.
EXIT_DAYS = 7

# Extra observed days required for training labels, so that a missed poll is not labelled as an exit.
CONFIRMATION_DAYS = 2

# A drop in log balance larger than this between consecutive rows counts as a withdrawal.
WITHDRAWAL_THRESHOLD = 0.15

SEGMENT_FEATURES = ["log_balance", "active_days", "protocol_count"]


def predict_exits(wallets: DataFrame, score_from: date, score_to: date) -> DataFrame:
    """Return the exit probability and actual outcome for each snapshot in the scoring period.

    Wallets tend to draw down their balance before exiting, so a logistic regression is fitted on recent
    balance changes. To avoid leakage, training features and labels only use rows before `score_from`.
    """
    day = col("snapshot_date")
    holding_window = Window.partitionBy(*HOLDING_KEY)
    horizon = date_add(day, EXIT_DAYS)
    training_cutoff = score_from - timedelta(days=EXIT_DAYS + CONFIRMATION_DAYS + 1)
    examples = staged(
        wallets.groupBy(*HOLDING_KEY, "snapshot_date")
        .agg(log(F.sum("balance_usd")).alias("log_balance"))
        .withColumns(
            {
                "exited": F.max(day).over(holding_window) < horizon,
                "known_exit": F.max(when(day < score_from, day)).over(holding_window)
                < horizon,
                "level": last("log_balance", ignorenulls=True).over(
                    _holding_history_window()
                ),
            }
        )
        .filter(day <= score_to)
        .select(
            *HOLDING_KEY,
            day,
            "exited",
            "known_exit",
            array(*_exit_features()).alias("features"),
        )
    ).withColumns(
        {"features": array_to_vector("features"), "label": expr("double(known_exit)")}
    )

    training = examples.filter(day <= training_cutoff)
    scored = examples.filter(day.between(score_from, score_to))
    exit_count, training_count = training.agg(
        count_if("known_exit"), count("*")
    ).first()
    if 0 < exit_count < training_count:
        model = LogisticRegression(regParam=0.01, maxIter=30).fit(training)
        scored = model.transform(scored).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    else:
        scored = scored.withColumn(
            "chance", lit((exit_count + 1) / (training_count + 2))
        )
    return wallets.join(scored, [*HOLDING_KEY, "snapshot_date"]).selectExpr(
        "snapshot_id",
        "protocol_id",
        "wallet_address",
        "snapshot_date",
        "exited",
        "chance AS exit_probability",
    )


def segment_wallets(
    wallets: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster wallets by balance, active days and protocol count, numbering segments by ascending balance.

    Runs k-means on the standardised features with several seeds and keeps the lowest-cost model.
    """
    # The collected sets are bounded by the number of calendar days and the number of protocols.
    profiles = staged(
        wallets.filter("balance_usd > 0")
        .groupBy("wallet_address")
        .agg(
            expr("log1p(double(sum(balance_usd)) / count(*)) AS log_balance"),
            expr("size(collect_set(snapshot_date)) AS active_days"),
            expr("size(collect_set(protocol_id)) AS protocol_count"),
        )
    )
    feature_stats = profiles.selectExpr(
        *(
            f"(avg({f}), if(min({f}) < max({f}), stddev_pop({f}), NULL))"
            for f in SEGMENT_FEATURES
        )
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    fit_tasks = [
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit, features_df
        )
        for seed in range(num_runs)
    ]
    model = min(
        run_concurrently(wallets.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_segment = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(features_df).select(
        *profiles.columns, cluster_to_segment[col("prediction")].alias("segment")
    )


def _holding_history_window() -> WindowSpec:
    return Window.partitionBy(*HOLDING_KEY).orderBy("snapshot_date")


def _exit_features() -> list[Column]:
    """Build features from a holding's history to date. `level` is the log of its last positive balance."""
    history_window = _holding_history_window()

    def clipped_change(current: Column, previous: Column) -> Column:
        return clamp(coalesce(current - previous, lit(0.0)), -2.0, 1.0)

    log_balances = [
        col("level"),
        *(lag("level", offset).over(history_window) for offset in (1, 2, 3)),
    ]
    log_changes = [
        clipped_change(current, previous)
        for current, previous in pairwise(log_balances)
    ]
    snapshot_number = row_number().over(history_window)
    return [
        *log_changes,
        *((change < -WITHDRAWAL_THRESHOLD).cast("double") for change in log_changes),
        clipped_change(
            log_balances[0],
            F.max("level").over(history_window.rowsBetween(-2 * EXIT_DAYS, 0)),
        ),
        isnull("log_balance").cast("double"),
        (snapshot_number == 1).cast("double"),
        log(least(snapshot_number, lit(2 * EXIT_DAYS))),
    ]

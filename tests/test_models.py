"""Model tests for holdout accuracy, look-ahead bias and behaviour on degenerate data."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import day, create_df, collect_sorted_rows, add_row_ids
from tests.comparison import connect
from tidebook.defaults import EXIT_SCORING_FROM, EXIT_SCORING_TO, FORECAST_FROM
from tidebook.functions.dates import utc_day
from tidebook.markets.sql import PRICE_CTES
from tidebook.models import anomalies, forecasts, price_ranges, queries, wallets
from tidebook.sources.inputs import read_input, read_inputs

CHANGED_FROM = day("2025-01-05")

_CONSECUTIVE_DAYS_SQL = """
    SELECT a, b, s.day, p.value, s.value FROM series s JOIN series p USING (a, b)
    WHERE p.day = s.day - 1 AND s.day >= '2025-01-01' ORDER BY ALL"""


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def extract_last_columns(rows, count):
    return np.array([row[-count:] for row in rows], dtype=float).T


def halve_values_from(df, column, date_col, start_date):
    value = col(column)
    halved = when(date_col >= start_date, value / 2).otherwise(value)
    return df.withColumn(column, halved.cast(df.schema[column].dataType))


def test_position_forecasts_outperform_naive_baseline(spark, input_dir):
    rows = collect_sorted_rows(queries.position_tvl_forecast(spark, input_dir))
    series_sql = """SELECT protocol_id AS a, address AS b, snapshot_date AS day, sum(tvl_usd) AS value
                FROM tvl_snapshots WHERE address <> 'Overall' GROUP BY ALL HAVING value > 0"""
    expected = (
        connect(input_dir)
        .sql(f"WITH series AS ({series_sql}) {_CONSECUTIVE_DAYS_SQL}")
        .fetchall()
    )
    assert [row[:-1] for row in rows] == expected
    previous, actual, forecast = np.log(extract_last_columns(rows, 3))
    assert np.abs(forecast - actual).mean() < 0.97 * np.abs(previous - actual).mean()


def test_rate_forecasts_outperform_naive_baseline(spark, input_dir):
    rows = collect_sorted_rows(queries.apy_forecast(spark, input_dir))
    series_sql = """SELECT protocol_name AS a, pool_name AS b, observed_at::DATE AS day,
                    arg_min(supply_apy, (observed_at, rate_id)) AS value
                FROM lending_rates WHERE supply_apy > 0 AND supply_apy < 1 GROUP BY ALL"""
    expected = (
        connect(input_dir)
        .sql(f"WITH series AS ({series_sql}) {_CONSECUTIVE_DAYS_SQL}")
        .fetchall()
    )
    assert [row[:-1] for row in rows] == expected
    previous, actual, forecast = extract_last_columns(rows, 3)
    assert ((forecast > 0) & (forecast < 1)).all()
    assert np.abs(forecast - actual).mean() < 0.95 * np.abs(previous - actual).mean()


def test_price_intervals_are_narrow_with_about_90_percent_coverage(spark, input_dir):
    rows = collect_sorted_rows(queries.price_range_forecast(spark, input_dir))
    p90_abs_return, holdout_count = connect(input_dir).sql(f"""
        WITH {PRICE_CTES}
        SELECT quantile_cont(abs(change), 0.9) FILTER (day < '2025-01-01'),
            count(change) FILTER (day >= '2025-01-01')
        FROM returns""").fetchall()[0]
    actual, low, high = extract_last_columns(rows, 3)
    assert len(rows) == holdout_count
    assert 0.8 <= ((low <= actual) & (actual <= high)).mean() <= 0.97
    assert 0 < np.log(high / low).mean() <= 3 * p90_abs_return


@pytest.mark.parametrize(
    ("model", "table", "value"),
    [
        (forecasts.forecast_positions, "tvl_snapshots", "tvl_usd"),
        (forecasts.forecast_supply_rates, "lending_rates", "supply_apy"),
        (price_ranges.forecast_ranges, "price_ticks", "price_usd"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, sample_dir, model, table, value):
    def collect_forecasts_through_change_date(df):
        result_df = model(df, FORECAST_FROM).withColumnRenamed(
            "price_date", "snapshot_date"
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                result_df.where(col("snapshot_date") <= CHANGED_FROM)
            )
        ]

    df = read_input(spark, sample_dir, table)
    perturbed_df = halve_values_from(df, value, utc_day("observed_at"), CHANGED_FROM)
    assert collect_forecasts_through_change_date(perturbed_df) == pytest.approx(
        collect_forecasts_through_change_date(df), rel=1e-9
    )


def test_constant_series_has_constant_forecast(spark):
    days = [FORECAST_FROM + timedelta(days=n) for n in range(-80, 2)]
    snapshots_df = create_df(
        spark, "tvl_snapshots", add_row_ids((1, None, d, "a", 5) for d in days)
    )
    assert collect_sorted_rows(
        forecasts.forecast_positions(snapshots_df, FORECAST_FROM), "forecast_usd"
    ) == [(5,), (5,)]
    ticks_df = create_df(
        spark, "price_ticks", add_row_ids(("peg", 1, str(d)) for d in days)
    )
    assert (
        collect_sorted_rows(
            price_ranges.forecast_ranges(ticks_df, FORECAST_FROM), "low_usd", "high_usd"
        )
        == [(1, 1)] * 2
    )


def test_forecast_learns_from_short_history(spark):
    def forecast_growth_ratio(values):
        rows = [
            ("a", FORECAST_FROM + timedelta(days=n - len(values) + 1), v)
            for n, v in enumerate(values)
        ]
        series_df = create_df(
            spark, "name string, snapshot_date date, actual double", rows
        )
        (row,) = forecasts.forecast_next_day(
            series_df, ["name"], FORECAST_FROM
        ).collect()
        return row.forecast / row.previous

    assert forecast_growth_ratio([1.5**n for n in range(20)]) > 1.1
    assert forecast_growth_ratio([1.0, 1.01, 2.0] * 6 + [1.0]) < 0.9


def test_forecast_treats_spike_as_transient_and_new_asset_as_level_shift(
    spark, large_sample_dir
):
    days = [FORECAST_FROM + timedelta(days=n) for n in range(5)]
    rows = [(-1, 1, d, address, 100) for d in days for address in ("added", "glitch")]
    rows += [(-1, 2, days[3], "added", 900), (-1, 1, days[3], "glitch", 900)]
    snapshots_df = read_input(spark, large_sample_dir, "tvl_snapshots")
    snapshots_df = snapshots_df.union(
        create_df(spark, "tvl_snapshots", add_row_ids(rows))
    )
    result_df = forecasts.forecast_positions(snapshots_df, FORECAST_FROM).where(
        "protocol_id = -1"
    )
    forecast = dict(
        collect_sorted_rows(
            result_df.where(col("snapshot_date") == days[4]), "address", "forecast_usd"
        )
    )
    assert forecast["glitch"] < 300 and forecast["added"] > 700


def test_exit_predictions_meet_minimum_roc_auc(spark, input_dir):
    predictions_df = queries.wallet_exit_prediction(spark, input_dir)
    rows = collect_sorted_rows(
        predictions_df, "snapshot_id", "exited", "exit_probability"
    )
    labels = connect(input_dir).sql(
        """
        SELECT snapshot_id,
            max(snapshot_date) OVER (PARTITION BY protocol_id, asset_id, wallet_address) < snapshot_date + 7
        FROM wallet_snapshots QUALIFY snapshot_date BETWEEN '2024-12-27' AND '2025-01-02' ORDER BY 1"""
    )
    assert [row[:2] for row in rows] == labels.fetchall()

    exited, probabilities = extract_last_columns(rows, 2)
    n_positive = exited.sum()
    n_negative = len(exited) - exited.sum()
    roc_auc = (
        pd.Series(probabilities).rank() @ exited - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert roc_auc >= 0.75


def test_exit_probability_has_no_lookahead_bias(spark, sample_dir):
    def predict_first_day_probabilities(df):
        result_df = wallets.predict_exits(df, EXIT_SCORING_FROM, EXIT_SCORING_TO)
        first_day_df = result_df.where(col("snapshot_date") == EXIT_SCORING_FROM)
        return dict(
            collect_sorted_rows(first_day_df, "snapshot_id", "exit_probability")
        )

    df = read_input(spark, sample_dir, "wallet_snapshots")
    truncated_df = df.where(col("snapshot_date") <= EXIT_SCORING_FROM)
    assert predict_first_day_probabilities(truncated_df) == pytest.approx(
        predict_first_day_probabilities(df), rel=1e-9
    )


def test_wallet_clusters_are_compact_and_stable(spark, input_dir):
    rows = collect_sorted_rows(queries.wallet_segments(spark, input_dir))
    expected_features = connect(input_dir).sql(
        """
        SELECT ln(1 + avg(balance_usd)), count(DISTINCT snapshot_date), count(DISTINCT protocol_id)
        FROM wallet_snapshots WHERE balance_usd > 0 GROUP BY wallet_address ORDER BY wallet_address"""
    )
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert features == pytest.approx(np.array(expected_features.fetchall()), rel=1e-12)

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), labels].sum()
        <= (scaled_features**2).sum() / 2
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("balances", "segments"), [([5, 5, 5, 0, -1], [0, 0, 0]), ([5, 900, 5], [0, 1, 0])]
)
def test_segmentation_handles_fewer_distinct_profiles_than_clusters(
    spark, balances, segments
):
    rows = [(1, 1, "2025-07-10", str(n), balance) for n, balance in enumerate(balances)]
    result_df = wallets.segment_wallets(
        create_df(spark, "wallet_snapshots", add_row_ids(rows))
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == segments


def test_correlation_break_scores_higher_than_correlated_move(spark):
    rng = Random(0)
    moves = [rng.gauss(0, 0.05) for _ in range(60)]
    history = [(move + rng.gauss(0, 0.005), move) for move in moves]
    daily_signals = [*history, (-0.12, -0.12), (-0.12, 0.12), (None, 0.01)]
    rows = [
        ("Tarn", FORECAST_FROM + timedelta(days=n - 60), *signals)
        for n, signals in enumerate(daily_signals)
    ]
    rows.append(("Without a past", FORECAST_FROM, 9.0))
    signals_ddl = ", ".join(f"{name} double" for name in anomalies.SIGNALS)
    signals_df = create_df(
        spark, f"protocol_name string, snapshot_date date, {signals_ddl}", rows
    )

    scored_df = anomalies.score_days(signals_df, FORECAST_FROM).where("NOT is_training")
    scores = collect_sorted_rows(
        scored_df, "protocol_name", "snapshot_date", "anomaly_score"
    )
    correlated_score, divergent_score, normal_score, cold_start_score = (
        row[-1] for row in scores
    )
    assert (
        normal_score
        < correlated_score
        < anomalies.ANOMALY_THRESHOLD
        < divergent_score
        < cold_start_score
    )


def test_flags_drained_protocol_with_low_holdout_anomaly_rate(spark, large_sample_dir):
    table_names = (
        "protocols",
        "tokens",
        "tvl_snapshots",
        "wallet_snapshots",
        "price_ticks",
        "lending_rates",
    )
    tables = read_inputs(spark, large_sample_dir, *table_names)
    is_exploit = (col("protocol_id") == 3) & (col("snapshot_date") == CHANGED_FROM)
    tables[2] = tables[2].withColumn(
        "tvl_usd", col("tvl_usd") / when(is_exploit, 20).otherwise(1)
    )

    scored_df = anomalies.score_days(
        anomalies.build_daily_signals(*tables), FORECAST_FROM
    )
    holdout_df = scored_df.where("NOT is_training").join(tables[0], "protocol_name")
    holdout_df = holdout_df.withColumn("hit", is_exploit).toPandas()
    (exploit_row,) = holdout_df[holdout_df["hit"]].itertuples()
    assert (exploit_row.is_anomaly, exploit_row.main_signal) == (True, "tvl")
    assert exploit_row.main_signal_change < -0.9
    assert holdout_df["is_anomaly"].mean() < 0.1


def test_zero_balances_score_at_least_as_high_as_near_zero_balances(spark):
    remaining_share_by_protocol = {1: "0.05", 2: "0"}
    balances = [
        (protocol, 1, FORECAST_FROM + timedelta(days=n), wallet, share if n == 0 else 1)
        for protocol, share in remaining_share_by_protocol.items()
        for n in range(-20, 1)
        for wallet in "abc"
    ]
    rows_by_table = {
        "protocols": [(1, "Nearly"), (2, "Wholly")],
        "wallet_snapshots": add_row_ids(balances),
    }
    table_names = (
        "protocols",
        "tokens",
        "tvl_snapshots",
        "wallet_snapshots",
        "price_ticks",
        "lending_rates",
    )
    signals_df = anomalies.build_daily_signals(
        *(create_df(spark, name, rows_by_table.get(name, [])) for name in table_names)
    )
    scored_df = anomalies.score_days(signals_df, FORECAST_FROM).where(
        "NOT is_training AND is_anomaly"
    )
    scores = dict(collect_sorted_rows(scored_df, "protocol_name", "anomaly_score"))
    assert scores["Wholly"] >= scores["Nearly"]

"""Next-day forecasts of position values and lending rates.

Both kinds of series drift slowly with high daily noise, so reverting towards recent rolling medians
improves on the naive previous-day forecast. A single robust regression, pooled over all series in
log space, estimates the strength of the reversion and the day-of-week effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    exp,
    expr,
    lag,
    lit,
    log,
    nanvl,
    struct,
    when,
)

from tidebook.functions.dates import utc_day
from tidebook.functions.names import OVERALL_ADDRESS
from tidebook.functions.statistics import array_median, clamp
from tidebook.session import staged

MEDIAN_WINDOW_SIZES = (3, 7, 28)

# Ridge penalty, in equivalent non-zero changes. Keeps forecasts near the previous value when history is short.
PRIOR_MOVES = 5

# In log space: the threshold separating a jump from daily noise, and the cap on a missing asset's rebound.
JUMP_THRESHOLD = 0.3
MAX_REBOUND = 1.5

# Keeps forecasts within a factor of e^20 of the previous value, even with extreme feature values.
_MAX_LOG_CHANGE = 20.0


def forecast_positions(snapshots: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast TVL per protocol and address for each day that follows a day with positive TVL.

    Jumps are modelled by cause. If the asset count is unchanged, the jump is a transient outlier. A missing
    asset usually reappears, but may have been sold. An added asset is a permanent level shift.
    """
    position_key = ["protocol_id", "address"]
    position_window = Window.partitionBy(*position_key).orderBy("snapshot_date")
    prev_asset_count = lag("assets").over(position_window)
    baseline_window = position_window.rowsBetween(-3, -2)
    series = (
        snapshots.filter(col("address") != OVERALL_ADDRESS)
        .groupBy(*position_key, "snapshot_date")
        .agg(
            F.sum("tvl_usd").alias("actual"),
            count_distinct(struct("asset_id")).alias("assets"),
        )
        .filter("actual > 0")
        .withColumns(
            {
                "asset_added": prev_asset_count > F.max("assets").over(baseline_window),
                "asset_missing": prev_asset_count
                < F.min("assets").over(baseline_window),
            }
        )
    )
    jump = expr(f"if(size(last_3) = 3 AND abs(pull_3) > {JUMP_THRESHOLD}, pull_3, 0D)")
    features = [
        when(expr("NOT asset_added AND NOT asset_missing"), jump).otherwise(0.0),
        when(col("asset_missing"), clamp(jump, -MAX_REBOUND, MAX_REBOUND)).otherwise(
            0.0
        ),
        *(expr(f"double(weekday(snapshot_date) = {weekday})") for weekday in range(7)),
    ]
    return forecast_next_day(
        series, position_key, forecast_from, features, max_pull=JUMP_THRESHOLD
    ).withColumnsRenamed(
        {name: f"{name}_usd" for name in ("previous", "actual", "forecast")}
    )


def forecast_supply_rates(lending_rates: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast each pool's supply APY for each day that follows a day with a valid rate."""
    pool_key = ["protocol_name", "pool_name"]
    valid_rates = lending_rates.dropna(subset=pool_key).filter(
        "supply_apy > 0 AND supply_apy < 1"
    )
    # The previous day's midrange includes polls more recent than its first, and is unaffected by duplicates.
    series = (
        valid_rates.groupBy(*pool_key, utc_day("observed_at").alias("snapshot_date"))
        .agg(
            expr("min_by(supply_apy, struct(observed_at, rate_id)) AS actual"),
            expr("(ln(min(supply_apy)) + ln(max(supply_apy))) / 2 AS midrange"),
        )
        .withColumn(
            "midrange",
            lag("midrange").over(
                Window.partitionBy(*pool_key).orderBy("snapshot_date")
            ),
        )
    )
    return (
        forecast_next_day(
            series, pool_key, forecast_from, [expr("midrange - ln(previous)")]
        )
        .withColumn("forecast", clamp(col("forecast"), 1e-8, 1 - 1e-8))
        .withColumnsRenamed(
            {name: f"{name}_apy" for name in ("previous", "actual", "forecast")}
        )
    )


def forecast_next_day(
    series: DataFrame,
    key: Sequence[str],
    forecast_from: date,
    extra_features: Sequence[Column] = (),
    max_pull: float = _MAX_LOG_CHANGE,
) -> DataFrame:
    """Train on the days before `forecast_from` and produce one-day-ahead forecasts from that date on.

    `series` must have one positive `actual` per key and `snapshot_date`. The result has `previous`,
    `actual` and `forecast`. Extra features may reference `previous` and `pull_<n>`, the log ratio of the
    median of the last n values to `previous`. The built-in `pull_<n>` features are clipped to
    +/- `max_pull`. If no series changes in the training data, the forecast is the previous value.
    """
    window = Window.partitionBy(*key).orderBy("snapshot_date")
    reversion_features = {
        f"pull_{size}": array_median(col(f"last_{size}")) - log("previous")
        for size in MEDIAN_WINDOW_SIZES
    }
    clipped_features = [
        clamp(col(name), -max_pull, max_pull) for name in reversion_features
    ]
    examples = staged(
        series.withColumns(
            {
                "previous": lag("actual").over(window),
                "previous_date": lag("snapshot_date").over(window),
                **{
                    f"last_{size}": collect_list(log("actual")).over(
                        window.rowsBetween(-size, -1)
                    )
                    for size in MEDIAN_WINDOW_SIZES
                },
            }
        )
        .filter("date_diff(snapshot_date, previous_date) = 1")
        .withColumns(reversion_features)
        .select(
            *key,
            "snapshot_date",
            "previous",
            "actual",
            array(*clipped_features, *extra_features).alias("features"),
        )
    ).withColumn("label", expr("ln(actual) - ln(previous)"))

    is_training = col("snapshot_date") < forecast_from
    if change_count := examples.filter(is_training).filter("label <> 0").count():
        examples = examples.withColumn("features", array_to_vector("features"))
        # With epsilon close to 1, the Huber loss approximates absolute error, which is robust to outliers.
        regression = LinearRegression(
            loss="huber",
            epsilon=1.1,
            regParam=PRIOR_MOVES / change_count,
            fitIntercept=False,
            maxIter=40,
        )
        predictions = regression.fit(examples.filter(is_training)).transform(
            examples.filter(~is_training)
        )
    else:
        predictions = examples.filter(~is_training).withColumn("prediction", lit(0.0))

    log_change = clamp(nanvl("prediction", lit(0.0)), -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE)
    forecast = col("previous") * exp(log_change)
    return predictions.select(
        *key, "snapshot_date", "previous", "actual", forecast.alias("forecast")
    )

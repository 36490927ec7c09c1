"""As-of joins, episode detection and gap filling, without loading a full raw time series into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    struct,
)

from tidebook.functions.dates import date_sequence
from tidebook.operators.keyed import union_all
from tidebook.operators.slices import (
    preceding_slices_window,
    running_slice_window,
    range_partition,
    with_carry,
)


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    look_ahead: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before its timestamp.

    With `look_ahead`, match the earliest event at or after the timestamp instead. `events` must be
    unique per key and timestamp. Both sides are unioned and sorted, then each event is forward-filled
    into the rows that follow it. A row hash breaks timestamp ties, so tied rows can span partitions.
    """
    value_cols = [name for name in events.columns if name not in (*key_cols, time_col)]
    combined = union_all(
        df.withColumn("_spread", F.hash(*df.columns)),
        events.select(*key_cols, time_col, struct(*value_cols).alias("_event")),
    )
    partitioned = range_partition(
        combined,
        [
            *key_cols,
            desc(time_col) if look_ahead else asc(time_col),
            asc_nulls_first("_spread"),
        ],
    )
    carried_event = last("_closing", ignorenulls=True).over(
        preceding_slices_window(key_cols)
    )
    carry = (
        partitioned.groupBy(*key_cols, "_slice")
        .agg(expr("max_by(_event, if(_event IS NULL, NULL, _row)) AS _closing"))
        .select(*key_cols, "_slice", carried_event.alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    filled = partitioned.withColumn(
        "_event", last("_event", ignorenulls=True).over(running_slice_window(key_cols))
    )
    return (
        with_carry(filled.filter("_spread IS NOT NULL"), carry, key_cols)
        .withColumn("_event", coalesce("_event", "_carried"))
        .select(*df.columns, "_event.*")
    )


def find_episodes(
    readings: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    is_active: Column,
    *aggregations: Column,
) -> DataFrame:
    """Return one row per episode: a maximal sequence of consecutive readings where `is_active` is true.

    `readings` must be unique per key and timestamp. `started_at` is the timestamp of the episode's first
    reading and `ended_at` is that of the next inactive reading, or null. `aggregations` are computed
    over the episode's readings.
    """
    inactive = readings.filter(~is_active).select(
        *key_cols, time_col, col(time_col).alias("ended_at")
    )
    with_end = asof_join(
        readings.filter(is_active), inactive, key_cols, time_col, look_ahead=True
    )
    return with_end.groupBy(*key_cols, "ended_at").agg(
        F.min(time_col).alias("started_at"), *aggregations
    )


def forward_fill(
    df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    end_date: Column,
    step_days: int = 1,
) -> DataFrame:
    """Repeat each row every `step_days` until the next row with the same key, or through `end_date`.

    `df` must be unique per key and date. `carried_from` is the date of the original row.
    """
    next_date = lead(date_col).over(Window.partitionBy(*key_cols).orderBy(date_col))
    intervals = df.withColumns(
        {"carried_from": col(date_col), "_until": end_date}
    ).withColumn("_until", least(date_sub(next_date, 1), col("_until")))
    dates = date_sequence(col("carried_from"), col("_until"), step_days)
    return intervals.withColumn(date_col, explode(dates)).drop("_until")


def with_previous_day(
    df: DataFrame, key_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return each key's distinct dates, except the first, with the preceding one as `previous_date`."""
    previous_date = lag(date_col).over(Window.partitionBy(*key_cols).orderBy(date_col))
    dates = (
        df.select(*key_cols, date_col)
        .distinct()
        .withColumn("previous_date", previous_date)
    )
    return dates.filter("previous_date IS NOT NULL")

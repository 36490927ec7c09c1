"""UTC date and calendar utilities. All functions are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

CALENDAR_FUNCTION = "calendar"

# Date dimension attributes: column name -> (SQL type, SQL expression template).
_CALENDAR_PARTS = {
    "year": ("smallint", "year({})"),
    "month": ("smallint", "month({})"),
    "day": ("smallint", "dayofmonth({})"),
    "day_of_week": ("smallint", "dayofweek({}) - 1"),
    "day_name": ("string", "date_format({}, 'EEEE')"),
    "month_name": ("string", "date_format({}, 'MMMM')"),
    "quarter": ("smallint", "quarter({})"),
    "week_of_year": ("smallint", "weekofyear({})"),
}


def to_utc_date(as_of: datetime | date) -> date:
    """Convert a job's as-of argument to a UTC date. Naive datetimes are treated as UTC."""
    if not isinstance(as_of, datetime):
        return as_of
    return (as_of.astimezone(UTC) if as_of.tzinfo else as_of).date()


def date_key(day: date) -> int:
    """Convert a Python date to a date dimension key, such as 20250110."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_of_key(key: int) -> date:
    """Convert a date dimension key to a Python date."""
    return date(key // 10_000, key // 100 % 100, key % 100)


def epoch_period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds` in UTC."""
    return timestamp_seconds(epoch_period_index(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str, offset_days: int = 0) -> Column:
    """Return the UTC date of a timestamp, optionally shifted by `offset_days`."""
    day = date_from_unix_date(epoch_period_index(timestamp, DAY_SECONDS))
    return date_add(day, offset_days) if offset_days else day


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_id(day: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202501."""
    return year(day) * 100 + month(day)


def time_id(day: Column | str) -> Column:
    """Compute the date dimension key from the date, so fact tables need no dimension lookup."""
    return month_id(day) * 100 + dayofmonth(day)


def time_id_to_date(time_id_column: str = "time_id") -> Column:
    """Convert a date dimension key column to a date."""
    key = time_id_column
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def calendar_parts(day: str) -> dict[str, Column]:
    """Return the date dimension attributes for column `day`. Sunday is weekday 0 and weeks are ISO weeks."""
    return {
        name: F.expr(expr.format(day)).cast(dtype)
        for name, (dtype, expr) in _CALENDAR_PARTS.items()
    }


def register_calendar(spark: SparkSession) -> None:
    """Register `calendar(start_date, end_date)` as a temporary SQL table function. It needs no date table.

    The function returns `calendar_date`, `time_id` and the `calendar_parts` for each date in the inclusive range.
    A reversed range or a null date returns no rows.
    """
    key_expr = "year({0}) * 10000 + month({0}) * 100 + dayofmonth({0})"
    columns = {
        "calendar_date": ("date", "{}"),
        "time_id": ("int", key_expr),
        **_CALENDAR_PARTS,
    }
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {CALENDAR_FUNCTION}(start_date date, end_date date)
        RETURNS TABLE ({", ".join(f"{name} {dtype}" for name, (dtype, _) in columns.items())})
        RETURN SELECT {", ".join(f"CAST({expr.format('one_day')} AS {dtype})" for dtype, expr in columns.values())}
        FROM (SELECT explode(if(start_date <= end_date, sequence(start_date, end_date), NULL)) AS one_day)"""
    )


def date_sequence(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null for a reversed range."""
    return when(start <= end, sequence(start, end, F.expr(f"INTERVAL {step_days} DAY")))


def in_trailing_days(day: Column, as_of: datetime | date, days: int) -> Column:
    """Check whether `day` is the as-of date or one of the `days - 1` days before it."""
    end_date = to_utc_date(as_of)
    return day.between(end_date - timedelta(days=days - 1), end_date)


def on_days(timestamp: Column, days: Collection[date]) -> Column:
    """Check whether the timestamp falls on any of the UTC dates, using range predicates to allow data skipping."""
    one_day = timedelta(days=1)
    midnights = {datetime(day.year, day.month, day.day, tzinfo=UTC) for day in days}
    starts = sorted(start for start in midnights if start - one_day not in midnights)
    ends = sorted(
        start + one_day for start in midnights if start + one_day not in midnights
    )
    return reduce(
        or_,
        ((timestamp >= start) & (timestamp < end) for start, end in zip(starts, ends)),
        lit(False),
    )


def day_window(
    key: Sequence[str], day: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Build a range window in calendar days relative to the current row. Missing days are not filled."""
    return (
        Window.partitionBy(*key)
        .orderBy(unix_date(day))
        .rangeBetween(start_offset, end_offset)
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 in UTC, such as 2025-01-02T03:04:05.000600+00:00. Microseconds are omitted if zero."""
    seconds = pmod(unix_seconds(timestamp), DAY_SECONDS)
    micros = pmod(unix_micros(timestamp), 1_000_000)
    time_parts = [
        floor(seconds / HOUR_SECONDS),
        floor(seconds / MINUTE_SECONDS) % 60,
        seconds % 60,
    ]
    return concat(
        utc_day(timestamp).cast("string"),
        lit("T"),
        concat_ws(":", *[_zero_pad(part, 2) for part in time_parts]),
        when(micros > 0, concat(lit("."), _zero_pad(micros, 6))).otherwise(""),
        lit("+00:00"),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")

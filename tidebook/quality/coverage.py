"""Detect gaps in each protocol's daily snapshots."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tidebook.functions.dates import CALENDAR_FUNCTION, register_calendar, to_utc_date
from tidebook.functions.names import is_overall
from tidebook.operators.keyed import union_all
from tidebook.session import staged

_COUNT_COLUMNS = ["overall_rows", "detail_rows", "wallet_rows"]


def compute_daily_coverage(
    protocols: DataFrame,
    snapshots: DataFrame,
    wallets: DataFrame,
    as_of: datetime | date,
) -> DataFrame:
    """Return calendar attributes and row counts by type per protocol and day, from its first snapshot to `as_of`.

    The date spine comes from the calendar function exposed to SQL users, so days with no rows have zero counts.
    Snapshots of unknown protocols are ignored.
    """
    calendar_date = col("snapshot_date").alias("calendar_date")
    all_snapshots = union_all(
        snapshots.select(
            "protocol_id", calendar_date, is_overall(col("address")).alias("is_overall")
        ),
        wallets.select("protocol_id", calendar_date),
    )
    counts = staged(
        all_snapshots.filter(col("calendar_date") <= to_utc_date(as_of))
        .groupBy("protocol_id", "calendar_date")
        .agg(
            expr("count_if(is_overall) AS overall_rows"),
            expr("count_if(NOT is_overall) AS detail_rows"),
            expr("count_if(is_overall IS NULL) AS wallet_rows"),
        )
    )
    first_dates = counts.groupBy("protocol_id").agg(
        F.min("calendar_date").alias("first_day")
    )
    date_ranges = protocols.join(first_dates, "protocol_id").withColumn(
        "last_day", lit(to_utc_date(as_of))
    )

    spark = protocols.sparkSession
    register_calendar(spark)
    calendar_sql = f"{CALENDAR_FUNCTION}(first_day, last_day)"
    date_spine = spark.sql(
        f"SELECT protocol_id, protocol_name, days.* FROM {{spans}}, LATERAL {calendar_sql} days",
        spans=date_ranges,
    )
    coverage = date_spine.join(counts, ["protocol_id", "calendar_date"], "left")
    return coverage.select(*date_spine.columns, *_COUNT_COLUMNS).fillna(
        0, _COUNT_COLUMNS
    )

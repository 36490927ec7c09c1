"""Running sums and maxima over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidebook.operators.slices import (
    preceding_slices_window,
    running_slice_window,
    range_partition,
    with_carry,
)


def prefix_scan(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, sorted by `order` and excluding the current row.

    `sums` and `maxima` map output column names to input column names. The first row of each key
    gets a sum of 0 and a null maximum. Range partitions are scanned in parallel, then adjusted by a
    second scan over one summary row per partition.
    """
    aggs = {name: F.sum(column) for name, column in sums.items()}
    aggs |= {name: F.max(column) for name, column in (maxima or {}).items()}
    partitioned = range_partition(df, [*key_cols, *order])

    summaries = partitioned.groupBy(*key_cols, "_slice").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    carry_cols = [
        (F.sum if name in sums else F.max)(name)
        .over(preceding_slices_window(key_cols))
        .alias(f"_carried_{name}")
        for name in aggs
    ]
    num_preceding_slices = (
        count("*").over(preceding_slices_window(key_cols)).alias("_earlier_slices")
    )
    carry = summaries.select(
        *key_cols, "_slice", *carry_cols, num_preceding_slices
    ).filter("_earlier_slices > 0")

    preceding_rows_window = running_slice_window(key_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_scan = partitioned.withColumns(
        {name: agg.over(preceding_rows_window) for name, agg in aggs.items()}
    )
    return with_carry(local_scan, carry, key_cols).selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sums
        ),
        *(f"greatest({name}, _carried_{name}) AS {name}" for name in maxima or {}),
    )

"""Exact row numbers, ranks and quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tidebook.operators.keyed import join_null_safe, prepare_lookup
from tidebook.operators.slices import (
    preceding_slices_window,
    running_slice_window,
    range_partition,
    with_carry,
)


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    output_column: str = "position",
) -> DataFrame:
    """Add consecutive row numbers per key, starting at 1, in a single shuffle.

    An empty key treats the whole table as one group. `order` should uniquely identify rows, since tied
    rows all go to the same partition.
    """
    partitioned = range_partition(df, [*key, *order])
    preceding_count = coalesce(
        F.sum("_size").over(preceding_slices_window(key)), lit(0)
    )
    offsets = (
        partitioned.groupBy(*key, "_slice")
        .agg(expr("count(*) AS _size"), expr("min(_row) AS _first_row"))
        .select(
            *key, "_slice", (preceding_count - col("_first_row") + 1).alias("_shift")
        )
    )
    if key:
        with_offsets = join_null_safe(
            partitioned, prepare_lookup(offsets), [*key, "_slice"], "left"
        )
    else:
        with_offsets = with_carry(partitioned, offsets, key)
    return with_offsets.selectExpr(*df.columns, f"_row + _shift AS {output_column}")


def rank_values(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return rank statistics for each distinct value within each key.

    `ties`, `below` and `above` count the key's rows with an equal, smaller and larger value, respectively.
    """
    partitioned = range_partition(
        df.groupBy(*key, value).agg(expr("count(*) AS ties")), [*key, value]
    )
    carry = (
        partitioned.groupBy(*key, "_slice")
        .agg(expr("sum(ties) AS _size"))
        .withColumns(
            {
                "_earlier": F.sum("_size").over(preceding_slices_window(key)),
                "_total": F.sum("_size").over(Window.partitionBy(*key)),
            }
        )
        .filter("_total > _size")
    )
    slice_window = running_slice_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = partitioned.withColumns(
        {
            "_so_far": F.sum("ties").over(running_slice_window(key)),
            "_in_slice": F.sum("ties").over(slice_window),
        }
    )
    cum_count = "(coalesce(_earlier, 0) + _so_far)"
    return with_carry(with_counts, carry, key).selectExpr(
        *key,
        value,
        "ties",
        f"{cum_count} - ties AS below",
        f"coalesce(_total, _in_slice) - {cum_count} AS above",
    )


def lower_quantile(value: str, fraction: float) -> Column:
    """Aggregate `rank_values` output to the nearest-rank quantile: the value at `ceil(fraction * n)` of n rows."""
    return expr(
        f"min({value}) FILTER (WHERE below + ties >= {fraction} * (below + ties + above))"
    )

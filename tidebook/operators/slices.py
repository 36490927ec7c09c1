"""Range partitioning helpers for ordered operations on groups of any size.

A window partitioned by the group key would sort each group in a single task. Range partitioning instead
splits the sorted rows into roughly equal partitions (slices), regardless of key or time skew, so a
large group spans many consecutive slices. Operators process each slice independently, then adjust
the result using one summary row from each of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast

from tidebook.operators.keyed import join_null_safe
from tidebook.session import checkpointed


def range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range partition and sort rows, adding the partition id `_slice` and a `_row` id consecutive within it.

    Partition boundaries are sampled. Checkpointing fixes them, so that later passes and retries after
    an executor failure all see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )


def preceding_slices_window(key: Sequence[str]) -> WindowSpec:
    """Return a window over a key's preceding slices. Expects one summary row per key and slice."""
    return (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_slice_window(key: Sequence[str]) -> WindowSpec:
    """Return a window over a key's rows within a slice, up to and including the current row."""
    return (
        Window.partitionBy("_slice", *key)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_carry(
    partitioned: DataFrame, carry: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join the values each key carries over from other slices; these are null for single-slice keys.

    `carry` only has rows for keys that cross a slice boundary. There are at most two such keys per slice,
    so the broadcast size is bounded by the number of partitions.
    """
    return join_null_safe(partitioned, broadcast(carry), [*key, "_slice"], "left")

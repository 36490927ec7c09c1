"""Per-key row selection, and joins on nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tidebook.session import checkpointed

BROADCAST_ROW_LIMIT = 200_000
PUSHED_ID_LIMIT = 100
HOT_KEY_PARTS = 1024
# A Bloom filter of this many 64-bit words stays selective up to about 20 million keys.
FILTER_WORDS = 1 << 20


def top_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    position: str = "position",
) -> DataFrame:
    """Return the first `count` rows per key by `order`, numbered from 1.

    Spark also applies rank filters of up to 1,000 rows before the shuffle, so each task shuffles
    at most `count` rows per key regardless of its input size.
    """
    ranked = rows.withColumn(
        position, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(f"{position} <= {count}")


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`. Null keys are treated as equal."""
    return top_per_key(rows, key, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the `order` columns for each key."""
    return first_per_key(rows, key, [desc(name) for name in order])


def sort_prefix(first: str, *others: str) -> Column:
    """Build a hash to prepend to a wide sort key. Rows with the same `first` value stay together.

    Spark sorts on an eight-byte key prefix, and only fetches and compares full rows when prefixes are equal.
    """
    return shiftleft(xxhash64(first), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(first, *others), 32)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {name: f"_other_{name}" for name in key}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input files without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, *hot_keys: object
) -> DataFrame:
    """Left join to `lookup`, salting `hot_keys` and null keys to spread their rows across tasks.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries. Salting is
    skipped if `lookup` is small enough for Spark to broadcast.
    """
    if (
        estimate_size_in_bytes(lookup)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return rows.join(lookup, key, "left").select(
            *rows.columns, *lookup.drop(key).columns
        )
    num_salts = when(isnull(key) | col(key).isin(*hot_keys), HOT_KEY_PARTS).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], "left").select(
        *rows.columns, *lookup.drop(key).columns
    )


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true for all rows whose `key` is in `keys_df`. False positives are possible.

    The keys are broadcast as a Bloom filter of at most `FILTER_WORDS` rows, so `rows` is not shuffled.
    """
    word_index = pmod(xxhash64(key), lit(FILTER_WORDS)).alias("_word")
    bitmask = expr(
        f"shiftleft(1L, hash({key}) & 63) | shiftleft(1L, shiftright(hash({key}), 6) & 63)"
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    return probed.select(
        *rows.columns,
        bitmask.bitwiseAND(col("_bits")).eqNullSafe(bitmask).alias(flag_column),
    )


def filter_by_ids(rows: DataFrame, dimension: DataFrame, id_column: str) -> DataFrame:
    """Keep rows whose id is in `dimension`. Short id lists use an IN filter to allow predicate pushdown."""
    id_rows = dimension.select(id_column).take(PUSHED_ID_LIMIT + 1)
    if len(id_rows) > PUSHED_ID_LIMIT:
        return rows.join(dimension, id_column, "left_semi")
    return rows.filter(col(id_column).isin([row[0] for row in id_rows]))


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit; larger inputs shuffle. Assumes narrow rows."""
    return broadcast(rows) if row_count <= BROADCAST_ROW_LIMIT else rows


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Checkpoint a per-group summary so it can be joined back to the detail rows.

    A small summary is broadcast. Otherwise, each side of the join gets its own shuffle. That lets
    Spark split skewed partitions, which it cannot do when joining directly to an aggregation.
    """
    summary = checkpointed(summary)
    return broadcast_if_small(summary, summary.count())


def settings_array(settings: DataFrame) -> Column:
    """Return a manually maintained settings table as an array of structs, for use in column expressions.

    Only use this for tables such as `protocols` and `tokens`, whose size does not grow with the data.
    """
    return settings.agg(collect_list(struct(*settings.columns))).scalar()

"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are shuffled into one word stream, which is repeated for every allowed epoch and split
into fixed-size blocks. The mix has as many slots as the corpus has blocks. Each slot in turn is allocated to the
source with the highest quotient `weight / (2 * allocated slots + 1)` among those with blocks remaining.
This gives every shard a whole number of blocks from each source, and keeps every prefix of the shards
proportional. Seeded sampling then selects the blocks that fill a source's slots. The rest are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_divide,
    xxhash64,
)

from tidebook.llm.corpus import (
    WORD_PATTERN,
    document_id,
    document_text,
    select_rows_by_key,
    row_hash,
)
from tidebook.llm.prefix_scan import prefix_scan
from tidebook.llm.scratch import materialized
from tidebook.operators.keyed import join_null_safe, prepare_lookup
from tidebook.operators.ranking import with_row_number

# The default block size targets this many blocks for the average source, capped at this many words per block.
_BLOCKS_PER_SOURCE = 1024
_LARGEST_BLOCK_WORDS = 2048


class MixPlan(NamedTuple):
    """The read plan for a training run. None of its DataFrames contain document text."""

    # One row per document: doc_id, row_hash, source, size, source_size, target, taken and first_shard.
    documents: DataFrame
    # One row per shard and source: shard, source and blocks.
    quotas: DataFrame
    # One row per document span in a block: shard, place, doc_id, source, epoch, start and length.
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = materialized(docs.select(_source_column()).distinct())
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    weight = array(*(lit(float(weight)) for weight in weight_cycle))[weight_index]
    return with_row_number(sources, [], [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Allocate the total word count by weight, returning `source`, `weight`, `source_size` and `target`.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    With sources ordered by when they reach the cap, the ratio of remaining words to remaining weight rises
    and then falls. Its maximum is the words per unit of weight allocated to every uncapped source.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_column())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialized(
        join_null_safe(source_sizes, positive_weights, ["source"], "left").withColumn(
            "most", col("source_size") * max_epochs
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = prefix_scan(
        sources.filter("weight > 0"),
        [],
        [expr("most / weight"), "source"],
        {"words_before": "most", "weight_before": "weight"},
    )
    remaining_ratio = try_divide(
        lit(total_words) - col("words_before"), lit(total_weight) - col("weight_before")
    )
    words_per_weight = running_totals.agg(F.max(remaining_ratio)).first()[0] or 0.0
    target = least(
        col("most").cast("double"), coalesce("weight", lit(0)) * float(words_per_weight)
    )
    return sources.select("source", "weight", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with the same word count as `docs`, allocated across its sources by `weights`.

    The words `taken` from a source, including repeats, are those in its selected blocks. They differ from its
    exact share, the `target`, only by quota rounding. Within a source, no word is repeated until all have
    been used, and blocks that start in the same document are sampled together.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts contribute
    nothing; a very long text spans many blocks. Rows with a null or duplicate id are counted separately. Quotient
    ties go to the source that sorts first. Other columns are ignored, and empty input produces empty
    DataFrames. The result is deterministic for a given seed.
    """
    word_count = (
        regexp_count(document_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialized(
        docs.select(document_id(), row_hash("source"), _source_column(), word_count)
    )
    targets = prepare_lookup(compute_source_targets(doc_sizes, weights, max_epochs))
    shuffled = prefix_scan(
        doc_sizes,
        ["source"],
        [xxhash64("row_hash", lit(seed)), "doc_id"],
        {"before": "size"},
    )
    streams = materialized(
        join_null_safe(shuffled, targets, ["source"], "inner").withColumn(
            "row", monotonically_increasing_id()
        )
    )

    total_words, num_sources = targets.agg(
        expr("coalesce(sum(source_size), 0)"), count_if(col("target") > 0)
    ).first()
    block_words = block_words or min(
        max(total_words // (_BLOCKS_PER_SOURCE * max(num_sources, 1)), 1),
        _LARGEST_BLOCK_WORDS,
    )

    spans = _split_into_blocks(streams.filter("weight > 0"), max_epochs, block_words)
    # A block that crosses an epoch boundary is sampled last within its epoch.
    sample_order = [
        "epoch",
        "starts_over",
        xxhash64("row_hash", "epoch", lit(seed)),
        "block",
    ]
    candidates = spans.filter("opens_block").select(
        "source", "weight", "block", "epoch", "starts_over", "row_hash"
    )
    ranked = with_row_number(candidates, ["source"], sample_order).selectExpr(
        "source", "weight", "block", "position - 1 AS held"
    )
    slots = materialized(
        _apportion_blocks(ranked, round(total_words / block_words), blocks_per_shard)
    )
    pieces = join_null_safe(spans, slots, ["source", "block"], "inner")

    doc_usage = pieces.groupBy("row").agg(
        F.sum("length").alias("taken"), F.min("shard").alias("first_shard")
    )
    return MixPlan(
        documents=streams.join(doc_usage, "row", "left")
        .fillna({"taken": 0})
        .drop("row", "before"),
        quotas=slots.groupBy("shard", "source").agg(count("*").alias("blocks")),
        pieces=pieces.select(
            "shard", "place", "doc_id", "source", "epoch", "start", "length"
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the full rows of `docs`, each repeated as many times as the mix samples it.

    A partially sampled document counts if at least half of it is included.
    """
    num_copies = F.round(col("taken") / col("size")).cast("int")
    selected_docs = mix.documents.filter("taken > 0").select(
        "*", explode(array_repeat(lit(0), num_copies))
    )
    return select_rows_by_key(docs, selected_docs, "source")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _split_into_blocks(
    streams: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document into one span per block that it overlaps in its source's stream."""
    return (
        streams.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("begins", expr("epoch * source_size + before"))
        .withColumn("ends", expr("begins + size"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begins DIV {block_words}, (ends - 1) DIV {block_words}))"
            ),
        )
        .withColumn("block_begins", col("block") * block_words)
        .selectExpr(
            "row",
            "doc_id",
            "source",
            "row_hash",
            "weight",
            "epoch",
            "block",
            "begins <= block_begins AS opens_block",
            f"block_begins + {block_words} > (epoch + 1) * source_size AS starts_over",
            "greatest(block_begins - begins, 0) AS start",
            f"least(ends, block_begins + {block_words}) - greatest(begins, block_begins) AS length",
        )
    )


def _apportion_blocks(
    candidates: DataFrame, num_slots: int, blocks_per_shard: int
) -> DataFrame:
    """Select blocks and assign each a `place` and `shard`. `held` is a block's zero-based rank within its source.

    A source's quotient decreases with each slot, so allocating slots one by one equals taking the top quotients overall.
    """
    by_quotient = [desc(expr("weight / (2 * held + 1)")), asc_nulls_last("source")]
    selected = with_row_number(candidates, [], by_quotient).filter(
        col("position") <= num_slots
    )
    return selected.selectExpr(
        "source",
        "block",
        "position - 1 AS place",
        f"(position - 1) DIV {blocks_per_shard} AS shard",
    )

"""Collocation mining: find phrases whose words co-occur far more often than they occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tidebook.llm.prefix_free import frequent_ngrams
from tidebook.llm.scratch import materialize_lookup, materialized
from tidebook.operators.ranking import with_row_number

_PHRASE = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_pct: int = 80,
    per_language: int = 2_000,
) -> DataFrame:
    """Return the top collocations per language as `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Candidates are n-grams of 2 to `max_words` words whose `frequent_ngrams` count `a` is at least `min_count`.
    The score is the minimum Dice coefficient over all two-way splits, in millionths and rounded down, with ties
    going to the first split. `l` and `r` are the counts of that split's parts, and `n` is the language's word count.
    A candidate is dropped if a longer one containing it accounts for at least `subsumption_pct` percent of its count.

    The top `per_language` phrases are kept, ordered by score, then by `a`, then by phrase in byte order.
    Null and empty texts are skipped, long texts are not truncated, and duplicate rows are counted each time. A null
    language is treated as 'und'. Other columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase needs two words and one occurrence.")
    counts = materialized(frequent_ngrams(docs, max_words, min_count))
    candidates = counts.filter("words > 1").selectExpr(
        *_PHRASE, "count AS a", "split(phrase, ' ') AS parts"
    )
    unsubsumed = candidates.join(
        _get_max_superphrase_counts(candidates), _PHRASE, "left"
    ).filter(f"longer IS NULL OR 100BD * longer < {subsumption_pct}BD * a")
    scored = materialized(_find_weakest_splits(unsubsumed, counts))
    ranked = with_row_number(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], "rank"
    )
    word_totals = materialize_lookup(
        counts.filter("words = 0").selectExpr("lang", "count AS n")
    )
    top_phrases = ranked.filter(col("rank") <= per_language).join(word_totals, "lang")
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _get_max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count of any longer candidate containing it, as `longer`."""
    return (
        candidates.filter("size(parts) > 2")
        .withColumn("length", expr("explode(sequence(2, size(parts) - 1))"))
        .withColumn("first", expr("explode(sequence(1, size(parts) - length + 1))"))
        .groupBy("lang", expr("array_join(slice(parts, first, length), ' ') AS phrase"))
        .agg(F.max("a").alias("longer"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the split with the lowest Dice coefficient for each candidate.

    Each part is at least as frequent as the full phrase, so `counts` contains both parts of every split.
    """
    splits = candidates.withColumn(
        "k", expr("explode(sequence(1, size(parts) - 1))")
    ).selectExpr(
        *_PHRASE,
        "a",
        "k",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size(parts)) AS tail",
    )
    return (
        splits.join(
            counts.selectExpr("lang", "phrase AS head", "count AS l"), ["lang", "head"]
        )
        .join(
            counts.selectExpr("lang", "phrase AS tail", "count AS r"), ["lang", "tail"]
        )
        .groupBy(*_PHRASE, "a")
        .agg(
            expr(
                "min(struct(2000000BD * a DIV (CAST(l AS decimal(20)) + r) AS score, k, l, r)) AS cut"
            )
        )
        .select(*_PHRASE, "a", "cut.l", "cut.r", "cut.score")
    )

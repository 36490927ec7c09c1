"""Wallet concentration metrics and top-holder rankings per protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, min_by

from tidebook.functions.amounts import USD_TYPE
from tidebook.operators.keyed import broadcast_if_small, top_per_key, union_all
from tidebook.operators.ranking import with_row_number
from tidebook.operators.timeline import with_previous_day
from tidebook.session import checkpointed, staged

_PROTOCOL_DAY_KEYS = ["protocol_id", "snapshot_date"]


def aggregate_wallet_balances(wallets: DataFrame) -> DataFrame:
    """Sum each wallet's balance across assets per protocol and day, keeping only positive totals."""
    return (
        wallets.groupBy(*_PROTOCOL_DAY_KEYS, "wallet_address")
        .agg(F.sum("balance_usd").alias("balance_usd"))
        .filter("balance_usd > 0")
    )


def compute_daily_concentration(wallets: DataFrame) -> DataFrame:
    """Compute the top-ten share, Herfindahl index and Gini coefficient per protocol and day.

    In the sum of pairwise differences, each balance is added once per smaller balance and subtracted
    once per larger one, so the Gini coefficient can be computed from ranks without a self-join. Tie
    order does not affect the result, so a hash replaces the long wallet address as the tiebreaker.
    """
    balances = aggregate_wallet_balances(wallets).withColumn(
        "wallet_address", F.hash("wallet_address")
    )
    ranked = with_row_number(
        balances, _PROTOCOL_DAY_KEYS, [desc("balance_usd"), "wallet_address"]
    )
    daily_totals = ranked.groupBy(*_PROTOCOL_DAY_KEYS).agg(
        expr("count(*) AS wallets"),
        expr(f"CAST(sum(balance_usd) AS {USD_TYPE}) AS total_usd"),
        expr("sum(balance_usd) FILTER (WHERE position <= 10) AS top_usd"),
        expr("sum(pow(balance_usd, 2)) AS squares"),
        expr("sum(double(balance_usd) * position) AS rank_weighted"),
        expr("min(balance_usd) = max(balance_usd) AS all_equal"),
    )
    latest_day = F.max("snapshot_date").over(Window.partitionBy("protocol_id"))
    return daily_totals.selectExpr(
        *_PROTOCOL_DAY_KEYS,
        "wallets",
        "total_usd",
        "double(top_usd) / total_usd * 100 AS top10_pct",
        "squares / pow(total_usd, 2) AS hhi",
        "if(all_equal, 0D, greatest((wallets + 1 - 2 * rank_weighted / total_usd) / wallets, 0D)) AS gini",
    ).withColumn("is_latest", col("snapshot_date") == latest_day)


def compute_leaderboard_changes(wallets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the wallets that entered, stayed in or left an asset's top N since its previous snapshot date.

    Duplicate rows for a wallet, asset and day are resolved by keeping the lowest `snapshot_id`.
    """
    asset_keys = ["protocol_id", "asset_id"]
    balances = staged(
        wallets.groupBy(
            *asset_keys, col("snapshot_date").alias("day"), "wallet_address"
        ).agg(min_by("balance_usd", "snapshot_id").alias("balance"))
    )
    top_wallets = checkpointed(
        top_per_key(
            balances,
            [*asset_keys, "day"],
            [desc("balance"), "wallet_address"],
            top_n,
            "rank",
        )
    )

    # Each day's top wallets are compared with both the previous and the next snapshot date.
    date_pairs = with_previous_day(top_wallets, asset_keys, "day").withColumnRenamed(
        "day", "snapshot_date"
    )
    comparison_days = explode(array("snapshot_date", "previous_date"))
    comparison_keys = [*asset_keys, "snapshot_date", "wallet_address", "previous_date"]
    comparison_ranks = checkpointed(
        top_wallets.join(
            date_pairs.withColumn("day", comparison_days), [*asset_keys, "day"]
        ).drop("balance")
    )
    lookup_keys = (
        comparison_ranks.select(*comparison_keys)
        .distinct()
        .withColumn("day", comparison_days)
    )
    matched_balances = balances.join(
        broadcast_if_small(lookup_keys, 2 * comparison_ranks.count()),
        [*asset_keys, "day", "wallet_address"],
    )
    return (
        union_all(comparison_ranks, matched_balances)
        .groupBy(*comparison_keys)
        .agg(
            expr("max(rank) FILTER (WHERE day = snapshot_date) AS wallet_rank"),
            expr("max(rank) FILTER (WHERE day = previous_date) AS previous_rank"),
            expr("max(balance) FILTER (WHERE day = snapshot_date) AS balance_usd"),
            expr(
                "max(balance) FILTER (WHERE day = previous_date) AS previous_balance_usd"
            ),
        )
        .selectExpr(
            *comparison_keys,
            """CASE WHEN previous_rank IS NULL THEN 'entered'
                    WHEN wallet_rank IS NULL THEN 'left' ELSE 'stayed' END AS movement""",
            "wallet_rank",
            "previous_rank",
            "balance_usd",
            "previous_balance_usd",
        )
    )

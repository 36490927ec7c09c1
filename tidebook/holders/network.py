"""Wallet overlap between protocols and protocol centrality in the protocol-wallet graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from tidebook.functions.amounts import USD_TYPE
from tidebook.holders.concentration import aggregate_wallet_balances
from tidebook.operators.pagerank import hub_pagerank
from tidebook.session import staged


def compute_wallet_overlap(wallets: DataFrame, protocols: DataFrame) -> DataFrame:
    """Compute shared wallets, Jaccard similarity and shared USD value per day and pair of known protocols.

    To avoid generating pairs per wallet, each holding is tagged with the set of protocols where its
    wallet holds more, i.e. the pairs in which it is the smaller balance. Holdings are pre-aggregated
    by that set before it is exploded. Set size is bounded by the number of protocols.
    """
    known_protocol_wallets = wallets.join(protocols, "protocol_id", "left_semi")
    partner_set_totals = staged(
        aggregate_wallet_balances(known_protocol_wallets)
        .groupBy("snapshot_date", "wallet_address")
        .agg(
            expr(
                "sort_array(collect_list(struct(balance_usd, protocol_id)), false) AS held"
            )
        )
        .selectExpr("snapshot_date", "held", "posexplode(held) AS (place, holding)")
        .groupBy(
            "snapshot_date",
            "holding.protocol_id",
            expr("sort_array(slice(held.protocol_id, 1, place)) AS partners"),
        )
        .agg(count("*").alias("wallets"), F.sum("holding.balance_usd").alias("usd"))
    )
    overlap = (
        partner_set_totals.withColumn("partner", explode("partners"))
        .groupBy(
            "snapshot_date",
            expr("least(protocol_id, partner) AS id_1"),
            expr("greatest(protocol_id, partner) AS id_2"),
        )
        .agg(
            F.sum("wallets").alias("shared_wallets"),
            F.sum("usd").cast(USD_TYPE).alias("shared_usd"),
        )
    )
    wallet_counts = (
        partner_set_totals.groupBy("snapshot_date", "protocol_id")
        .agg(F.sum("wallets").alias("wallets"))
        .join(protocols, "protocol_id")
    )
    for side in (1, 2):
        columns = [
            f"protocol_id AS id_{side}",
            f"protocol_name AS name_{side}",
            f"wallets AS size_{side}",
        ]
        overlap = overlap.join(
            wallet_counts.selectExpr("snapshot_date", *columns),
            ["snapshot_date", f"id_{side}"],
        )
    return overlap.selectExpr(
        "snapshot_date",
        "least(name_1, name_2) AS protocol_a",
        "greatest(name_1, name_2) AS protocol_b",
        "shared_wallets",
        "shared_wallets / (size_1 + size_2 - shared_wallets) AS jaccard",
        "shared_usd",
    )


def compute_systemic_rank(wallets: DataFrame) -> DataFrame:
    """Compute each protocol's PageRank in the bipartite protocol-wallet graph, weighted by balance."""
    edges = (
        wallets.filter("balance_usd > 0")
        .groupBy(col("wallet_address").alias("member"), col("protocol_id").alias("hub"))
        .agg(F.sum("balance_usd").alias("weight"))
    )
    return hub_pagerank(edges).selectExpr(
        "hub AS protocol_id", "members AS wallets", "score"
    )

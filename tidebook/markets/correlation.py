"""Pairwise correlation of daily returns across price feeds.

A self-join on date would produce a row for every feed pair on every day. Instead, the correlation
matrix is partitioned into tiles of at most `block_size` feeds per side, and each task computes one tile
from the return series of its two blocks. This materializes at most one row per feed pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from tidebook.operators.ranking import with_row_number
from tidebook.session import register_module_by_value

register_module_by_value(__name__)

_COLUMNS = {
    "feed_a": "string",
    "feed_b": "string",
    "shared_days": "int",
    "correlation": "double",
}


def return_correlations(
    returns: DataFrame, min_days: int = 10, block_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of each feed pair with at least `min_days` overlapping days.

    The correlation is null if either feed's returns are constant over those days.
    """
    series = (
        returns.where("log_return IS NOT NULL")
        .groupBy("feed_id")
        .agg(
            expr(
                "collect_list(struct(unix_date(price_date) AS day, log_return)) AS points"
            )
        )
        .where(size("points") >= min_days)
        .selectExpr("feed_id", "points.day AS days", "points.log_return AS returns")
    )
    series = with_row_number(series, [], ["feed_id"])
    num_blocks = max(math.ceil(series.count() / block_size), 1)
    return (
        series.selectExpr(
            "*",
            f"(position - 1) div {block_size} AS block",
            f"explode(sequence(0, {num_blocks - 1})) AS other",
        )
        .selectExpr(
            "*", "least(block, other) AS block_a", "greatest(block, other) AS block_b"
        )
        .groupBy("block_a", "block_b")
        .applyInPandas(
            lambda tile: _correlate_tile(tile, min_days),
            ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items()),
        )
    )


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    days, col_indices = np.unique(
        np.concatenate(tile["days"].to_numpy()), return_inverse=True
    )
    matrix = np.full((len(tile), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    matrix[row_indices, col_indices] = np.concatenate(tile["returns"].to_numpy())

    feed_ids = tile["feed_id"].to_numpy()
    positions = tile["position"].to_numpy()
    in_block_b = (tile["block"] == tile["block_b"]).to_numpy()
    pairs = []
    for i in np.flatnonzero(tile["block"] == tile["block_a"]):
        pair_mask = in_block_b & (positions > positions[i])
        values = (
            feed_ids[i],
            feed_ids[pair_mask],
            *_correlate(matrix[i], matrix[pair_mask]),
        )
        pairs.append(pd.DataFrame(dict(zip(_COLUMNS, values))))
    pairs = pd.concat(pairs)
    return pairs[pairs["shared_days"] >= min_days]


def _correlate(series: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation of `series` with each row of `others`. NaN marks a missing return."""
    overlap_mask = ~np.isnan(series) & ~np.isnan(others)
    counts = overlap_mask.sum(axis=1)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that constant returns become exactly 0.
        min_values = np.where(overlap_mask, values, np.inf).min(axis=1, keepdims=True)
        shifted = np.where(overlap_mask, values - min_values, 0.0)
        return np.where(
            overlap_mask, shifted - (shifted.sum(axis=1) / counts)[:, None], 0.0
        )

    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = mean_center(series), mean_center(others)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return counts, np.clip(correlation, -1.0, 1.0)

"""Exact top-k inner-product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor,
"Optimal aggregation algorithms for middleware", 2001).

Each candidate block has one list per dimension, sorted by descending magnitude. The lists are scanned in
lockstep. A candidate's scanned entries give its partial score, and its unscanned entries are no larger in
magnitude than each list's next entry, which gives lower and upper score bounds. A query terminates early once
no upper bound outside the top k reaches the k-th best lower bound. Only the remaining candidates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    exists,
    explode,
    floor,
    isnan,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tidebook.llm.corpus import compute_num_partitions
from tidebook.operators.keyed import last_per_key, top_per_key

# Scan depths, as fractions of the list length, at which the score bounds are checked.
_SCAN_DEPTHS = (1 / 8, 3 / 4, 7 / 8, 1)
_QUERY_BATCH_SIZE = 64
_HIT_SCHEMA = "query_id long, vec_id long, score long"


class SortedLists:
    """Per-dimension sorted lists for a block of vectors, with their scan state."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors.T), axis=1)
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)
        self._seen, self._unseen = np.zeros_like(self._values), np.ones_like(
            self._values
        )
        self.depth = 0

    def read_to(self, depth: int) -> None:
        entries = slice(self.depth, depth)
        np.put_along_axis(
            self._seen, self._rows[:, entries], self._values[:, entries], axis=1
        )
        np.put_along_axis(self._unseen, self._rows[:, entries], 0, axis=1)
        self.depth = depth

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query-candidate pair at the current depth."""
        next_entries = np.abs(self._values[:, self.depth : self.depth + 1]).sum(axis=1)
        partial_scores = queries @ self._seen
        slack = (np.abs(queries) * next_entries) @ self._unseen
        return partial_scores - slack, partial_scores + slack


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component as `floor(scale * x)`. Return null if any component is null or non-finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == float("inf"))
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 8192,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. The score is the inner product, clamped to the
    range of a long, with ties broken by the smaller id. Candidates with the query's own id are excluded.
    Rows with a null id or vector are dropped, and shorter vectors are zero-padded. Duplicate candidates
    count separately; queries are deduplicated by id, keeping the greatest vector. Other columns are
    ignored. The result is empty if either input is empty.

    Each pair of query and candidate blocks is searched independently and emits up to `k` rows per
    query. Nothing is broadcast, so neither input has a size limit.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = (
        df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)").dropna()
        for df in (queries, candidates)
    )
    block_counts = {
        "query_block": compute_num_partitions(queries.count(), query_block),
        "candidate_block": compute_num_partitions(candidates.count(), candidate_block),
    }

    def assign_block_pairs(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "*",
            pmod(xxhash64("vec_id", "vector"), lit(block_counts[hash_col]))
            .cast("int")
            .alias(hash_col),
            explode(sequence(lit(0), lit(block_counts[replica_col] - 1))).alias(
                replica_col
            ),
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k)

    query_df = assign_block_pairs(
        last_per_key(queries, ["vec_id"], ["vector"]), "query_block", "candidate_block"
    )
    candidate_df = assign_block_pairs(candidates, "candidate_block", "query_block")
    hits = (
        query_df.groupBy(*block_counts)
        .cogroup(candidate_df.groupBy(*block_counts))
        .applyInArrow(search, _HIT_SCHEMA)
    )
    top_hits = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def find_top_k_candidates(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each query's index, the row indices of its possible top `k`, and the scan depth reached.

    More than `k` rows remain only if scores are tied after a full scan.
    """
    # Floating-point sums of integers are exact while they fit in the mantissa.
    score_bound = _score_upper_bound(queries, vectors)
    float_dtype = np.float32 if score_bound < 2**23 else np.float64
    tolerance = 0 if score_bound < 2**52 else score_bound * 2.0**-36
    sorted_lists = SortedLists(vectors.astype(float_dtype))
    pending = np.arange(len(queries))
    kth = max(len(vectors) - k, 0)
    for scan_fraction in _SCAN_DEPTHS:
        sorted_lists.read_to(int(scan_fraction * len(vectors)))
        is_done = np.zeros(len(pending), bool)
        for batch_start in range(0, len(pending), _QUERY_BATCH_SIZE):
            batch = pending[batch_start : batch_start + _QUERY_BATCH_SIZE]
            lower, upper = sorted_lists.bounds(queries[batch].astype(float_dtype))
            is_self_match = query_ids[batch, None] == vec_ids
            lower[is_self_match] = -np.inf
            lower.partition(kth, axis=1)
            can_qualify = (upper >= lower[:, [kth]] - tolerance) & ~is_self_match
            for offset, query_idx in enumerate(batch):
                if scan_fraction == 1 or np.count_nonzero(can_qualify[offset]) <= k:
                    is_done[batch_start + offset] = True
                    yield query_idx, np.flatnonzero(
                        can_qualify[offset]
                    ), sorted_lists.depth
        pending = pending[~is_done]


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((0, 3), np.int64)]
    if len(query_table) and len(candidate_table):
        candidate_table = candidate_table.sort_by("vec_id")
        query_ids = query_table["vec_id"].to_numpy()
        vec_ids = candidate_table["vec_id"].to_numpy()
        matrix = _to_matrix(
            pa.chunked_array(
                query_table["vector"].chunks + candidate_table["vector"].chunks
            )
        )
        queries = matrix[: len(query_table)]
        vectors = matrix[len(query_table) :]
        int_dtype = np.int64 if _score_upper_bound(queries, vectors) < 2**62 else object
        for query_idx, rows, _ in find_top_k_candidates(
            queries, query_ids, vectors, vec_ids, k
        ):
            scores = vectors[rows].astype(int_dtype) @ queries[query_idx].astype(
                int_dtype
            )
            top_idx = np.argsort(-scores, kind="stable")[:k]
            scores = np.clip(scores[top_idx], -(2**63), 2**63 - 1).astype(np.int64)
            hits.append(
                np.column_stack(
                    [
                        np.full(len(top_idx), query_ids[query_idx]),
                        vec_ids[rows[top_idx]],
                        scores,
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(hits).T.copy()), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _score_upper_bound(queries: np.ndarray, vectors: np.ndarray) -> float:
    """Return an upper bound on the magnitude of any partial sum of a score or score bound."""
    return float(
        (
            np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
        ).max()
    )

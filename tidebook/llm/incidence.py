"""Build the sparse document-by-shingle incidence matrix and multiply blocks of its rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tidebook.llm.arrays import ArrowColumn, find_run_offsets
from tidebook.llm.corpus import partition_texts
from tidebook.llm.exchange import CorpusCounts, with_corpus_counts
from tidebook.llm.words import split_words, window_fingerprints

_ROW_SCHEMA = (
    "doc_id long, row_hash long, n_shingles long, node long, first_id long, copies long,"
    " entries int, columns binary, prefix array<long>"
)
_PANEL_COLUMNS = 2048


def compute_shingle_sets(texts: ArrowColumn, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints. A text under `shingle_size` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.fingerprints()
    window_hashes = window_fingerprints(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                window_fingerprints(word_hashes[start:end], end - start)
            )
        else:
            shingles = np.sort(window_hashes[start : end - shingle_size + 1])
            shingle_sets.append(shingles[find_run_offsets(shingles)[:-1]])
    return shingle_sets


def build_incidence_matrix(
    docs: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return one row per document, with its `n_shingles` and the `node` that represents it in the matrix.

    Documents in the same text block with identical shingle sets are `copies` of one node, and `first_id` is
    their minimum id. Nodes whose shingles are more frequent in the corpus get lower node ids.

    A node's first document stores the matrix row, unless under `threshold_pct` percent of its shingles occur
    elsewhere. `columns` holds `entries` fingerprints and omits shingles unique to the document, which cannot
    add to any overlap. With shingles sorted by ascending frequency, two similar rows must share a `prefix` column.
    """
    blocks = partition_texts(docs, block_bytes)
    block_count = blocks.count

    def extract_shingles(block: pa.Table) -> np.ndarray:
        return np.concatenate(compute_shingle_sets(block["text"], shingle_size))

    def build_matrix_rows(block: pa.Table, corpus_counts: CorpusCounts) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
        shingle_sets = compute_shingle_sets(block["text"], shingle_size)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        frequencies = np.split(
            corpus_counts.of(np.concatenate(shingle_sets)), np.cumsum(sizes)[:-1]
        )
        first_row_by_set = {}
        first_rows = np.array(
            [
                first_row_by_set.setdefault(shingles.tobytes() or row, row)
                for row, shingles in enumerate(shingle_sets)
            ]
        )
        nodes = np.arange(len(shingle_sets)) * block_count + block["block"][0].as_py()

        entries, columns, prefixes = ([None] * len(shingle_sets) for _ in range(3))
        for row in first_row_by_set.values():
            is_shared = frequencies[row] > 1
            overlap_slack = (
                np.count_nonzero(is_shared) - (threshold_pct * sizes[row] + 99) // 100
            )
            if sizes[row] and overlap_slack >= 0:
                shared_shingles = shingle_sets[row][is_shared]
                prefix_indices = np.argsort(frequencies[row][is_shared], kind="stable")[
                    : overlap_slack + 1
                ]
                entries[row], columns[row] = (
                    len(shared_shingles),
                    shared_shingles.tobytes(),
                )
                prefixes[row] = shared_shingles[prefix_indices].view(np.int64)
                nodes[row] |= int(255 * (32 - np.log2(frequencies[row]).mean())) << 50
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "row_hash": block["row_hash"],
                "n_shingles": sizes,
                "node": nodes[first_rows],
                "first_id": block["doc_id"].take(first_rows),
                "copies": np.bincount(first_rows)[first_rows],
                "entries": pa.array(entries, pa.int32()),
                "columns": pa.array(columns, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    return with_corpus_counts(blocks, extract_shingles, build_matrix_rows, _ROW_SCHEMA)


def multiply_tiles(
    tile_nodes: DataFrame, matrix: DataFrame, threshold_pct: int
) -> DataFrame:
    """Compute tiles of the matrix times its transpose, and reduce each to one row per linked node.

    `tile_nodes` maps each `node` to a `tile` and a side (`on_right`). A tile with no right side is on the
    diagonal. The result has each `node`, the smallest `neighbour` reachable from it within the tile, and
    its number of `links` to documents of other nodes. Individual pairs are never emitted from the task.
    """

    def reduce_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_links = [
                _find_tile_links(tile.as_py(), threshold_pct)
                for tile in batch["members"]
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links).T.copy()),
                ["node", "neighbour", "links"],
            )

    member = struct("node", "on_right", "n_shingles", "copies", "columns")
    rows = tile_nodes.join(matrix, "node").repartition("tile")
    tiles = rows.groupBy("tile").agg(collect_list(member).alias("members"))
    return tiles.select("members").mapInArrow(
        reduce_tiles, "node long, neighbour long, links long"
    )


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Multiply two blocks of sparse rows to count the columns each left row shares with each right row.

    Columns present in both blocks are processed one dense panel at a time, and the partial products are summed.
    """
    rows = left + right
    row_indices = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    distinct, columns = np.unique(np.concatenate(rows), return_inverse=True)
    left_counts = np.bincount(columns[row_indices < len(left)], minlength=len(distinct))
    in_both = (left_counts > 0) & (left_counts < np.bincount(columns))
    shared_mask = in_both[columns]
    row_indices, (panels, offsets) = row_indices[shared_mask], np.divmod(
        np.cumsum(in_both)[columns[shared_mask]] - 1, _PANEL_COLUMNS
    )

    counts = np.zeros((len(left), len(right)), np.int64)
    for panel in range(panels.max(initial=-1) + 1):
        in_panel = panels == panel
        dense = np.zeros((len(rows), offsets[in_panel].max() + 1), np.float32)
        dense[row_indices[in_panel], offsets[in_panel]] = 1
        counts += (dense[: len(left)] @ dense[len(left) :].T).astype(np.int64)
    return counts


def _find_tile_links(members: list[dict], threshold_pct: int) -> np.ndarray:
    nodes, on_right, sizes, copies = (
        np.array([member[name] for member in members])
        for name in ("node", "on_right", "n_shingles", "copies")
    )
    rows = [np.frombuffer(member["columns"], np.uint64) for member in members]
    left = np.flatnonzero(~on_right)
    right = np.flatnonzero(on_right) if on_right.any() else left

    overlap = count_overlaps([rows[row] for row in left], [rows[row] for row in right])
    is_self_pair = nodes[left, None] == nodes[right]
    # Since union = left size + right size - overlap, the sizes determine the minimum overlap for a link.
    is_linked = (
        (100 + threshold_pct) * overlap
        >= threshold_pct * (sizes[left, None] + sizes[right])
    ) & ~is_self_pair

    link_counts = np.zeros(len(members), np.int64)
    link_counts[right] = copies[left] @ is_linked
    link_counts[left] = is_linked @ copies[right]
    labels, previous_labels = nodes.copy(), None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        labels[left] = np.minimum(
            labels[left], np.where(is_linked, labels[right], labels.max()).min(axis=1)
        )
        labels[right] = np.minimum(
            labels[right], np.where(is_linked.T, labels[left], labels.max()).min(axis=1)
        )
    return np.column_stack([nodes, labels, link_counts])[link_counts > 0]

"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle matrix `A`, `A * transpose(A)` holds all pairwise overlaps. It is computed in tiles:

1. Similar rows are grouped together. Small groups with many neighbours are packed into shared blocks,
   and large groups are split into blocks of bounded size.
2. Prefix and positional filtering keep only group pairs that share a rare column and can still reach the required
   overlap (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
3. Each tile accumulates its overlaps, discards pairs below the minimum overlap for their sizes, and is
   reduced to one row per linked document. The connected components of these rows are the duplicate clusters.
4. If the tiles would replicate each row many times, a sample runs first. The large components it finds
   need no internal tiles, so the next round has fewer. The final round computes all remaining tiles.

Shingles are compared by 64-bit fingerprints. No link that could change a cluster is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tidebook.llm.corpus import BLOCK_BYTES, select_rows_by_key
from tidebook.llm.incidence import build_incidence_matrix, multiply_tiles
from tidebook.llm.prefix_scan import prefix_scan
from tidebook.llm.scratch import (
    materialize_lookup,
    materialized,
    materialize_and_clean_up,
)
from tidebook.operators.graph import connected_components
from tidebook.operators.keyed import first_per_key

_BLOCK_ROWS = 512
# Groups are packed if more than this many share a prefix column, as each pair of them would need a tile.
_FEW_GROUPS = 4
# Above this row replication factor, tiles are computed in rounds. The limit doubles each round.
_COPIES_PER_ROW = 32


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    count_links: bool = False,
    block_entries: int = 1 << 18,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster `docs`, returning `doc_id`, `n_shingles`, `component_id`, `class_key` and `row_hash` for each row.

    Documents are compared as shingle sets after ASCII lowercasing; a text under `shingle_size` words is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `threshold_pct` percent.
    `component_id` is the minimum id in the connected component, including the document's own. Null texts and
    texts without words have no links, and empty input returns no rows. Rows with null or duplicate ids are
    separate documents; `class_key` distinguishes their clusters when the ids cannot. Long texts are not
    truncated, and other columns are ignored.

    Runtime is linear in the size of a large near-duplicate group, because rows already known to be
    connected are not compared. `count_links` adds `n_links`, the number of other documents each one is
    linked to, which requires computing all tiles of such a group.

    `block_entries` and `block_bytes` set the matrix and text block sizes; they do not affect the clusters.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "A shingle needs a word, and the threshold must be from 1 to 100 percent."
        )

    def build_clusters() -> DataFrame:
        rows = materialized(
            build_incidence_matrix(docs, shingle_size, threshold_pct, block_bytes)
        )
        matrix = rows.filter("entries > 0")
        members = materialized(_group_by_leader(matrix))
        blocks = _assign_blocks(members, block_entries)
        large_groups = blocks.filter("blocks > 1")
        links = docs.sparkSession.range(0).selectExpr(
            "id AS node", "id AS neighbour", "id AS links"
        )
        if not count_links and not large_groups.isEmpty():
            links = materialized(
                multiply_tiles(
                    materialize_lookup(_build_leader_tiles(large_groups)),
                    matrix,
                    threshold_pct,
                )
            )
            blocks = _assign_blocks(
                materialized(_separate_cores(members, links)), block_entries
            )
        max_copies = _COPIES_PER_ROW * members.count()
        while True:
            blocks, tiles = _build_tiles(matrix, blocks, threshold_pct, block_entries)
            copies = tiles.agg(F.sum("copies")).first()[0] or 0
            if not (is_last_round := count_links or copies <= max_copies):
                tiles = tiles.filter(
                    pmod(xxhash64("first", "second", lit(max_copies)), 2 * copies)
                    < max_copies
                )
            links = materialized(
                links.union(
                    multiply_tiles(
                        materialize_lookup(_get_tile_nodes(tiles, blocks)),
                        matrix,
                        threshold_pct,
                    )
                )
            )
            if is_last_round:
                break
            blocks = _separate_large_components(blocks, links, block_entries)
            max_copies = 2 * max_copies
        clusters = _assign_duplicate_clusters(rows, links)
        columns = ["doc_id", "n_shingles", "component_id", "class_key", "row_hash"]
        if count_links:
            clusters = clusters.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            columns.append("copies - 1 + coalesce(links, 0) AS n_links")
        return clusters.selectExpr(*columns)

    return materialize_and_clean_up(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the full row with the minimum id from each cluster found by `cluster_near_duplicates`."""
    clusters = cluster_near_duplicates(docs, shingle_size, threshold_pct)
    return select_rows_by_key(
        docs,
        first_per_key(clusters, ["class_key"], [asc_nulls_last("doc_id"), "row_hash"]),
    )


def _group_by_leader(matrix: DataFrame) -> DataFrame:
    """Assign each row to the `group` of the lowest (most representative) node that shares a prefix column."""
    postings = matrix.select("node", "entries", explode("prefix").alias("column"))
    leaders = materialized(
        postings.groupBy("column").agg(F.min("node").alias("leader"))
    )
    return (
        postings.join(leaders, "column")
        .groupBy("node", "entries")
        .agg(F.min("leader").alias("group"))
    )


def _assign_blocks(members: DataFrame, block_entries: int) -> DataFrame:
    """Hash each node to a `block` among its group's `blocks`, which are sized by entry and row limits."""
    block_count = expr(
        f"CAST(ceil(greatest(sum(entries) / {block_entries}, count(*) / {_BLOCK_ROWS})) AS int)"
    )
    groups = materialized(members.groupBy("group").agg(block_count.alias("blocks")))
    return materialize_lookup(
        members.join(groups, "group").withColumn(
            "block", expr("pmod(hash(node), blocks)")
        )
    )


def _build_leader_tiles(large_groups: DataFrame) -> DataFrame:
    """Build one tile per block, with the group's leader as the only row on the right side."""
    members = large_groups.selectExpr(
        "struct(group, block) AS tile", "node", "false AS on_right"
    )
    return members.union(members.selectExpr("tile", "tile.group", "true").distinct())


def _separate_cores(members: DataFrame, leader_links: DataFrame) -> DataFrame:
    """Move rows linked to their leader into its *core*, an already connected group with a negative id."""
    cores = leader_links.selectExpr(
        "node", "neighbour AS group", "-1 - neighbour AS core"
    ).distinct()
    return members.join(cores, ["node", "group"], "left").withColumn(
        "group", coalesce("core", "group")
    )


def _separate_large_components(
    blocks: DataFrame, links: DataFrame, block_entries: int
) -> DataFrame:
    """Reassign blocks so that each component larger than one block becomes a core."""
    members = blocks.select("node", "entries", "group")
    components = connected_components(links).selectExpr(
        "node", "-1 - component AS group"
    )
    component_blocks = _assign_blocks(
        materialized(members.drop("group").join(components, "node")), block_entries
    )
    regrouped = members.join(
        component_blocks.filter("blocks > 1").selectExpr("node", "group AS core"),
        "node",
        "left",
    )
    return _assign_blocks(
        regrouped.selectExpr("node", "entries", "coalesce(core, group) AS group"),
        block_entries,
    )


def _build_tiles(
    matrix: DataFrame, blocks: DataFrame, threshold_pct: int, block_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Pack small neighbouring groups, then return the updated blocks and their candidate tiles."""
    postings = materialized(_build_group_postings(matrix, blocks))
    if not (
        high_degree_groups := materialized(
            _find_high_degree_groups(postings, blocks, threshold_pct, block_entries)
        )
    ).isEmpty():
        blocks = _pack_groups(blocks, high_degree_groups)
        postings = materialized(_build_group_postings(matrix, blocks))
    return blocks, materialized(_candidate_tiles(postings, blocks, threshold_pct))


def _build_group_postings(matrix: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate by prefix `column` and `group`: row count `n`, minimum `size` and maximum remaining entries `left`."""
    return (
        matrix.join(blocks.select("node", "group"), "node")
        .selectExpr(
            "group", "n_shingles", "entries", "posexplode(prefix) AS (place, column)"
        )
        .groupBy("column", "group")
        .agg(
            expr("min(n_shingles) AS size"),
            expr("max(entries - place) AS left"),
            expr("count(*) AS n"),
        )
    )


def _filter_smaller_row_postings(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep postings with enough remaining entries to match an equal-sized row, as a linked pair's smaller row must."""
    return postings.filter(
        f"{100 + threshold_pct}L * left >= {2 * threshold_pct} * size"
    )


def _find_high_degree_groups(
    postings: DataFrame, blocks: DataFrame, threshold_pct: int, block_entries: int
) -> DataFrame:
    """Find small groups with many neighbours. `anchor` is the lowest neighbour; `load` is the block capacity used."""
    eligible_postings = _filter_smaller_row_postings(postings, threshold_pct).filter(
        "group >= 0"
    )
    column_stats = eligible_postings.groupBy("column").agg(
        F.min("group").alias("anchor"), count("*").alias("groups")
    )
    hot_columns = materialized(column_stats.filter(col("groups") > _FEW_GROUPS))
    anchors = (
        eligible_postings.join(hot_columns, "column")
        .groupBy("group")
        .agg(F.min("anchor").alias("anchor"))
    )
    load = expr(
        f"greatest(ceil(sum(entries) * {_BLOCK_ROWS} / {block_entries}), count(*)) AS load"
    )
    return anchors.join(blocks.groupBy("group").agg(load), "group").filter(
        col("load") <= _BLOCK_ROWS // 2
    )


def _pack_groups(blocks: DataFrame, high_degree_groups: DataFrame) -> DataFrame:
    """Pack high-degree groups into blocks, co-locating neighbours. Each packed block becomes a single group."""
    packs = prefix_scan(high_degree_groups, [], ["anchor", "group"], {"before": "load"})
    packs = packs.selectExpr(
        "group", f"min(group) OVER (PARTITION BY before DIV {_BLOCK_ROWS}) AS pack"
    )
    regrouped = blocks.join(packs, "group", "left").withColumn(
        "group", coalesce("pack", "group")
    )
    return materialize_lookup(regrouped.drop("pack"))


def _find_candidate_group_pairs(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Find group pairs (`low` <= `high`) that may be linked. Cores are already connected, so are not self-paired.

    The overlap of two rows is bounded by the entries each has `left` from their first shared column onward.
    """
    return (
        _filter_smaller_row_postings(postings, threshold_pct)
        .alias("a")
        .join(postings.alias("b"), "column")
        .filter(
            f"{100 + threshold_pct}L * least(a.left, b.left) >= {threshold_pct} * (a.size + b.size)"
        )
        .filter("a.group <> b.group OR (a.group >= 0 AND a.n > 1)")
        .selectExpr(
            "least(a.group, b.group) AS low", "greatest(a.group, b.group) AS high"
        )
        .distinct()
    )


def _candidate_tiles(
    postings: DataFrame, blocks: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the `first` and `second` block of each tile that may contain a link, and the row `copies` it needs."""
    block_sizes = blocks.groupBy(struct("group", "block").alias("side")).count()
    return (
        _find_candidate_group_pairs(postings, threshold_pct)
        .join(
            block_sizes.selectExpr(
                "side.group AS low", "side AS first", "count AS first_rows"
            ),
            "low",
        )
        .join(
            block_sizes.selectExpr(
                "side.group AS high", "side AS second", "count AS second_rows"
            ),
            "high",
        )
        .filter("first <= second")
        .selectExpr(
            "first",
            "second",
            "first_rows + if(first = second, 0, second_rows) AS copies",
        )
    )


def _get_tile_nodes(tiles: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the nodes on the left and right sides of each tile."""
    sides = tiles.selectExpr(
        "struct(first, second) AS tile",
        "posexplode(array_distinct(array(first, second))) AS (place, side)",
    ).selectExpr("tile", "place = 1 AS on_right", "side.*")
    return sides.join(blocks, ["group", "block"]).select("tile", "node", "on_right")


def _assign_duplicate_clusters(rows: DataFrame, links: DataFrame) -> DataFrame:
    first_ids = rows.filter("entries > 0").select("node", "first_id")
    components = materialized(connected_components(links).join(first_ids, "node"))
    min_ids = materialized(
        components.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    labels = components.drop("first_id").join(min_ids, "component")
    return rows.join(labels, "node", "left").withColumns(
        {
            "component_id": coalesce("smallest_id", "first_id"),
            "class_key": coalesce("component", "node"),
        }
    )

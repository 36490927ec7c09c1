"""Extract the main text of web pages by diffing each page against its nearest neighbours.

Pages that are adjacent in a host's sorted URL paths are assumed to share a template. Each page's lines are
aligned with those of its nearest neighbour, and the longest common subsequence is removed. This detects the
template regardless of markup. Additional neighbours guard against lines that two articles share by coincidence.
Markup heuristics handle what diffing cannot detect: ads, menus and comments that vary between pages.

Each page is parsed once. Only line fingerprints are compared, in blocks of consecutive URLs, so a large host
is distributed across many tasks and a page's text is shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lower,
    regexp_extract,
)

from tidebook.llm.alignment import compute_lcs_mask
from tidebook.llm.arrays import iter_chunk_slices
from tidebook.llm.html_lines import Line, parse_page
from tidebook.llm.scratch import materialized
from tidebook.operators.keyed import first_per_key
from tidebook.operators.ranking import with_row_number
from tidebook.session import overridden

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)([^#]*)"
)
_LINE_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("words", "<u4"), ("is_marked", "?"), ("is_heading", "?")]
)
_PAGE_SCHEMA = "page_id long, url string, key binary, host string, path string, texts array<string>, headings long, lines binary"

# Number of neighbouring URLs on each side of a page, and the target number of URLs and pages per block.
_REACH, _BLOCK_URLS, _BLOCK_PAGES = 8, 128, 256
# Lines marked up as article prose are removed only if all neighbours contain them and there are at least this many.
_MIN_REFERENCE_PAGES = 3
# Minimum word count for a line to be treated as a sentence rather than a label.
_SENTENCE_WORDS = 8


class _PageOutline(NamedTuple):
    host: str
    path: str
    headings: int | None
    lines: np.ndarray
    fingerprints: list[int]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for each row of `pages` (`page_id`, `url`, `html`).

    The text contains the article's blocks in document order, one per line; it is empty if the page is null or has
    no article. A page is never diffed against a duplicate of its article or another fetch of the same URL. If it
    has no other neighbour, or no host, only its markup is used. Long pages are not truncated. Rows with null or
    duplicate ids are processed normally, other columns are ignored, and empty input returns no rows.
    """
    keyed_pages = pages.selectExpr(
        "CAST(page_id AS long)", "CAST(url AS string)", "CAST(html AS string)"
    ).withColumns(
        {
            "key": expr("unhex(printf('%016x%016x', xxhash64(url), xxhash64(html)))"),
            "host": lower(regexp_extract("url", _URL_PATTERN, 1)),
            "path": concat(
                regexp_extract("url", _URL_PATTERN, 2),
                regexp_extract("url", _URL_PATTERN, 3),
            ),
        }
    )
    with overridden(
        pages.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        parsed = materialized(keyed_pages.mapInArrow(_parse_html_batches, _PAGE_SCHEMA))
    outlines = parsed.filter("host <> '' AND length(lines) > 0").select(
        "key", "host", "path", "headings", "lines"
    )
    blocks = (
        first_per_key(outlines, ["key"], ["key"])
        .join(_assign_pages_to_blocks(outlines), "key")
        .groupBy("block", "part")
    )
    templates = materialized(
        blocks.applyInArrow(
            _detect_block_boilerplate, "key binary, is_template array<boolean>"
        )
    )

    content_lines_expr = (
        "filter(texts, (line, place) -> NOT coalesce(is_template[place], false))"
    )
    return (
        parsed.join(templates, "key", "left")
        .select(
            "page_id", "url", array_join(expr(content_lines_expr), "\n").alias("text")
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def _assign_pages_to_blocks(outlines: DataFrame) -> DataFrame:
    """Return each page's block assignments and its URL's `position` in the global sort order.

    Each page is diffed in one block. One fetch per URL is also replicated to its neighbours' blocks as a reference
    page (`is_witness`). Skewed blocks with many fetches are split into parts, each with all the reference pages.
    """
    fetches = materialized(outlines.select("key", "host", "path").distinct())
    urls = fetches.groupBy("host", "path").agg(
        F.min("key").alias("witness"), count("*").alias("fetches")
    )
    urls = with_row_number(urls, [], ["host", "path"]).withColumn(
        "block", expr(f"position DIV {_BLOCK_URLS}")
    )
    part_counts = urls.groupBy("block").agg(
        ceil(F.sum("fetches") / _BLOCK_PAGES).alias("parts")
    )
    targets = fetches.join(
        urls.join(part_counts, "block"), ["host", "path"]
    ).selectExpr(
        "key",
        "position",
        "block",
        "pmod(xxhash64(key), parts) AS part",
        "false AS is_witness",
    )
    block_range_expr = f"sequence((position - {_REACH}) DIV {_BLOCK_URLS}, (position + {_REACH}) DIV {_BLOCK_URLS})"
    references = (
        urls.withColumn("block", explode(expr(block_range_expr)))
        .join(part_counts, "block")
        .selectExpr(
            "witness AS key",
            "position",
            "block",
            "explode(sequence(0L, parts - 1))",
            "true",
        )
    )
    role_flags = F.max(~col("is_witness")).alias("is_subject"), F.max(
        "is_witness"
    ).alias("is_witness")
    return materialized(
        targets.union(references)
        .groupBy("key", "position", "block", "part")
        .agg(*role_flags)
    )


def _parse_html_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["html"]):
            raw_pages = batch["html"][row_slice].cast(pa.large_binary()).to_pylist()
            pages = [
                parse_page((html or b"").decode("utf-8-sig", errors="replace"))
                for html in raw_pages
            ]
            texts = [[line.text for line in page.lines] for page in pages]
            headings = [
                _fingerprint(page.headings) if page.headings else None for page in pages
            ]
            lines = [
                np.array(
                    list(map(_get_line_features, page.lines)), _LINE_DTYPE
                ).tobytes()
                for page in pages
            ]
            yield (
                batch[row_slice]
                .drop_columns("html")
                .append_column("texts", pa.array(texts, pa.list_(pa.string())))
                .append_column("headings", pa.array(headings, pa.int64()))
                .append_column("lines", pa.array(lines, pa.binary()))
            )


def _get_line_features(line: Line) -> tuple[int, int, bool, bool]:
    return (
        _fingerprint(line.text),
        line.text.count(" ") + 1,
        line.is_marked,
        line.is_heading,
    )


def _fingerprint(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _detect_block_boilerplate(block: pa.Table) -> pa.Table:
    rows = block.to_pylist()
    for row in rows:
        lines = np.frombuffer(row["lines"], _LINE_DTYPE)
        row["outline"] = _PageOutline(
            row["host"],
            row["path"],
            row["headings"],
            lines,
            lines["fingerprint"].tolist(),
        )
    references = {
        (row["host"], row["position"]): row["outline"]
        for row in rows
        if row["is_witness"]
    }
    offsets = [
        direction * distance
        for distance in range(1, _REACH + 1)
        for direction in (-1, 1)
    ]

    masks = {}
    for row in rows:
        if row["is_subject"]:
            neighbours = filter(
                None,
                (
                    references.get((row["host"], row["position"] + offset))
                    for offset in offsets
                ),
            )
            if (mask := _find_template_lines(row["outline"], list(neighbours))).any():
                masks[row["key"]] = mask
    templates = pa.array(list(masks.values()), pa.list_(pa.bool_()))
    return pa.table(
        {"key": pa.array(list(masks), pa.binary()), "is_template": templates}
    )


def _find_template_lines(
    page: _PageOutline, neighbours: list[_PageOutline]
) -> np.ndarray:
    """Return a mask of the lines shared with the nearest neighbour that contains a different article.

    Neighbours are ranked by longest common path prefix, with ties broken by list order. If the second nearest
    also has most of these lines, it shares the template, and the remaining matches are treated as coincidental.
    A directory with many pages may have its own template, so its pages are compared only with each other.
    """
    directory = page.path[: page.path.rstrip("/").rfind("/") + 1]
    directory_pages = [
        other for other in neighbours if other.path.startswith(directory)
    ]
    candidates = directory_pages if len(directory_pages) >= _REACH else neighbours
    ranked_candidates = sorted(
        candidates, key=lambda other: -len(commonprefix([other.path, page.path]))
    )
    alignments = (
        (other, compute_lcs_mask(page.fingerprints, other.fingerprints))
        for other in ranked_candidates
    )
    lcs_masks = (
        lcs_mask
        for other, lcs_mask in alignments
        if not _is_same_article(page, other, lcs_mask, candidates)
    )

    if not (nearest_masks := list(islice(lcs_masks, 2))):
        return np.zeros(len(page.lines), bool)
    shared_non_prose = nearest_masks[0] & ~page.lines["is_marked"]
    confirmed = shared_non_prose & nearest_masks[-1]
    template_mask = (
        confirmed if 2 * confirmed.sum() > shared_non_prose.sum() else shared_non_prose
    )

    shared_prose = page.lines["is_marked"]
    reference_count = 0
    for reference_count, lcs_mask in enumerate(chain(nearest_masks, lcs_masks), 1):
        if not (shared_prose := shared_prose & lcs_mask).any():
            break
    return (
        template_mask | shared_prose
        if reference_count >= _MIN_REFERENCE_PAGES
        else template_mask
    )


def _is_same_article(
    page: _PageOutline,
    other: _PageOutline,
    lcs_mask: np.ndarray,
    neighbours: list[_PageOutline],
) -> bool:
    """Return whether `other` is a duplicate, a revision with the same headings, or the same body with another title."""
    word_counts = page.lines["words"]
    is_body = ~page.lines["is_heading"]
    if lcs_mask.all() and len(lcs_mask) == len(other.lines):
        return True
    if page.headings is not None and page.headings == other.headings:
        return 2 * word_counts[lcs_mask].sum() > word_counts.sum()
    if not lcs_mask[is_body].all() or is_body.sum() != np.count_nonzero(
        ~other.lines["is_heading"]
    ):
        return False
    sentences = set(
        page.lines["fingerprint"][is_body & (word_counts >= _SENTENCE_WORDS)].tolist()
    )
    in_all_neighbours = len(neighbours) >= _REACH and all(
        sentences.issubset(neighbour.fingerprints) for neighbour in neighbours
    )
    return bool(sentences) and not in_all_neighbours

"""Detect structural errors in chat transcripts and repair them with minimum-cost edits.

Conversation sizes are computed first. Those that fit in one task are shuffled once and repaired by
`whole_conversations`.

For larger conversations, rows are validated and sorted without carrying their text, then split into small blocks
that are parsed independently. The cells of adjacent blocks become the leaves of the next level's parse chart, until
one cell spans the conversation. The grammar can split a span anywhere, so block boundaries do not exclude any repair.
Exact copies of a row are parsed once. The extra copies must be deleted, and the lexicographically smallest audit
places those deletions immediately after the row.

Cells are merged bottom-up with each audit abbreviated to one character, and the repair selected at the root is
backtracked to the blocks. Parsing and repair therefore never collect a long conversation into one task; only the
report's `audit` column concatenates its edit codes. Its text is shuffled once, when the repaired turns are read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm.arrays import lengths_to_offsets, from_binary
from tidebook.llm.prefix_scan import prefix_scan
from tidebook.llm.repair_grammar import (
    DELETE,
    USER_ENDING_SYMBOLS,
    INSERT,
    KEEP,
    SYMBOL_CODES,
    Cell,
    EditCosts,
    RepairGrammar,
    Terminal,
    abridged,
    get_best_repair,
    join_cells,
)
from tidebook.llm.scratch import (
    materialize_lookup,
    materialized,
    materialize_and_clean_up,
)
from tidebook.llm.whole_conversations import (
    END_MARKS,
    VALID_ROLE_TRANSITIONS,
    WHITE_SPACE,
    repair_whole_conversations,
)
from tidebook.operators.keyed import first_per_key, join_null_safe, union_all

# Per-row memory overhead in a task, excluding the role and text.
_ROW_BYTES = 1024
# A span covering a whole conversation has a cost and an audit. A partial span has its abridged cell as JSON
# and the corresponding full `audits`. A block of rows also stores each row's count in `copies`.
_SPAN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "leaves": pa.int64(),
        "place": pa.int64(),
        "cell": pa.string(),
        "audits": pa.list_(pa.string()),
        "cost": pa.int64(),
        "audit": pa.string(),
        "copies": pa.list_(pa.int64()),
    }
)


class RepairResult(NamedTuple):
    # One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.
    report: DataFrame
    # One row per turn after the repair: conv_id, turn (from 0), role, text, edit and source_turn.
    turns: DataFrame
    # Same as `hash_transcripts(turns)`, but avoids a shuffle for conversations that are already co-located.
    digests: DataFrame


def repair_conversations(
    rows: DataFrame,
    costs: EditCosts = EditCosts(),
    chart_width: int = 12,
    task_bytes: int = 8 << 20,
) -> RepairResult:
    """Repair each conversation in `rows` (`conv_id`, `turn`, `role`, `text`) into a well-formed dialogue.

    Each row is flagged with the first fault that applies: *blank* if it contains only whitespace, *duplicate* if
    an earlier row has the same role and text, or *truncated* if it does not end in `.`, `!` or `?`. `gaps` counts
    missing turn numbers. `illegal` counts role transitions other than system to user, user to assistant and
    assistant to user.

    Blank and duplicate rows are deleted. Other rows are kept, assigned a new role or deleted, and empty turns are
    inserted, minimizing the total of `costs`. Ties go to the lexicographically smallest `audit`. Roles are
    identified by their first letter. A parse chart has at most `chart_width` leaves, and conversations larger than
    `task_bytes` are distributed across tasks. Neither setting affects the result.

    A null role or text is treated as a single space. Null turns sort first, and rows with the same turn are ordered
    by role, the first 32 characters of the text, and the text digest. Rows with a null id form one conversation.
    Text length is unlimited, other columns are ignored, and empty input returns no rows. `gaps` is null if it
    overflows a long.
    """
    if chart_width < 2:
        raise ValueError("A chart needs room for two leaves.")
    grammar = RepairGrammar(costs)
    rows = _cast_columns(rows)
    sizes = rows.groupBy("conv_id").agg(
        expr(f"sum({_ROW_BYTES}L + octet_length(role) + octet_length(text)) AS size")
    )
    large_ids = materialize_lookup(
        sizes.where(col("size") > task_bytes).select("conv_id")
    )
    if large_ids.isEmpty():
        return _repair_whole_conversations(rows, grammar, chart_width)
    small_result = _repair_whole_conversations(
        join_null_safe(rows, large_ids, ["conv_id"], "left_anti"), grammar, chart_width
    )
    large_result = _repair_in_blocks(
        join_null_safe(rows, large_ids, ["conv_id"], "left_semi"),
        grammar,
        costs,
        chart_width,
    )
    return RepairResult(*map(union_all, small_result, large_result))


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Compute a streaming `sha256` of the `role:text` lines of each `conv_id`, ordered by `turn`."""

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in zip(batch["conv_id"].tolist(), batch["line"].tolist())
        )
        schema = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})
        digests = []
        for conv_id, conv_lines in groupby(lines, itemgetter(0)):
            hasher = hashlib.sha256(next(conv_lines)[1])
            for _, line in conv_lines:
                hasher.update(b"\n" + line)
            digests.append({"conv_id": conv_id, "sha256": hasher.hexdigest()})
            if len(digests) == 10_000:
                yield pa.RecordBatch.from_pylist(digests, schema)
                digests = []
        yield pa.RecordBatch.from_pylist(digests, schema)

    lines = turns.selectExpr(
        "conv_id", "turn", "CAST(concat(role, ':', text) AS binary) AS line"
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_lines.mapInArrow(hash_partition, "conv_id long, sha256 string")


def _cast_columns(rows: DataFrame) -> DataFrame:
    long_exprs = [f"CAST({name} AS long) AS {name}" for name in ("conv_id", "turn")]
    string_exprs = [
        f"coalesce(CAST({name} AS string), ' ') AS {name}" for name in ("role", "text")
    ]
    return rows.selectExpr(*long_exprs, *string_exprs)


def _repair_whole_conversations(
    rows: DataFrame, grammar: RepairGrammar, width: int
) -> RepairResult:
    repaired = materialized(repair_whole_conversations(rows, grammar, width))
    turns = repaired.selectExpr(
        "conv_id", "posexplode(turns) AS (turn, own)"
    ).selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "own.role",
        "string(own.text) AS text",
        "own.edit",
        "own.source_turn",
    )
    lines = expr("transform(turns, own -> own.role || ':' || string(own.text))")
    digest = sha2(array_join(lines, "\n"), 256).alias("sha256")
    return RepairResult(
        repaired.drop("turns"),
        turns,
        repaired.where("size(turns) > 0").select("conv_id", digest),
    )


def _repair_in_blocks(
    rows: DataFrame, grammar: RepairGrammar, costs: EditCosts, width: int
) -> RepairResult:
    keyed = _add_dedup_key(rows)
    flagged = materialize_and_clean_up(rows.sparkSession, partial(_flag_faults, keyed))
    findings = materialized(_summarize_findings(flagged))
    with_leaf_counts = join_null_safe(
        flagged, findings.select("conv_id", "leaves"), ["conv_id"], "inner"
    )
    levels = _build_parse_charts(with_leaf_counts, grammar, width)
    blocks = materialized(_backtrack_audits(levels, width))
    report = join_null_safe(
        findings.drop("leaves"),
        _aggregate_repair_totals(levels, blocks, costs),
        ["conv_id"],
        "inner",
    )
    turns = _apply_repairs(blocks, width, flagged, keyed)
    return RepairResult(report, turns, hash_transcripts(turns))


def _add_dedup_key(rows: DataFrame) -> DataFrame:
    """Return each row's `text` with a compact `key` shared only by exact duplicates."""
    return rows.selectExpr(
        "struct(conv_id, turn, role, unhex(sha2(text, 256)) AS digest) AS key", "text"
    )


def _flag_faults(keyed: DataFrame) -> DataFrame:
    """Return distinct rows with their count (`copies`), `fault` and the previous row's turn and role (`before`).

    `place` is the row's zero-based index among the distinct rows of its conversation.
    """
    distinct_rows = materialized(
        keyed.groupBy(
            "key",
            substring("text", 1, 32).alias("opening"),
            right(rtrim("text", lit(WHITE_SPACE)), lit(1)).alias("ending"),
        ).agg(count("*").alias("copies"))
    ).selectExpr("*", "key.*", "struct(key.conv_id, key.role, key.digest) AS message")
    message_stats = distinct_rows.groupBy("message").agg(
        F.min(struct("turn")).alias("first"), count("*").alias("turns")
    )
    fault_expr = f"""CASE WHEN ending = '' THEN 'blank'
                     WHEN struct(turn) > first THEN 'duplicate'
                     WHEN ending NOT IN {END_MARKS} THEN 'truncated' END AS fault"""
    flagged = distinct_rows.join(
        materialized(message_stats.where("turns > 1")), "message", "left"
    ).selectExpr(
        "key",
        "conv_id",
        "copies",
        "opening",
        fault_expr,
        "struct(turn, role) AS own",
        "1 AS one",
    )
    scanned = prefix_scan(
        flagged,
        ["conv_id"],
        ["own", "opening", "key.digest"],
        {"place": "one"},
        {"before": "own"},
    )
    return scanned.select(
        "key", "conv_id", "own.*", "copies", "fault", "before", "place"
    )


def _summarize_findings(flagged: DataFrame) -> DataFrame:
    """Aggregate fault counts per conversation.

    Extra copies of a row count as blank if the row is blank, and as duplicates otherwise. Each extra copy also
    repeats the preceding role, so it counts as an illegal transition.
    """
    turn_count_expr = "count_if(turn IS NOT NULL AND NOT turn <=> before.turn)"
    transition_expr = "concat(left(before.role, 1), left(role, 1))"
    return flagged.groupBy("conv_id").agg(
        expr(
            f"try_cast(coalesce(CAST(max(turn) AS decimal(20)) - min(turn) + 1 - {turn_count_expr}, 0) AS long) AS gaps"
        ),
        expr("sum(if(fault = 'blank', copies, 0)) AS blank"),
        expr(
            "sum(CASE fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN copies ELSE copies - 1 END) AS duplicate"
        ),
        expr("count_if(fault = 'truncated') AS truncated"),
        expr(
            f"count_if({transition_expr} NOT IN {VALID_ROLE_TRANSITIONS}) + sum(copies - 1) AS illegal"
        ),
        count("*").alias("leaves"),
    )


def _build_parse_charts(
    rows: DataFrame, grammar: RepairGrammar, width: int
) -> list[DataFrame]:
    """Build the spans of each level bottom-up. A conversation reduced to one span is omitted from later levels."""

    def parse_rows(leaves: list[dict]) -> Cell:
        return grammar.parse([Terminal(**leaf) for leaf in leaves])

    def merge_cells(leaves: list[list]) -> Cell:
        return join_cells(
            [[entry and tuple(entry) for entry in cell] for cell in leaves]
        )

    terminal_json = expr(
        "to_json(struct(left(role, 1) AS initial, fault, place = leaves - 1 AS is_last))"
    )
    levels = [_parse_spans(rows, terminal_json, parse_rows, width)]
    while not (partial_spans := levels[-1].where("cell IS NOT NULL")).isEmpty():
        levels.append(
            _parse_spans(
                partial_spans.withColumn("copies", lit(1)),
                col("cell"),
                merge_cells,
                width,
            )
        )
    return levels


def _backtrack_audits(levels: list[DataFrame], width: int) -> DataFrame:
    """Return the `audit` and `symbol` that the minimum-cost repair selects for each first-level span."""
    root_spans = (
        levels[0]
        .where("cell IS NULL")
        .selectExpr("conv_id", "place", "copies", "audit", "int(NULL) AS symbol")
    )
    if len(levels) == 1:
        return root_spans
    selected_symbols = (
        _backtrack_audits(levels[1:], width)
        .selectExpr(
            "conv_id", "place", "posexplode(split(audit, '')) AS (part, choice)"
        )
        .selectExpr(
            "conv_id",
            f"place * {width} + part AS place",
            f"ascii(choice) % {SYMBOL_CODES} AS symbol",
        )
    )
    partial_spans = join_null_safe(
        selected_symbols,
        levels[0].where("cell IS NOT NULL"),
        ["conv_id", "place"],
        "inner",
    )
    return root_spans.union(
        partial_spans.selectExpr(
            "conv_id", "place", "copies", "audits[symbol]", "symbol"
        )
    )


def _aggregate_repair_totals(
    levels: list[DataFrame], blocks: DataFrame, costs: EditCosts
) -> DataFrame:
    """Compute each conversation's `cost` and `audit`, including deletions of exact duplicates."""
    edits_per_row = f"regexp_extract_all(audit, '{INSERT}*.', 0)"
    with_deletions = f"zip_with({edits_per_row}, copies, (edits, n) -> edits || repeat('{DELETE}', int(coalesce(n, 1) - 1)))"
    block_totals = blocks.selectExpr(
        "conv_id",
        f"{costs.delete} * aggregate(copies, 0L, (sum, n) -> sum + n - 1) AS cost",
        f"struct(place, array_join({with_deletions}, '') AS audit) AS part",
    )
    return (
        union_all(
            block_totals,
            *(
                level.select("conv_id", "cost").dropna(subset="cost")
                for level in levels
            ),
        )
        .groupBy("conv_id")
        .agg(
            expr("sum(cost) AS cost"),
            expr("array_join(sort_array(collect_list(part)).audit, '') AS audit"),
        )
    )


def _parse_spans(
    leaves: DataFrame, leaf_json: Column, cell_of: Callable[[list], Cell], width: int
) -> DataFrame:
    """Parse each group of `width` consecutive leaves of a conversation into one span."""
    sorted_leaves = sort_array(
        collect_list(struct("place", "copies", leaf_json.alias("json")))
    )
    blocks = leaves.groupBy(
        "conv_id",
        expr(f"(leaves + {width - 1}) DIV {width} AS blocks"),
        expr(f"place DIV {width} AS block"),
    ).agg(
        array_join(sorted_leaves["json"], ",").alias("json"),
        sorted_leaves["copies"].alias("copies"),
    )
    return materialized(
        blocks.mapInArrow(
            partial(_parse_blocks, cell_of), from_arrow_schema(_SPAN_SCHEMA)
        )
    )


def _parse_blocks(
    cell_of: Callable[[list], Cell], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for block in batch.to_pylist():
            cell = cell_of(json.loads(f"[{block['json']}]"))
            span = block | {"leaves": block["blocks"], "place": block["block"]}
            if block["blocks"] == 1:
                span["cost"], span["audit"] = get_best_repair(cell)
            else:
                span["cell"], span["audits"] = json.dumps(abridged(cell)), [
                    entry and entry[1] for entry in cell
                ]
            spans.append(span)
        yield pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)


def _apply_repairs(
    blocks: DataFrame, width: int, flagged: DataFrame, keyed: DataFrame
) -> DataFrame:
    """Apply the edits in each block's audit and return the repaired turns."""
    block_stats = blocks.selectExpr(
        "*",
        f"coalesce(symbol IN {tuple(USER_ENDING_SYMBOLS)}, false) AS ends_with_user",
        f"length(replace(audit, '{DELETE}')) AS turns",
        f"place * {width} AS first_position",
    )
    with_offsets = prefix_scan(
        block_stats, ["conv_id"], ["place"], {"first_turn": "turns"}
    ).drop("copies")
    retained_edits = with_offsets.mapInArrow(
        _expand_retained_edits,
        "conv_id long, turn long, is_user boolean, position long, letter int",
    )
    source_keys = flagged.selectExpr("conv_id", "place AS position", "key")
    # Inserted turns have no source row. Give each a unique synthetic key to avoid skewing the join.
    synthetic_key = expr("struct(conv_id, turn, '' AS role, X'' AS digest)")
    edits = join_null_safe(
        retained_edits, source_keys, ["conv_id", "position"], "left"
    ).withColumn("key", coalesce("key", synthetic_key))
    return (
        materialized(edits.drop("position"))
        .join(first_per_key(keyed, ["key"], ["key"]), "key", "left")
        .selectExpr(
            "conv_id",
            "turn",
            f"if(chr(letter) = '{KEEP}', key.role, if(is_user, 'user', 'assistant')) AS role",
            "coalesce(text, '') AS text",
            "chr(letter) AS edit",
            f"if(chr(letter) = '{INSERT}', NULL, key.turn) AS source_turn",
        )
    )


def _expand_retained_edits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per edit, excluding deletions, with the `position` of its source row.

    Roles alternate, so the role of a block's last turn determines all earlier roles in the block.
    """
    for batch in batches:
        edit_codes, audit_offsets = from_binary(batch["audit"])
        is_retained = edit_codes != ord(DELETE)
        has_source_row = edit_codes != ord(INSERT)
        turn_offsets = lengths_to_offsets(is_retained)
        row_offsets = lengths_to_offsets(has_source_row)
        edit_indices = np.flatnonzero(is_retained)
        block_indices = np.searchsorted(audit_offsets, edit_indices, side="right") - 1
        blocks = batch.drop_columns("audit").take(block_indices)
        starts = audit_offsets[block_indices]
        ends = audit_offsets[block_indices + 1]
        positions = (
            blocks["first_position"].to_numpy()
            + row_offsets[edit_indices]
            - row_offsets[starts]
        )
        yield pa.record_batch(
            {
                "conv_id": blocks["conv_id"],
                "turn": blocks["first_turn"].to_numpy()
                + turn_offsets[edit_indices]
                - turn_offsets[starts],
                "is_user": (turn_offsets[ends] - turn_offsets[edit_indices]) % 2
                == blocks["ends_with_user"].to_numpy(zero_copy_only=False),
                "position": pa.array(positions, mask=~has_source_row[edit_indices]),
                "letter": edit_codes[edit_indices].astype(np.int32),
            }
        )

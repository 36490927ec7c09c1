"""Single-pass repair of bounded-size conversations. Rows are shuffled once, then validated and repaired as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm.repair_grammar import (
    DELETE,
    INSERT,
    KEEP,
    Entry,
    RepairGrammar,
    Terminal,
    get_best_repair,
    join_cells,
)

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
END_MARKS = (".", "!", "?")
# Allowed pairs of consecutive roles, encoded by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_BATCH_BYTES = 8 << 20
_BATCH_CONVERSATIONS = 5_000
_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "text": pa.binary(),
        "edit": pa.string(),
        "source_turn": pa.int64(),
    }
)
_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "gaps", *FAULTS, "illegal", "cost"], pa.int64())
    | {"audit": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)


class _Row(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: bytes


def repair_whole_conversations(
    df: DataFrame, grammar: RepairGrammar, chart_width: int
) -> DataFrame:
    """Return one row per conversation with its issue counts, `cost`, `audit` and repaired `turns` (UTF-8 text).

    Each task loads one whole conversation at a time, so callers must pass only conversations that fit in memory.
    `role` and `text` must be non-null.
    """
    sorted_df = df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", substring("text", 1, 32), sha2("text", 256)
    )
    encoded_df = sorted_df.selectExpr(
        "conv_id", "turn", "role", "CAST(text AS binary) AS text"
    )
    return encoded_df.mapInArrow(
        partial(_repair_batches, grammar, chart_width), from_arrow_schema(_SCHEMA)
    )


def _repair_batches(
    grammar: RepairGrammar, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stream = (
        row
        for batch in batches
        for row in map(_Row, *(column.tolist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for conv_id, group in groupby(stream, attrgetter("conv_id")):
        rows = list(group)
        faults = list(_detect_faults(rows))
        cost, edit_script = _find_min_cost_repair(grammar, width, rows, faults)
        repair = {
            "cost": cost,
            "audit": edit_script,
            "turns": list(_apply_edits(rows, edit_script)),
        }
        buffer.append({"conv_id": conv_id} | _count_issues(rows, faults) | repair)
        buffered_bytes += sum(len(row.role) + len(row.text) for row in rows)
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_CONVERSATIONS:
            yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)


def _detect_faults(rows: Sequence[_Row]) -> Iterator[str | None]:
    seen, whitespace = set(), WHITE_SPACE.encode()
    for row in rows:
        trimmed = row.text.rstrip(whitespace)
        message = (row.role, row.text)
        if not trimmed:
            yield "blank"
        elif message in seen:
            yield "duplicate"
        else:
            yield None if chr(trimmed[-1]) in END_MARKS else "truncated"
        seen.add(message)


def _count_issues(
    rows: Sequence[_Row], faults: list[str | None]
) -> dict[str, int | None]:
    turns = {row.turn for row in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return {
        "gaps": gaps if gaps.bit_length() < 64 else None,
        **{name: faults.count(name) for name in FAULTS},
        "illegal": sum(
            prev.role[:1] + curr.role[:1] not in VALID_ROLE_TRANSITIONS
            for prev, curr in pairwise(rows)
        ),
    }


def _find_min_cost_repair(
    grammar: RepairGrammar,
    width: int,
    rows: Sequence[_Row],
    faults: Sequence[str | None],
) -> Entry:
    """Parse blocks of `width` rows, then merge chart cells `width` at a time until one cell spans all rows."""
    terminals = [Terminal(row.role[:1], fault) for row, fault in zip(rows, faults)]
    terminals[-1] = terminals[-1]._replace(is_last=True)
    cells = [grammar.parse(block) for block in batched(terminals, width)]
    while len(cells) > 1:
        cells = [join_cells(cell_group) for cell_group in batched(cells, width)]
    return get_best_repair(cells[0])


def _apply_edits(rows: Sequence[_Row], edit_script: str) -> Iterator[tuple]:
    """Apply the edit script and yield the repaired turns. Roles alternate, ending with an assistant turn."""
    source_rows = iter(rows)
    remaining = len(edit_script) - edit_script.count(DELETE)
    for edit in edit_script:
        row = _Row(None, None, "", b"") if edit == INSERT else next(source_rows)
        if edit != DELETE:
            expected_role = "assistant" if remaining % 2 else "user"
            yield row.role if edit == KEEP else expected_role, row.text, edit, row.turn
            remaining -= 1

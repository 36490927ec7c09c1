"""Find the minimum-cost edits that turn a list of turns into a valid dialogue, using weighted CYK parsing.

A valid dialogue is either empty, or an optional system turn followed by user/assistant exchanges. The grammar is in
Chomsky normal form. Nonterminal `(p, q)` represents a span of rows that, once edited, moves the dialogue from
state `p` to state `q`:

    (p, q) -> (p, r) (r, q)     for every intermediate state r
    (p, q) -> row               row is kept or its role is changed, if a single turn moves from p to q
    (p, p) -> row               row is deleted

Insertions consume no row, so they are handled by a closure (Aho and Peterson, "A minimum distance
error-correcting parser for context-free languages", 1972). They attach to the following row, or to the last row.

Each chart cell holds the minimum `(cost, edit script)` per nonterminal, with one letter per edit. For a given span
and cost, no edit script is a proper prefix of another, so combining optimal subspans gives an optimal span.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"

_START, _INSTRUCTED, _ASKED, _ANSWERED = range(4)
# Maps each (from_state, to_state) transition to the first letter of the role that triggers it.
_TURN_TRANSITIONS = {
    (_START, _INSTRUCTED): "s",
    (_START, _ASKED): "u",
    (_INSTRUCTED, _ASKED): "u",
    (_ASKED, _ANSWERED): "a",
    (_ANSWERED, _ASKED): "u",
}
_NONTERMINALS = [
    (p, q) for p in range(4) for q in range(4) if p <= q or (p, q) in _TURN_TRANSITIONS
]
_START_SYMBOLS = [_NONTERMINALS.index((_START, end)) for end in (_START, _ANSWERED)]
_BINARY_RULES = [
    (_NONTERMINALS.index((p, q)), left, right)
    for left, (p, left_end) in enumerate(_NONTERMINALS)
    for right, (r, q) in enumerate(_NONTERMINALS)
    if r == left_end
]

# Indices of the nonterminals that end with a user turn.
USER_ENDING_SYMBOLS = [
    symbol for symbol, (_, q) in enumerate(_NONTERMINALS) if q == _ASKED
]
# A character code produced by `abridged`, modulo this value, is the index of its nonterminal.
SYMBOL_CODES = 16

Entry = tuple[int, str]
# One entry per nonterminal, or None if that nonterminal cannot derive the span.
Cell = list[Entry | None]


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Terminal(NamedTuple):
    """A row represented as a grammar terminal. `initial` is the first letter of its role."""

    initial: str
    fault: str | None = None
    is_last: bool = False


class RepairGrammar:
    """Parser for spans of rows. Caches up to `max_cells` cells, since most conversations share the same structure."""

    def __init__(self, costs: EditCosts, max_cells: int = 50_000):
        if costs.insert < 1 or min(costs) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )
        self._costs, self._max_cells = costs, max_cells
        self._chart: dict[tuple, Cell] = {}
        self._insertions = [
            (costs.insert, INSERT) if _is_insertable(states) else None
            for states in _NONTERMINALS
        ]

    def parse(self, rows: Sequence[Terminal]) -> Cell:
        """Return the chart cell spanning all of `rows`, which must not be empty."""
        if len(self._chart) > self._max_cells:
            self._chart.clear()
        return _fill_chart(self._chart, tuple(rows), self._row_cell)

    def _row_cell(self, row: Terminal) -> Cell:
        costs, cell = self._costs, []
        penalty = costs.truncated if row.fault == "truncated" else 0
        can_keep = row.fault in (None, "truncated")
        for states in _NONTERMINALS:
            if states[0] == states[1]:
                cell.append((costs.delete, DELETE))
            elif can_keep and _TURN_TRANSITIONS.get(states) == row.initial:
                cell.append((penalty, KEEP))
            elif can_keep and _is_insertable(states):
                cell.append((penalty + costs.rerole, REROLE))
            else:
                cell.append(None)
        return self._closed(cell, row.is_last)

    def _closed(self, cell: Cell, is_last: bool) -> Cell:
        """Compute the insertion closure: insert turns until no entry improves. Joining cells preserves closure."""
        while True:
            updated = list(cell)
            _apply_binary_rules(self._insertions, cell, updated)
            if is_last:
                _apply_binary_rules(cell, self._insertions, updated)
            if updated == cell:
                return cell
            cell = updated


def join_cells(cells: Sequence[Cell]) -> Cell:
    """Combine the cells of consecutive subspans into the cell for the full span."""
    return _fill_chart({}, tuple(range(len(cells))), cells.__getitem__)


def abridged(cell: Cell) -> Cell:
    """Encode each edit script as one character, preserving sort order among entries with the same start state.

    Every script except the conversation's last ends with a row edit, so later edits cannot change their order.
    Joining abridged cells therefore selects the same entries as joining full cells, and the result identifies them.
    """

    def encode_script(symbol: int) -> str:
        scripts = [
            entry[1]
            for entry, states in zip(cell, _NONTERMINALS)
            if entry and states[0] == _NONTERMINALS[symbol][0]
        ]
        return chr(
            ord("0") + SYMBOL_CODES * sorted(scripts).index(cell[symbol][1]) + symbol
        )

    return [
        entry and (entry[0], encode_script(symbol)) for symbol, entry in enumerate(cell)
    ]


def get_best_repair(cell: Cell) -> Entry:
    """Return the minimum `(cost, edit script)` that turns the span into a complete dialogue."""
    return min(cell[symbol] for symbol in _START_SYMBOLS if cell[symbol])


def _is_insertable(states: tuple[int, int]) -> bool:
    return _TURN_TRANSITIONS.get(states) in ("u", "a")


def _fill_chart(
    chart: dict[tuple, Cell],
    leaves: tuple[Hashable, ...],
    get_leaf_cell: Callable[..., Cell],
) -> Cell:
    """Fill the chart bottom-up, trying every split point. Spans with identical leaves share a cell."""
    if leaves in chart:
        return chart[leaves]
    for length in range(1, len(leaves) + 1):
        for start in range(len(leaves) - length + 1):
            span = leaves[start : start + length]
            if span not in chart:
                cell = (
                    get_leaf_cell(span[0])
                    if length == 1
                    else [None] * len(_NONTERMINALS)
                )
                for split in range(1, length):
                    _apply_binary_rules(chart[span[:split]], chart[span[split:]], cell)
                chart[span] = cell
    return chart[leaves]


def _apply_binary_rules(left_cell: Cell, right_cell: Cell, parent_cell: Cell) -> None:
    for parent_symbol, left_symbol, right_symbol in _BINARY_RULES:
        left = left_cell[left_symbol]
        right = right_cell[right_symbol]
        best = parent_cell[parent_symbol]
        if left and right and (best is None or left[0] + right[0] <= best[0]):
            candidate = left[0] + right[0], left[1] + right[1]
            if best is None or candidate < best:
                parent_cell[parent_symbol] = candidate

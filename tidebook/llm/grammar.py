"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based
compression", 2000).

Each pass replaces all frequent pairs at once rather than one pair at a time. When two pairs overlap,
the more frequent one takes precedence, as it would in the sequential algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidebook.llm.arrays import lengths_to_offsets, find_run_offsets, sort_with_indices

# Break-even point: a rule costs four symbols of storage and saves one per use.
_MIN_USES = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol `s` maps to token id `terminals[s]`; higher symbols map to a pair in `rules`.

    Symbol `s` expands to `expansion_lengths[s]` token ids, and expanding `sequence` reproduces the whole shard.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.expansion_lengths.take(self.sequence))

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        start_index = np.searchsorted(self._bounds, start, "right") - 1
        stop_index = np.searchsorted(self._bounds, stop)
        base_offset = self._bounds[start_index]
        token_ids = np.empty(self._bounds[stop_index] - base_offset, "<u4")
        symbols = self.sequence[start_index:stop_index]
        positions = self._bounds[start_index:stop_index] - base_offset
        while len(symbols):
            # A nonterminal writes a placeholder that its leftmost terminal later overwrites.
            token_ids[positions] = self.terminals.take(symbols, mode="clip")
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols[nonterminal_indices].astype(np.int64) - len(self.terminals),
                axis=0,
            ).T
            positions = positions[nonterminal_indices]
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self.expansion_lengths.take(left)]
            )
        return token_ids[start - base_offset : stop - base_offset]


def get_symbol_dtype(num_symbols: int) -> str:
    """Return the storage dtype for a grammar with `num_symbols` symbols."""
    return "<u2" if num_symbols <= 1 << 16 else "<u4"


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols until the gain falls below `_MIN_GAIN` or the symbol limit is reached."""
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    sequence = (np.cumsum(is_present) - 1).astype(np.int32).take(token_ids)
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(terminals), "<u4")
    max_symbols = max(1 << 16, 2 * len(terminals))
    is_candidate = np.ones(len(sequence), bool)
    while len(sequence) > _MIN_USES and len(lengths) < max_symbols:
        prev_length = len(sequence)
        sequence, is_candidate, new_rules = _replace_pairs(
            sequence, is_candidate, len(lengths), max_symbols - len(lengths)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(sequence) > prev_length * (1 - _MIN_GAIN):
            break
    symbol_dtype = get_symbol_dtype(len(lengths))
    return Grammar(
        terminals, rules.astype(symbol_dtype), lengths, sequence.astype(symbol_dtype)
    )


def _replace_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, num_symbols: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence, its candidate mask and the new rules.

    New symbols are numbered from `num_symbols`. An infrequent pair never becomes more frequent, so a position
    ruled out as a candidate is recounted only if its pair changes.
    """
    positions = np.flatnonzero(is_candidate[:-1])
    pairs = sequence.take(positions) * np.int64(num_symbols)
    pairs += sequence[1:].take(positions)
    pairs, order = sort_with_indices(pairs)
    run_offsets = find_run_offsets(pairs)
    counts = np.diff(run_offsets)
    frequent_runs = np.flatnonzero(counts >= _MIN_USES)
    runs_by_count = frequent_runs[sort_with_indices(counts[frequent_runs])[1]]
    ranks = np.full(len(counts), -1, np.int32)
    ranks[runs_by_count] = np.arange(len(runs_by_count))
    rank_by_position = np.full(len(sequence), -1, np.int32)
    rank_by_position[positions.take(order)] = np.repeat(ranks, counts)

    is_candidate = rank_by_position >= 0
    selected_positions = np.flatnonzero(
        _select_non_overlapping_pairs(rank_by_position) & is_candidate
    )
    selected_ranks = rank_by_position.take(selected_positions).astype(np.intp)
    rule_ranks = np.flatnonzero(np.bincount(selected_ranks) >= _MIN_USES)[-max_rules:]
    symbol_by_rank = np.zeros(len(runs_by_count), np.int32)
    symbol_by_rank[rule_ranks] = num_symbols + np.arange(len(rule_ranks))
    new_symbols = symbol_by_rank.take(selected_ranks)
    selected_positions = selected_positions.compress(new_symbols > 0)
    new_symbols = new_symbols.compress(new_symbols > 0)

    sequence[selected_positions] = new_symbols
    sequence[1:][selected_positions] = -1
    remaining = np.flatnonzero(sequence >= 0)
    sequence = sequence.take(remaining)
    is_candidate = is_candidate.take(remaining)
    is_candidate[:-1] |= sequence[1:] >= num_symbols
    return (
        sequence,
        is_candidate,
        np.column_stack(
            np.divmod(pairs[run_offsets[runs_by_count[rule_ranks]]], num_symbols)
        ),
    )


def _select_non_overlapping_pairs(rank_by_position: np.ndarray) -> np.ndarray:
    """Return a mask of pairs not outranked by an overlapping pair. In a run of one symbol, select even positions."""
    is_selected = np.ones(len(rank_by_position), bool)
    outranks_next = rank_by_position[:-1] > rank_by_position[1:]
    outranks_next[::2] |= rank_by_position[:-1:2] == rank_by_position[1::2]
    is_selected[:-1] = outranks_next
    is_selected[1:] &= ~outranks_next
    return is_selected

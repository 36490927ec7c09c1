"""Reference implementation of conversation repair that processes rows sequentially instead of parsing spans."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise

DIALOGUE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def reference_repairs(rows, insert_cost=5):
    """Map each conversation ID to its report (fault counts, cost and audit) and its repaired (role, text) turns."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    return {
        conv_id: _repair_conversation(
            sorted(
                conv_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
            ),
            insert_cost,
        )
        for conv_id, conv_rows in conversations.items()
    }


def detect_faults(messages):
    faults, seen = [], set()
    for message in messages:
        last_char = message[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
        if not last_char:
            faults.append("blank")
        elif message in seen:
            faults.append("duplicate")
        else:
            faults.append(None if last_char in ".!?" else "truncated")
        seen.add(message)
    return faults


def get_candidate_edits(role, text, fault):
    """Return the candidate edits for a row as (cost, edit code, resulting turns) tuples."""
    if fault in ("blank", "duplicate"):
        return [(2, "D", ())]
    penalty = 5 if fault else 0
    role_changes = [
        (penalty + 1, "R", ((new_role, text),)) for new_role in ROLES.values()
    ]
    return [(2, "D", ()), (penalty, "K", ((role, text),)), *role_changes]


def _repair_conversation(rows, insert_cost):
    messages = [row[1:] for row in rows]
    faults = detect_faults(messages)
    turn_numbers = {row[0] for row in rows} - {None}
    insertions = [
        (0, "", ()),
        *((insert_cost, "I", ((role, ""),)) for role in ROLES.values()),
    ]
    best_repairs = _extend_repairs(
        _extend_repairs({"": (0, "", ())}, insertions), insertions
    )
    for message, fault in zip(messages, faults):
        best_repairs = _extend_repairs(
            _extend_repairs(
                _extend_repairs(best_repairs, get_candidate_edits(*message, fault)),
                insertions,
            ),
            insertions,
        )
    cost, audit, repaired_turns = min(best_repairs[""], best_repairs["a"])
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(messages)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
    ), repaired_turns


def _extend_repairs(best_repairs, edits):
    """Extend each repair by one edit. `best_repairs` maps a prefix's last role initial to its minimum-cost repair."""
    candidates = defaultdict(list)
    for last_role, (cost, audit, turns) in best_repairs.items():
        for edit_cost, edit_code, new_turns in edits:
            if not new_turns or new_turns[0][0][:1] in list(
                ROLE_TRANSITIONS[last_role]
            ):
                candidates[new_turns[0][0][0] if new_turns else last_role].append(
                    (cost + edit_cost, audit + edit_code, turns + new_turns)
                )
    return {last_role: min(repairs) for last_role, repairs in candidates.items()}

"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import hashlib
from itertools import product
from random import Random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import create_df, collect_sorted_rows
from tests.comparison import plan_of
from tests.llm.corpora import sort_rows
from tests.llm.dialogues import DIALOGUE_PATTERN, get_candidate_edits, reference_repairs
from tests.llm.test_recovery import losing_shuffle_output
from tidebook.llm import conversations
from tidebook.llm.conversations import repair_conversations, hash_transcripts
from tidebook.llm.repair_grammar import (
    SYMBOL_CODES,
    EditCosts,
    RepairGrammar,
    Terminal,
    abridged,
    get_best_repair,
    join_cells,
)
from tidebook.llm.scratch import materialized

FAULTS = st.sampled_from([None, None, None, "truncated", "blank"])
TERMINALS = st.builds(Terminal, st.sampled_from("suuaax"), FAULTS, st.just(False))


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["key", "copies", "fault", "place", "position", "cost", "audit"], lit("x")
    )
    return (
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(TERMINALS, min_size=1, max_size=4))
def test_parser_finds_minimum_cost_edit_script(terminals):
    insertions = [(0, "", ""), (5, "I", "u"), (5, "I", "a")]
    choices = [insertions]
    for terminal in terminals:
        edits = get_candidate_edits(terminal.initial, "", terminal.fault)
        choices += [
            [
                (cost, edit_code, turns[0][0][0] if turns else "")
                for cost, edit_code, turns in edits
            ],
            insertions,
        ]
    scripts = (zip(*script) for script in product(*choices))
    valid_repairs = [
        (sum(costs), "".join(audit))
        for costs, audit, roles in scripts
        if DIALOGUE_PATTERN.fullmatch("".join(roles))
    ]
    assert get_best_repair(
        RepairGrammar(EditCosts()).parse(
            [*terminals[:-1], terminals[-1]._replace(is_last=True)]
        )
    ) == min(valid_repairs)


@settings(deadline=None)
@given(st.lists(st.lists(TERMINALS, min_size=1, max_size=5), min_size=1, max_size=4))
def test_merged_block_parses_match_full_parse(blocks):
    grammar = RepairGrammar(EditCosts(insert=1), max_cells=20)
    blocks[-1][-1] = blocks[-1][-1]._replace(is_last=True)
    cells = list(map(grammar.parse, blocks))
    full_parse = grammar.parse(sum(blocks, []))
    assert join_cells(cells) == full_parse
    cost, choices = get_best_repair(join_cells(list(map(abridged, cells))))
    audit = "".join(
        cell[ord(choice) % SYMBOL_CODES][1]
        for cell, choice in zip(cells, choices, strict=True)
    )
    assert (cost, audit) == get_best_repair(full_parse)


def test_repairs_example_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Ready?"),
        (1, 1, "user", "Ready?"),
        (1, 2, "user", "Yes! \n"),
        (1, 5, "user", "And the"),
        (1, 6, "assistant", None),
        (2, 0, "assistant", "Hello."),
    ]
    repair = repair_conversations(table(spark, rows))
    assert collect_sorted_rows(repair.report) == [
        (1, 2, 1, 1, 1, 3, 7, "KKDRDD"),
        (2, 0, 0, 0, 0, 0, 2, "D"),
    ]
    assert collect_sorted_rows(repair.turns) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Ready?", "K", 1),
        (1, 2, "assistant", "Yes! \n", "R", 2),
    ]
    high_delete_cost_repair = repair_conversations(
        table(spark, rows[-1:]), EditCosts(delete=9)
    )
    assert collect_sorted_rows(high_delete_cost_repair.turns) == [
        (2, 0, "user", "", "I", None),
        (2, 1, "assistant", "Hello.", "K", 0),
    ]


@pytest.mark.parametrize(
    ("chart_width", "insert_cost", "edits", "task_bytes"),
    [
        (3, 1, "KRDI", 0),
        (3, 1, "KRDI", 1 << 30),
        (12, 5, "KRD", 5_000),
        (12, 5, "KRD", 1 << 30),
    ],
)
def test_repairs_match_reference(
    spark, many_partitions, chart_width, insert_cost, edits, task_bytes
):
    rng = Random(12)
    rows = [(501, 1, "user", "Hello.")] * 99
    edge_case_texts = ["Again!", "Again!", "cut", "é😀? \t", "?\xa0", "", "\n", None]
    for conv_id, length in [
        (None, 6),
        (-1, 400),
        *((n, rng.randint(1, 16)) for n in range(120)),
    ]:
        for turn in range(length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 30
                + ["user", "system", "agent", "Tool", "", None]
            )
            text = rng.choice([f"Turn {turn}."] * 24 + edge_case_texts)
            copies = rng.choice([1] * 20 + [0, 2, 3])
            rows += [
                (conv_id, rng.choice([turn] * 40 + [None, 3]), role, text)
            ] * copies
    rows += [
        (500, None, "user", "word " * 100_000 + "end."),
        (500, None, "assistant", "Fine."),
    ]
    expected = reference_repairs(rows, insert_cost)
    repair = repair_conversations(
        table(spark, rows), EditCosts(insert=insert_cost), chart_width, task_bytes
    )

    assert collect_sorted_rows(repair.report) == sort_rows(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    assert set("".join(report[-1] for report, _ in expected.values())) == set(edits)
    assert collect_sorted_rows(
        repair.turns, "conv_id", "turn", "role", "text"
    ) == sort_rows(
        (conv_id, turn_number, *turn)
        for conv_id, (_, turns) in expected.items()
        for turn_number, turn in enumerate(turns)
    )
    assert collect_sorted_rows(repair.digests) == sort_rows(
        (conv_id, hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest())
        for conv_id, (_, turns) in expected.items()
        if turns
    )


def test_large_conversation_is_parsed_in_small_blocks(spark):
    turns_df = spark.range(20_000).selectExpr(
        "7 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    materialized_dfs = []

    def materialize_and_capture(df):
        materialized_dfs.append(materialized(df))
        return materialized_dfs[-1]

    with mock.patch.object(conversations, "materialized", materialize_and_capture):
        repair = repair_conversations(turns_df.filter("turn <> 9001"))
    assert collect_sorted_rows(repair.report, "gaps", "cost", "audit") == [
        (1, 2, "K" * 9_000 + "D" + "K" * 10_998)
    ]
    levels = [df for df in materialized_dfs if "cell" in df.columns]
    assert [level.count() for level in levels] == [1_667, 139, 12, 1]
    assert all(
        level.filter("length(to_json(struct(*))) > 500").isEmpty() for level in levels
    )


def test_single_task_conversations_shuffle_once_and_recover_from_shuffle_loss(spark):
    rows = [
        (n // 4, n % 4, ("user", "assistant")[n % 2], f"Turn {n}{'.' * (n % 7)}")
        for n in range(400)
    ]
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialized(df)

    with mock.patch.object(
        conversations, "materialized", capture_plan_and_materialize
    ), losing_shuffle_output(spark) as lost_outputs:
        repair = repair_conversations(
            create_df(spark, "conv_id long, turn long, role string, text string", rows)
        )
    assert lost_outputs
    assert [plan.count("Exchange") for plan in (*plans, *map(plan_of, repair))] == [
        1,
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(repair.report) == [
        (conv_id, *report) for conv_id, (report, _) in reference_repairs(rows).items()
    ]
    assert collect_sorted_rows(repair.digests) == collect_sorted_rows(
        hash_transcripts(repair.turns)
    )


def test_multi_task_conversations_recover_from_shuffle_loss(spark):
    rows = [
        (
            n % 2,
            n // 2,
            ("user", "assistant")[n // 2 % 2],
            f"Turn {n % 90}{'.' * (n % 7)}",
        )
        for n in range(120)
    ]
    expected = reference_repairs(rows)
    with losing_shuffle_output(spark) as lost_outputs:
        repair = repair_conversations(table(spark, rows), task_bytes=0)
        report = collect_sorted_rows(repair.report)
        turns = collect_sorted_rows(repair.turns, "conv_id", "turn", "role", "text")
    assert lost_outputs
    assert report == [
        (conv_id, *conv_report) for conv_id, (conv_report, _) in expected.items()
    ]
    assert turns == [
        (conv_id, n, *turn)
        for conv_id, (_, conv_turns) in expected.items()
        for n, turn in enumerate(conv_turns)
    ]


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_sorted_rows(
        repair_conversations(table(spark, rows)).report, "gaps", "audit"
    ) == [(None, "KK")]


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(table(spark, []))
    assert [
        collect_sorted_rows(df) for df in (*repair, hash_transcripts(repair.turns))
    ] == [[]] * 4


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        RepairGrammar(EditCosts(insert=0))

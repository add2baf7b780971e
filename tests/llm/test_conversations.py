"""Test conversation repair against a brute-force edit script search. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from lotwise.llm import repair_graph
from lotwise.llm.conversations import repair_conversations
from lotwise.llm.repair_graph import CLOSED, EditCosts, solve_signatures
from lotwise.runtime import literal_frame
from tests.llm import plain_repair
from tests.llm.support import sort_rows

ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]


def conversations(spark, rows):
    df = literal_frame(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    conflicting_columns = dict.fromkeys(
        ["conv", "place", "part", "fault", "audit", "turns"], lit("clash")
    )
    return df.repartition(3).withColumns(conflicting_columns)


def chat(rng: random.Random, conv_id: int | None, n_turns: int) -> list[tuple]:
    def random_text() -> str | None:
        body = f"t{rng.randrange(2 * n_turns)}"
        return rng.choice(
            [*(body + suffix for suffix in [*"..!?", "? \n", "", ".\xa0"]), None, " \t"]
        )

    turn_numbers = [None, *range(-2, 2 * n_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), random_text())
        for _ in range(n_turns)
    ]


def assert_matches_brute_force(spark, rows, costs=EditCosts(), **options) -> None:
    turns_by_conv = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv[conv_id].append(turn)
    expected = {
        conv_id: plain_repair.repair_conversation(turns, costs)
        for conv_id, turns in turns_by_conv.items()
    }
    repair = repair_conversations(conversations(spark, rows), costs, **options)
    assert sort_rows(repair.report().collect()) == sort_rows(
        (n, *expected[n][0]) for n in expected
    )
    repaired = dict.fromkeys(expected, ())
    for row in repair.turns().sort("part", "place").collect():
        repaired[row.conv_id] += ((row.role, row.text),)
    assert repaired == {conv_id: expected[conv_id][1] for conv_id in expected}


@pytest.mark.parametrize(
    "costs, part_turns",
    [
        (EditCosts(), 1024),
        (EditCosts(), 1),
        (EditCosts(), 3),
        (EditCosts(1, 1, 1, 0), 2),
        (EditCosts(5, 2, 1, 4), 4),
    ],
)
def test_repairs_have_minimum_cost_with_lexicographic_tiebreak(
    spark, costs, part_turns
):
    rng = random.Random(part_turns)
    rows = [row for n in [None, *range(400)] for row in chat(rng, n, rng.randint(1, 9))]
    assert_matches_brute_force(
        spark, rows + rng.sample(rows, 60), costs, part_turns=part_turns
    )


def test_conversation_exceeding_task_row_limit_matches_brute_force(spark, small_tasks):
    small_tasks(20)
    rng = random.Random(5)
    rows = chat(rng, 0, 120) + [(0, 7, "user", "again.")] * 40 + chat(rng, None, 30)
    rows += [row for n in range(1, 40) for row in chat(rng, n, 5)]
    assert_matches_brute_force(
        spark, rows + [(1, 99, "user", "long " * 200_000)], part_turns=16
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "user", "Hello?"),
        (5, "assistant", "Hi, how can I"),
        (6, "assistant", " "),
        (7, "tool", "Is it late?"),
        (8, "assistant", "Yes."),
        (9, "user", "Bye."),
    ]
    repair = repair_conversations(conversations(spark, [(1, *turn) for turn in turns]))
    assert sort_rows(repair.report().collect()) == [(1, 2, 1, 1, 1, 4, 11, "KKDKDRKKI")]
    assert [row[3:] for row in repair.turns().sort("place").collect()] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (5, "assistant", "Hi, how can I", "K"),
        (7, "user", "Is it late?", "R"),
        (8, "assistant", "Yes.", "K"),
        (9, "user", "Bye.", "K"),
        (None, "assistant", "", "I"),
    ]


def test_each_distinct_suffix_is_solved_once():
    signatures = sorted(
        CLOSED + "".join(symbols) for symbols in product("uaUx", repeat=4)
    )
    with patch.object(repair_graph, "_node", wraps=repair_graph._node) as node_spy:
        batched = list(solve_signatures(signatures, EditCosts()))
    assert node_spy.call_count == 4 + 4**2 + 4**3 + 4**4
    assert batched == [
        next(solve_signatures([signature], EditCosts())) for signature in signatures
    ]


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(conversations(spark, []))
    assert repair.report().isEmpty() and repair.turns().isEmpty()

"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
import tracemalloc
from itertools import groupby, product
from unittest.mock import patch

import pytest

from lotwise.llm.periodic_runs import collapse_runs
from lotwise.llm.suffix_automaton import SuffixAutomaton, maximal_runs
from tests.llm.support import sort_rows, corpus, random_words


def find_all_runs(
    words, min_repeats: int = 2, min_words: int = 2
) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        positions = range(len(words) - period)
        for is_match, group in groupby(
            positions, lambda n: words[n] == words[n + period]
        ):
            group = list(group)
            if is_match and len(group) + period >= max(min_words, min_repeats * period):
                periods.setdefault((group[0], len(group) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def expected_row(doc_id, text, *limits) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    runs = find_all_runs(words, *limits)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    collapsed = " ".join(word for n, word in enumerate(words) if n not in dropped)
    return doc_id, len(words), len(dropped), runs, collapsed


def collect_rows(df) -> list[tuple]:
    return sort_rows(
        (*row[:3], list(map(tuple, row.runs)), row.collapsed) for row in df.collect()
    )


def fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def random_repetitive_words(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return random_words(rng, rng.randint(0, 3), vocabulary=rng.choice([2, 3, 500]))
    passage = random_repetitive_words(rng, depth - 1) + random_repetitive_words(rng, 0)
    run = passage * rng.randint(1, 6) + passage[: rng.randint(0, len(passage))]
    return (
        random_repetitive_words(rng, 0) + run + random_repetitive_words(rng, depth - 1)
    )


def test_maximal_runs_match_brute_force_on_short_sequences():
    for symbols in [
        *product("ab", repeat=12),
        *product("abc", repeat=7),
        fibonacci_word(700),
    ]:
        assert maximal_runs(symbols) == find_all_runs(symbols)


def test_append_returns_previous_end_positions_of_suffixes():
    text = "".join(random.Random(1).choices("aab", k=300))
    automaton = SuffixAutomaton()
    for end in range(1, len(text) + 1):
        starts = {n: text.rfind(text[end - n : end], 0, end - 1) for n in range(1, end)}
        max_length_by_end = {start + n: n for n, start in starts.items() if start >= 0}
        assert automaton.append(text[end - 1]) == sorted(max_length_by_end.items())


@pytest.mark.parametrize(
    "text",
    ["a" * 20_000, fibonacci_word(20_000), ("a" * 9999 + "b") * 2],
    ids=["one symbol", "most runs", "deep path twice"],
)
def test_amortized_rotations_per_symbol_are_logarithmic(text):
    original_rotate = SuffixAutomaton._rotate
    rotations = []

    def record_rotation(automaton, state):
        rotations.append(state)
        original_rotate(automaton, state)

    with patch.object(SuffixAutomaton, "_rotate", record_rotation):
        maximal_runs(text)
    assert len(rotations) < 3 * len(text) * len(text).bit_length()


def test_peak_memory_per_word_is_bounded_for_long_run():
    words = random_words(random.Random(0), 4000, vocabulary=500) * 5
    tracemalloc.start()
    try:
        runs, (_, peak) = maximal_runs(words), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (0, len(words), 4000) in runs and peak < 100 * len(words)


@pytest.mark.parametrize("limits", [(4, 6), (2, 1), (3, 20)])
def test_collapse_runs_matches_brute_force(spark, limits):
    rng = random.Random(2)
    separators = [" ", " ", "\n", " \t\r"]
    rows = [
        (
            n,
            "".join(
                w + rng.choice(separators) for w in random_repetitive_words(rng, n % 4)
            ),
        )
        for n in range(160)
    ]
    rows += [
        (None, "a " * 9),
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "a A " * 2 + "a a"),
    ]
    rows += [
        *[(-5, "ja ja ja")] * 4,
        (-6, "é\xa0ü 字 " * 5),
        (-6, ("x" * 99 + " ") * 6),
    ]
    result_df = collapse_runs(corpus(spark, rows), *limits)
    assert collect_rows(result_df) == sort_rows(
        expected_row(*row, *limits) for row in rows
    )


def test_collapses_nested_runs(spark):
    text = "so " + ("no " * 6 + "way ") * 4 + "then"
    runs = [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    result_df = collapse_runs(corpus(spark, [(1, text)]))
    assert collect_rows(result_df) == [(1, 30, 26, runs, "so no way then")]


def test_detects_very_long_period(spark):
    passage = " ".join(f"w{n}" for n in range(30_000))
    result_df = collapse_runs(
        corpus(spark, [(1, "once " + f"{passage} " * 4 + "w0 end")])
    )
    runs = [(1, 120_001, 30_000)]
    assert collect_rows(result_df) == [
        (1, 120_003, 90_001, runs, f"once {passage} end")
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one")]])
def test_handles_empty_null_and_single_word_input(spark, rows):
    result_df = collapse_runs(corpus(spark, rows))
    assert collect_rows(result_df) == [expected_row(*row, 4, 6) for row in rows]

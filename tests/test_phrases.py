"""Test phrase-table signals against a brute-force reference. All listings are synthetic."""

import random

import pytest

from lotwise.functions.criteria import KEYWORD_WEIGHTS
from lotwise.jobs.opportunities import find_opportunities
from lotwise.jobs.phrases import extended_keyword_signals, mine_discount_phrases
from lotwise.jobs.valuation import keyword_signals
from lotwise.operators.phrases import with_matches
from lotwise.runtime import literal_frame
from lotwise.sources.outputs import Table
from tests.support import (
    DAY,
    assert_same_rows,
    get_node_input_columns,
    day,
    flat,
    physical_plan,
    write_tables,
)


def random_text(rng: random.Random, max_words: int, alphabet: str = "abc") -> str:
    lengths = (rng.randint(1, 5) for _ in range(rng.randint(1, max_words)))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


@pytest.mark.parametrize("automaton_bytes", [10**6, 1500], ids=["broadcast", "shards"])
def test_phrase_search_matches_brute_force(spark, small_tasks, automaton_bytes):
    small_tasks(70)
    rng = random.Random(1)
    phrases = [*(random_text(rng, 3, "añ🏠") for _ in range(600)), "a", "a", "", None]
    texts = [random_text(rng, 9, "añ🏠") for _ in range(200)]
    texts += ["ña"] * 200 + ["", None, "x", "ñ " * 9999]
    texts_df = literal_frame(spark, enumerate(texts), "n int, said string")
    phrases_df = literal_frame(spark, enumerate(phrases), "place int, phrase string")
    result = with_matches(texts_df, "said", phrases_df, ["n"], automaton_bytes)
    assert {row.n: list(map(tuple, row.matches)) for row in result.collect()} == {
        n: [
            entry
            for entry in enumerate(phrases)
            if entry[1] and entry[1] in (text or "")
        ]
        for n, text in enumerate(texts)
    }
    assert bool(get_node_input_columns("Exchange", physical_plan(result))) == (
        automaton_bytes < 10**6
    )


def test_large_phrase_table_scores_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    weights = {
        f"{random_text(rng, 2)} {random_text(rng, 1)}": rng.randint(-1, 3)
        for _ in range(9000)
    }
    titles = [random_text(rng, 6) for _ in range(300)]
    path = tmp_path / "phrases.csv"
    lines = (
        f"{phrase.upper().replace('A', 'Á')} ,{weights[phrase]}\n" for phrase in weights
    )
    path.write_text(
        f"phrase,weight\n{''.join(lines)}{next(iter(weights))},99\n,5\n", "utf-8"
    )
    listings = [
        flat(str(n), title=title, ubicacion=None) for n, title in enumerate(titles)
    ]
    title_matches = [
        [phrase for phrase in weights if phrase in title] for title in titles
    ]
    expected = [
        (DAY, str(n), min(sum(map(weights.get, matches)), 20), ", ".join(matches))
        for n, matches in enumerate(title_matches)
    ]
    assert len(weights) > 5000 and {0, 20} < {row[2] for row in expected}
    folder = write_tables(tmp_path, listings=listings)
    assert_same_rows(keyword_signals(spark, folder, str(path)), expected)


def test_table_of_builtin_keywords_matches_default_signals(spark, sample, tmp_path):
    path = f"{tmp_path}/phrases.parquet"
    rows = (
        (position, *entry) for position, entry in enumerate(KEYWORD_WEIGHTS.items())
    )
    literal_frame(spark, rows, "place int, phrase string, weight int").write.parquet(
        path
    )
    assert_same_rows(
        keyword_signals(spark, sample, path), keyword_signals(spark, sample)
    )


@pytest.fixture
def bargains(tmp_path) -> str:
    """Write listings with 5 of 20 discounted in one location and 0 of 2 in another."""
    north = dict(ubicacion="1, Usaquén")
    south = dict(ubicacion="2, Usaquén")
    listings = [
        *(flat(f"cheap{n}", 3e6, title="Por  VIAJE, hoy", **north) for n in range(5)),
        *(
            flat(f"dear{n}", 6e6, title="hoy hoy" if n < 4 else None, **north)
            for n in range(15)
        ),
        *(flat(f"south{n}", 6e6, title="viajeros", **south) for n in range(2)),
        flat("dear0", 3e6, title="por viaje", run_date=day(1), **north),
        flat("alone", 3e6, area=200, title="por viaje", **north),
    ]
    return write_tables(tmp_path, listings=listings)


def test_phrases_are_mined_as_whole_words_but_matched_as_substrings(spark, bargains):
    assert_same_rows(
        mine_discount_phrases(spark, bargains),
        [
            ("por", 5, 5, 1.25, 4.0),
            ("por viaje", 5, 5, 1.25, 4.0),
            ("viaje", 7, 5, 1.25, 4.0),
            ("hoy", 9, 5, 2.25, 5 / 2.25),
            ("usaquen", 22, 5, 5.0, 1.0),
        ],
    )


def test_find_opportunities_accepts_extended_phrase_table(spark, bargains, tmp_path):
    signals_df = extended_keyword_signals(
        spark, bargains, f"{tmp_path}/out", min_lift=3
    )
    expected = [(f"cheap{n}", 20, "por, por viaje, viaje") for n in range(5)]
    result = signals_df.filter("puntaje_palabras > 0").drop("run_date")
    unmined = [(link, *expected[0][1:]) for link in ("alone", "dear0")]
    assert_same_rows(
        result, [*expected, *unmined, ("south0", 12, "viaje"), ("south1", 12, "viaje")]
    )
    [phrases_path] = Table(spark, f"{tmp_path}/out/signal_phrases").versions().values()
    ranked_df = find_opportunities(spark, bargains, phrases=phrases_path)
    assert_same_rows(ranked_df.select(result.columns), expected)

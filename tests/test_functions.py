"""Test column expressions against hand-computed cases and Python's text and number handling."""

import math
import random
import unicodedata

import pytest
from pyspark.sql.functions import col, concat, lit

from lotwise.functions import criteria, formats, json, numbers, scoring, text
from lotwise.runtime import literal_frame
from tests.support import to_tuples


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string") -> dict:
        df = literal_frame(spark, zip(values), f"x {data_type}").repartition(1)
        return dict(to_tuples(df.select("x", column_fn(col("x")).alias("y"))))

    return evaluate


def test_parse_amount(apply):
    cases = {
        "$ 385.000.000": 385_000_000,
        "2 hab $ 385.000.000 antes $ 400.000.000": 385_000_000,
        "10.000": 10_000,
        "1.500,00": 150_000,
        "$ 9.999": None,
        "85000": None,
        "9" * 25: None,
        "0" * 25 + "7": 7,
        "３８５０００": None,
        "": None,
        None: None,
    }
    assert apply(numbers.parse_amount, cases) == cases


def test_parse_count(apply):
    cases = {"Piso 12 de 20": 12, "-3": 3, "2.5": 2, "0": 0}
    cases |= dict.fromkeys(["dos", "3" * 11, None])
    assert apply(numbers.parse_count, cases) == cases


def test_parse_area(apply):
    cases = {
        "97.54 m²": 97.54,
        "97,54 m²": 97.54,
        "80\xa0MT2": 80,
        "1.250 mts2": 1250,
        "1.250,5 m2": 1250.5,
        "1,250.5 m2": 1250.5,
        "1,250.500 m2": 1250.5,
        "1.250.000 m2": 1_250_000,
        "120. m": 120,
        "frente de 6 m, total 159.9 m2": 159.9,
        "1,250,000 m2": None,
        "1.2.3 m2": None,
        ". m2": None,
        "120": None,
        "120 metros": None,
        "120 mé": None,
        "7" * 50_000: None,
        None: None,
    }
    assert apply(numbers.parse_area, cases) == cases


def test_price_per_m2_rounds_half_to_even_and_handles_zero_area(apply):
    cases = {8.0: 0.12, 1.6: 0.62, 0.0: None, None: None}
    assert (
        apply(lambda area: numbers.price_per_m2(lit(1), area), cases, "double") == cases
    )


def test_normalize_examples(apply):
    cases = {
        "Usaquén": "usaquen",
        unicodedata.normalize("NFD", "USAQUÉN"): "usaquen",
        "Ｕｓａｑｕｅｎ": "usaquen",
        " año\t\n ﬁn\xa0m² ": "ano fin m2",
        "⚠️ Łódź 🌳": "⚠️ łodz 🌳",
        "ΟΔΟΣ": "οδος",
        None: "",
    }
    assert apply(text.normalize, cases) == cases


def test_normalize_matches_python_for_every_character(apply):
    rng = random.Random(1)
    excluded_categories = ("Cn", "Cs", "Co", "Cc")
    assigned = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in excluded_categories
    ]
    characters = rng.sample(assigned, len(assigned)) + list(text.WHITE_SPACE)
    texts = ["a".join(characters[i : i + 20]) for i in range(0, len(characters), 20)]
    assert apply(text.normalize, texts) == {t: text.normalize_term(t) for t in texts}


def test_redact_matches_literally_and_ignores_empty_secret(apply):
    # Dummy key used only in this test.
    secret = "1:a.b+c"
    line = "bot1:a.b+c/send\n1:a.b+c 1:aXbbc 1:A.B+C"
    masked = {line: "bot***/send\n*** 1:aXbbc 1:A.B+C", "": "", None: None}
    assert apply(lambda x: text.redact(x, secret), masked) == masked
    assert apply(lambda x: text.count_occurrences(x, secret), masked) == {
        line: 2,
        "": 0,
        None: 0,
    }
    assert apply(lambda x: text.redact(x, ""), [line]) == {line: line}
    assert apply(lambda x: text.count_occurrences(x, ""), [line]) == {line: 0}


def test_money_format(apply):
    cases = {
        1234567.9: "$1.234.567",
        -1234.9: "$-1.234",
        -0.5: "$0",
        math.inf: "?",
        None: "?",
    }
    assert apply(formats.money, cases, "double") == cases
    assert apply(formats.money, [2**63 - 1], "bigint") == {
        2**63 - 1: "$9.223.372.036.854.775.807"
    }


def test_number_formats_match_python(apply):
    rng = random.Random(2)
    values = [round(10 ** rng.uniform(-3, 5.9), rng.randint(3, 8)) for _ in range(3000)]
    values += [0.0, 70.0, 100.0, 46.12345, 99.9999951, 0.0125, 0.1225, -2.5]
    assert apply(formats.significant, values, "double") == {v: f"{v:g}" for v in values}
    shortest = {v: repr(v).removesuffix(".0") for v in values}
    assert apply(formats.shortest_decimal, values, "double") == shortest
    ratios = [v for v in values if v < 1]
    assert apply(formats.percent, ratios, "double") == {v: f"{v:.1%}" for v in ratios}


def test_number_formats_avoid_scientific_notation(apply):
    assert apply(formats.significant, [1234567.0], "double") == {1234567.0: "1234570"}
    cases = {1.5e-7: "0.00000015", 2e10: "20000000000", math.inf: None}
    assert apply(formats.shortest_decimal, cases, "double") == cases


def test_criteria(apply):
    answers = {"si": True, "1": True, "n": False, "si, amplio": None, "": None}
    assert apply(criteria.yes_or_no, answers) == answers
    ages = {
        "menor a 1 ano": True,
        "31 anos": True,
        "mas de 30 anos": False,
        "20 a 30": None,
    }
    assert apply(criteria.is_recent, ages) == ages
    locations = {"en santa ana": True, "cedritos": False}
    assert (
        apply(lambda x: criteria.has_preferred_bedroom_count(lit(3), x), locations)
        == locations
    )
    mentions = {"chapinero o subasta": "suba", "tolvara": None}
    assert (
        apply(lambda x: criteria.first_mention(x, ["suba", "chapinero"]), mentions)
        == mentions
    )


def test_keyword_score_counts_overlapping_matches_up_to_cap(apply):
    ad_text = "negociable, para remodelar"
    assert apply(criteria.keyword_score, [ad_text, "remate", ""]) == {
        ad_text: 20,
        "remate": 4,
        "": 0,
    }
    assert apply(criteria.keywords_found, [ad_text]) == {
        ad_text: "para remodelar, remodelar, negociable"
    }


def test_confidence_levels_and_max_points_total(apply):
    cases = {0: None, 1: "baja", 4: "baja", 5: "media", 9: "media", 10: "alta"}
    assert apply(scoring.confidence, cases, "bigint") == cases
    assert sum(scoring.get_max_points().values()) == 100


def test_parse_document_requires_single_complete_json_value(spark, apply):
    # The malformed documents are synthetic test data.
    malformed = [
        "",
        " ",
        "{",
        '{"a": 1} x',
        '{"a": 1}]',
        "1, 2",
        "1, 2]",
        "{'a': 1}",
        "[01]",
        None,
    ]
    malformed += [
        "[" * 5000,
        '"\\u12"',
        '"\n"',
        "\0",
        "[+INF]",
        "-INF",
        '["a", +Infinity]',
    ]
    malformed += ["0" + "9" * 50, f"{{{'9' * 50}: 1}}"]
    cases = {
        **dict.fromkeys(malformed, False),
        ' {"a": [NaN]}\n': True,
        "null": True,
        "[]": True,
    }
    cases |= dict.fromkeys(["1e999", "9" * 200, '"\\ud800"'], True)
    cases |= dict.fromkeys(
        ['{"a": {"b": 1, "b": 2}}', '["\\"+INF"]', "[-Infinity]"], True
    )
    assert apply(lambda x: json.parse_document(spark, x).isNotNull(), cases) == cases


def test_as_integer_returns_null_for_other_json_types(spark, apply):
    cases = {
        "7": 7,
        "-7": -7,
        '"7"': None,
        "7.0": None,
        "7e0": None,
        "true": None,
        "[7]": None,
    }
    assert (
        apply(lambda x: json.as_integer(json.parse_document(spark, x)), cases) == cases
    )


def test_as_identifier_preserves_json_integers_of_any_length(spark, apply):
    big_int = "1234567890" * 4
    cases = {
        digits: digits
        for digits in (big_int[:38], big_int[:39], f"-{big_int}", big_int * 100)
    }
    cases |= {
        f'"a\\"{big_int}"': f'a"{big_int}',
        f"{big_int}.5": None,
        f"0.{big_int}": None,
        f"{big_int}e1": None,
    }

    def parse_as_last_element(x):
        # Preceding strings and numbers must not be misparsed as long integers or mask one.
        json_array = concat(
            lit(f'["{"x" * 100_000}", -1.5e3, {big_int}, '), x, lit("]")
        )
        return json.as_identifier(
            json.as_list(json.parse_document(spark, json_array))[3]
        )

    assert apply(parse_as_last_element, cases) == cases

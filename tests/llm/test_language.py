from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from lotwise.llm import language
from lotwise.llm.jobs import document_languages
from lotwise.llm.language import fit_language_identifier
from tests.llm.support import corpus
from tests.support import sample_folder

# Syllables for synthetic languages. Languages in the same family share most of their syllables.
random_paragraphs = {
    "da": "hus mand sted borg ej øj",
    "no": "hus mand sted borg ei øy",
    "es": "ca sa mi to ción ñe",
    "pt": "ca sa mi to ção nhe",
    "xx": "жи ло ва ны",
}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(random_paragraphs[lang].split(), k=3))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, lang, 30), lang)
        for n, lang in enumerate(list(random_paragraphs) * 30)
    ]
    rows += [rows[0]] * 300 + [
        (None, None, "fi"),
        (1, "123", "sv"),
        (2, "no label", None),
    ]
    return fit_language_identifier(
        corpus(spark, rows, "lang string"), examples_per_language=20
    )


def test_fit_skips_texts_without_letters_and_groups_labels_by_family(identifier):
    assert {
        family: classifier.classes
        for family, classifier in identifier.languages.items()
    } == {
        "germanic": ("da", "no"),
        "romance": ("es", "pt"),
        "xx": ("xx",),
    }
    assert identifier.families.weights.shape[1] == 3


def test_distinguishes_related_languages_in_unseen_texts(identifier):
    rng = random.Random(2)
    for lang in list(random_paragraphs) * 20:
        predicted, score, _ = identifier.identify(generate_text(rng, lang, 12))
        assert predicted == lang and 0.5 < score <= 1


def test_long_text_is_classified_without_truncation(identifier):
    rng = random.Random(3)
    text = (generate_text(rng, "es", 1000) + " ") * 130 + (
        generate_text(rng, "no", 1000) + " "
    ) * 400
    assert identifier.identify(text)[0] == "no"


def test_predicts_every_row_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! ²"),
        (None, "жило"),
        (5, "жило"),
        (5, "жило"),
    ]
    predictions_df = corpus(spark, rows).select(
        identifier.predict(spark, col("text")).alias("found")
    )
    actual = sorted(
        (row.found.lang, row.found.score > 0) for row in predictions_df.collect()
    )
    assert actual == [("und", False)] * 3 + [("xx", True)] * 3


def test_zero_or_one_language_gives_constant_prediction(spark):
    empty_model = fit_language_identifier(corpus(spark, [], "lang string"))
    single_lang_model = fit_language_identifier(
        corpus(spark, [(1, "hus", "da")], "lang string")
    )
    assert empty_model.identify("hus") == ("und", 0.0, None)
    assert single_lang_model.identify("casa") == ("da", 1.0, "germanic")


def test_exact_tie_is_broken_by_language_name(spark):
    rows = [(1, "aaa", "no"), (2, "bbb", "da")]
    identifier = fit_language_identifier(corpus(spark, rows, "lang string"))
    identifier.languages["germanic"].weights[:] = 0
    assert identifier.identify("aaa") == ("da", 0.5, "germanic")


def reference_predict_language(classifier, text: str) -> tuple[str, float]:
    """Predict a label and score by counting n-grams and evaluating each one-vs-one pair in turn."""
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = [data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)]
    buckets = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 17 for ngram in ngrams
    )
    margins = {label: [math.inf] for label in classifier.classes}
    for (first, second), weights in zip(combinations(margins, 2), classifier.weights.T):
        margin = sum(
            weights[bucket] * math.sqrt(n / len(ngrams))
            for bucket, n in buckets.items()
        )
        margins[first].append(margin)
        margins[second].append(-margin)
    best = max(
        margins,
        key=lambda label: (sum(m > 0 for m in margins[label]), min(margins[label])),
    )
    return best, 1 / (1 + math.exp(-4 * min(margins[best])))


def test_predictions_match_reference_regardless_of_chunk_boundaries(
    identifier, monkeypatch
):
    monkeypatch.setattr(language, "_CHUNK_BYTES", 7)
    rng = random.Random(4)
    for _ in range(100):
        text = ", 12 ".join(
            generate_text(rng, lang, 2)
            for lang in rng.choices(list(random_paragraphs), k=3)
        )
        family, family_score = reference_predict_language(identifier.families, text)
        lang, score = reference_predict_language(identifier.languages[family], text)
        expected = (lang, pytest.approx(family_score * score, abs=1e-4), family)
        assert identifier.identify(text.title()) == expected


def test_groups_and_learns_many_labels_without_predefined_family(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_WEIGHTS", 1 << 24)
    rng = random.Random(5)

    def random_syllables(count: int) -> list[str]:
        return ["".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(count)]

    def random_text(lang: str) -> str:
        return " ".join(
            "".join(rng.choices(syllables_by_lang[lang], k=2)) for _ in range(60)
        )

    family_syllables = [random_syllables(8) for _ in range(40)]
    syllables_by_lang = {
        f"q{n}_Latn": family_syllables[n % 40] + random_syllables(3) for n in range(200)
    }
    syllables_by_lang["pt-BR"] = random_syllables(11)
    rows = [
        (n, random_text(lang), lang)
        for n, lang in enumerate(list(syllables_by_lang) * 5)
    ]
    identifier = fit_language_identifier(corpus(spark, rows, "lang string"))
    predictions = {
        lang: identifier.identify(random_text(lang)) for lang in syllables_by_lang
    }
    assert (
        sum(predictions[lang][0] == lang for lang in syllables_by_lang) >= 198
        and predictions["pt-BR"][2] == "romance"
    )
    assert all(
        predictions[f"q{n}_Latn"][2] == predictions[f"q{n % 40}_Latn"][2]
        for n in range(200)
    )
    classifiers = [identifier.families, *identifier.languages.values()]
    assert sum(classifier.weights.size for classifier in classifiers) <= 1 << 24


def test_accuracy_on_held_out_documents(spark):
    folder = sample_folder("sf0.01")
    labels_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 150
        and sum(row.lang_pred == row.lang for row in rows) / len(rows) >= 0.98
    )

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from lotwise.llm.token_files import read_documents
from lotwise.runtime import materialize, literal_frame
from tests.llm.support import sort_rows, corpus, random_words

COLUMNS = "lang string, source string, n_chars bigint"
JUNK = range(100, 130)
COPIES = (200, 201)
LEAKS = (300,)


def write_inputs(spark, folder, texts: list[tuple], benchmark_text: str) -> str:
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], len(text or "")) for n, text in texts
    ]
    label_rows = [(n, int(n not in JUNK)) for n, _ in texts]
    tables = {
        "documents": corpus(spark, rows, COLUMNS),
        "labels": literal_frame(spark, label_rows, "doc_id bigint, quality int"),
        "benchmark": literal_frame(
            spark, [(0, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    benchmark_text = " ".join(random_words(rng, 20))
    texts = [
        (n, " ".join(random_words(rng, 30_000 if n == 9 else 80))) for n in range(60)
    ]
    # Synthetic low-quality documents.
    texts += [(n, "!! ".join(random_words(rng, 80)).upper()) for n in JUNK]
    texts += [(200, texts[1][1]), (201, texts[2][1] + " more"), texts[3]]
    texts += [
        (300, " ".join([*random_words(rng, 60), benchmark_text])),
        (400, None),
        (401, ""),
    ]
    return write_inputs(spark, tmp_path_factory.mktemp("corpus"), texts, benchmark_text)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        assert name == "token_files" or docs.dtypes == input_dtypes
        results[name] = docs.collect()
    ids = {name: sorted(row.doc_id for row in rows) for name, rows in results.items()}
    assert ids["quality"] == sorted([*range(60), 3, *COPIES, *LEAKS])
    assert ids["near_duplicates"] == [*range(60), *LEAKS]
    assert ids["decontamination"] == [*range(60)]
    mixed_words = sum(len(row.text.split()) for row in results["mixing"])
    assert mixed_words == pytest.approx(1.5 * (59 * 80 + 30_000), rel=0.005)
    assert (
        set(ids["mixing"]) == set(range(60))
        and max(Counter(ids["mixing"]).values()) > 1
    )
    assert ids["token_files"] == ids["mixing"]

    pipeline_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert sort_rows(pipeline_df.collect()) == sort_rows(results["token_files"])
    assert read_documents(spark, str(tmp_path)).count() == len(ids["mixing"])


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], "item")).collect()
        == []
    )

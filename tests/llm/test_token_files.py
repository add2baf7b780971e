from __future__ import annotations

import random
import zlib
from contextlib import closing
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lotwise.llm.corpus import tokenizer_path
from lotwise.llm.jobs import export_tokens
from lotwise.llm.token_encoder import TokenEncoder
from lotwise.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from lotwise.sources.files import Location
from tests.llm.support import corpus, random_words
from tests.support import sample_folder

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "e",
    "Σ",
    "İ",
    "'s",
]
EDGE_CASE_STRINGS += [
    "'",
    "1",
    "!,",
    "Word",
    "<|endoftext|>",
    "<|",
    "🙂",
    "\x00",
    "word",
    ".",
]


def make_reference_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_file)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def encoders(request):
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    encoder = TokenEncoder(tokenizer_json, cache_slots=16)
    assert encoder.by_word == (request.param == WORDS)
    return encoder, make_reference_encoder(request.param)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text()).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(reference_encode(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in reference_encode(text)]


@pytest.mark.parametrize(("file", "end_id"), [(WORDS, 1), (BYTES, 70_000)])
def test_documents_and_sequences_round_trip_through_token_files(
    spark, tmp_path, file, end_id
):
    rng = random.Random(1)
    encode = make_reference_encoder(file)
    folder = str(tmp_path)
    rows = [(n, " ".join(random_words(rng, rng.randint(0, 30)))) for n in range(-5, 60)]
    rows += [
        (60, None),
        (61, ""),
        (62, '"""'),
        (63, "long " * 9000),
        (64, "a"),
        (64, "a"),
    ]
    rows += [(None, "without an id")]
    layout = TokenFileLayout(
        end_id, pad_id=9, sequence_length=13, sequences_per_batch=3
    )
    write_token_files(
        corpus(spark, rng.sample(rows, len(rows))), folder, file, layout, n_files=6
    )

    stream, expected = [], []
    for doc_id, text in rows:
        ids = [*encode(text), end_id]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert (
        list(map(tuple, read_documents(spark, folder).orderBy("start").collect()))
        == expected
    )

    manifest = read_manifest(spark, folder).collect()
    assert len(manifest) > 3 and sum(entry.n_documents for entry in manifest) == len(
        rows
    )
    for entry in manifest:
        file_tokens = stream[entry.start :][: entry.n_tokens]
        with closing(TokenFile(f"{folder}/{entry.file}")) as sequences:
            assert len(sequences) == entry.n_sequences
            baseline_bytes = pa.total_allocated_bytes()
            for index in rng.sample(range(len(sequences)), len(sequences)):
                ids, mask = sequences[index]
                unpadded_ids = file_tokens[13 * index :][:13]
                assert ids.tolist() == unpadded_ids + [9] * (13 - len(unpadded_ids))
                assert mask.to_pylist() == [
                    pos < len(unpadded_ids) for pos in range(13)
                ]
                assert (
                    not ids.flags.owndata
                    and pa.total_allocated_bytes() <= baseline_bytes
                )


def test_ignores_orphan_files_and_refuses_to_overwrite_export(spark, tmp_path):
    # Simulate a partial file left by an executor that failed mid-write.
    (tmp_path / "tokens-000000-0123456789ab.arrow").write_bytes(b"ARROW1")
    docs = corpus(spark, [(1, "a")])
    write_token_files(docs, str(tmp_path), WORDS, TokenFileLayout(1))
    assert [row.n_tokens for row in read_documents(spark, str(tmp_path)).collect()] == [
        2
    ]
    with pytest.raises(AnalysisException):
        write_token_files(docs, str(tmp_path), WORDS, TokenFileLayout(1))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(corpus(spark, []), str(tmp_path), WORDS, TokenFileLayout(1))
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert not list(tmp_path.glob("*.arrow"))


def test_export_lists_every_document_with_token_checksum(spark, tmp_path):
    folder = sample_folder("sf0.001")
    encode = make_reference_encoder(WORDS)
    start, expected = 0, []
    for doc in (
        spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode(doc.text), 1], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    exported_df = export_tokens(spark, folder, str(tmp_path / "100% new"))
    assert sorted(map(tuple, exported_df.collect())) == expected


def test_s3a_uri_is_normalized_and_opened_before_writing(spark, tmp_path):
    # The bucket is fake and is never contacted.
    s3_uri_patch = patch.object(Location, "uri", return_value="s3a://bucket/my tokens")
    with s3_uri_patch, patch("pyarrow.fs.FileSystem") as mock_fs, pytest.raises(
        PermissionError
    ):
        mock_fs.from_uri.side_effect = PermissionError
        write_token_files(
            corpus(spark, [(1, "a")]), str(tmp_path), WORDS, TokenFileLayout(end_id=1)
        )
    mock_fs.from_uri.assert_called_once_with("s3://bucket/my%20tokens")
    assert not any(tmp_path.iterdir())

"""Store token ids in Arrow files that a training job can memory-map for random access.

Documents are concatenated in ascending ``doc_id`` order, each followed by an end token, and split
into fixed-length sequences. Each file is an Arrow IPC stream plus the file-format footer, which
lists the batch offsets. All batches but the last have the same number of rows. The columns are:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the vocabulary needs it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``documents``: ``doc_id``, ``offset`` and ``n_tokens`` of the documents that start in the row.

The output folder contains these files and a Parquet ``manifest`` that lists them. The manifest is
committed last and lists only files from successful task attempts, so executor loss does not affect
it.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from lotwise.llm.batches import to_list_array, split_batches, offsets
from lotwise.llm.corpus import broadcast_model, doc_id, text_or_empty, tokenizer_path
from lotwise.llm.token_encoder import TokenEncoder
from lotwise.operators.groups import GroupSpec
from lotwise.operators.ordering import running_sum
from lotwise.sources.files import Location

_MANIFEST = (
    "file_no int, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENT = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int32(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class TokenFileLayout:
    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenFileLayout,
    n_files: int | None = None,
) -> None:
    """Tokenize each text in full and write the ids to ``folder``, which all executors must reach.

    Writes at most ``n_files`` files, by default one per shuffle partition.

    Null or empty text produces only the end token. Rows are not deduplicated. Rows with the same
    ``doc_id`` are ordered by text hash, and null ids sort last. Empty input produces an empty
    manifest. The write fails if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    folder = Location(spark, folder).uri()
    # Fail fast, before the shuffle, if PyArrow cannot open the folder.
    _resolve_filesystem(folder)
    encoder = TokenEncoder(tokenizer_path(tokenizer_file).read_text(encoding="utf-8"))
    max_token_id = max(encoder.n_ids - 1, layout.end_id, layout.pad_id)
    id_dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    # Broadcast the encoder so that it and its word cache are reused across tasks.
    broadcast_encoder = broadcast_model(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        file_no = TaskContext.get().partitionId()
        file_name = f"tokens-{file_no:06d}-{uuid.uuid4().hex[:12]}.arrow"
        with closing(
            _TokenFileWriter(f"{folder}/{file_name}", layout, id_dtype)
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.add(
                    batch["doc_id"].to_pylist(),
                    *broadcast_encoder.value.encode(batch["text"]),
                )
        yield pa.record_batch(
            {
                "file_no": pa.array([file_no], pa.int32()),
                "file": pa.array([file_name], first_batch["text"].type),
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "n_sequences": [math.ceil(writer.n_tokens / layout.sequence_length)],
            }
        )

    texts = docs.select(doc_id(), text_or_empty())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    repartition_args = [n_files, *sort_keys] if n_files else sort_keys
    sorted_texts = texts.repartitionByRange(*repartition_args).sortWithinPartitions(
        *sort_keys
    )
    sorted_texts.mapInArrow(write_partition, _MANIFEST).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one manifest row per file, adding ``start``: the token count of all preceding files."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    running_totals = running_sum(
        manifest, GroupSpec.measure(manifest), ["file_no"], "n_tokens", "start"
    )
    return running_totals.withColumn("start", col("start") - col("n_tokens"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all preceding documents. ``ids`` holds the document's token ids,
    including the end token, as little-endian unsigned 32-bit integers.
    """
    folder = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with closing(TokenFile(f"{folder}/{entry['file']}")) as token_file:
                for doc_ids, lengths, ids in token_file.documents():
                    bounds = offsets(lengths)
                    buffers = map(
                        pa.py_buffer, ((4 * bounds).astype(np.int32), ids.astype("<u4"))
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "start": start + bounds[:-1],
                            "n_tokens": lengths,
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(lengths), [None, *buffers]
                            ),
                        }
                    )
                    start += len(ids)

    manifest = read_manifest(spark, folder)
    partitioned_by_file = manifest.select("file_no", "file", "start").repartitionById(
        max(manifest.count(), 1), "file_no"
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random access to one file's sequences, without Spark. Local reads are zero-copy."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        self._source = filesystem.open_input_file(fs_path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_batch_idx = self._reader.num_record_batches - 1
        self._length = last_batch_idx * self._batch_rows + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as read-only views of the file."""
        batch_idx, row_idx = divmod(range(self._length)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
        """Yield the document ids, lengths and tokens of the documents that end in each batch."""
        pending_docs = deque()
        token_chunks = []
        n_buffered = 0
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            pending_docs += batch["documents"].flatten().to_pylist()
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            token_chunks.append(unpadded_ids.to_numpy())
            n_buffered += len(unpadded_ids)
            completed_docs = []
            while pending_docs and pending_docs[0]["n_tokens"] <= n_buffered:
                completed_docs.append(pending_docs.popleft())
                n_buffered -= completed_docs[-1]["n_tokens"]
            if completed_docs:
                lengths = [document["n_tokens"] for document in completed_docs]
                token_ids, *token_chunks = np.split(
                    np.concatenate(token_chunks), [sum(lengths)]
                )
                yield [
                    document["doc_id"] for document in completed_docs
                ], lengths, token_ids

    def close(self) -> None:
        self._source.close()


class _TokenFileWriter:
    """Packs documents into one file, buffering at most one batch plus the latest input."""

    def __init__(self, path: str, layout: TokenFileLayout, id_dtype: type):
        self.n_documents = self.n_tokens = 0
        self._layout = layout
        self._waiting = np.empty(0, id_dtype)
        self._documents: deque[tuple[int, int | None, int]] = deque()
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_dtype), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "documents": pa.list_(_DOCUMENT),
            },
            metadata={name: str(value) for name, value in vars(layout).items()},
        )
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        self._sink = filesystem.open_output_stream(fs_path)
        self._file = pa.ipc.new_file(self._sink, self._schema)

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        ids = np.insert(
            ids.astype(self._waiting.dtype), offsets(lengths)[1:], self._layout.end_id
        )
        starts = self.n_tokens + offsets(lengths + 1)
        self._documents += zip(starts.tolist(), doc_ids, (lengths + 1).tolist())
        self._waiting = np.concatenate([self._waiting, ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        while len(self._waiting) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def close(self) -> None:
        if len(self._waiting):
            self._write_batch(len(self._waiting))
        self._file.close()
        self._sink.close()

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        batch_start = self.n_tokens - len(self._waiting)
        ids, self._waiting = np.split(self._waiting, [n_tokens])
        ids = np.pad(ids, (0, -n_tokens % seq_len), constant_values=self._layout.pad_id)
        doc_entries = []
        docs_per_row = np.zeros(len(ids) // seq_len, int)
        while self._documents and self._documents[0][0] < batch_start + n_tokens:
            doc_start, document_id, doc_length = self._documents.popleft()
            row_idx, offset = divmod(doc_start - batch_start, seq_len)
            doc_entries.append((document_id, offset, doc_length))
            docs_per_row[row_idx] += 1
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, seq_len),
            pa.FixedSizeListArray.from_arrays(np.arange(len(ids)) < n_tokens, seq_len),
            to_list_array(pa.array(doc_entries, _DOCUMENT), docs_per_row),
        ]
        self._file.write_batch(pa.record_batch(columns, self._schema))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style (not URL-encoded) path to a PyArrow filesystem and a path within it."""
    normalized_path = re.sub("^file:(//)?", "", path)
    if re.match(r"\w+:/", normalized_path):
        # Map the Hadoop-specific s3a and s3n schemes to s3.
        uri = re.sub("^s3[an]:", "s3:", normalized_path)
        return pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))
    return pyarrow.fs.LocalFileSystem(use_mmap=True), normalized_path

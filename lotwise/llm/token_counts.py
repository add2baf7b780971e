"""Count tokens per line, section or field from a single encoding of the whole document.

Tokens can cross section boundaries, so encoding each section separately gives different tokens
from those a model sees. Instead, the document is encoded once, each token is mapped back to its
character span, and those spans are joined to the section spans. A token that crosses a boundary is
attributed by one anchor character, so counts add up exactly when the sections partition the text.

All three functions return one row per section of each input row:

- ``doc_id``, ``section_no`` (zero-based) and the section's ``name``;
- ``start`` and ``end``: zero-based code point offsets, with ``end`` exclusive;
- ``n_tokens``: tokens attributed to the section, and ``n_crossing``: tokens only partly inside it;
- ``doc_tokens``: total tokens in the document, including those outside any section.

Null text is treated as empty, empty sections have no tokens, and input rows are not deduplicated.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
)

from lotwise.llm.batches import split_batches, segment_ids, places
from lotwise.llm.corpus import doc_id, text_or_empty, tokenizer_path

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The standard byte-level BPE split pattern. The possessive group does not affect matches; it only
# prevents a stack overflow in the regex engine on very long runs of whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)
# Each rule picks a token's anchor character from its first and last character offsets. Tokens
# include a word's leading space, so "last" attributes a word to the section that contains it.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

_COUNT_COLUMNS = ("start", "end", "n_tokens", "n_crossing", "doc_tokens")
_SCHEMA = "doc_id bigint, section_no bigint, name string, " + ", ".join(
    f"`{name}` bigint" for name in _COUNT_COLUMNS
)

SectionSpans = tuple[list[str | None], np.ndarray, np.ndarray]


def count_by_line(
    docs: DataFrame, ranks_file: str = DEFAULT_RANKS, rule: str = "last"
) -> DataFrame:
    """Count tokens per line, including its trailing newline.

    Lines have a null ``name``. An empty text counts as one empty line.
    """
    return _count_tokens_per_section(
        docs.select(doc_id(), text_or_empty()), _line_sections, ranks_file, rule
    )


def count_by_section(
    docs: DataFrame,
    sections: Column,
    ranks_file: str = DEFAULT_RANKS,
    rule: str = "last",
) -> DataFrame:
    """Count tokens per section, given an array of ``(name, start, end)`` structs.

    Sections may nest, overlap, leave gaps and appear in any order; each is counted independently.
    Bounds are clipped to the text, and null bounds default to its start or end. A document without
    sections gets one empty, unnamed section so that its total is still reported.
    """
    typed_sections = sections.cast(
        "array<struct<name: string, start: bigint, end: bigint>>"
    )
    df = docs.select(
        doc_id(), text_or_empty(), array_compact(typed_sections).alias("sections")
    )
    return _count_tokens_per_section(df, _explicit_sections, ranks_file, rule)


def count_by_field(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    ranks_file: str = DEFAULT_RANKS,
    rule: str = "last",
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and count tokens per field.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    values = [coalesce(records[field].cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values):
        end = start + length(value) + len(separator)
        sections.append(struct(lit(field), start, end))
        start = end
    docs = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("parts"),
    )
    return count_by_section(docs, col("parts"), ranks_file, rule)


def _count_tokens_per_section(
    df: DataFrame,
    get_sections: Callable[[dict], SectionSpans],
    ranks_file: str,
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    anchor_fn = ATTRIBUTION_RULES[rule]
    lines = map(bytes.split, tokenizer_path(ranks_file).read_bytes().splitlines())
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_token_spans = _span_encoder(broadcast_ranks.value)
        for batch in split_batches(batches):
            names, doc_counts = [], []
            for row in batch.to_pylist():
                section_names, starts, ends = get_sections(row)
                first, last = get_token_spans(row["text"])
                names += section_names
                doc_counts.append(
                    _join_spans(first, last, anchor_fn(first, last), starts, ends)
                )
            n_sections = np.array([counts.shape[1] for counts in doc_counts])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(segment_ids(n_sections)),
                    "section_no": places(n_sections),
                    "name": pa.array(names, batch["text"].type),
                    **dict(zip(_COUNT_COLUMNS, np.hstack(doc_counts))),
                }
            )

    return df.mapInArrow(count_tokens, _SCHEMA)


def _span_encoder(
    ranks: dict[bytes, int],
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the first and last character offsets of a text's tokens."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def get_token_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        lengths = token_byte_lengths[
            encoding.encode_to_numpy(text, disallowed_special=())
        ]
        ends = np.cumsum(lengths)
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        byte_to_char = np.cumsum(is_char_start, dtype=np.int32) - 1
        return byte_to_char[ends - lengths], byte_to_char[ends - 1]

    return get_token_spans


def _join_spans(
    first: np.ndarray,
    last: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Count tokens per section with an interval join, using binary search on the sorted tokens."""
    n_attributed = anchors.searchsorted(ends) - anchors.searchsorted(starts)
    n_overlapping = np.where(
        starts < ends, first.searchsorted(ends) - last.searchsorted(starts), 0
    )
    n_contained = np.maximum(last.searchsorted(ends) - first.searchsorted(starts), 0)
    return np.array(
        [
            starts,
            ends,
            n_attributed,
            n_overlapping - n_contained,
            np.full(len(starts), len(first)),
        ]
    )


def _line_sections(row: dict) -> SectionSpans:
    text = row["text"]
    lengths = np.array([len(line) + 1 for line in text.removesuffix("\n").split("\n")])
    ends = np.cumsum(lengths)
    return [None] * len(ends), ends - lengths, np.minimum(ends, len(text))


def _explicit_sections(row: dict) -> SectionSpans:
    text_length = len(row["text"])
    sections = row["sections"] or [{"name": None, "start": 0, "end": 0}]
    starts = np.clip([section["start"] or 0 for section in sections], 0, text_length)
    ends = [
        text_length if section["end"] is None else section["end"]
        for section in sections
    ]
    return (
        [section["name"] for section in sections],
        starts,
        np.clip(ends, starts, text_length),
    )

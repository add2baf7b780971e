"""Array helpers for the code that runs inside tasks, on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The arrays made from a text take some twenty times its size, so texts are taken in portions.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The few words with more bytes than this are hashed one by one.
_LONG_WORD_BYTES = 32


class ByteSpans(NamedTuple):
    """Stretches of some bytes, all of which end at least eight bytes before those do."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def take(self, numbers: np.ndarray) -> list[bytes]:
        bounds = zip(self.starts[numbers].tolist(), self.ends[numbers].tolist())
        return [self.data[start:end] for start, end in bounds]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every stretch."""
        eight_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            eight_at[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        unfinished = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[unfinished] - done
            piece = eight_at[self.starts[unfinished] + done] & _LOW_BYTE_MASKS.take(
                left, mode="clip"
            )
            hashes[unfinished] = splitmix64(hashes[unfinished] ^ piece)
            unfinished = unfinished[left > 8]
        hashes[unfinished] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.take(unfinished)), "u8"
        )
        return hashes + lengths.view(np.uint64)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about ``max_bytes``. A longer text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    portion = offsets(sizes)[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``max_bytes`` of ``text`` at most."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], max_bytes)
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, its place in its run, from 0."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def find_words(texts: pa.Array, stops: bytes = b"") -> tuple[ByteSpans, np.ndarray]:
    """The words between ASCII white space of all texts, and how many each text has.

    A word is also cut where one of ``stops`` follows an ASCII letter. A null text has no words.
    """
    encoded = texts.fill_null("").cast(pa.large_binary())
    # A space before every text and eight after the last let words be read eight bytes at a time.
    data = b" ".join([b"", *encoded.to_numpy(zero_copy_only=False), b" " * 7])
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != 32) & (codes - 9 > 4)
    goes_on = in_word[:-1] & in_word[1:]
    if stops:
        goes_on &= ~_is_letter_before_punctuation(data, stops)
    starts, ends = (
        np.flatnonzero(side & ~goes_on) + 1 for side in (in_word[1:], in_word[:-1])
    )
    text_starts = offsets(pc.binary_length(encoded).to_numpy() + 1)
    return ByteSpans(data, starts, ends), np.diff(starts.searchsorted(text_starts))


def find_spaced_words(texts: pa.Array, stops: bytes) -> tuple[ByteSpans, np.ndarray]:
    """Like :func:`find_words`, but each word has the white space before it and no byte is lost.

    No cut follows a character that might be white space outside ASCII, so as not to part a run.
    """
    encoded = texts.fill_null("").cast(pa.large_binary())
    data = b"".join([*encoded.to_numpy(zero_copy_only=False), b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    spaces = (
        np.flatnonzero(((codes[1:] == 32) | (codes[1:] - 9 <= 4)) & (codes[:-1] > 32))
        + 1
    )
    # In UTF-8, such white space has two bytes led by C2, or three led by E1 to E3.
    after_word = (codes[spaces - 2] != 0xC2) & (codes[spaces - 3] - 0xE1 > 2)
    text_starts = offsets(pc.binary_length(encoded).to_numpy())
    is_cut = np.concatenate([[True], _is_letter_before_punctuation(data, stops)])
    is_cut[spaces[after_word]] = is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut)
    return ByteSpans(data, cuts[:-1], cuts[1:]), np.diff(cuts.searchsorted(text_starts))


def _is_letter_before_punctuation(data: bytes, stops: bytes) -> np.ndarray:
    """For every byte but the last, whether it is an ASCII letter that one of ``stops`` follows."""
    is_stop = np.frombuffer(
        data.translate(bytes(code in stops for code in range(256))), bool
    )
    return is_stop[1:] & ((np.frombuffer(data, np.uint8)[:-1] | 32) - 97 < 26)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`find_words`, with A-Z lower-cased and each word replaced by its hash."""
    words, n_words = find_words(pc.ascii_lower(texts))
    return words.hashes(), n_words


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed one-to-one function of 64-bit values, a different one per seed (SplitMix64)."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of equally long 64-bit columns; it depends on their order."""
    state = np.uint64(0)
    for column in columns:
        state = splitmix64(state ^ column)
    return state


def hash_byte_ngrams(data: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Hash all runs of 1 to ``longest`` (at most 4) non-zero bytes into ``2 ** bits`` slots."""
    grams = [data.astype(np.uint32)]
    for length in range(1, longest):
        grams.append(grams[-1][:-1] << 8 | data[length:])
    return np.concatenate(grams) * np.uint32(0x9E3779B1) >> 32 - bits

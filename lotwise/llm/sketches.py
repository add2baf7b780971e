"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from lotwise.llm.batches import (
    hash_rows,
    hash_words,
    offsets,
    segment_ids,
    places,
    splitmix64,
)

# A sketch entry stores the round in its top 16 bits, and the bin index comes from 16 hash bits.
MAX_COORDINATES = 4096

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes, and the count per text.

    A text shorter than ``shingle_size`` words has one shingle covering all its words. A text with
    no words has none.
    """
    word_hashes, n_words = hash_words(texts)
    padded_lengths = np.maximum(n_words, shingle_size)
    starts = offsets(padded_lengths)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.repeat(starts[:-1], n_words) + places(n_words)] = word_hashes
    window_hashes = hash_rows(
        padded[shift : starts[-1] + shift] for shift in range(shingle_size)
    )
    n_shingles = np.where(n_words > 0, padded_lengths - shingle_size + 1, 0)
    positions = places(n_shingles)
    shingles = window_hashes[np.repeat(starts[:-1], n_shingles) + positions]
    bounds = offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first_occurrence], np.diff(offsets(is_first_occurrence)[bounds])


def similarity_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Compute one sketch per set; the fraction of matching entries estimates Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest round that hit it. A set is done once all its bins are filled, which takes one round
    for a large set. After ``sketch_size`` rounds, all elements go to the same bin, one bin per
    round, so even a single-element set fills every coordinate. The fraction of matching coordinates
    satisfies the same Chernoff bounds as for independent MinHash functions.
    """
    if not 0 < sketch_size <= MAX_COORDINATES:
        raise ValueError(
            f"A sketch has 1 to {MAX_COORDINATES} coordinates, not {sketch_size}"
        )
    sketches = np.full((len(set_sizes), sketch_size), _EMPTY)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = segment_ids(set_sizes) * sketch_size
    for round_idx in range(2 * sketch_size):
        if not len(active_sets):
            break
        hashes = splitmix64(elements, seed=round_idx + 1)
        hashed_bins = ((hashes & 0xFFFF) * sketch_size >> 16).view(np.int64)
        bins = hashed_bins if round_idx < sketch_size else round_idx - sketch_size
        np.minimum.at(
            sketches.ravel(), row_offsets + bins, hashes >> 16 | round_idx << 48
        )
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY
        is_active = np.repeat(has_empty_bin, set_sizes[active_sets])
        elements = elements[is_active]
        row_offsets = row_offsets[is_active]
        active_sets = active_sets[has_empty_bin]
    return sketches


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each sketch, including the band index in the hash."""
    bands = sketches.reshape(
        len(sketches), sketches.shape[1] // rows_per_band, rows_per_band
    )
    return hash_rows(
        [np.arange(bands.shape[1], dtype=np.uint64), *bands.transpose(2, 0, 1)]
    )

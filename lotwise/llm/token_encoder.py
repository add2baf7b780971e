"""Turning batches of texts into token ids with a ``tokenizers`` vocabulary, inside tasks."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotwise.llm.batches import find_spaced_words, find_words, offsets, places

# Each slot takes 16 bytes, and has room for four ids on average.
CACHE_SLOTS = 1 << 22

# Split patterns whose matches hold no white space, and end where a stop follows a letter.
_WORD_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_PUNCTUATION = '.,;:!?)"#$%&*'
# How byte-level vocabularies write a space.
_BYTE_LEVEL_SPACE = "Ġ"


class TokenEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    If the tokenizer splits texts into words and drops white space, a text's ids are those of its
    words in turn. They are then cached by word, which is several times faster as most words recur.
    The same goes for a plain byte-level tokenizer, whose words include the space before them.
    """

    def __init__(self, definition: str, cache_slots: int = CACHE_SLOTS):
        self._definition = definition
        self._cache_slots = cache_slots
        parsed = json.loads(definition)
        self.by_word = _supports_word_cache(parsed)
        self.by_spaced_word = _supports_byte_level_word_cache(parsed)
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has. A null text is empty."""
        if self.by_word:
            find, encode_new = find_words, self._encode_words
        elif self.by_spaced_word:
            find = find_spaced_words
            encode_new = self._encode_spaced_words
        else:
            return _flatten(self._encode_texts(texts.fill_null("").to_pylist()))
        words, n_words = find(texts, _PUNCTUATION.encode())
        hashes = words.hashes()
        entries = self._cache.find(hashes)
        missing = np.flatnonzero(entries["word"] != hashes)
        new, holder, which = np.unique(
            hashes[missing], return_index=True, return_inverse=True
        )
        new_ids = encode_new(words.take(missing[holder]))
        entries[missing] = self._cache.add(new, *_flatten(new_ids))[which]
        lengths = entries["length"].astype(np.int64)
        ids = self._cache.ids.take(
            np.repeat(entries["start"], lengths) + places(lengths)
        )
        return ids, np.diff(offsets(lengths)[offsets(n_words)])

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self._cache_slots)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode
        return [encode(text, add_special_tokens=False).ids for text in texts]

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """A word of ASCII letters only needs its case set, and so can go straight to the model."""
        normalizer = self._tokenizer.normalizer
        model = self._tokenizer.model
        case = str.lower if normalizer and normalizer.normalize_str("A") == "a" else str
        others = iter(
            self._encode_texts([word.decode() for word in words if not word.isalpha()])
        )
        return [
            (
                [token.id for token in model.tokenize(case(word.decode()))]
                if word.isalpha()
                else next(others)
            )
            for word in words
        ]

    def _encode_spaced_words(self, words: list[bytes]) -> list[list[int]]:
        """A space and ASCII letters are one unit of a byte-level model, and go straight to it."""
        model = self._tokenizer.model
        encode = self._tokenizer.encode
        return [
            (
                [
                    token.id
                    for token in model.tokenize(_BYTE_LEVEL_SPACE + word[1:].decode())
                ]
                if word.startswith(b" ") and word[1:].isalpha()
                else encode(word.decode(), add_special_tokens=False).ids
            )
            for word in words
        ]


class _WordCache:
    """A table of fixed size from a word's hash to its place in ``ids``. A slot keeps its latest."""

    def __init__(self, n_slots: int):
        self._slots = np.zeros(
            n_slots, [("word", "u8"), ("start", "u4"), ("length", "u4")]
        )
        self._n_ids = 0
        self.ids = np.empty(4 * n_slots, np.uint32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entries in these words' slots, which may be other words'. Valid until next called."""
        if self._n_ids > 3 * len(self._slots):
            self._slots[:], self._n_ids = 0, 0
        return self._slots.take(self._slot_of(hashes))

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Store the ids of some words, and return their entries."""
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self.ids):
            self.ids = np.resize(self.ids, self._n_ids)
        self.ids[start : self._n_ids] = ids
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["word"], entries["length"] = hashes, lengths
        entries["start"] = start + offsets(lengths)[:-1]
        self._slots[self._slot_of(hashes)] = entries
        return entries

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * len(self._slots) >> 32).view(np.int64)


def _flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(
        map(len, lists), int
    )


def _supports_word_cache(definition: dict) -> bool:
    """Whether no step of a tokenizer keeps white space, or looks across it or across a stop."""

    def steps(kind: str, members: str) -> list[dict]:
        step = definition.get(kind)
        return step.get(members, [step]) if step else []

    def is_local(step: dict) -> bool:
        squeezes = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return squeezes or step["type"] in {"NFC", "NFD", "NFKC", "NFKD", "Lowercase"}

    def splits_words(step: dict) -> bool:
        keeps_matches = step.get("behavior") == "Removed" and step.get("invert")
        return step["type"] == "Whitespace" or bool(
            keeps_matches and step["pattern"].get("Regex") in _WORD_PATTERNS
        )

    def maps_bytes(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    pre_tokenizers = steps("pre_tokenizer", "pretokenizers")
    return (
        any(map(splits_words, pre_tokenizers[:1]))
        and all(map(maps_bytes, pre_tokenizers[1:]))
        and all(map(is_local, steps("normalizer", "normalizers")))
        and all(map(_is_one_word, definition["added_tokens"]))
    )


def _supports_byte_level_word_cache(definition: dict) -> bool:
    """Whether a tokenizer only applies the byte-level split, which cuts ahead of white space."""
    split = definition.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not (split["add_prefix_space"] or definition.get("normalizer"))
        and all(map(_is_one_word, definition["added_tokens"]))
    )


def _is_one_word(token: dict) -> bool:
    text = token["content"]
    looks_around = token["lstrip"] or token["rstrip"]
    is_cut = text.split() != [text] or set(text) & set(_PUNCTUATION)
    return not (looks_around or is_cut or token["single_word"] or text.isalpha())

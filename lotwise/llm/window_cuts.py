"""Where to cut a stream of tokens into windows: the dynamic program that runs inside tasks."""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

NO_CUT = -1

# Marks that end a sentence if white space follows, perhaps after closing quotes or brackets.
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*"""
# Marks of scripts without spaces, which end a sentence whatever follows.
_FULLWIDTH_SENTENCE_END_PATTERN = "[。！？]"


@dataclass(frozen=True, kw_only=True)
class WindowConfig:
    """The sequences to fill, and what a cut costs, counted in tokens of padding.

    A cut after ``end_id``, which closes every document, is free. One that truncates a document at
    the end of a sentence or line costs ``document_penalty``. Only a sentence of more than
    ``long_sentence`` tokens, or more than a window, may itself be cut, for ``sentence_penalty``.

    A task plans ``horizon`` tokens at a time. Up to that many, its cuts are the best possible.
    Beyond, it keeps the first half of each plan and plans again from there.
    """

    end_id: int
    length: int = 2048
    document_penalty: int = 32
    sentence_penalty: int = 128
    long_sentence: int = 256
    horizon: int = 1 << 22

    def __post_init__(self):
        if not 0 < 2 * self.length <= self.horizon:
            raise ValueError(
                "The length must be positive and at most half of the horizon"
            )
        if min(self.document_penalty, self.sentence_penalty) < 0:
            raise ValueError("A penalty cannot be negative")


class SentenceBoundaryDetector:
    """Tells from token ids alone where sentences and lines end."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        word_end = getattr(tokenizer.model, "end_of_word_suffix", None) or " "
        numbers = range(max(tokenizer.get_vocab().values()) + 1)
        texts = [
            tokenizer.decode([number]).replace(word_end, " ") for number in numbers
        ]
        self._closes, self._stops, self._opens = (
            np.array([bool(pattern.search(text)) for text in texts])
            for pattern in map(
                re.compile,
                (
                    rf"\n|{_SENTENCE_END_PATTERN}\s$|{_FULLWIDTH_SENTENCE_END_PATTERN}",
                    f"{_SENTENCE_END_PATTERN}$",
                    r"^\s",
                ),
            )
        )

    def after(self, ids: np.ndarray) -> np.ndarray:
        """For each token, whether it is the last of a sentence."""
        ends = self._closes[ids]
        ends[:-1] |= self._stops[ids[:-1]] & self._opens[ids[1:]]
        return ends


def compute_cut_penalties(
    ends_sentence: np.ndarray, document_ends: np.ndarray, windows: WindowConfig
) -> np.ndarray:
    """The penalty of a cut after each token of some whole documents, or ``NO_CUT``.

    ``document_ends`` counts the tokens up to the end of each, where a sentence must end as well.
    """
    last_tokens = np.flatnonzero(ends_sentence)
    lengths = np.diff(last_tokens, prepend=-1)
    is_long = lengths > min(windows.long_sentence, windows.length)
    penalties = (
        np.where(is_long, windows.sentence_penalty, NO_CUT)
        .astype(np.int32)
        .repeat(lengths)
    )
    penalties[last_tokens] = windows.document_penalty
    penalties[document_ends - 1] = 0
    return penalties


def find_optimal_cuts(penalties: np.ndarray, length: int) -> np.ndarray:
    """The window ends with the least padding plus penalties, up to the last cut that is allowed.

    Tokens and padding add up to ``length`` in every window, so the least cost up to a cut is that
    length, its own penalty, and the least cost among the cuts within reach before it. A queue
    holds those in order of both position and cost, which makes the search linear. Of equally cheap
    cuts the latest is taken.
    """
    allowed = np.flatnonzero(penalties != NO_CUT)
    queue = deque([(0, 0)])
    cut_before = {}
    for position, penalty in zip((allowed + 1).tolist(), penalties[allowed].tolist()):
        while queue[0][1] < position - length:
            queue.popleft()
        cost, cut_before[position] = queue[0]
        cost += length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))

    cuts, position = [], queue[-1][1]
    while position:
        cuts.append(position)
        position = cut_before[position]
    return np.array(cuts[::-1], np.int64)

"""Text expressions: normalising for matching, trimming, escaping and masking."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache, reduce
from itertools import filterfalse, groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)
# Entities for characters reserved in chat markup. Replace '&' first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
MASK = "***"


@cache
def _combining_marks_pattern() -> str:
    """Build a regex matching runs of characters with a non-zero combining class.

    ``\\p{M}`` is too broad: it also matches vowel signs and variation selectors, which must be kept.
    """
    marks = [
        ord(c)
        for c in filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    ]
    runs = (
        list(run)
        for _, run in groupby(enumerate(marks), lambda item: item[1] - item[0])
    )
    ranges = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    # The leading range rejects ordinary letters on the first comparison.
    return f"[{chr(marks[0])}-{chr(marks[-1])}&&[{ranges}]]+"


@cache
def _latin_folding_map() -> dict[str, str]:
    """Map accented Latin letters to their ASCII equivalents and all whitespace to a space."""
    letters = {c: _strip_combining_marks(c) for c in map(chr, range(0xC0, 0x180))}
    ascii_map = {
        c: base for c, base in letters.items() if len(base) == 1 and base.isascii()
    }
    return {**ascii_map, **dict.fromkeys(WHITE_SPACE, " ")}


def _strip_combining_marks(text: str) -> str:
    return "".join(
        filterfalse(unicodedata.combining, unicodedata.normalize("NFKD", text))
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Normalise case, accents, compatibility forms and whitespace for text matching.

    Ordinary Latin text takes a lookup-table fast path. Other text needs NFKD, which has no Spark
    built-in, so Spark's bundled ICU library is called via reflection to stay in the JVM. The
    optimizer neither deduplicates nor reorders such calls: assign the result to its own column
    before reusing it, and apply cheap filters first.
    """
    folding_map = _latin_folding_map()
    text = translate(
        null_to_empty(text), "".join(folding_map), "".join(folding_map.values())
    )
    use_fast_path = (length(text) == octet_length(text)) & ~text.contains("  ")
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    unaccented = regexp_replace(decomposed, _combining_marks_pattern(), "")
    single_spaced = regexp_replace(unaccented, r"(?U)\s(?:\s+|(?<! ))", " ")
    return trim(lower(when(use_fast_path, text).otherwise(single_spaced)))


def normalize_term(term: str) -> str:
    """Normalise a literal search term the same way :func:`normalize` normalises columns."""
    return " ".join(_strip_combining_marks(term).lower().split())


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a substring."""
    return reduce(or_, (text.contains(term) for term in terms), lit(False))


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML-formatted message."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def redact(text: Column, secret: str) -> Column:
    """Mask every literal occurrence of a secret. An empty secret leaves the text unchanged."""
    return replace(text, lit(secret), lit(MASK))


def count_occurrences(text: Column, term: str) -> Column:
    """Count non-overlapping occurrences of a term; return 0 for null text or an empty term."""
    removed_length = length(text) - length(replace(text, lit(term)))
    return coalesce(removed_length / max(len(term), 1), lit(0)).cast("int")

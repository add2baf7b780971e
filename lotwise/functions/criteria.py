"""Extract apartment criteria from listings. All text arguments must already be normalised.

Criteria are nullable booleans, where null means the listing does not specify the value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, least, lit, when

from lotwise.functions.text import contains_any

# Weights for phrases that suggest a motivated seller or an apartment needing renovation.
KEYWORD_WEIGHTS = {
    "para remodelar": 12,
    "remodelar": 9,
    "precio negociable": 8,
    "negociable": 5,
    "venta urgente": 10,
    "oportunidad": 6,
    "remate": 4,
    "sucesion": 3,
}
MAX_KEYWORD_SCORE = 20
# Values parsed as true or false (exact match only).
TRUE_VALUES = ("si", "s", "yes", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")
# Phrases that classify a building's age as recent or old.
RECENT_AGES = (
    "menor",
    "1 ano",
    "1 a 5",
    "0 y 5",
    "5 a 10",
    "5 y 10",
    "10 a 20",
    "10 y 20",
)
OLD_AGES = ("mas de 30",)
# Buyers want three bedrooms in these neighbourhoods and two everywhere else.
FAMILY_NEIGHBOURHOODS = ("santa barbara", "santa ana")


def first_mention(text: Column, names: Sequence[str]) -> Column:
    """Return the first name, in list order, that occurs in the text, or null if none match."""
    mentions = [when(text.contains(name), name) for name in names]
    return coalesce(*mentions, lit(None).cast("string"))


def count_mentions(text: Column, names: Sequence[str]) -> Column:
    """Count the distinct ``names`` that occur in the text."""
    return sum(
        (text.contains(name).cast("int") for name in dict.fromkeys(names)), lit(0)
    )


def keyword_score(text: Column, weights: Mapping[str, int] = KEYWORD_WEIGHTS) -> Column:
    """Sum the weights of matching phrases, including overlaps, capped at ``MAX_KEYWORD_SCORE``."""
    scores = (
        text.contains(phrase).cast("int") * weight for phrase, weight in weights.items()
    )
    return least(sum(scores, lit(0)), lit(MAX_KEYWORD_SCORE))


def keywords_found(
    text: Column, weights: Mapping[str, int] = KEYWORD_WEIGHTS
) -> Column:
    """Return the matching phrases as a comma-separated string, in the key order of ``weights``."""
    return concat_ws(", ", *(when(text.contains(phrase), phrase) for phrase in weights))


def yes_or_no(answer: Column) -> Column:
    """Parse a free-text answer as a boolean, returning null if it is not recognised."""
    return when(answer.isin(*TRUE_VALUES), True).when(answer.isin(*FALSE_VALUES), False)


def is_recent(age: Column) -> Column:
    """Check whether the building is recent enough to resell without structural concerns."""
    return when(contains_any(age, RECENT_AGES), True).when(
        contains_any(age, OLD_AGES), False
    )


def has_preferred_bedroom_count(bedrooms: Column, text: Column) -> Column:
    """Check whether the bedroom count matches buyer preference in the neighbourhood."""
    return bedrooms == when(contains_any(text, FAMILY_NEIGHBOURHOODS), 3).otherwise(2)

"""Parse numbers from free-form listing text. Invalid input returns null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_substr,
    rint,
    translate,
    try_divide,
    when,
)

from lotwise.functions.text import empty_to_null

# Require at least six characters to distinguish monetary amounts from room counts.
AMOUNT_PATTERN = r"[0-9][0-9.,]{5,}"
COUNT_PATTERN = r"[0-9]+"
# A number followed by a metre unit (m, mt, mts), with or without a square suffix.
SQUARE_METRES_PATTERN = r"(?iU)(?<![0-9.,])([0-9.,]++)\s*+m(?:ts?)?[2²]"
BARE_METRES_PATTERN = r"(?iU)(?<![0-9.,])([0-9.,]++)\s*+m(?:ts?)?(?![\p{L}\p{N}_])"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def parse_amount(text: Column | str) -> Column:
    """The first amount of money in a text, in whole pesos: '$ 385.000.000' gives 385000000."""
    return translate(regexp_substr(text, lit(AMOUNT_PATTERN)), ".,", "").try_cast(
        "bigint"
    )


def parse_count(text: Column | str) -> Column:
    """Extract the first sequence of digits as an integer, e.g. 'Piso 12 de 20' -> 12."""
    return regexp_substr(text, lit(COUNT_PATTERN)).try_cast("int")


def parse_area(text: Column | str) -> Column:
    """Parse an area in square metres with either decimal separator, e.g. '1.250,5 m2' -> 1250.5.

    The last separator is the decimal separator, unless the number has only dots and the last one
    is followed by three or more digits.
    """
    raw_area = coalesce(
        empty_to_null(regexp_extract(text, SQUARE_METRES_PATTERN, 1)),
        empty_to_null(regexp_extract(text, BARE_METRES_PATTERN, 1)),
    )
    return (
        when(
            ~raw_area.contains(",") & raw_area.rlike(r"\.[0-9]{3,}$"),
            translate(raw_area, ".", ""),
        )
        .when(raw_area.rlike(r",[0-9]*$"), translate(raw_area, ",.", "."))
        .otherwise(translate(raw_area, ",", ""))
        .try_cast("double")
    )


def price_per_m2(price: Column | str, area: Column | str) -> Column:
    """Divide price by area, rounding half to even to two decimals; null if area is 0 or null."""
    return rint(try_divide(price, area) * 100) / 100

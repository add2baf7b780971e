"""Column expressions for formatting numbers and rendering text templates."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    floor,
    format_number,
    greatest,
    lit,
    log10,
    regexp_replace,
    replace,
    rint,
    when,
)

from lotwise.functions.numbers import is_finite

UNKNOWN = "?"
# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_PATTERN = "0." + "#" * 340


def render_template(template: str, **values: Column | str) -> Column:
    """Substitute the ``{name}`` placeholders in a template.

    Each resolves to the matching column or literal in ``values``, or else the column of that name.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            parts.append(
                lit(values[field]) if field in values else col(field).cast("string")
            )
    return concat(*parts)


def format_or_unknown(value: Column) -> Column:
    """Cast the value to a string, replacing null with a question mark."""
    return coalesce(value.cast("string"), lit(UNKNOWN))


def format_integer(number: Column, thousands_sep: str = "") -> Column:
    """Format a number truncated toward zero, with an optional one-character thousands separator."""
    grouped = coalesce(
        format_number(number.try_cast("bigint"), 0), format_number(number, 0)
    )
    return replace(grouped, lit(","), lit(thousands_sep))


def money(amount: Column | str) -> Column:
    """Format an amount as Colombian pesos ('$1.234.567'), or '?' if it is null or not finite."""
    amount = col(amount) if isinstance(amount, str) else amount
    is_valid = is_finite(amount.cast("double"))
    return format_or_unknown(
        when(is_valid, concat(lit("$"), format_integer(amount, ".")))
    )


def percent(share: Column) -> Column:
    """Format a ratio as a percentage, rounded half to even to one decimal place: '25.9%'."""
    return concat(format_number(share * 100, 1), lit("%"))


def shortest_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string with no exponent; null if not finite."""
    formatted = call_function("format_number", number, lit(_PLAIN_DECIMAL_PATTERN))
    return when(is_finite(number), formatted)


def significant(number: Column, digits: int = 6) -> Column:
    """Format to ``digits`` significant digits, with no exponent or trailing decimal zeros."""
    magnitude = floor(log10(when(is_finite(number), F.abs(number))))
    scale = coalesce(digits - 1 - magnitude, lit(0)).cast("int")
    step = F.pow(10.0, -scale)
    rounded = when(scale < 0, rint(number / step) * step).otherwise(number)
    text = call_function("format_number", rounded, greatest(scale, lit(0)))
    return regexp_replace(text, r",|\.0*$|(\.[0-9]*[1-9])0+$", "$1")

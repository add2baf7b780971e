"""Strict parsing of JSON with an unknown schema, using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Besides NaN and Infinity, the parser accepts these spellings, which no JSON serializer emits.
_NONSTANDARD_INFINITY_PATTERN = r"[+-]INF|\+Infinity"
# Variant precision is limited to 38 digits. Longer integers are encoded as marker-prefixed strings.
_LONG_INTEGER_PATTERN = r"-?[1-9]\d{38,}+(?![.eE]|\s*:)"
_INTEGER_MARKER = "\ufdd0integer\ufdd0"


def parse_document(spark: SparkSession, text: Column) -> Column:
    """Parse exactly one JSON value as a variant, or return null. NaN is accepted as a number.

    Duplicate keys keep their last value. Spark only supports this as a session-level setting, so
    this function enables ``spark.sql.variant.allowDuplicateKeys`` on the given session.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is parsed as the second
    element only if the text contains exactly one value.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), _mark_long_integers(text), lit(","), sentinel, lit("]"))
    items = from_json(wrapped, "array<variant>", _STRICT_PARSE_OPTIONS)
    is_single_value = (size(items) == 2) & (
        get(items, 1).try_cast("string") == sentinel
    )
    has_nonstandard_inf = text.rlike(_NONSTANDARD_INFINITY_PATTERN) & regexp_replace(
        text, _STRING_PATTERN, ""
    ).rlike(_NONSTANDARD_INFINITY_PATTERN)
    return when(is_single_value & ~has_nonstandard_inf, get(items, 0))


def _mark_long_integers(text: Column) -> Column:
    other_tokens = rf'(?:[^"\d-]++|{_STRING_PATTERN}|(?!{_LONG_INTEGER_PATTERN})[-\d][-+.\deE]*+)*+'
    pattern = rf"\G({other_tokens})({_LONG_INTEGER_PATTERN})"
    marked = regexp_replace(text, pattern, f'$1"{_INTEGER_MARKER}$2"')
    return when(text.rlike(r"\d{39}"), marked).otherwise(text)


def get_field(value: Column, path: str) -> Column:
    """Return the variant at a dotted path, or null if the path does not exist."""
    return try_variant_get(value, f"$.{path}", "variant")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map; return null for any other value."""
    return value.try_cast("map<string,variant>")


def as_list(value: Column) -> Column:
    """Cast a JSON array to a Spark array; return null for any other value."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string; return null for any other value."""
    text = value.try_cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_INTEGER_MARKER), text
    )


def as_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer; return null for any other value, including "7" and 7.0."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_identifier(value: Column) -> Column:
    """Cast a JSON string or integer of any length to a string; return null for any other value."""
    # Integers that overflow 64 bits are typed as decimals with a precision of at least 19.
    is_id_type = schema_of_variant(value).rlike(
        r"^(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"
    )
    return when(
        is_id_type, regexp_replace(value.try_cast("string"), f"^{_INTEGER_MARKER}", "")
    )

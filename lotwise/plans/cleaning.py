"""Parse raw text records into typed daily lots, and report on data lost during cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from lotwise.functions.numbers import (
    parse_amount,
    parse_area,
    parse_count,
    price_per_m2,
)
from lotwise.functions.text import null_to_empty
from lotwise.operators.groups import first_per_key
from lotwise.runtime import spread, with_pushdown_barrier
from lotwise.sources.schemas import LOT_KEY, RAW_FIELDS, SCHEMAS

PARSERS = {
    "precio": parse_amount,
    "administracion": parse_amount,
    "area": parse_area,
    "habitaciones": parse_count,
    "banos": parse_count,
    "estrato": parse_count,
    "parqueaderos": parse_count,
    "piso": parse_count,
}
EXPORT_ORDER = ("portal", "row_id")


def has_link() -> Column:
    """Check that ``link`` is non-empty. A null link yields null, which filters treat as false."""
    return col("link") != ""


def get_rows_without_link(raw: DataFrame) -> DataFrame:
    """Return the rows excluded from lots because they have no link to identify the listing."""
    return raw.filter(col("link").isNull() | ~has_link())


@cache
def parsed_fields() -> dict[str, Column]:
    """Return the parsing expression for each numeric field of a raw record."""
    return {field: parse(field) for field, parse in PARSERS.items()}


def parse_listings(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw records into the listings schema, followed by ``extra_cols``."""
    text_exprs = {
        field: null_to_empty(field) for field in RAW_FIELDS if field not in PARSERS
    }
    numeric_exprs = {
        field: value for field, value in parsed_fields().items() if field != "area"
    }
    return (
        with_pushdown_barrier(raw, "area_m2", parsed_fields()["area"])
        .withColumns(text_exprs | numeric_exprs)
        .withColumn("valor_m2", price_per_m2("precio", "area_m2"))
        .select(*SCHEMAS["listings"], *extra_cols)
    )


def clean(raw: DataFrame, order_by: Sequence[str] = EXPORT_ORDER) -> DataFrame:
    """Deduplicate by day and link, then parse. All fields come from the first record in order."""
    rows_with_link = raw.filter(has_link()).select("run_date", *order_by, *RAW_FIELDS)
    return parse_listings(first_per_key(rows_with_link, LOT_KEY, order_by))


def profile_field_quality(raw: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values of each numeric field, per day and portal.

    Raw values are highly repetitive, so they are aggregated first and parsed once per group.
    """
    keys = ["run_date", "portal", "field_name"]
    text = col("text")
    value = col("value")
    count = col("count")
    parse_exprs = (
        when(
            col("field_name").isin([f for f in PARSERS if PARSERS[f] is parse]),
            parse(text),
        )
        for parse in (parse_area, parse_amount, parse_count)
    )
    unpivoted = spread(raw, "row_id").unpivot(
        keys[:2], list(PARSERS), "field_name", "text"
    )
    parsed = with_pushdown_barrier(
        unpivoted.groupBy(*keys, text).count(), "value", coalesce(*parse_exprs)
    )
    is_unparseable = value.isNull() & (text != "")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return parsed.groupBy(*keys).agg(
        count_rows_where(null_to_empty(text) == "").alias("n_missing"),
        count_rows_where(value.isNotNull()).alias("n_parsed"),
        count_rows_where(is_unparseable).alias("n_unreadable"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(when(is_unparseable, struct(-count, text)))["text"].alias(
            "top_unreadable"
        ),
    )


def find_link_conflicts(raw: DataFrame) -> DataFrame:
    """Report the retained price and the price range for each link duplicated within a day."""
    by_price = (
        raw.filter(has_link())
        .groupBy(*LOT_KEY, parse_amount("precio").alias("precio"))
        .agg(F.count("*").alias("n"), F.min(struct(*EXPORT_ORDER)).alias("first"))
    )
    return (
        by_price.groupBy(*LOT_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first")["row_id"].alias("kept_row_id"),
            min_by("precio", "first").alias("kept_precio"),
            F.count("precio").alias("n_prices"),
            F.min("precio").alias("min_precio"),
            F.max("precio").alias("max_precio"),
        )
        .filter(col("n_rows") > 1)
        .withColumn("price_lost", col("kept_precio").isNull() & (col("n_prices") > 0))
    )

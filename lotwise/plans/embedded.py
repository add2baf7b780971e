"""Parse portal 2 listings, which search pages embed as JSON inside a script string.

The JSON has escaped quotes and is often truncated, so it is parsed with regexes rather than a JSON
parser. Splitting it into records first prevents a missing field from matching in the next listing.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    instr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    when,
)

from lotwise.functions.formats import significant, format_integer
from lotwise.functions.text import null_to_empty, empty_to_null, strip
from lotwise.plans.pages import has_failed, was_fetched
from lotwise.runtime import parallelize_scan, with_pushdown_barrier
from lotwise.sources.schemas import RAW_FIELDS

PORTAL_URL = "https://portal-b.example"

# The marker that precedes the search results, and the prefix that starts each record.
RESULTS_MARKER = "initialResults"
RECORD_PREFIX = r"{\"contactPhone\""
# Regex templates for the three field formats, and the fields that use each.
STRING_FIELD_PATTERN = r'\\"{name}\\":\\"([^"]*)\\"'
STRING_FIELDS = (
    "link",
    "title",
    "mnrocuartos",
    "mnrobanos",
    "mnrogarajes",
    "mbarrio",
    "mvaloradministracion",
)
NUMBER_FIELD_PATTERN = r'\\"{name}\\":(-?[0-9]+(?:\.[0-9]+)?)'
NUMBER_FIELDS = ("mvalorventa", "marea", "mareac", "estrato")
FEATURE_FIELD_PATTERN = r'(?i){name}:([^"\\,]+)'
FEATURE_FIELDS = (
    "tiempoconstruido",
    "nropiso",
    "ascensor",
    "vista",
    "convistapanoramica",
)
# Regex for the zone in a page URL, and the default when the URL has none.
ZONE, NO_ZONE = r"/bogota/([a-z-]+)", "zona"


@cache
def _record_fields() -> Column:
    """Build a struct with the first match of each field in ``record``."""
    # Case-insensitive matching is slow. Unlike a JSON key, a feature has no quote before its
    # colon, so start the feature search just before the first such colon.
    first_colon = instr(replace("record", lit('":'), lit('""')), ":")
    features = substr(
        "record", greatest(first_colon - max(map(len, FEATURE_FIELDS)), lit(1))
    )

    def extract(pattern: str, name: str, text: Column | str = "record") -> Column:
        return regexp_extract(text, pattern.format(name=name), 1)

    return struct(
        *(extract(STRING_FIELD_PATTERN, name).alias(name) for name in STRING_FIELDS),
        *(
            empty_to_null(extract(NUMBER_FIELD_PATTERN, name))
            .cast("double")
            .alias(name)
            for name in NUMBER_FIELDS
        ),
        *(
            strip(extract(FEATURE_FIELD_PATTERN, name, features)).alias(name)
            for name in FEATURE_FIELDS
        ),
    )


def records(zone_pages: DataFrame) -> DataFrame:
    """Return one row per embedded record, with the portal's field names and undecoded values."""
    results = split(
        substr("html", instr("html", RESULTS_MARKER)), re.escape(RECORD_PREFIX)
    )
    raw_records = (
        parallelize_scan(zone_pages, "fetch_id")
        .filter(was_fetched() & col("html").contains(RESULTS_MARKER))
        .withColumn(
            "zone",
            coalesce(empty_to_null(regexp_extract("url", ZONE, 1)), lit(NO_ZONE)),
        )
        .select("*", posexplode(results).alias("record_no", "record"))
        .filter(col("record_no") > 0)
    )
    parsed = with_pushdown_barrier(raw_records, "fields", _record_fields())
    return parsed.select("fetch_id", "record_no", "run_date", "zone", "fields.*")


def scrape(zone_pages: DataFrame) -> DataFrame:
    """Map records that have a link, a price and an area to portal 1's raw listing schema."""

    def feature_equals(feature: str, value: str) -> Column:
        return lower(feature) == value

    area = when(col("mareac") > 0, col("mareac")).otherwise(col("marea"))
    fields = {
        "link": concat(lit(PORTAL_URL), "link"),
        "title": "title",
        "precio": format_integer(col("mvalorventa")),
        "habitaciones": "mnrocuartos",
        "banos": "mnrobanos",
        "area": concat(significant(area), lit(" m2")),
        "estrato": significant(col("estrato")),
        "administracion": "mvaloradministracion",
        "antiguedad": "tiempoconstruido",
        "ubicacion": concat_ws(", ", "mbarrio", "zone"),
        "parqueaderos": "mnrogarajes",
        "piso": "nropiso",
        "ascensor": when(feature_equals("ascensor", "s"), "si").when(
            feature_equals("ascensor", "n"), "no"
        ),
        "exterior": when(feature_equals("vista", "exterior"), "si"),
        "vista": when(feature_equals("convistapanoramica", "s"), "si"),
    }
    raw_cols = [null_to_empty(fields[name]).alias(name) for name in RAW_FIELDS]
    is_valid = (col("link") != "") & col("mvalorventa").isNotNull() & (area > 0)
    return (
        records(zone_pages)
        .filter(is_valid)
        .select("fetch_id", "record_no", "run_date", *raw_cols)
    )


def find_skipped_pages(zone_pages: DataFrame) -> DataFrame:
    """Return pages that cannot contain records, with a ``reason`` of 'failed' or 'no_marker'."""
    missing_marker = ~col("html").contains(RESULTS_MARKER)
    reason = when(has_failed(), "failed").when(missing_marker, "no_marker")
    pages = zone_pages.select(
        "fetch_id", "run_date", "url", "http_status", reason.alias("reason")
    )
    return pages.filter(col("reason").isNotNull())

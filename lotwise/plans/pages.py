"""Portal 1: extract ad links from result pages, build crawl frontiers, and parse ad pages.

Pages are parsed in the scan stage, so only the extracted values are joined or aggregated.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    count_if,
    get,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    row_number,
    rtrim,
    sequence,
    size,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from lotwise.functions.html import Page, from_html
from lotwise.functions.text import contains_any, null_to_empty, empty_to_null, strip
from lotwise.operators.bitmap import filter_by_bitmap
from lotwise.operators.groups import first_per_key
from lotwise.plans.lots import WEEK_DAYS, day_range_window
from lotwise.runtime import materialize, parallelize_scan
from lotwise.sources.schemas import RAW_FIELDS

PORTAL_URL = "https://portal-a.example"
MAX_PAGES = 50

# CSS selectors for the portal's markup.
AD_LINK_SELECTOR = "div.listingCard a.lc-data"
PRICE_SELECTORS = {
    "price_tag": ".property-price-tag",
    "price": ".price",
    "typography": "span.ant-typography strong",
}
TYPOLOGY = ".property-typology-tag-desktop span"
TYPOLOGY_FIELDS = ("habitaciones", "banos", "area")
LABELLED_ROW_SELECTOR = "div.ant-row.ant-row-space-between"
# Lower-case labels that identify each field on an ad page.
FIELD_LABELS = {
    "precio": ("precio",),
    "habitaciones": ("habitaciones",),
    "banos": ("banos", "baños"),
    "area": ("area construida", "área construida", "area", "área"),
    "estrato": ("estrato",),
    "administracion": ("administracion", "administración"),
    "antiguedad": ("antiguedad", "antigüedad"),
    "ubicacion": ("ubicacion", "ubicación"),
    "parqueaderos": ("parqueaderos",),
    "piso": ("piso",),
    "ascensor": ("ascensor",),
}
# Maps each amenity flag to the field it fills and the phrases to search for in the full page text.
AMENITIES = {
    "mentions_lift": ("ascensor", ("ascensor",)),
    "mentions_exterior": ("exterior", ("vista exterior", "vista: exterior")),
    "mentions_view": ("vista", ("vista panoramica", "vista panorámica")),
}
PRICE_SOURCES = (*PRICE_SELECTORS, "label", "none")


def was_fetched() -> Column:
    """Return whether the request succeeded and returned HTML. Treat a null result as false."""
    return (col("http_status") < 400) & col("html").isNotNull()


def has_failed() -> Column:
    """Return the null-safe negation of :func:`was_fetched`, so no response counts as a failure."""
    return ~was_fetched().eqNullSafe(True)


def failed_fetches(**tables: DataFrame) -> DataFrame:
    """Union the failed requests of all tables, tagged with their source ``page_table``."""
    failures = (
        pages.filter(has_failed()).select(
            lit(name).alias("page_table"), "fetch_id", "fetched_at", "http_status"
        )
        for name, pages in tables.items()
    )
    return reduce(lambda acc, df: acc.union(df), failures)


def filter_by_crawls(crawls: DataFrame, *page_tables: DataFrame) -> list[DataFrame]:
    """Filter each page table to the given crawls. The id range predicate enables file skipping."""
    in_range = col("crawl_id").between(
        *crawls.agg(F.min("crawl_id"), F.max("crawl_id")).first()
    )
    return [
        pages.filter(in_range).join(crawls, "crawl_id", "left_semi")
        for pages in page_tables
    ]


def build_page_urls(crawls: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Build the ``url`` of each crawl's result pages, with the page number before any query."""
    path = substring_index("start_url", "?", 1)
    query = substr("start_url", length(path) + 1)
    url = concat(rtrim(path, lit("/")), lit("/pagina"), "page_no", query)
    numbered = crawls.withColumn("page_no", F.explode(sequence(lit(1), lit(max_pages))))
    return numbered.select("crawl_id", "page_no", "run_date", url.alias("url"))


def with_links(result_pages: DataFrame) -> DataFrame:
    """Return fetched result pages with ``html`` replaced by their ad ``links`` in page order."""

    def extract_ad_links(page: Page) -> list[str]:
        paths = (anchor.attribute("href") for anchor in page.select(AD_LINK_SELECTOR))
        return [PORTAL_URL + path for path in paths if path]

    pages = parallelize_scan(result_pages.filter(was_fetched()), "fetch_id")
    return pages.withColumn(
        "links", from_html("html", "array<string>", extract_ad_links)
    ).drop("html")


def explode_links(linked_pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Explode ``links`` into one row per ``link``, with its 1-based ``pos`` on the page."""
    explode = posexplode_outer if keep_empty_pages else posexplode
    rows = linked_pages.select("*", explode("links").alias("pos", "link"))
    return rows.withColumn("pos", col("pos") + 1).drop("links")


def _mark_visited_links(linked_pages: DataFrame, max_pages: int) -> DataFrame:
    """Flag the link occurrences that a crawl follows as ``visited``, and add its ``stop_page``.

    Until it stops, a crawl has seen exactly the links on its earlier pages. It therefore stops at
    the first page with no new links, which can be found without iterating over pages. Pages are
    deduplicated to the first fetch of each page number, so the page limit bounds the size of
    every window below.
    """
    pages_in_range = linked_pages.filter(col("page_no").between(1, max_pages))
    pages = first_per_key(
        pages_in_range.select("crawl_id", "page_no", "fetch_id", "links"),
        ["crawl_id", "page_no"],
        ["fetch_id"],
    )
    link_window = Window.partitionBy("crawl_id", "link").orderBy("page_no", "pos")
    is_first_occurrence = col("link").isNotNull() & (
        row_number().over(link_window) == 1
    )
    has_no_new_links = ~F.max("is_first").over(
        Window.partitionBy("crawl_id", "page_no")
    )
    return (
        explode_links(pages, keep_empty_pages=True)
        .repartition("crawl_id")
        .withColumn("is_first", is_first_occurrence)
        .withColumn("barren_page", when(has_no_new_links, col("page_no")))
        .withColumn(
            "stop_page", F.min("barren_page").over(Window.partitionBy("crawl_id"))
        )
        .withColumn(
            "visited",
            col("is_first")
            & (col("page_no") < coalesce("stop_page", lit(max_pages + 1))),
        )
    )


def build_frontier(
    crawls: DataFrame, result_pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the distinct links each crawl visits before it stops, numbered in visit order."""
    pages_in_range = result_pages.filter(col("page_no").between(1, max_pages))
    visit_no = row_number().over(
        Window.partitionBy("crawl_id").orderBy("page_no", "pos")
    )
    return (
        _mark_visited_links(with_links(pages_in_range), max_pages)
        .filter("visited")
        .withColumn("visit_no", visit_no)
        .join(crawls, "crawl_id")
        .select("crawl_id", "link", "run_date", "page_no", "pos", "visit_no")
    )


def summarize_crawl_health(
    crawls: DataFrame,
    result_pages: DataFrame,
    detail_pages: DataFrame,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Report each crawl's stop page and reason, and link, record, failure and missed link counts."""
    linked_pages = materialize(with_links(result_pages))
    fetches_by_link = detail_pages.filter(was_fetched()).groupBy(
        "crawl_id", col("url").alias("link")
    )
    is_stop_page = col("page_no") == col("stop_page")
    stop_reason = when(col("link").isNull(), "no_links").otherwise("only_seen")
    crawl_stats = (
        _mark_visited_links(linked_pages, max_pages)
        .join(fetches_by_link.count(), ["crawl_id", "link"], "left")
        .groupBy("crawl_id")
        .agg(
            F.max("stop_page").alias("stop_page"),
            F.max(when(is_stop_page, stop_reason)).alias("stop_reason"),
            count_if("visited").alias("n_links"),
            count_if(col("visited") & (col("count") > 0)).alias("n_records"),
        )
    )
    link_counts = (
        explode_links(linked_pages)
        .groupBy("crawl_id")
        .agg(countDistinct("link").alias("shown"))
    )
    failure_counts = (
        result_pages.filter(has_failed() & col("page_no").between(1, max_pages))
        .groupBy("crawl_id", "page_no")
        .count()
    )
    in_crawled_range = col("page_no") <= coalesce("stop_page", lit(max_pages))
    return (
        crawls.join(crawl_stats, "crawl_id", "left")
        .join(link_counts, "crawl_id", "left")
        .join(failure_counts, "crawl_id", "left")
        .fillna({"stop_reason": "exhausted", "n_links": 0, "n_records": 0, "shown": 0})
        .groupBy("crawl_id", "run_date", "stop_page", "stop_reason")
        .agg(
            zeroifnull(F.sum(when(in_crawled_range, col("count")))).alias(
                "n_failed_pages"
            ),
            F.max("n_links").alias("n_links"),
            F.max("n_records").alias("n_records"),
            F.max(col("shown") - col("n_links")).alias("n_missed_links"),
        )
    )


def _ad_elements(page: Page) -> dict:
    cells = (
        page.select("span", inside=row) for row in page.select(LABELLED_ROW_SELECTOR)
    )
    return {
        "heading": page.first_text("h1"),
        "prices": {
            source: page.first_text(selector)
            for source, selector in PRICE_SELECTORS.items()
        },
        "typology": [page.text(span) for span in page.select(TYPOLOGY)],
        "rows": [
            (page.raw_text(row[0]), page.text(row[1])) for row in cells if len(row) == 2
        ],
        "text": page.text(glue=" "),
    }


def parse_ad_pages(
    detail_pages: DataFrame, required_ids: DataFrame | None = None
) -> DataFrame:
    """Parse fetched ad pages into the elements that listing fields are extracted from.

    These are ``heading``, ``prices``, ``typology``, the label/value ``rows`` with non-empty values,
    and a flag for each amenity. If ``required_ids`` is given, pages are pre-filtered by
    ``fetch_id`` before parsing. The filter is approximate, so a few other pages may remain.
    """
    price_fields = ", ".join(f"{source}: string" for source in PRICE_SELECTORS)
    schema = (
        f"struct<heading: string, prices: struct<{price_fields}>, typology: array<string>, "
        "rows: array<struct<label: string, value: string>>, text: string>"
    )
    rows = transform(
        F.filter("rows", lambda row: row["value"] != ""),
        lambda row: row.withField("label", lower(strip(row["label"]))),
    )
    fetched = parallelize_scan(detail_pages.filter(was_fetched()), "fetch_id")
    if required_ids is not None:
        fetched = filter_by_bitmap(fetched, required_ids, "fetch_id")
    return (
        fetched.withColumn("page", from_html("html", schema, _ad_elements))
        .select("fetch_id", "crawl_id", "url", "page.*")
        .withColumns({"rows": rows, "text": lower("text")})
        .withColumns(_amenity_columns())
    )


def extract_amenity_flags(detail_pages: DataFrame) -> DataFrame:
    """Extract only the amenity flags of :func:`parse_ad_pages`, without running CSS selectors."""
    text = from_html("html", "string", lambda page: page.text(glue=" "))
    fetched = parallelize_scan(detail_pages.filter(was_fetched()), "fetch_id")
    lowercased = fetched.select("fetch_id", lower(text).alias("text"))
    return lowercased.withColumns(_amenity_columns()).drop("text")


def _amenity_columns() -> dict[str, Column]:
    return {
        flag: contains_any(col("text"), phrases)
        for flag, (_, phrases) in AMENITIES.items()
    }


def _labelled_value(field: str) -> Column:
    matching = F.filter("rows", lambda row: row["label"].isin(*FIELD_LABELS[field]))
    return get(matching, 0)["value"]


def _price_candidates() -> dict[str, Column]:
    candidates = {
        source: empty_to_null(f"prices.{source}") for source in PRICE_SELECTORS
    }
    return {**candidates, "label": _labelled_value("precio")}


@cache
def _raw_fields() -> tuple[Column, ...]:
    """Build one column per raw field by coalescing its sources in priority order."""
    sources = {
        field: [_labelled_value(field)] if field in FIELD_LABELS else []
        for field in RAW_FIELDS
    }
    sources.update(
        link=["url"], title=["heading"], precio=list(_price_candidates().values())
    )
    has_full_typology = size("typology") >= len(TYPOLOGY_FIELDS)
    for index, field in enumerate(TYPOLOGY_FIELDS):
        sources[field].insert(
            0, when(has_full_typology, empty_to_null(get("typology", index)))
        )
    for flag, (field, _) in AMENITIES.items():
        sources[field].append(when(col(flag), "si"))
    return tuple(
        null_to_empty(coalesce(*sources[field])).alias(field) for field in RAW_FIELDS
    )


def extract_labelled_fields(detail_pages: DataFrame) -> DataFrame:
    """Return one row per ad page and labelled field, with the field's first non-empty value."""
    values = [_labelled_value(field).alias(field) for field in FIELD_LABELS]
    wide = parse_ad_pages(detail_pages).select("fetch_id", *values)
    return wide.unpivot("fetch_id", None, "field_name", "field_value").dropna()


def extract_ad_records(detail_pages: DataFrame) -> DataFrame:
    """Return the ``fetch_id``, ``crawl_id`` and raw listing fields of each fetched ad page."""
    return parse_ad_pages(detail_pages).select("fetch_id", "crawl_id", *_raw_fields())


def scrape(
    crawls: DataFrame,
    result_pages: DataFrame,
    detail_pages: DataFrame,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Extract a raw listing from the first successful fetch of each link that a crawl visits.

    Pages are selected by id and URL before any ad page is parsed.
    """
    fetches_by_link = detail_pages.filter(was_fetched()).groupBy(
        "crawl_id", col("url").alias("link")
    )
    first_fetches = fetches_by_link.agg(F.min("fetch_id").alias("fetch_id"))
    visits = build_frontier(crawls, result_pages, max_pages).join(
        first_fetches, ["crawl_id", "link"]
    )
    selected_fetches = materialize(
        visits.select("fetch_id", "crawl_id", "run_date", "visit_no")
    )
    records = parse_ad_pages(detail_pages, selected_fetches).select(
        "fetch_id", *_raw_fields()
    )
    visited_records = records.join(selected_fetches, "fetch_id")
    return visited_records.select(
        "crawl_id", "run_date", "visit_no", "fetch_id", *RAW_FIELDS
    )


def compute_price_source_shares(
    crawls: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Compute the share of pages per price source for each day and for the preceding week."""
    candidates = (
        when(price.isNotNull(), source) for source, price in _price_candidates().items()
    )
    sources = parse_ad_pages(detail_pages).withColumn(
        "source", coalesce(*candidates, lit("none"))
    )
    per_crawl = sources.groupBy("crawl_id").agg(
        *(count_if(col("source") == source).alias(source) for source in PRICE_SOURCES),
        count("*").alias("n_all"),
    )
    per_day = (
        per_crawl.join(crawls, "crawl_id")
        .groupBy("run_date")
        .agg(*(F.sum(name).alias(name) for name in (*PRICE_SOURCES, "n_all")))
        .unpivot(["run_date", "n_all"], list(PRICE_SOURCES), "price_source", "n_pages")
    )
    prior_week = day_range_window(-WEEK_DAYS, -1, "price_source")
    return per_day.withColumns(
        {
            "page_share": col("n_pages") / col("n_all"),
            "previous_share": F.sum("n_pages").over(prior_week)
            / F.sum("n_all").over(prior_week),
        }
    ).drop("n_all")

"""Test both portal scrapers against handwritten pages and a sequential, DOM-based reference."""

from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.functions.html import Page
from lotwise.jobs import cleaning, scraping
from lotwise.operators.bitmap import filter_by_bitmap
from lotwise.plans.pages import PRICE_SOURCES, _ad_elements
from lotwise.sources.outputs import Table
from lotwise.sources.schemas import RAW_FIELDS
from lotwise.statements import render_statement
from tests.brute_force import (
    AdPage,
    HtmlTree,
    extract_ad_links,
    group_rows,
    is_fetched,
    squeezed,
    simulate_crawl,
)
from tests.support import (
    DAY,
    assert_same_rows,
    get_node_input_columns,
    connect_duckdb,
    load,
    physical_plan,
    recorded_writes,
    collect_records,
    to_tuples,
    write_tables,
)

# Fragments used to generate deliberately malformed HTML for these tests.
HTML_FRAGMENTS = [
    '<div class="a b">',
    "<DIV CLASS=a>",
    '<div class="ab" title="x > y">',
    "<span class='b'>",
    "<span class='&#98;'>",
    "<span>",
    "<span/>",
    '<div class="a"/>',
    "<span class=b title=/a/>",
    "</span>",
    "</DIV >",
    "</p>",
    "<br>",
    '<img class="b" alt="<span>">',
    "<!-- <span>oculto</span> -->",
    "<script>a = '<span>' < 1</script>",
    "<!DOCTYPE html>",
    " uno ",
    "&nbsp;d&oacute;s &amp; tres",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_css_selectors_match_reference_dom(html):
    page, tree = Page(html), HtmlTree(html)
    for selector, elements in {
        "div.a span": tree.find("span", under=tree.find("div", "a")),
        ".b": tree.find(None, "b"),
        "div.a.b": tree.find("div", "a", "b"),
    }.items():
        assert list(map(page.text, page.select(selector))) == list(
            map(squeezed, elements)
        )
    assert page.text() == squeezed(tree.root)


def test_page_truncated_mid_tag_keeps_preceding_text():
    assert Page('<h1>Ático <b>1 < 2</b><a href="/asc').first_text("h1") == "Ático1 < 2"


def test_large_page_with_unbalanced_tags_is_fully_parsed():
    page = Page("<p>" * 100_000 + "</b>" * 100_000 + "<h1>Fin" + "<a " * 100_000)
    assert page.first_text("h1") == "Fin"


@pytest.fixture(scope="module")
def portal(sample):
    """Return the crawls (with stored pages, expected links and records) and parsed ad pages."""
    ads = [page for page in load(sample, "detail_pages") if is_fetched(page)]
    for page in ads:
        page["read"] = AdPage(page)
    responses = group_rows(
        sorted(ads, key=lambda page: page["fetch_id"]), "crawl_id", "url"
    )
    results = group_rows(load(sample, "result_pages"), "crawl_id")
    crawls = load(sample, "crawls")
    for crawl in crawls:
        crawl["pages"] = results[crawl["crawl_id"]]
        crawl["links"], crawl["stop"] = simulate_crawl(crawl["pages"])
        crawl["records"] = [
            (
                crawl["crawl_id"],
                crawl["run_date"],
                visit_no,
                page["fetch_id"],
                *page["read"].record,
            )
            for visit_no, link in enumerate(crawl["links"], 1)
            for page in responses[crawl["crawl_id"], link][:1]
        ]
    return crawls, ads


def test_extract_listing_links(spark, sample):
    expected = [
        (page["fetch_id"], position, page["crawl_id"], page["page_no"], link)
        for page in filter(is_fetched, load(sample, "result_pages"))
        for position, link in enumerate(extract_ad_links(page["html"]), 1)
    ]
    assert_same_rows(scraping.extract_listing_links(spark, sample), expected)


def test_detail_page_parsing(spark, sample, portal):
    parsed = {page["fetch_id"]: page["read"] for page in portal[1]}
    label_fields = [
        (key, *item) for key, page in parsed.items() for item in page.labelled.items()
    ]
    assert_same_rows(scraping.detail_label_fields(spark, sample), label_fields)
    flags = [(key, *page.flags) for key, page in parsed.items()]
    assert_same_rows(scraping.detail_amenity_flags(spark, sample), flags)
    records = [(key, *page.record) for key, page in parsed.items()]
    assert_same_rows(scraping.parse_detail_pages(spark, sample), records)


def test_crawl_frontier_and_scraped_records(spark, sample, portal):
    frontier = [
        (crawl["crawl_id"], link, crawl["run_date"], *crawl["links"][link], visit_no)
        for crawl in portal[0]
        for visit_no, link in enumerate(crawl["links"], 1)
    ]
    assert_same_rows(scraping.crawl_frontier(spark, sample), frontier)
    records = [record for crawl in portal[0] for record in crawl["records"]]
    assert_same_rows(scraping.scrape_paged_portal(spark, sample), records)


def test_crawl_health(spark, sample, portal):
    expected = []
    for crawl in portal[0]:
        stop, pages = crawl["stop"], crawl["pages"]
        page_links = {
            p["page_no"]: extract_ad_links(p["html"]) for p in pages if is_fetched(p)
        }
        reason = (
            "exhausted"
            if stop is None
            else "only_seen" if page_links[stop] else "no_links"
        )
        n_failed = sum(
            not is_fetched(p) and 1 <= p["page_no"] <= (stop or 50) for p in pages
        )
        missed_links = set().union(*page_links.values()) - set(crawl["links"])
        counts = (
            n_failed,
            len(crawl["links"]),
            len(crawl["records"]),
            len(missed_links),
        )
        expected.append((crawl["crawl_id"], crawl["run_date"], stop, reason, *counts))
    assert_same_rows(scraping.crawl_health(spark, sample), expected)


def test_selector_drift(spark, sample, portal):
    dates = {crawl["crawl_id"]: crawl["run_date"] for crawl in portal[0]}
    dated_pages = [page for page in portal[1] if page["crawl_id"] in dates]
    hits = [
        (dates[page["crawl_id"]], page["read"].price_source) for page in dated_pages
    ]
    expected = []
    for run_date in {day for day, _ in hits}:
        curr = Counter(source for day, source in hits if day == run_date)
        prev = Counter(
            source for day, source in hits if 1 <= (run_date - day).days <= 7
        )
        expected += [
            (
                run_date,
                s,
                curr[s],
                curr[s] / curr.total(),
                prev[s] / prev.total() if prev else None,
            )
            for s in PRICE_SOURCES
        ]
    assert_same_rows(scraping.selector_drift(spark, sample), expected)


def test_build_listings_returns_cleaned_records_from_both_portals(
    spark, sample, portal, tmp_path
):
    paged = sorted(record for crawl in portal[0] for record in crawl["records"])
    embedded = sorted(
        connect_duckdb(sample)
        .sql(render_statement("scrape_embedded_portal"))
        .fetchall()
    )
    records = [(r[1], r[4:]) for r in paged] + [(r[2], r[3:]) for r in embedded]
    raw = [
        {
            "row_id": row_id,
            "run_date": day,
            "portal": 1,
            **dict(zip(RAW_FIELDS, fields)),
        }
        for row_id, (day, fields) in enumerate(records)
    ]
    cleaned = connect_duckdb(write_tables(tmp_path, raw_listings=raw)).sql(
        render_statement("clean_listings")
    )
    assert_same_rows(cleaning.build_listings(spark, sample), cleaned.fetchall())


def test_crawl_skips_failures_and_retries_and_respects_page_limit(spark, tmp_path):
    def page(fetch_id, page_no, paths, status=200):
        cards = "".join(
            f'<div class="listingCard"><a class="lc-data" href="/{p}">' for p in paths
        )
        return dict(
            fetch_id=fetch_id,
            crawl_id=1,
            page_no=page_no,
            http_status=status,
            html=cards,
        )

    pages = [page(1, 1, "aba"), page(2, 2, "", 503), page(3, 4, "bc"), page(4, 4, "bx")]
    pages += [
        page(5, 5, "ca"),
        page(6, 6, "d"),
        page(7, 0, "z"),
        page(8, 1, "y") | {"crawl_id": 9},
    ]
    folder = write_tables(
        tmp_path, crawls=[{"crawl_id": 1, "run_date": DAY}], result_pages=pages
    )

    def get_visits(**options) -> list:
        rows = collect_records(scraping.crawl_frontier(spark, folder, **options))
        return sorted((row["visit_no"], row["link"][-1]) for row in rows)

    assert get_visits() == [(1, "a"), (2, "b"), (3, "c")]
    assert get_visits(max_pages=3) == [(1, "a"), (2, "b")]


def test_fields_do_not_leak_between_embedded_records(spark, tmp_path):
    # Synthetic page with fake phone numbers, deliberately truncated.
    script = (
        '{"contactPhone":"0","link":"/banner","mvalorventa":1,"marea":1} initialResults:['
        '{"contactPhone":"0","link":"/a","mvalorventa":310000000.9,"marea":51.2,"mareac":55.5},'
        '{"contactPhone":"0","link":"/no-price","marea":60},'
        '{"contactPhone":"0","link":"/b","mvalorventa":420000000,"marea":90,"mareac":0,'
        '"mnrocuartos":"3","featured":["Ascensor:N","nroPiso: 7'
    ).replace('"', '\\"')
    common = dict(run_date=DAY, url="https://x.example/bogota/suba/")
    pages = [(1, 200, script), (2, 200, "<p>Sin resultados</p>"), (3, None, script)]
    rows = [
        dict(common, fetch_id=n, http_status=status, html=html)
        for n, status, html in pages
    ]
    folder = write_tables(tmp_path, zone_pages=rows)
    columns = [
        "record_no",
        "precio",
        "area",
        "habitaciones",
        "ubicacion",
        "ascensor",
        "piso",
    ]
    assert sorted(
        to_tuples(scraping.scrape_embedded_portal(spark, folder, folder)[columns])
    ) == [
        (1, "310000000", "55.5 m2", "", ", suba", "", ""),
        (3, "420000000", "90 m2", "3", ", suba", "no", "7"),
    ]
    skipped = spark.read.csv(f"{folder}/skipped_zone_pages", header=True)
    assert dict(to_tuples(skipped.select("fetch_id", "reason"))) == {
        "2": "no_marker",
        "3": "failed",
    }


def test_failed_requests_are_written_with_http_status(spark, sample, tmp_path):
    scraping.scrape_paged_portal(spark, sample, str(tmp_path))
    requests = load(sample, "result_pages") + load(sample, "detail_pages")
    failed = [
        (row["fetch_id"], row["http_status"]) for row in requests if not is_fetched(row)
    ]
    written_df = Table(spark, f"{tmp_path}/failed_fetches").read(
        "fetch_id bigint, http_status int"
    )
    assert failed
    assert_same_rows(written_df, failed)


def test_build_listings_parses_only_required_pages_and_does_not_shuffle_html(
    spark, sample
):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = _ad_elements

    def parse_spy(page):
        parse_count.add(1)
        return original_parse(page)

    with patch("lotwise.plans.pages._ad_elements", parse_spy), recorded_writes() as dfs:
        cleaning.build_listings(spark, sample)
    n_fetched = sum(map(is_fetched, load(sample, "detail_pages")))
    assert (
        parse_count.value
        == scraping.scrape_paged_portal(spark, sample).count()
        < n_fetched
    )
    shuffle_inputs = get_node_input_columns(
        "Exchange", "".join(map(physical_plan, dfs))
    )
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


def test_bitmap_filter_keeps_exactly_target_ids_and_collisions(spark):
    df = spark.range(-3000, 3000)
    target_df = df.filter("id % 7 = 0 AND id BETWEEN -200 AND 200")
    assert_same_rows(filter_by_bitmap(df, target_df, "id"), target_df)
    set_bits = {row_id % 1009 for (row_id,) in to_tuples(target_df)}
    expected = [(row_id,) for row_id in range(-3000, 3000) if row_id % 1009 in set_bits]
    assert_same_rows(filter_by_bitmap(df, target_df, "id", bits=1009), expected)

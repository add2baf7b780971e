"""Jobs that process the stored pages of the two portals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import embedded, pages
from lotwise.plans.lots import count_rows_by_day
from lotwise.runtime import run_concurrently
from lotwise.sources.outputs import DailyTable, Table, resolve_output_folder
from lotwise.sources.tables import read_table, read_tables

PAGED_PORTAL_TABLES = ("crawls", "result_pages", "detail_pages")


def page_urls(
    spark: SparkSession, data_dir: str, max_pages: int = pages.MAX_PAGES
) -> DataFrame:
    """Generate the result page URLs that each crawl may visit, as input for a fetcher."""
    return pages.build_page_urls(read_table(spark, data_dir, "crawls"), max_pages)


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ad links from each fetched result page of portal 1, in page order."""
    links = pages.explode_links(
        pages.with_links(read_table(spark, data_dir, "result_pages"))
    )
    return links.select("fetch_id", "pos", "crawl_id", "page_no", "link")


def crawl_frontier(
    spark: SparkSession, data_dir: str, max_pages: int = pages.MAX_PAGES
) -> DataFrame:
    """Return the links that each crawl visits, stopping at the first page with no new links."""
    return pages.build_frontier(
        *read_tables(spark, data_dir, "crawls", "result_pages"), max_pages
    )


def crawl_health(
    spark: SparkSession, data_dir: str, max_pages: int = pages.MAX_PAGES
) -> DataFrame:
    """Summarize each crawl's stop reason, yield and coverage gaps to detect early termination."""
    return pages.summarize_crawl_health(
        *read_tables(spark, data_dir, *PAGED_PORTAL_TABLES), max_pages
    )


def detail_label_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each field's first non-empty value from the label/value rows of detail pages."""
    return pages.extract_labelled_fields(read_table(spark, data_dir, "detail_pages"))


def detail_amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each detail page mentions a lift, a street-facing flat or a panoramic view."""
    return pages.extract_amenity_flags(read_table(spark, data_dir, "detail_pages"))


def parse_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fetched portal 1 detail pages into raw listings, even those no crawl needed."""
    return pages.extract_ad_records(read_table(spark, data_dir, "detail_pages")).drop(
        "crawl_id"
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portal 1 price selector's daily share. Sudden shifts indicate new markup."""
    return pages.compute_price_source_shares(
        *read_tables(spark, data_dir, "crawls", "detail_pages")
    )


def embedded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records embedded in portal 2's pages, leaving fields in their source format."""
    return embedded.records(read_table(spark, data_dir, "zone_pages")).drop("run_date")


def scrape_paged_portal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_pages: int = pages.MAX_PAGES,
) -> DataFrame:
    """Extract portal 1's raw listings, following each crawl until its stop condition.

    Writes them as CSV to ``paged_portal_raw``, and the failed requests to ``failed_fetches``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    crawls, results, details = read_tables(spark, data_dir, *PAGED_PORTAL_TABLES)
    records = pages.scrape(crawls, results, details, max_pages)
    failures = pages.failed_fetches(result_pages=results, detail_pages=details)
    export = DailyTable(spark, f"{output_path}/paged_portal_raw", "csv")
    written, _ = run_concurrently(
        spark,
        lambda: export.replace(
            records, count_rows_by_day(crawls), ["crawl_id", "visit_no"]
        ),
        lambda: Table(spark, f"{output_path}/failed_fetches").replace(failures),
    )
    return written.fillna("")


def scrape_embedded_portal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract portal 2's raw listings, mapped to the same fields as portal 1's.

    Writes them as CSV to ``embedded_portal_raw``, and the pages without results to
    ``skipped_zone_pages``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    return export_embedded_portal(
        read_table(spark, data_dir, "zone_pages"), output_path
    )


def export_embedded_portal(zone_pages: DataFrame, output_path: str) -> DataFrame:
    """Write the outputs of :func:`scrape_embedded_portal` and return the records as written."""
    spark = zone_pages.sparkSession
    daily_counts = count_rows_by_day(zone_pages)
    export = DailyTable(spark, f"{output_path}/embedded_portal_raw", "csv")
    skipped_table = DailyTable(spark, f"{output_path}/skipped_zone_pages", "csv")
    written, _ = run_concurrently(
        spark,
        lambda: export.replace(
            embedded.scrape(zone_pages), daily_counts, ["fetch_id", "record_no"]
        ),
        lambda: skipped_table.write(
            embedded.find_skipped_pages(zone_pages), daily_counts
        ),
    )
    return written.fillna("")

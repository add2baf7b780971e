"""Jobs that clean raw records into daily lots and report on data quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwise.jobs.scraping import PAGED_PORTAL_TABLES, export_embedded_portal
from lotwise.operators.groups import GroupSpec
from lotwise.operators.ordering import number_rows
from lotwise.plans import cleaning, pages
from lotwise.plans.lots import count_rows_by_day
from lotwise.runtime import materialize, run_concurrently
from lotwise.sources.outputs import DailyTable, Table, resolve_output_folder
from lotwise.sources.schemas import RAW_FIELDS
from lotwise.sources.state import State
from lotwise.sources.tables import read_table

# Sort key for scraped records: portal, crawl or page ID, then position within that source.
SCRAPE_ORDER = ("portal", "source_id", "record_no")


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price, fee and count fields of each raw row into numbers."""
    amounts = (
        expr.alias(field)
        for field, expr in cleaning.parsed_fields().items()
        if field != "area"
    )
    return read_table(spark, data_dir, "raw_listings").select("row_id", *amounts)


def parse_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the area of each raw row in square metres, regardless of separator style."""
    area = cleaning.parsed_fields()["area"].alias("area_m2")
    return read_table(spark, data_dir, "raw_listings").select("row_id", area)


def raw_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parse success and the most common failures by numeric field, day and portal."""
    return cleaning.profile_field_quality(read_table(spark, data_dir, "raw_listings"))


def repeated_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting prices dropped when deduplicating to the first row per link."""
    return cleaning.find_link_conflicts(read_table(spark, data_dir, "raw_listings"))


def merge_portal_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw rows to CSV by portal, then merge the exports without changing any values.

    Writes ``portal_exports`` and ``merged_exports``. Portals without an export are skipped.
    """
    output_path = resolve_output_folder(spark, out_dir)
    raw = read_table(spark, data_dir, "raw_listings").drop("scraped_at")
    rebalanced = raw.hint("rebalance", "portal", "run_date")
    daily_counts, exports = run_concurrently(
        spark,
        lambda: count_rows_by_day(raw),
        lambda: Table(spark, f"{output_path}/portal_exports", "csv").replace(
            rebalanced, None, ["portal"]
        ),
    )
    by_day = GroupSpec.bounded(
        spark, ["run_date"], max(daily_counts.values(), default=0)
    )
    merged = number_rows(exports, by_day, cleaning.EXPORT_ORDER, "merged_pos").select(
        "row_id", "run_date", "portal", "merged_pos", *RAW_FIELDS
    )
    merged_export = DailyTable(spark, f"{output_path}/merged_exports", "csv")
    return merged_export.replace(merged, daily_counts, ["merged_pos"]).fillna("")


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Parse raw exports into daily lots, deduplicate by link and add the price per square metre.

    Writes the lots as CSV to ``listings``, making ``out_dir`` a valid ``data_dir`` for analysis.
    Writes their changes to ``lot_feed`` and quarantines rows without a link in ``linkless_rows``.
    """
    state = State(spark, data_dir, out_dir, day)
    raw = state.read("raw_listings")
    daily_counts = count_rows_by_day(raw)
    quarantine = DailyTable(spark, f"{state.out}/linkless_rows", "csv")
    written, _ = run_concurrently(
        spark,
        lambda: state.store_lots(cleaning.clean(raw), daily_counts),
        lambda: quarantine.write(cleaning.get_rows_without_link(raw), daily_counts),
    )
    return written.fillna("")


def build_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Build clean daily lots from both portals' stored pages, for one day or all days.

    Writes CSV to ``embedded_portal_raw``, ``merged_raw`` and ``listings``, and the lots' changes
    to ``lot_feed``. Each page is parsed at most once; downstream steps reuse the stored results.
    """
    state = State(spark, data_dir, out_dir, day)
    crawls, results, details, zones = map(
        state.read, (*PAGED_PORTAL_TABLES, "zone_pages")
    )
    if day:
        results, details = pages.filter_by_crawls(crawls, results, details)
    daily_counts, paged, embedded = run_concurrently(
        spark,
        lambda: count_rows_by_day(
            crawls.select("run_date").union(zones.select("run_date"))
        ),
        lambda: materialize(pages.scrape(crawls, results, details)),
        lambda: export_embedded_portal(zones, state.out),
    )
    merged = (
        paged.select("run_date", lit(1), "crawl_id", "visit_no", *RAW_FIELDS)
        .union(
            embedded.select("run_date", lit(2), "fetch_id", "record_no", *RAW_FIELDS)
        )
        .toDF("run_date", *SCRAPE_ORDER, *RAW_FIELDS)
    )
    merged_export = DailyTable(spark, f"{state.out}/merged_raw", "csv")
    written, _ = run_concurrently(
        spark,
        lambda: state.store_lots(cleaning.clean(merged, SCRAPE_ORDER), daily_counts),
        lambda: merged_export.write(merged, daily_counts, SCRAPE_ORDER),
    )
    return written.fillna("")

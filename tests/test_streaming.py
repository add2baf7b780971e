"""Streaming jobs match their batch results for any input split and after a mid-batch failure."""

import os
import random
from datetime import datetime, timedelta

import pytest

from lotwise.jobs.cleaning import clean_listings
from lotwise.sources.outputs import Log
from lotwise.statements import render_statement
from lotwise.streaming import bot, listings, monitors
from tests.brute_force import extract_ad_links, group_rows, is_fetched
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    flat,
    load,
    to_tuples,
    stop_before_commit,
    write_rows,
)

N_PARTS = 3


def split(rows: list[dict], ordered_by: str | None = None) -> list[list[dict]]:
    """Split rows randomly, or range-partition them by a column, keeping equal values together."""
    if ordered_by is None:
        rows = random.Random(9).sample(rows, len(rows))
        return [rows[part::N_PARTS] for part in range(N_PARTS)]
    values = sorted({row[ordered_by] for row in rows})
    part_by_value = {
        value: N_PARTS * index // len(values) for index, value in enumerate(values)
    }
    return [
        [row for row in rows if part_by_value[row[ordered_by]] == part]
        for part in range(N_PARTS)
    ]


@pytest.fixture
def run_in_parts(spark, tmp_path):
    """Run a job on the first part, optionally interrupt the second, then run to completion."""

    def run(job, stop_at: str | None, **tables: list[list[dict]]):
        def write_part(part: int) -> None:
            for table, parts in tables.items():
                path = tmp_path / f"{table}.parquet" / f"{part}.parquet"
                write_rows(path, table, parts[part])
                os.utime(path, (1e9 + part, 1e9 + part))

        job_args = (spark, str(tmp_path), f"{tmp_path}/out", 1)
        write_part(0)
        job(*job_args)
        for part in range(1, N_PARTS):
            write_part(part)
        if stop_at:
            with stop_before_commit(stop_at):
                job(*job_args)
        return job(*job_args)

    return run


@pytest.mark.parametrize(
    "job, table, ordered_by, stop_at",
    [
        (listings.clean_listings_stream, "raw_listings", None, "linkless_log"),
        (listings.clean_listings_stream, "raw_listings", "run_date", "lot_feed"),
        (listings.opportunity_alerts_stream, "listings", "run_date", "alert_log"),
        (listings.opportunity_alerts_stream, "listings", None, "alert_log_candidates"),
        (bot.handled_updates, "bot_updates", None, "outbox"),
        (listings.price_cuts_stream, "listings", "run_date", "price_cuts"),
        (listings.price_cuts_stream, "listings", None, "price_cuts"),
        (listings.market_stats_stream, "listings", None, "market_figures"),
        (monitors.send_failures_stream, "send_log", None, "send_figures"),
    ],
)
def test_stream_matches_reference_sql(
    sample, tmp_path, run_in_parts, job, table, ordered_by, stop_at
):
    write_rows(
        tmp_path / "sent_links.parquet", "sent_links", load(sample, "sent_links")
    )
    result_df = run_in_parts(
        job, stop_at, **{table: split(load(sample, table), ordered_by)}
    )
    assert_same_rows(
        result_df, connect_duckdb(sample).sql(render_statement(job.__name__)).fetchall()
    )


@pytest.mark.parametrize("stop_at", ["decisions", "subscriber_changes"])
def test_bot_replies_to_each_update_exactly_once(
    spark, sample, tmp_path, run_in_parts, stop_at
):
    write_rows(
        tmp_path / "subscribers.parquet", "subscribers", load(sample, "subscribers")
    )
    parts = split(load(sample, "bot_updates"), "receipt_id")
    query = connect_duckdb(sample).sql
    kinds = {
        row[0]: row[4] for row in query(render_statement("classify_updates")).fetchall()
    }
    redelivered = [row for row in parts[0] if kinds[row["receipt_id"]] == "start"]
    parts[-1] += [
        {**row, "receipt_id": row["receipt_id"] + 10**12} for row in redelivered
    ]

    result_df = run_in_parts(bot.bot_webhook_stream, stop_at, bot_updates=parts)
    assert_same_rows(
        result_df, query(render_statement("bot_webhook_stream")).fetchall()
    )
    outbox_df = Log(spark, f"{tmp_path}/out/outbox").read(
        "update_id bigint, chat_id bigint, kind string, parse_mode string, reply_text string"
    )
    assert_same_rows(outbox_df, query(render_statement("bot_replies")).fetchall())
    quarantined_df = Log(spark, f"{tmp_path}/out/unusable_updates").read(
        "receipt_id bigint"
    )
    assert_same_rows(
        quarantined_df, [(n,) for n in kinds if kinds[n] in ("unreadable", "failed")]
    )


def test_each_new_listing_is_emitted_exactly_once(sample, tmp_path, run_in_parts):
    write_rows(
        tmp_path / "sent_links.parquet", "sent_links", load(sample, "sent_links")
    )
    parts = split(load(sample, "listings"))
    emitted_rows = to_tuples(
        run_in_parts(listings.new_listings_stream, None, listings=parts)
    )
    eligible_listings = connect_duckdb(sample).sql(
        f"""SELECT link, run_date, precio, l.valor_m2
            FROM listings l JOIN ({render_statement("unsent_listings")}) USING (run_date, link)"""
    )
    rows_by_link = group_rows(eligible_listings.fetchall(), 0)
    assert sorted(row[0] for row in emitted_rows) == sorted(rows_by_link)
    assert all(row in rows_by_link[row[0]] for row in emitted_rows)


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_lot_split_across_files_is_analysed_as_one_group(
    spark, tmp_path, files_per_batch
):
    def write_part(part: int, rows: list[dict]) -> None:
        path = tmp_path / "listings.parquet" / f"{part}.parquet"
        write_rows(path, "listings", rows)
        os.utime(path, (1e9 + part, 1e9 + part))

    def make_lot(day_offset: int, *bargain_links: str) -> list[dict]:
        values = dict.fromkeys(bargain_links, 3e6) | dict.fromkeys("vwxyz", 6e6)
        return [
            flat(link, value, run_date=day(day_offset))
            for link, value in values.items()
        ]

    def run_alerts_stream() -> list[tuple]:
        job = listings.opportunity_alerts_stream
        return sorted(
            to_tuples(job(spark, str(tmp_path), f"{tmp_path}/out", files_per_batch))
        )

    first_lot = make_lot(0, "a")
    second_lot = make_lot(1, "a", "b")
    for part, rows in enumerate([first_lot[:3], first_lot[3:], second_lot[:3]]):
        write_part(part, rows)
    with stop_before_commit("alert_log"):
        run_alerts_stream()
    assert run_alerts_stream() == [("a", day(0), 1, 78, 0.5)]
    write_part(3, second_lot[3:])
    assert run_alerts_stream() == [("a", day(0), 1, 78, 0.5), ("b", day(1), 1, 78, 0.5)]


@pytest.mark.parametrize("build", [clean_listings, listings.clean_listings_stream])
def test_stream_consumes_each_upstream_lot_exactly_once(spark, tmp_path, build):
    output_dir = f"{tmp_path}/out"
    for week in range(2):
        row = dict(
            row_id=week, run_date=day(7 * week), portal=1, link="a", ubicacion="Suba"
        )
        row.update(precio="350000000", area="70 m2")
        write_rows(
            tmp_path / "raw_listings.parquet" / f"{week}.parquet", "raw_listings", [row]
        )
        build(spark, str(tmp_path), output_dir)
        stats_df = listings.market_stats_stream(spark, output_dir, output_dir)
        expected_counts = [(day(start), 1) for start in range(-6, 7 * week + 1)]
        assert_same_rows(stats_df.select("window_start", "n_listings"), expected_counts)


def test_links_join_detail_pages_regardless_of_arrival_order(sample, run_in_parts):
    card_html = '<div class="listingCard"><a class="lc-data" href="/x">'
    [url] = extract_ad_links(card_html)
    result_pages = load(sample, "result_pages")
    detail_pages = load(sample, "detail_pages")
    # Add fetches at the 30-minute join window boundaries, spanning midnight and a DST transition.
    for crawl_id, seen_at in enumerate(
        [datetime(2026, 3, 1, 23, 50, 0, 5), datetime(2026, 3, 8, 2, 45)]
    ):
        base_row = dict(crawl_id=crawl_id, http_status=200, html=card_html)
        result_pages.append(
            dict(base_row, fetch_id=crawl_id, page_no=1, fetched_at=seen_at)
        )
        for n, delay in enumerate([-1e-6, 0, 1199.9, 1800, 1800.000001]):
            fetched_at = seen_at + timedelta(seconds=delay)
            detail_pages.append(
                dict(
                    base_row, fetch_id=9 * crawl_id + n, url=url, fetched_at=fetched_at
                )
            )

    details_by_key = group_rows(filter(is_fetched, detail_pages), "crawl_id", "url")
    expected = []
    for page in filter(is_fetched, result_pages):
        for position, link in enumerate(extract_ad_links(page["html"]), 1):
            delays = {
                detail["fetch_id"]: (
                    detail["fetched_at"] - page["fetched_at"]
                ).total_seconds()
                for detail in details_by_key[page["crawl_id"], link]
            }
            matches = [
                (n, int(delay)) for n, delay in delays.items() if 0 <= delay <= 1800
            ]
            expected += [
                (page["fetch_id"], position, link, *m)
                for m in matches or [(None, None)]
            ]
    tables = dict(result_pages=split(result_pages), detail_pages=split(detail_pages))
    result_df = run_in_parts(
        monitors.detail_fetch_match_stream, "link_matches", **tables
    )
    assert_same_rows(result_df, expected)

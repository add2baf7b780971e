"""Tests that scraped rows yield notices exactly once, for complete lots only, despite failures."""

import os
from pathlib import Path

import pytest

from lotwise.jobs.cleaning import clean_listings
from lotwise.sources.outputs import Log
from lotwise.statements import render_statement
from lotwise.streaming.chain import announce_lots_stream, exports_to_alerts_stream
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    load,
    make_raw_listings,
    stop_before_commit,
    write_rows,
    write_tables,
)

MONTH_SECONDS = 30 * 86_400
PEER_PRICES = dict.fromkeys("vwxyz", 420)


def write_stream_file(input_dir: Path, file_index: int, rows: list[dict]) -> None:
    path = input_dir / "raw_listings.parquet" / f"{file_index}.parquet"
    write_rows(path, "raw_listings", rows)
    os.utime(path, (1e9 + file_index * MONTH_SECONDS,) * 2)


def make_notice(
    day_offset: int,
    link: str,
    kind: str,
    price_in_millions: int,
    alert=(None, None),
    before=None,
) -> tuple:
    price = price_in_millions * 10**6
    return (
        day(day_offset),
        link,
        kind,
        price,
        price / 70,
        *alert,
        before and before * 10**6,
    )


def test_notices_are_unaffected_by_split_lots_and_failures_in_both_stages(
    spark, sample, tmp_path
):
    sent_links = load(sample, "sent_links")
    cleaned = connect_duckdb(sample).sql(render_statement("clean_listings"))
    listings = [dict(zip(cleaned.columns, row)) for row in cleaned.fetchall()]
    cleaned_dir = write_tables(
        tmp_path / "clean", listings=listings, sent_links=sent_links
    )
    expected = (
        connect_duckdb(cleaned_dir).sql(render_statement("lot_notices")).fetchall()
    )
    assert {row[2] for row in expected} == {"new", "opportunity", "price_cut"}

    raw_rows = sorted(load(sample, "raw_listings"), key=lambda row: row["run_date"])
    split_index = len(raw_rows) // 2
    assert raw_rows[split_index - 1]["run_date"] == raw_rows[split_index]["run_date"]
    job_args = (
        spark,
        write_tables(tmp_path, sent_links=sent_links),
        f"{tmp_path}/out",
        1,
    )
    write_stream_file(tmp_path, 0, raw_rows[:split_index])
    partial_df = exports_to_alerts_stream(*job_args, finished=False)
    assert_same_rows(
        partial_df,
        [row for row in expected if row[0] < raw_rows[split_index]["run_date"]],
    )
    write_stream_file(tmp_path, 1, raw_rows[split_index:])
    for output in ("lot_feed", "notices"):
        with stop_before_commit(output):
            exports_to_alerts_stream(*job_args, lots_per_batch=10)
    notices_df = exports_to_alerts_stream(*job_args, lots_per_batch=10)
    assert_same_rows(notices_df, expected)

    notice_log_df = Log(spark, f"{tmp_path}/out/notices").read(
        notices_df.schema.toDDL()
    )
    assert_same_rows(notice_log_df, expected)
    quarantined_df = Log(spark, f"{tmp_path}/out/linkless_log").read("row_id bigint")
    assert_same_rows(
        quarantined_df, [(row["row_id"],) for row in raw_rows if not row["link"]]
    )


def test_late_row_corrects_notices_for_same_and_later_dates(spark, tmp_path):
    def run_stream():
        return exports_to_alerts_stream(
            spark, str(tmp_path), f"{tmp_path}/out", finished=False
        )

    # Even a row without a link marks the previous lot as complete.
    write_stream_file(
        tmp_path,
        1,
        make_raw_listings(0, PEER_PRICES | {"a": 420})
        + make_raw_listings(1, {"a": 350})
        + make_raw_listings(2, {"": 7}),
    )
    peer_notices = [make_notice(0, link, "new", 420) for link in PEER_PRICES]
    price_cut_notice = make_notice(1, "a", "price_cut", 350, before=420)
    assert_same_rows(
        run_stream(), [*peer_notices, make_notice(0, "a", "new", 420), price_cut_notice]
    )

    # This file's mtime is a month earlier than the previous one's, and its portal takes precedence.
    write_stream_file(tmp_path, 0, make_raw_listings(0, {"a": 210}, portal=1))
    corrected_notices = [
        make_notice(0, "a", "new", 210),
        make_notice(0, "a", "opportunity", 210, alert=(1, 78)),
    ]
    assert_same_rows(run_stream(), peer_notices + corrected_notices)
    corrections_df = Log(spark, f"{tmp_path}/out/notices").read(
        "link string, sign int", since=1
    )
    assert_same_rows(corrections_df, [("a", -1), ("a", 1)] * 2)


def test_notice_stage_consumes_lots_from_batch_job(spark, tmp_path):
    raw_rows = (
        make_raw_listings(0, {"a": 420})
        + make_raw_listings(1, {"a": 0})
        + make_raw_listings(2, {"a": 350})
    )
    sent_links = [dict(seq=1, channel="digest", link="a", sent_on=day(-1))]
    input_dir = write_tables(tmp_path, raw_listings=raw_rows, sent_links=sent_links)
    output_dir = f"{tmp_path}/out"
    with pytest.raises(FileNotFoundError):
        announce_lots_stream(spark, input_dir, output_dir)
    clean_listings(spark, input_dir, output_dir)
    notices_df = announce_lots_stream(spark, input_dir, output_dir)
    assert_same_rows(notices_df, [make_notice(2, "a", "price_cut", 350, before=420)])


def test_failed_batch_is_replayed_when_first_lot_is_empty(spark, tmp_path):
    write_stream_file(
        tmp_path, 0, make_raw_listings(0, {"": 7}) + make_raw_listings(1, {"a": 350})
    )
    job_args = (spark, str(tmp_path), f"{tmp_path}/out")
    with stop_before_commit("notices"):
        exports_to_alerts_stream(*job_args, lots_per_batch=1)
    notices_df = exports_to_alerts_stream(*job_args, lots_per_batch=1)
    assert_same_rows(notices_df, [make_notice(1, "a", "new", 350)])


def test_empty_input_produces_no_notices(spark, tmp_path):
    assert exports_to_alerts_stream(
        spark, write_tables(tmp_path, raw_listings=[])
    ).isEmpty()

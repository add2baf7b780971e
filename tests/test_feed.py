"""Tests for rebuilt daily lots: the change feed, downstream streams and restatements."""

import os
import random
from datetime import datetime, time
from functools import partial
from pathlib import Path

import pytest

from lotwise.jobs.cleaning import clean_listings
from lotwise.jobs.opportunities import OPPORTUNITY_COLUMNS
from lotwise.jobs.restating import restate_lots
from lotwise.plans.market import CANDIDATE_SCHEMA
from lotwise.runtime import literal_frame, run_concurrently
from lotwise.sources.feed import LotFeed, get_post_images, get_pre_images
from lotwise.sources.outputs import DailyLog, DailyTable
from lotwise.sources.schemas import SCHEMAS, to_ddl
from lotwise.sources.state import State
from lotwise.sources.tables import read_table
from lotwise.statements import render_statement
from lotwise.streaming import listings
from lotwise.streaming.chain import announce_lots_stream
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    flat,
    load,
    physical_plan,
    recorded_writes,
    collect_records,
    make_raw_listings,
    stop_before_commit,
    write_rows,
    write_tables,
)

PEER_PRICES = dict.fromkeys("vwxyz", 420)
# Streams with a reference SQL statement, each mapped to an output used for failure injection.
STREAMS = {
    listings.opportunity_alerts_stream: "alert_log",
    listings.price_cuts_stream: "price_cuts",
    listings.market_stats_stream: "market_figures",
}


def make_raw_listings_scraped_on(scrape_day: int, *args) -> list[dict]:
    return make_raw_listings(
        *args, scraped_at=datetime.combine(day(scrape_day), time(23, 59))
    )


@pytest.mark.parametrize(
    "build", [clean_listings, listings.clean_listings_stream, restate_lots]
)
def test_late_arriving_rows_propagate_to_all_streams(spark, tmp_path, build):
    input_dir, out = str(tmp_path), f"{tmp_path}/out"
    initial_rows = make_raw_listings_scraped_on(
        0, 0, {"a": 210, "v": 420, "w": 420, "cheapest": 150}
    )
    initial_rows += make_raw_listings_scraped_on(
        1, 1, PEER_PRICES | {"a": 200, "b": 250, "c": 900}
    )
    # The late rows give day 0 enough comparables and replace its minimum and day 1's maximum.
    late_rows = make_raw_listings_scraped_on(
        2, 0, {"x": 430, "y": 420, "z": 420, "c": 500, "cheapest": 1}, 1
    )
    late_rows += make_raw_listings_scraped_on(2, 1, {"a": 220, "c": 400}, 1)

    def run_streams() -> list:
        jobs = [listings.new_listings_stream, *STREAMS]
        return run_concurrently(spark, *(partial(job, spark, out, out) for job in jobs))

    write_rows(
        tmp_path / "raw_listings.parquet" / "0.parquet", "raw_listings", initial_rows
    )
    build(spark, input_dir, out)
    initial_results = [set(result.collect()) for result in run_streams()]
    write_rows(
        tmp_path / "raw_listings.parquet" / "1.parquet", "raw_listings", late_rows
    )
    with stop_before_commit("lot_feed"):
        build(spark, input_dir, out)
    build(spark, input_dir, out)
    for job, output in STREAMS.items():
        with stop_before_commit(output):
            job(spark, out, out)

    announcements_df, *results = run_streams()
    assert_same_rows(
        announcements_df.select("link"),
        {(row["link"],) for row in initial_rows + late_rows},
    )
    assert initial_results[0] <= set(announcements_df.collect())
    listings_df = read_table(spark, out, "listings").fillna("")
    assert_same_rows(
        listings_df,
        connect_duckdb(input_dir).sql(render_statement("clean_listings")).fetchall(),
    )
    conn = connect_duckdb(
        write_tables(
            tmp_path / "fresh", listings=collect_records(listings_df), sent_links=[]
        )
    )
    for job, result, before in zip(STREAMS, results, initial_results[1:]):
        assert_same_rows(result, conn.sql(render_statement(job.__name__)).fetchall())
        assert before - set(result.collect())
    assert LotFeed(spark, out).changes().count() == len(initial_rows + late_rows)


def test_partition_rebuild_publishes_only_changed_rows(spark, tmp_path):
    def build(rows: list[dict]) -> None:
        clean_listings(spark, write_tables(tmp_path, raw_listings=rows), out)

    out = f"{tmp_path}/out"
    build(
        make_raw_listings(0, {"a": 300, "b": 300, "c": 300})
        + make_raw_listings(1, {"a": 200, "c": 200})
    )
    assert listings.price_cuts_stream(spark, out, out).count() == 2
    updated_rows = make_raw_listings(0, {"a": 300, "b": 310, "d": 300})
    with stop_before_commit("listings"):
        build(updated_rows)
    build(updated_rows)
    changes_df = (
        LotFeed(spark, out).changes().filter("revision > 0").select("link", "change")
    )
    assert_same_rows(
        changes_df, [("b", "replaced"), ("c", "removed"), ("d", "inserted")]
    )
    assert_same_rows(read_table(spark, out, "listings").select("link"), zip("abdac"))
    assert_same_rows(
        listings.price_cuts_stream(spark, out, out).select("link"), [("a",)]
    )


def test_batch_to_stream_cutover_does_not_duplicate_or_drop_rows(spark, tmp_path):
    input_dir, out = str(tmp_path), f"{tmp_path}/out"
    raw_dir = tmp_path / "raw_listings.parquet"
    write_rows(
        raw_dir / "0.parquet",
        "raw_listings",
        make_raw_listings(0, {"a": 210, "b": 280, "c": 420}),
    )
    clean_listings(spark, input_dir, out)
    write_rows(
        raw_dir / "1.parquet",
        "raw_listings",
        make_raw_listings(0, {"b": 350, "d": 490}, 1),
    )
    listings.clean_listings_stream(spark, input_dir, out)

    stats_df = listings.market_stats_stream(spark, out, out)
    assert_same_rows(stats_df.select("n_listings", "mean_m2").distinct(), [(4, 5.25e6)])
    listings_df = read_table(spark, out, "listings").fillna("")
    assert_same_rows(
        listings_df,
        connect_duckdb(input_dir).sql(render_statement("clean_listings")).fetchall(),
    )
    assert_same_rows(State(spark, input_dir, out).listings().fillna(""), listings_df)
    changes_df = LotFeed(spark, out).changes().filter("revision > 0")
    expected = [("b", "replaced", 280_000_000), ("d", "inserted", None)]
    assert_same_rows(changes_df.select("link", "change", "previous.precio"), expected)


def make_lots_frame(spark, rows: list[dict], **extra_columns: str):
    columns = {**SCHEMAS["listings"], **extra_columns}
    return literal_frame(
        spark, (map(row.get, columns) for row in rows), to_ddl(columns)
    )


def publish(spark, out: str, rows: list[dict], *emptied_days) -> None:
    days = {*emptied_days, *(row["run_date"] for row in rows)}
    LotFeed(spark, out).publish(make_lots_frame(spark, rows), days)


@pytest.mark.parametrize("listed_keys", [0, 100])
def test_change_records_include_pre_images(spark, tmp_path, listed_keys):
    rng, out, current_values, upserted_keys, expected = (
        random.Random(5),
        str(tmp_path),
        {},
        set(),
        [],
    )
    keys = [(day(offset), link) for offset in range(2) for link in "abcdef"]
    for revision, is_overwrite in enumerate([False, False, True, False, False]):
        updates = {key: rng.choice([3e6, 4e6]) for key in rng.sample(keys, 7)}
        if is_overwrite:
            updates = {key: updates.get(key) for key in keys if key[0] == day(0)}
        rows = [
            flat(
                link,
                value,
                run_date=run_date,
                is_new=(run_date, link) not in upserted_keys,
            )
            for (run_date, link), value in updates.items()
            if value
        ]
        if is_overwrite:
            publish(spark, out, rows, day(0))
        else:
            batch = (
                make_lots_frame(spark, rows, is_new="boolean"),
                [day(0), day(1)],
                f"batch{revision}",
            )
            with recorded_writes() as written_dfs:
                LotFeed(spark, out).upsert(*batch, listed_keys)
            upserted_keys |= updates.keys()
        changed_keys = (
            key for key in updates if updates[key] != current_values.get(key)
        )
        expected += [
            (revision, *key, current_values.get(key), updates[key])
            for key in changed_keys
        ]
        current_values |= updates

    feed = LotFeed(spark, out)
    feed.upsert(*batch, listed_keys)
    changes_df = feed.changes()
    columns = ("run_date", "link", "previous.valor_m2", "valor_m2")
    assert feed.revision == 4
    assert_same_rows(changes_df.select("revision", *columns).collect(), expected)
    assert_same_rows(
        get_post_images(changes_df).exceptAll(get_pre_images(changes_df)),
        feed.current(),
    )
    assert ("In(link, " in physical_plan(written_dfs[0])) == bool(listed_keys)


def test_lagging_stream_announces_corrected_prices(spark, tmp_path):
    out = str(tmp_path)
    links = [str(i) for i in range(20)]
    for value in (4e6, 6e6, 5e6):
        publish(spark, out, [flat(link, value, run_date=day(1)) for link in links])
    publish(spark, out, [flat(link, 7e6, run_date=day(2)) for link in links])
    with stop_before_commit("announcements"):
        listings.new_listings_stream(spark, out, out)
    expected = [(link, day(1), 350_000_000, 5e6) for link in links]
    assert_same_rows(listings.new_listings_stream(spark, out, out), expected)

    publish(spark, out, [flat(link, 3e6) for link in [*links, "late"]], day(1))
    expected.append(("late", day(0), 210_000_000, 3e6))
    assert_same_rows(listings.new_listings_stream(spark, out, out), expected)


def test_market_stats_rescan_partition_only_when_min_or_max_is_removed(spark, tmp_path):
    def run_and_get_scanned_partitions(rows: list[dict]) -> set[str]:
        publish(spark, out, rows)
        with recorded_writes() as written_dfs:
            stats_df = listings.market_stats_stream(spark, out, out)
        expected = connect_duckdb(write_tables(tmp_path, listings=rows)).sql(
            render_statement("market_stats_stream")
        )
        assert_same_rows(stats_df, expected.fetchall())
        aggregate_dfs = (df for df in written_dfs if "total_m2" in df.columns)
        files = (
            file
            for df in aggregate_dfs
            for file in df.inputFiles()
            if "/lot_feed/" in file
        )
        return {Path(file).parent.name for file in files}

    out = f"{tmp_path}/out"
    rows = [flat(link, run_date=day(offset)) for link in "abc" for offset in range(2)]
    assert run_and_get_scanned_partitions(rows) == set()
    assert run_and_get_scanned_partitions([*rows, flat("cheapest", 3e6)]) == set()
    rows.append(flat("d", run_date=day(1)))
    rows += [flat("cheapest", 4e6), flat("dearest", 9e6)]
    assert run_and_get_scanned_partitions(rows) == {f"run_date={day(0)}"}
    # The first row exceeds the budget, then moves to another locality, and the third is removed.
    assert run_and_get_scanned_partitions([flat("a", 8e6), *rows[1:]]) == set()
    assert (
        run_and_get_scanned_partitions(
            [flat("a", ubicacion="Suba"), rows[1], *rows[3:]]
        )
        == set()
    )
    assert run_and_get_scanned_partitions([rows[1], *rows[3:]]) == {
        f"run_date={day(0)}"
    }


def test_market_stats_handle_deletes_arriving_before_inserts(spark, tmp_path):
    out = str(tmp_path)
    min_max_rows = [flat("low", 3e6), flat("high", 9e6)]
    publish(spark, out, min_max_rows)
    listings.market_stats_stream(spark, out, out)
    for links in ("ab", "a", ""):
        publish(spark, out, [*min_max_rows, *map(flat, links)])
    for i, file in enumerate(sorted(tmp_path.glob("lot_feed/*/*/*.parquet"))):
        os.utime(file, (1e9, 1e9 - i))
    stats_df = listings.market_stats_stream(spark, out, out, files_per_batch=1)
    assert_same_rows(
        stats_df.drop("window_start").distinct(), [("usaquen", 2, 1, 6e6, 3e6, 9e6)]
    )


def test_market_stats_apply_out_of_order_changes_exactly_once(spark, tmp_path):
    rng, out, current_values = random.Random(4), tmp_path / "out", {}
    updates_per_run = [
        [{"a": 3e6, "b": 4e6}, {"a": 9e6}, {"c": 5e6}],
        [{"d": 6e6}],
        [dict.fromkeys("abcd"), {"a": 7e6}],
    ]
    for updates in updates_per_run:
        for values in updates:
            current_values |= values
            rows = [
                flat(link, value) for link, value in current_values.items() if value
            ]
            publish(spark, str(out), rows, day(0))
        for file in sorted(out.glob("lot_feed/*/*/*.parquet")):
            os.utime(file, (1e9, 1e9 + rng.randrange(1000)))
        stats_df = listings.market_stats_stream(
            spark, str(out), str(out), files_per_batch=1
        )
        expected = connect_duckdb(write_tables(tmp_path, listings=rows)).sql(
            render_statement("market_stats_stream")
        )
        assert_same_rows(stats_df, expected.fetchall())


@pytest.mark.parametrize(
    "job, output",
    [
        (listings.opportunity_alerts_stream, "alert_log"),
        (announce_lots_stream, "notices"),
    ],
)
def test_only_target_market_changes_trigger_reanalysis(spark, tmp_path, job, output):
    def upsert_and_run(*updates: dict) -> tuple[list[str], int]:
        rows_by_link.update((row["link"], row) for row in updates)
        publish(spark, out, list(rows_by_link.values()))
        alerts = job(spark, out, out).filter("alert_no IS NOT NULL").collect()
        candidate_versions = DailyTable(spark, f"{out}/{output}_candidates").versions()
        return [row.link for row in alerts], len(candidate_versions)

    out, rows_by_link = str(tmp_path), {}
    assert upsert_and_run(flat("a", 3e6), *(flat(link, 6e6) for link in "vwxy")) == (
        [],
        1,
    )
    assert upsert_and_run(flat("far", ubicacion="Suba"), flat("rent", 4e4)) == ([], 1)
    assert upsert_and_run(flat("z", 6e6)) == (["a"], 2)
    assert upsert_and_run(flat("far", 3e6, ubicacion="Suba"), flat("rent", 5e4)) == (
        ["a"],
        2,
    )
    assert upsert_and_run(flat("z", 6e6, ubicacion="Suba")) == ([], 3)


def test_incremental_restatements_match_full_run(spark, tmp_path):
    raw_rows = [
        *make_raw_listings_scraped_on(
            0, 0, {"a": 210, "v": 420, "w": 420, "x": 420, "y": 420, "rent": 1, "": 9}
        ),
        *make_raw_listings_scraped_on(1, 0, {"z": 420, "a": 999}, 3),
        *make_raw_listings_scraped_on(
            3, 0, {"v": 200, "w": 200, "x": 200, "y": 420, "": 9}, 1
        ),
        *make_raw_listings_scraped_on(1, 1, {"a": 210}),
    ]
    expected = [
        *((0, 0, link, "inserted", "unchanged") for link in [*"avwxy", "rent"]),
        (0, 1, "z", "inserted", "unchanged"),
        (0, 1, "a", "unchanged", "raised"),
        *((0, 3, link, "replaced", "unchanged") for link in "vwxy"),
        (0, 3, "a", "unchanged", "withdrawn"),
        (1, 1, "a", "inserted", "unchanged"),
    ]
    input_dir = write_tables(tmp_path, raw_listings=raw_rows)
    out = f"{tmp_path}/out"
    full_run_df = restate_lots(spark, input_dir)
    expected_rows = [
        (day(run_day), day(build_day), *rest) for run_day, build_day, *rest in expected
    ]
    assert_same_rows(full_run_df.select(full_run_df.columns[:5]), expected_rows)
    assert_same_rows(full_run_df.filter("puntaje IS NULL").select("link"), [("rent",)])

    for build_day, failing_output in [
        (0, None),
        (1, "restatements"),
        (2, None),
        (3, "listings"),
    ]:
        if failing_output:
            with stop_before_commit(failing_output):
                restate_lots(spark, input_dir, out, day(build_day))
        restate_lots(spark, input_dir, out, day(build_day))
    restatement_log = DailyLog(spark, f"{out}/restatements", day_column="build_date")
    assert_same_rows(restatement_log.read(full_run_df.schema.toDDL()), full_run_df)

    assert restate_lots(spark, input_dir, out, day(1)).count() == 3
    cleaned_rows = (
        connect_duckdb(input_dir).sql(render_statement("clean_listings")).fetchall()
    )
    assert_same_rows(read_table(spark, out, "listings").fillna(""), cleaned_rows)
    assert (
        State(spark, input_dir, out)
        .candidates.read("link string, run_date date")
        .isEmpty()
    )
    assert LotFeed(spark, out).changes().count() == 8 + 3


def test_restatement_outputs_match_cleaning_and_analysis(spark, sample, tmp_path):
    out = f"{tmp_path}/out"
    raw_rows = load(sample, "raw_listings")
    restate_lots(spark, sample, out)
    listings_df = read_table(spark, out, "listings").fillna("")
    assert_same_rows(
        listings_df,
        connect_duckdb(sample).sql(render_statement("clean_listings")).fetchall(),
    )
    conn = connect_duckdb(write_tables(tmp_path, listings=collect_records(listings_df)))
    candidates_df = State(spark, sample, out).candidates.read(to_ddl(CANDIDATE_SCHEMA))
    expected = conn.sql(render_statement("find_opportunities")).fetchall()
    assert_same_rows(candidates_df.select(*OPPORTUNITY_COLUMNS), expected)
    quarantine_df = DailyTable(spark, f"{out}/linkless_rows", "csv").read(
        "row_id bigint"
    )
    assert_same_rows(
        quarantine_df, [(row["row_id"],) for row in raw_rows if not row["link"]]
    )

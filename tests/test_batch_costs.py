"""Tests that batch cost scales with new input rather than stored data. All input is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotwise.jobs.ads import upsert_listing_master
from lotwise.jobs.alerts import prepare_alerts
from lotwise.jobs.cleaning import clean_listings
from lotwise.jobs.digest import index_sent_links, merge_digest_history
from lotwise.plans.digest import get_new_listings
from lotwise.plans.pages import PORTAL_URL
from lotwise.sources.outputs import Log
from lotwise.sources.state import State
from lotwise.streaming.bot import bot_webhook_stream
from lotwise.streaming.chain import announce_lots_stream, exports_to_alerts_stream
from lotwise.streaming.listings import clean_listings_stream, price_cuts_stream
from lotwise.streaming.monitors import detail_fetch_match_stream
from tests.support import (
    assert_same_rows,
    day,
    flat,
    recorded_writes,
    make_raw_listings,
    write_rows,
    write_tables,
)

CARD_TEMPLATE = '<div class="listingCard"><a class="lc-data" href="/{}"></a></div>'
FETCH = dict(crawl_id=1, http_status=200, fetched_at=datetime(2026, 3, 2, 9, 10))


def start(number: int) -> dict:
    update = {
        "update_id": number,
        "message": {"chat": {"id": number}, "text": "/start"},
    }
    return dict(receipt_id=number, payload=json.dumps(update))


def offer(number: int) -> dict:
    return flat(str(number % 1000), run_date=day(number // 1000), precio=9000 - number)


def raw_row(number: int) -> dict:
    return make_raw_listings(0, {str(number): 420})[0]


def ad_page(number: int) -> dict:
    return dict(FETCH, fetch_id=number, url=f"{PORTAL_URL}/{number}", html="")


@pytest.mark.parametrize(
    "job, table, row, outputs",
    [
        (
            bot_webhook_stream,
            "bot_updates",
            start,
            ["decisions", "outbox", "subscriber_changes"],
        ),
        (price_cuts_stream, "listings", offer, ["price_cuts"]),
        (upsert_listing_master, "listings", offer, ["listing_master"]),
        (clean_listings_stream, "raw_listings", raw_row, ["lot_feed"]),
        (exports_to_alerts_stream, "raw_listings", raw_row, ["lot_feed", "notices"]),
        (detail_fetch_match_stream, "detail_pages", ad_page, ["link_matches"]),
    ],
)
def test_one_new_row_writes_one_row_per_output_and_cleans_up_staging(
    spark, tmp_path, job, table, row, outputs
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    output_dir = tmp_path / "out"
    initial_staging_dirs = set(checkpoint_dir.glob("stage-*"))
    page = dict(
        FETCH,
        fetch_id=0,
        page_no=1,
        html="".join(map(CARD_TEMPLATE.format, range(1001))),
    )
    write_tables(tmp_path / "in", result_pages=[page])
    for batch_id, row_ids in enumerate([range(1000), [1000]]):
        existing_paths = set(output_dir.rglob("*"))
        input_dir = tmp_path / str(batch_id if job is upsert_listing_master else "in")
        write_rows(
            input_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            map(row, row_ids),
        )
        job(spark, str(input_dir), str(output_dir))

    output_per_new_row = [
        file.relative_to(output_dir).parts[0]
        for file in set(output_dir.rglob("*.parquet")) - existing_paths
        for _ in range(pq.read_metadata(file).num_rows)
    ]
    assert sorted(output_per_new_row) == outputs
    new_changelogs = set(output_dir.rglob("*.changelog")) - existing_paths
    assert sum(file.stat().st_size for file in new_changelogs) < 3000
    assert bool(new_changelogs) == (job is not upsert_listing_master)
    assert set(checkpoint_dir.glob("stage-*")) == initial_staging_dirs


def send(seq: int, link: str | None, day_offset: int, channel: str = "digest") -> dict:
    return dict(seq=seq, channel=channel, link=link, sent_on=day(day_offset))


def test_send_history_ingests_only_new_late_and_changed_rows(spark, tmp_path):
    output_dir = f"{tmp_path}/it's out"
    sends = [send(2 * n, str(n % 50), 0) for n in range(100)]
    log = Log(spark, f"{output_dir}/send_history")

    def index_and_get_written_links(rows: list[dict], session=spark) -> list:
        version = log.next_version()
        index_sent_links(session, write_tables(tmp_path, sent_links=rows), output_dir)
        return sorted(
            row.link for row in log.read("link string", since=version).collect()
        )

    assert (
        len(index_and_get_written_links(sends)) == 50
        and index_and_get_written_links(sends) == []
    )
    assert index_and_get_written_links(sends := [*sends, send(500, "new", 1)]) == [
        "new"
    ]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    for table in other_session.catalog.listTables(pattern="lotwise_*"):
        other_session.sql(f"DROP TABLE {table.name}")
    assert index_and_get_written_links([*sends, send(3, "7", -5)], other_session) == [
        "7"
    ]

    recent_dir = write_tables(
        tmp_path, sent_links=[send(600, None, 2), send(601, "7", 2, "alert")]
    )
    first_sends_df = index_sent_links(spark, recent_dir, output_dir)
    assert first_sends_df.count() == 52
    assert_same_rows(
        first_sends_df.filter("link = '7'"),
        [("alert", "7", day(2)), ("digest", "7", day(-5))],
    )


def find_scan_to_join_paths(df) -> list[list[str]]:
    """Return the plan nodes between each joined bucketed table's scan and its first join."""

    def walk(node, ancestors: list[str]) -> list[list[str]]:
        name, children = node.nodeName(), node.children()
        if "lotwise_" in name:
            join_indices = [
                index for index, ancestor in enumerate(ancestors) if "Join" in ancestor
            ]
            return [ancestors[: join_indices[0]]] if join_indices else []
        child_paths = (
            walk(children.apply(n), [name, *ancestors]) for n in range(children.size())
        )
        return [path for paths in child_paths for path in paths]

    return walk(df._jdf.queryExecution().executedPlan(), [])


@pytest.fixture
def planned_as_if_large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_batch_jobs_join_send_history_without_shuffling_it(
    planned_as_if_large, tmp_path
):
    spark = planned_as_if_large
    output_dir = f"{tmp_path}/out"
    input_dir = write_tables(
        tmp_path,
        listings=[flat("b"), *(flat(link, run_date=day(1)) for link in "abc")],
        sent_links=[send(1, "a", -1)],
        send_log=[
            dict(
                attempt_id=1, run_date=day(0), chat_id=1, message_no=1, http_status=200
            )
        ],
    )
    index_sent_links(spark, input_dir, output_dir)
    merge_digest_history(spark, input_dir, output_dir, day(0))
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    state = State(spark, input_dir, output_dir, day(1))
    unsent_df = get_new_listings(state.listings(), state.digest_sends(state.listings()))
    assert_same_rows(unsent_df.select("link"), [("c",)])
    with recorded_writes() as written_dfs:
        prepare_alerts(spark, input_dir, output_dir)
    paths = [
        path for df in (unsent_df, *written_dfs) for path in find_scan_to_join_paths(df)
    ]
    assert len(paths) == 2 and not any("Exchange" in path for path in paths)


def test_send_history_compaction_preserves_links_and_bucketing(
    planned_as_if_large, tmp_path
):
    spark = planned_as_if_large
    output_dir = f"{tmp_path}/out"
    for day_offset in range(5):
        # The source table retains only the last two days, and one link is sent every day.
        recent_offsets = range(max(day_offset - 1, 0), day_offset + 1)
        sends = [
            row
            for n in recent_offsets
            for row in (send(2 * n, str(n), n), send(2 * n + 1, "all", n))
        ]
        input_dir = write_tables(tmp_path, sent_links=sends)
        first_sends_df = index_sent_links(spark, input_dir, output_dir, rewrite_after=2)
        expected = [("digest", str(n), day(n)) for n in range(day_offset + 1)]
        assert_same_rows(first_sends_df, [*expected, ("digest", "all", day(0))])

    listings = [flat(link, run_date=day(2)) for link in ("0", "2", "all", "new")]
    state = State(spark, write_tables(tmp_path, listings=listings), output_dir)
    *superseded_dirs, compacted_dir = state.send_history.log.versions().values()
    assert (
        state.send_history.superseded() == superseded_dirs and len(superseded_dirs) == 6
    )
    for file in (
        file
        for version_dir in superseded_dirs
        for file in Path(version_dir).glob("*.parquet")
    ):
        file.write_text("expired")
    unsent_df = get_new_listings(state.listings(), state.sends)
    assert_same_rows(unsent_df.select("link"), [("2",), ("new",)])
    [path] = find_scan_to_join_paths(unsent_df)
    assert (
        "Exchange" not in path
        and max(state.send_history.log.versions().values()) == compacted_dir
    )


def test_notices_join_sends_and_previous_alerts_without_shuffle(
    planned_as_if_large, tmp_path
):
    spark = planned_as_if_large
    output_dir = f"{tmp_path}/out"
    for day_offset in range(2):
        raw_rows = make_raw_listings(
            day_offset, dict.fromkeys("vwxyz", 420) | {"a": 210}
        )
        input_dir = write_tables(
            tmp_path, raw_listings=raw_rows, sent_links=[send(1, "v", -1, "alert")]
        )
        clean_listings(spark, input_dir, output_dir)
        with recorded_writes() as written_dfs:
            notices_df = announce_lots_stream(spark, input_dir, output_dir)
    assert notices_df.filter("kind = 'opportunity'").count() == 1
    paths = [path for df in written_dfs for path in find_scan_to_join_paths(df)]
    assert len(paths) >= 2 and not any("Exchange" in path for path in paths)

"""Tests for the outputs and failure recovery of alerts, the digest broadcast and the daily run."""

from collections import Counter
from datetime import datetime

import pytest

from lotwise.jobs.alerts import deliver_alerts, mark_alerts_sent, prepare_alerts
from lotwise.jobs.daily import alert_history_replay, daily_run, digest_history_replay
from lotwise.jobs.digest import broadcast_digest, merge_digest_history, resume_delivery
from lotwise.jobs.subscribers import merge_subscribers
from lotwise.plans import delivery
from lotwise.runtime import literal_frame
from lotwise.sources.outputs import DailyTable, Table
from lotwise.sources.tables import read_table
from lotwise.statements import render_statement
from tests.brute_force import group_rows
from tests.support import (
    DAY,
    assert_same_rows,
    day,
    connect_duckdb,
    flat,
    load,
    read_day,
    collect_records,
    to_tuples,
    stop_before_commit,
    write_tables,
)


def run_statement(input_dir: str, name: str) -> list[tuple]:
    return connect_duckdb(input_dir).sql(render_statement(name)).fetchall()


def test_mark_alerts_sent_recovers_from_failure_between_writes(spark, tmp_path):
    listings = [flat(f"peer-{n}", 6e6) for n in range(9)]
    listings += [flat(link, 3e6 + n) for n, link in enumerate("abcd")]
    sent_links = [dict(seq=1, channel="alert", link="b", sent_on=day(-1))]
    input_dir = write_tables(tmp_path, listings=listings, sent_links=sent_links)
    output_dir = tmp_path / "out"

    pending_df = prepare_alerts(spark, input_dir, str(output_dir)).select(
        "link", "rank_no", "source_rank"
    )
    assert sorted(to_tuples(pending_df)) == [("a", 1, 1), ("c", 2, 3), ("d", 3, 4)]
    report = read_day(spark, output_dir / "pending_reports", DAY)
    assert (
        "3 oportunidad(es)" in report
        and "*3. Puntaje" in report
        and "*4." not in report
    )
    assert not (output_dir / "alert_history").exists()

    with stop_before_commit("pending_alerts"):
        mark_alerts_sent(spark, input_dir, str(output_dir), history_size=2)
    for _ in range(2):
        history_df = mark_alerts_sent(spark, input_dir, str(output_dir), history_size=2)
        assert sorted(to_tuples(history_df.drop("appended"))) == [(1, "c"), (2, "d")]
        assert read_day(spark, output_dir / "pending_alerts", DAY) == ""
    next_pending_df = deliver_alerts(spark, input_dir, str(output_dir), "prepare")
    assert to_tuples(next_pending_df.select("link")) == [("a",)]


def test_alert_steps_treat_missing_inputs_as_empty(spark, tmp_path):
    for action in ("mark-sent", "prepare"):
        assert (
            deliver_alerts(spark, str(tmp_path), f"{tmp_path}/out", action).count() == 0
        )
    with pytest.raises(ValueError, match="mark-sent"):
        deliver_alerts(spark, str(tmp_path), f"{tmp_path}/out", "send")


def test_unprepared_alerts_are_not_marked_sent(spark, tmp_path):
    listings = [flat("bargain", 3e6), *(flat(f"peer-{n}", 6e6) for n in range(9))]
    input_dir = write_tables(tmp_path, listings=listings)
    assert to_tuples(mark_alerts_sent(spark, input_dir, f"{tmp_path}/out")) == []


def test_first_broadcast_writes_messages_plan_status_and_history(spark, tmp_path):
    attempt = dict(run_date=DAY, message_no=1, attempted_at=datetime(2026, 3, 2, 14))
    input_dir = write_tables(
        tmp_path,
        listings=[
            flat("a&b", title="<Ático>"),
            flat("unpriced", valor_m2=None, run_date=day(1)),
        ],
        subscribers=[
            dict(list_pos=n, chat_id=chat_id) for n, chat_id in enumerate([9, 7, 9])
        ],
        send_log=[
            dict(attempt, attempt_id=1, chat_id=7, http_status=200),
            dict(attempt, attempt_id=2, chat_id=9, http_status=None),
        ],
    )
    plan_df = broadcast_digest(spark, input_dir, f"{tmp_path}/out", fixed_chat=7)
    sends_df = plan_df.select(
        "run_date", "send_no", "chat_id", "n_listings", "delivered"
    )
    assert sorted(to_tuples(sends_df)) == [
        (DAY, 1, 9, 1, False),
        (DAY, 2, 7, 1, True),
        (day(1), 1, 9, 0, False),
        (day(1), 2, 7, 0, False),
    ]
    messages_table = DailyTable(spark, f"{tmp_path}/out/digest_messages")
    text_by_date = dict(
        to_tuples(messages_table.read("run_date date, message_text string"))
    )
    assert "&lt;Ático&gt;\n💰 $350.000.000 · 📐 70 m² · 🛏 ?h" in text_by_date[DAY]
    assert text_by_date[day(1)].endswith("No hay propiedades nuevas hoy.")
    assert '"exit_code":2' in read_day(spark, tmp_path / "out/delivery_status", DAY)
    assert to_tuples(
        Table(spark, f"{tmp_path}/out/digest_history").read("link string")
    ) == [("a&b",)]


def test_next_day_resumes_from_persisted_state(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    # This update payload is synthetic.
    start_payload = '{"update_id": 1, "message": {"chat": {"id": 5}, "text": "/start"}}'
    input_dir = write_tables(
        tmp_path,
        listings=[flat(link) for link in "ab"]
        + [flat(link, run_date=day(1)) for link in "bc"],
        bot_updates=[dict(receipt_id=1, payload=start_payload)],
        send_log=[
            dict(attempt_id=1, run_date=DAY, chat_id=5, message_no=1, http_status=200)
        ],
    )
    merge_subscribers(spark, input_dir, output_dir)
    for run_date, n_listings in ((DAY, 2), (DAY, 2), (day(1), 1)):
        plan_df = broadcast_digest(
            spark, input_dir, output_dir, run_date, fixed_chat=None
        )
        assert to_tuples(plan_df.select("chat_id", "n_listings")) == [(5, n_listings)]
    undelivered_df = resume_delivery(
        spark, input_dir, output_dir, day(1), fixed_chat=99
    )
    assert to_tuples(undelivered_df.select("chat_id", "message_no")) == [(5, 1)]


@pytest.mark.parametrize("keep, kept", [("greatest", "yz"), ("latest", "ya")])
def test_full_digest_history_applies_retention_policy(spark, tmp_path, keep, kept):
    input_dir = write_tables(
        tmp_path,
        listings=[flat("a")],
        sent_links=[
            dict(channel="digest", link=c, sent_on=day(-n))
            for n, c in enumerate("yz", 1)
        ],
        send_log=[dict(run_date=DAY, http_status=200)],
    )
    history_df = merge_digest_history(spark, input_dir, history_size=2, keep=keep)
    assert_same_rows(history_df.select("pos", "link"), enumerate(kept, 1))


def test_latest_retention_policy_orders_links_by_last_send(spark, tmp_path):
    sends = [
        dict(channel="digest", link=link, sent_on=day(n))
        for n, link in enumerate("abca", -4)
    ]
    data_dir = write_tables(tmp_path, listings=[], sent_links=sends)
    history_df = merge_digest_history(
        spark, data_dir, data_dir, history_size=2, keep="latest"
    )
    assert_same_rows(history_df.select("pos", "link"), [(1, "c"), (2, "a")])
    first_sends_df = Table(spark, f"{data_dir}/digest_history").read(
        "link string, sent_on date"
    )
    assert_same_rows(first_sends_df, [("c", day(-2)), ("a", day(-4))])


def test_broadcast_without_recipients_fails_before_writing(spark, tmp_path):
    input_dir = write_tables(tmp_path, listings=[flat("a")])
    with pytest.raises(ValueError, match="nobody"):
        broadcast_digest(spark, input_dir, f"{tmp_path}/out", fixed_chat=None)
    assert not (tmp_path / "out").exists()


def test_large_send_plan_has_each_message_once_per_recipient(spark):
    subscribers_df = spark.range(2500).selectExpr("id AS list_pos", "-id AS chat_id")
    schema = "run_date date, message_no int, n_listings int, message_text string"
    messages_df = literal_frame(spark, [(DAY, 1, 1, "uno"), (DAY, 2, 1, "dos")], schema)
    plan_df = delivery.build_send_plan(messages_df, delivery.recipients(subscribers_df))
    expected = [
        (2 * n + message_no, -n, message_no)
        for n in range(2500)
        for message_no in (1, 2)
    ]
    assert (
        sorted(to_tuples(plan_df.select("send_no", "chat_id", "message_no")))
        == expected
    )


def test_daily_run_reports_stage_counts_and_can_rerun_failed_day(
    spark, sample, tmp_path
):
    output_dir = f"{tmp_path}/out"
    summary = to_tuples(daily_run(spark, sample, output_dir))

    listings = collect_records(read_table(spark, output_dir, "listings"))
    state_tables = {
        name: load(sample, name) for name in ("sent_links", "subscribers", "send_log")
    }
    reference_dir = write_tables(tmp_path / "built", listings=listings, **state_tables)
    stages = [
        "market_listings",
        "find_opportunities",
        "prepare_alerts",
        "unsent_listings",
    ]
    stages += ["digest_messages", "broadcast_digest"]
    results = {
        name: group_rows(run_statement(reference_dir, name), 0) for name in stages
    }

    def get_top_link(stage: str, run_date) -> str | None:
        return next((row[1] for row in results[stage][run_date] if row[2] == 1), None)

    expected = [
        (run_date, len(rows), *(len(results[name][run_date]) for name in stages))
        + (
            get_top_link("find_opportunities", run_date),
            get_top_link("unsent_listings", run_date),
        )
        for run_date, rows in group_rows(listings, "run_date").items()
    ]
    assert_same_rows(summary, expected)

    peak_alerts_row = max(summary, key=lambda row: row[4])
    assert peak_alerts_row[4] > 0
    with stop_before_commit("merged_raw"):
        daily_run(spark, sample, output_dir, peak_alerts_row[0])
    assert to_tuples(daily_run(spark, sample, output_dir, peak_alerts_row[0])) == [
        peak_alerts_row
    ]
    assert read_table(spark, output_dir, "listings").count() == len(listings)
    plan_df = DailyTable(spark, f"{output_dir}/delivery_plan").read("send_no bigint")
    assert plan_df.count() == sum(row[7] for row in summary)

    state_only_dir = write_tables(
        tmp_path / "state", **{**state_tables, "send_log": []}
    )
    assert (
        resume_delivery(spark, state_only_dir, output_dir).count() == peak_alerts_row[7]
    )


def read_initial_sent_links(input_dir: str, channel: str) -> list[str]:
    first_run_date = min(row["run_date"] for row in load(input_dir, "listings"))
    rows = sorted(load(input_dir, "sent_links"), key=lambda row: row["seq"])
    prior_sends = [
        row
        for row in rows
        if row["channel"] == channel and row["sent_on"] < first_run_date
    ]
    return [row["link"] for row in prior_sends if row["link"]]


def assert_digest_replay(
    spark, input_dir: str, output_dir: str, history_size: int
) -> None:
    query = connect_duckdb(input_dir).sql
    daily_links = query(
        "SELECT run_date, list(link) FILTER (isfinite(valor_m2)) FROM listings GROUP BY 1"
    )
    delivered_dates = {
        r["run_date"]
        for r in load(input_dir, "send_log")
        if (r["http_status"] or 400) < 400
    }
    retained_links = set(read_initial_sent_links(input_dir, "digest"))
    all_sent_links, expected = set(retained_links), []
    for run_date, links in sorted(daily_links.fetchall()):
        new_links = set(links or []) - retained_links
        metrics = (
            len(new_links),
            len(new_links & all_sent_links),
            bool(new_links) and run_date in delivered_dates,
        )
        if metrics[-1]:
            retained_links = set(
                sorted(retained_links | new_links, reverse=True)[:history_size]
            )
            all_sent_links = all_sent_links | new_links
        expected.append(
            (run_date, *metrics, len(retained_links), min(retained_links, default=None))
        )
    assert_same_rows(
        digest_history_replay(spark, input_dir, output_dir, history_size), expected
    )
    assert_same_rows(
        Table(spark, f"{output_dir}/replayed_digest_history").read("link string"),
        zip(retained_links),
    )


@pytest.mark.parametrize("size", [150, 2000])
def test_digest_replay(spark, sample, tmp_path, size):
    assert_digest_replay(spark, sample, str(tmp_path), size)


@pytest.mark.parametrize("last_status", [200, 500])
def test_oversized_digest_history_is_not_truncated_until_next_commit(
    spark, tmp_path, last_status
):
    daily_runs = [("a", 200), ("ax", 500), ("", 200), ("ay", last_status), ("a", 200)]
    input_dir = write_tables(
        tmp_path,
        listings=[flat("-", valor_m2=None, run_date=day(2))]
        + [
            flat(link, run_date=day(n))
            for n, (links, _) in enumerate(daily_runs)
            for link in links
        ],
        sent_links=[
            dict(seq=ord(c), channel="digest", link=c, sent_on=day(-1)) for c in "abc"
        ],
        send_log=[
            dict(run_date=day(n), http_status=status)
            for n, (_, status) in enumerate(daily_runs)
        ],
    )
    assert_digest_replay(spark, input_dir, f"{tmp_path}/out", 2)


@pytest.mark.parametrize("size", [8, 2000])
def test_alert_replay(spark, sample, tmp_path, size):
    history, alert_counts, expected = (
        read_initial_sent_links(sample, "alert"),
        Counter(),
        [],
    )
    candidates = group_rows(
        sorted(run_statement(sample, "find_opportunities"), key=lambda row: row[2]), 0
    )
    for run_date in sorted({row["run_date"] for row in load(sample, "listings")}):
        alerted_links = [
            row[1] for row in candidates[run_date] if row[1] not in history
        ]
        alert_counts.update(alerted_links)
        expected += [
            (run_date, link, rank, alert_counts[link])
            for rank, link in enumerate(alerted_links, 1)
        ]
        history = (history + alerted_links)[-size:]
    assert_same_rows(alert_history_replay(spark, sample, str(tmp_path), size), expected)
    final_history_df = Table(spark, f"{tmp_path}/replayed_alert_history").read(
        "pos int, link string"
    )
    assert_same_rows(final_history_df, enumerate(history, 1))

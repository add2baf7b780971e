"""Tests for bot update processing and saved state files.

All chats, names, messages and malformed documents are synthetic test data.
"""

import itertools
import json
from datetime import datetime

import pytest

from lotwise.jobs import subscribers
from lotwise.jobs.alerts import mark_alerts_sent
from lotwise.jobs.digest import broadcast_digest
from lotwise.sources.outputs import DailyTable, Table
from lotwise.statements import render_statement
from lotwise.streaming.bot import bot_webhook_stream
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    flat,
    load,
    to_tuples,
    stop_before_commit,
    write_tables,
)

NOON = datetime(2026, 3, 2, 12)


def make_command_payload(update_id: int, chat_id: int, text: str) -> str:
    return json.dumps(
        {"update_id": update_id, "message": {"chat": {"id": chat_id}, "text": text}}
    )


def make_receipts(payloads, timestamps=itertools.repeat(NOON)) -> list[dict]:
    pairs = enumerate(zip(payloads, timestamps))
    return [
        dict(receipt_id=n, received_at=ts, payload=payload)
        for n, (payload, ts) in pairs
    ]


def test_classifies_edge_case_updates(spark, tmp_path):
    edit_field = '"edited_message": {"chat": {"id": 5}, "text": "/help", "from": {"first_name": "Zoé"}}'
    empty_update = '{"update_id": 6, "message": null, "edited_message": {}}'
    cases = {
        make_command_payload(1, -5, "\xa0/started "): (1, -5, "", "start", True),
        make_command_payload(1, 5, "/START"): (1, 5, "", "other", False),
        f'{{"update_id": 2, "message": {{ }}, {edit_field}}}': (
            2,
            5,
            "Zoé",
            "help",
            True,
        ),
        f'{{"update_id": 3, "message": {{"date": 1}}, {edit_field}}}': (
            3,
            None,
            None,
            "failed",
            True,
        ),
        '{"update_id": 4, "message": {"chat": {"id": "5"}}}': (
            4,
            None,
            None,
            "failed",
            True,
        ),
        '{"update_id": 5, "message": "hola"}': (5, None, None, "failed", True),
        empty_update: (6, None, None, "no_message", True),
    }
    unreadable = [
        make_command_payload("7", 5, "/stop"),
        make_command_payload(7.0, 5, "/stop"),
        make_command_payload(7, 5, "/stop")[:-1],
    ]
    unreadable += [
        f"[{make_command_payload(7, 5, '/stop')}]",
        make_command_payload(7, 5, "/stop") + "}",
        "",
        None,
    ]
    cases.update(dict.fromkeys(unreadable, (None, None, None, "unreadable", None)))
    input_dir = write_tables(tmp_path, bot_updates=make_receipts(cases))
    classified_df = subscribers.classify_updates(spark, input_dir)
    assert sorted(to_tuples(classified_df)) == [
        (n, *row) for n, row in enumerate(cases.values())
    ]


def test_late_stale_command_does_not_change_audience_or_subscriber_list(
    spark, tmp_path
):
    commands = [
        make_command_payload(5, -1, "/start"),
        make_command_payload(6, 2, "/stop"),
        make_command_payload(4, -1, "/stop"),
    ]
    timestamps = [NOON, datetime(2026, 3, 2, 14), datetime(2026, 3, 5, 1)]
    subscriber_rows = [
        dict(list_pos=n, chat_id=chat_id) for n, chat_id in enumerate([3, 2, 3])
    ]
    input_dir = write_tables(
        tmp_path,
        bot_updates=make_receipts(commands, timestamps),
        subscribers=subscriber_rows,
    )
    assert sorted(to_tuples(subscribers.audience_by_day(spark, input_dir))) == [
        (day(0), 3, 1, 1, 0),
        (day(1), 2, 1, 0, 1),
        (day(2), 2, 1, 0, 0),
        (day(3), 2, 1, 0, 0),
    ]
    subscribers.merge_subscribers(spark, input_dir, input_dir)
    subscribers_df = Table(spark, f"{input_dir}/subscriber_list").read("chat_id bigint")
    assert to_tuples(subscribers_df) == [(-1,), (3,)]


def test_polling_resumes_after_partial_day_and_interrupted_commit(
    spark, sample, tmp_path
):
    updates = sorted(load(sample, "bot_updates"), key=lambda row: row["received_at"])
    output_dir = f"{tmp_path}/out"
    subscribers.bot_poll_resume(
        spark, write_tables(tmp_path, bot_updates=updates[:1300]), output_dir
    )
    with stop_before_commit("polls"):
        subscribers.bot_poll_resume(spark, sample, output_dir)
    expected = (
        connect_duckdb(sample).sql(render_statement("bot_poll_resume")).fetchall()
    )
    assert_same_rows(subscribers.bot_poll_resume(spark, sample, output_dir), expected)
    command_log = DailyTable(spark, f"{output_dir}/command_log", "json", "poll_date")
    logged_ids = to_tuples(command_log.read("update_id bigint"))
    assert len(logged_ids) == len(set(logged_ids)) == sum(row[6] for row in expected)
    kinds = {
        row[0]: row[4]
        for row in connect_duckdb(sample)
        .sql(render_statement("classify_updates"))
        .fetchall()
    }
    invalid_updates = [
        row for row in updates if kinds[row["receipt_id"]] in ("unreadable", "failed")
    ]
    quarantine_table = DailyTable(
        spark, f"{output_dir}/failing_updates", "json", "poll_date"
    )
    assert_same_rows(
        quarantine_table.read("receipt_id bigint, payload string"),
        [(row["receipt_id"], row["payload"]) for row in invalid_updates],
    )


def test_stop_command_with_duplicate_json_keys_is_applied_in_default_session(
    spark, tmp_path
):
    stop_payloads = [
        '{"update_id":1,"message":{"chat":{"id":5},"text":"/stop"},"x":{"a":1,"a":2}}',
        '{"update_id":2,"message":{"chat":{"id":6},"text":"/start","text":"/stop"}}',
    ]
    subscriber_rows = [dict(list_pos=chat_id, chat_id=chat_id) for chat_id in (5, 6, 7)]
    input_dir = write_tables(
        tmp_path, bot_updates=make_receipts(stop_payloads), subscribers=subscriber_rows
    )
    merged_df = subscribers.merge_subscribers(spark.newSession(), input_dir).select(
        "chat_id", "outcome"
    )
    assert_same_rows(merged_df, [(5, "removed"), (6, "removed"), (7, "kept")])
    assert_same_rows(
        bot_webhook_stream(spark.newSession(), input_dir), [(7, None, None)]
    )


@pytest.mark.parametrize(
    "jobs",
    list(itertools.permutations([bot_webhook_stream, subscribers.merge_subscribers])),
)
def test_stream_and_batch_merge_share_subscriber_list_in_either_order(
    spark, tmp_path, jobs
):
    batches = [
        [
            make_command_payload(1, 1, "/start"),
            make_command_payload(9, 2, "/stop"),
            make_command_payload(2, 3, "/start"),
        ],
        [
            make_command_payload(5, 1, "/stop"),
            make_command_payload(6, 2, "/start"),
            make_command_payload(7, 4, "/stop"),
        ],
    ]
    subscriber_rows = [dict(list_pos=chat_id, chat_id=chat_id) for chat_id in (2, 4, 5)]
    output_dir = f"{tmp_path}/out"
    for job, batch in zip(jobs, batches):
        tables = dict(
            bot_updates=make_receipts(batch),
            subscribers=subscriber_rows,
            listings=[flat("a")],
        )
        job(
            spark,
            input_dir := write_tables(tmp_path / job.__name__, **tables),
            output_dir,
        )
    send_plan_df = broadcast_digest(spark, input_dir, output_dir, fixed_chat=None)
    assert_same_rows(send_plan_df.select("chat_id"), [(3,), (5,)])


def parse_state_entries(file: dict) -> list[str] | None:
    """Return the entries in a state file, or None if it cannot be parsed."""
    try:
        content = json.loads(file["json_text"] or "")
    except ValueError:
        return None
    match file["file_kind"], content:
        case "subscribers", dict():
            items = content.get("chat_ids", [])
        case "sent_history", dict():
            items = content.get("links", [])
        case "alert_history", list():
            items = content
        case "alert_pending", list():
            links = (item.get("link") for item in content if isinstance(item, dict))
            items = [link for link in links if isinstance(link, str)]
        case _:
            items = None
    if not isinstance(items, list):
        return None
    return [str(item) for item in items if type(item) in (int, str) and item != ""]


def test_state_import_and_revision_changes_match_python_reference(
    spark, sample, tmp_path
):
    edge_cases = [
        (
            "alert_history",
            '["a", 7, 7.0, true, null, "", NaN, ["b"], 12345678901234567890123]',
        ),
        ("alert_history", '["a"] ["b"]'),
        ("alert_pending", '[{"link": 7}, "a", {"link": "b", "piso": NaN}, null]'),
        ("subscribers", '{"chat_ids": null}'),
        ("subscribers", '{"chat_ids": "[1]"}'),
        ("bookmarks", "[]"),
        ("subscribers", '{"chat_ids": [2], "v": 1, "v": 2, "chat_ids": [3]}'),
        ("subscribers", '{"chat_ids": [3, +INF]}'),
        ("subscribers", f'{{"chat_ids": [{10**38}, {-(10**60)}]}}'),
        ("alert_pending", f'[{{"link": {10**38}}}]'),
    ]
    files = load(sample, "state_files") + [
        dict(file_id=n, store_id=0, file_kind=kind, saved_at=NOON, json_text=text)
        for n, (kind, text) in enumerate(edge_cases)
    ]
    input_dir = write_tables(tmp_path, state_files=files)

    expected, valid_revisions = [], []
    for file in sorted(files, key=lambda file: (file["saved_at"], file["file_id"])):
        entries, state_key = parse_state_entries(file), (
            file["store_id"],
            file["file_kind"],
        )
        error_status = "missing" if file["json_text"] is None else "malformed"
        status = error_status if entries is None else "ok"
        numbered_entries = list(enumerate(entries or [], 1)) or [(0, None)]
        expected += [
            (file["file_id"], n, *state_key, status, entry)
            for n, entry in numbered_entries
        ]
        if status == "ok" and file["file_kind"] != "alert_pending":
            valid_revisions.append((state_key, file["file_id"], set(entries)))
    assert_same_rows(
        subscribers.import_state_files(spark, input_dir, input_dir), expected
    )
    quarantined_df = Table(spark, f"{input_dir}/malformed_state").read("file_id bigint")
    assert_same_rows(
        quarantined_df, [row[:1] for row in expected if row[4] == "malformed"]
    )

    expected_changes = [
        (file_id, *state_key, previous_id, len(old), len(new - old), len(old - new))
        + (len(old) > 1 and not old & new,)
        for revisions in group_rows(valid_revisions, 0).values()
        for (_, previous_id, old), (state_key, file_id, new) in itertools.pairwise(
            revisions
        )
    ]
    assert_same_rows(
        subscribers.state_revision_changes(spark, input_dir), expected_changes
    )


def test_entries_are_lost_only_if_wiped_and_never_restored(spark, tmp_path):
    revisions = [
        '["a", "b", "c", "d"]',
        '["b", "c", "d"]',
        '["e',
        '["e"]',
        '["e", "c"]',
        '["e"]',
    ]
    files = [
        dict(
            file_id=n,
            store_id=1,
            file_kind="alert_history",
            saved_at=NOON,
            json_text=text,
        )
        for n, text in enumerate(revisions)
    ]
    lost_df = subscribers.lost_state_entries(
        spark, write_tables(tmp_path, state_files=files)
    )
    assert_same_rows(lost_df, [(1, "alert_history", entry, 3, NOON) for entry in "bd"])


def test_migrated_installation_resumes_from_latest_valid_state(spark, tmp_path):
    documents = [
        (1, "subscribers", '{"chat_ids": [4]}'),
        (1, "subscribers", '{"chat_ids": [7, -2, 7]}'),
        (1, "subscribers", '{"chat_ids": [7'),
        (1, "sent_history", '{"links": ["a"]}'),
        (2, "sent_history", '{"links": ["b"]}'),
        (2, "alert_history", '["c"]'),
        (2, "alert_history", "[]"),
    ]
    files = [
        dict(
            file_id=n, store_id=store_id, file_kind=kind, saved_at=NOON, json_text=text
        )
        for n, (store_id, kind, text) in enumerate(documents)
    ]
    listings = [flat(link, run_date=day(1)) for link in "ab"]
    input_dir = write_tables(tmp_path, state_files=files, listings=listings)
    output_dir = f"{tmp_path}/out"
    current_df = subscribers.current_state_entries(spark, input_dir)
    assert_same_rows(
        current_df.select("file_id", "entry_no", "entry"),
        [(1, 1, "7"), (1, 2, "-2"), (1, 3, "7"), (3, 1, "a"), (4, 1, "b")],
    )
    subscribers.adopt_state(spark, input_dir, output_dir, store_id=1)
    send_plan_df = broadcast_digest(spark, input_dir, output_dir, fixed_chat=None)
    assert_same_rows(
        send_plan_df.select("send_no", "chat_id", "n_listings"), [(1, -2, 1), (2, 7, 1)]
    )


def test_migrated_pending_alerts_can_be_marked_sent(spark, tmp_path):
    documents = {
        "alert_history": '["a"]',
        "alert_pending": '[{"link": "c"}, {"link": "b"}]',
    }
    files = [
        dict(file_id=n, store_id=1, file_kind=kind, saved_at=NOON, json_text=text)
        for n, (kind, text) in enumerate(documents.items())
    ]
    input_dir = write_tables(tmp_path, state_files=files)
    output_dir = f"{tmp_path}/out"
    subscribers.adopt_state(spark, input_dir, output_dir, store_id=1)
    expected = [(1, "a", False), (2, "c", True), (3, "b", True)]
    assert_same_rows(mark_alerts_sent(spark, input_dir, output_dir), expected)

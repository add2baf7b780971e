"""Tests for installation migration. All chats, links and malformed documents are synthetic."""

import json
from datetime import datetime

from lotwise.jobs.alerts import mark_alerts_sent, prepare_alerts
from lotwise.jobs.digest import broadcast_digest
from lotwise.jobs.subscribers import import_state_files, take_over_installations
from lotwise.sources.outputs import Table
from tests.support import (
    assert_same_rows,
    flat,
    load,
    to_tuples,
    stop_before_commit,
    write_tables,
)


def make_state_revisions(*documents: tuple) -> list[dict]:
    """Build state file rows from (store_id, kind, hour, content). Strings are stored verbatim."""
    return [
        dict(
            file_id=file_id,
            store_id=store_id,
            file_kind=kind,
            saved_at=datetime(2026, 3, 2, hour),
            json_text=(
                json.dumps(content) if isinstance(content, list | dict) else content
            ),
        )
        for file_id, (store_id, kind, hour, content) in enumerate(documents)
    ]


def test_pending_alerts_are_confirmed_exactly_once_after_interrupted_commit(
    spark, tmp_path
):
    documents = make_state_revisions(
        (1, "subscribers", 9, {"chat_ids": [1]}),
        (1, "subscribers", 9, {"chat_ids": [7, -5, 7]}),
        (1, "subscribers", 10, '{"chat_ids": [8'),
        (1, "subscribers", 11, None),
        (1, "sent_history", 10, {"links": []}),
        (1, "sent_history", 9, {"links": ["gone"]}),
        (1, "alert_history", 9, ["a", "b", "b"]),
        (1, "alert_pending", 9, [{"link": link} for link in "cAac"]),
        (2, "alert_pending", 9, [{"link": "b"}]),
        (3, "alert_history", 9, list("vwxyz")),
        (3, "sent_history", 9, {"links": list("edcbae")}),
    )
    job_args = (
        spark,
        write_tables(tmp_path, state_files=documents),
        f"{tmp_path}/out",
        4,
    )
    pending_table = Table(spark, f"{tmp_path}/out/installation_pending")
    with stop_before_commit("installation_lists"):
        take_over_installations(*job_args)
    assert pending_table.read("link string").count() == 5

    expected_lists = {
        (1, "subscribers"): (["7", "-5"], ""),
        (1, "alert_history"): ("bbcA", "cA"),
        (2, "alert_history"): ("b", "b"),
        (3, "alert_history"): ("wxyz", ""),
        (3, "sent_history"): ("edcba", ""),
    }
    expected = [
        (*key, position, entry, entry in confirmed)
        for key, (entries, confirmed) in expected_lists.items()
        for position, entry in enumerate(entries, 1)
    ]
    for _ in range(2):
        assert_same_rows(take_over_installations(*job_args), expected)
        assert pending_table.read("link string").isEmpty()
    assert to_tuples(
        Table(spark, f"{tmp_path}/out/malformed_state").read("file_id bigint")
    ) == [(2,)]

    next_input_dir = write_tables(
        tmp_path / "later",
        state_files=make_state_revisions((4, "alert_history", 9, ["n"])),
    )
    merged_df = take_over_installations(spark, next_input_dir, f"{tmp_path}/out")
    assert_same_rows(merged_df, [*expected, (4, "alert_history", 1, "n", False)])


def test_sample_migration_matches_python_reference(spark, sample):
    entries_by_file = {}
    for file_id, entry_no, _, _, status, entry in sorted(
        to_tuples(import_state_files(spark, sample))
    ):
        if status == "ok":
            entries_by_file.setdefault(file_id, []).extend([entry] if entry_no else [])
    state_by_store = {}
    for row in sorted(
        load(sample, "state_files"), key=lambda r: (r["saved_at"], r["file_id"])
    ):
        if row["file_id"] in entries_by_file:
            state_by_store.setdefault(row["store_id"], {})[row["file_kind"]] = (
                entries_by_file[row["file_id"]]
            )
    expected = []
    for store_id, state in state_by_store.items():
        for kind in ("subscribers", "sent_history"):
            distinct_entries = enumerate(dict.fromkeys(state.get(kind, [])), 1)
            expected += [
                (store_id, kind, position, entry, False)
                for position, entry in distinct_entries
            ]
        history, pending = state.get("alert_history", []), state.get(
            "alert_pending", []
        )
        new_links = [link for link in dict.fromkeys(pending) if link not in history]
        retained_links = enumerate((history + new_links)[-2000:], 1)
        expected += [
            (store_id, "alert_history", position, link, link in new_links)
            for position, link in retained_links
        ]
    assert any(row[-1] for row in expected)
    assert_same_rows(take_over_installations(spark, sample), expected)


def test_digest_and_alerts_use_isolated_state_per_installation(spark, tmp_path):
    documents = make_state_revisions(
        (1, "subscribers", 9, {"chat_ids": [7, "nobody", 5]}),
        (1, "sent_history", 9, {"links": ["v", "w"]}),
        (1, "alert_pending", 9, [{"link": "a"}]),
        (2, "subscribers", 9, {"chat_ids": [8]}),
        (2, "alert_history", 9, ["b"]),
    )
    listings = [flat(link, 3e6 if link in "ab" else 6e6) for link in "abvwxyz"]
    subscriber_rows = [dict(list_pos=1, chat_id=99)]
    input_dir = write_tables(
        tmp_path, state_files=documents, listings=listings, subscribers=subscriber_rows
    )
    take_over_installations(spark, input_dir, f"{tmp_path}/out")

    job_args = (spark, input_dir, f"{tmp_path}/out/installations/1")
    send_plan_df = broadcast_digest(*job_args, fixed_chat=None)
    assert_same_rows(
        send_plan_df.select("recipient_no", "chat_id", "n_listings"),
        [(1, 7, 5), (2, 5, 5)],
    )
    assert to_tuples(prepare_alerts(*job_args).select("link")) == [("b",)]
    assert_same_rows(mark_alerts_sent(*job_args), [(1, "a", False), (2, "b", True)])


def test_empty_input_returns_no_entries(spark, tmp_path):
    assert take_over_installations(
        spark, write_tables(tmp_path, state_files=[])
    ).isEmpty()

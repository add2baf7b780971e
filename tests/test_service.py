"""Test the bot and digest with shared subscriber state. All chats and messages are synthetic."""

import json
from datetime import datetime, time

import pytest

from lotwise.cli import main
from lotwise.jobs.service import subscription_service
from lotwise.jobs.subscribers import merge_subscribers
from lotwise.sources.outputs import DailyTable, Log
from lotwise.streaming.bot import bot_webhook_stream
from tests.support import (
    assert_same_rows,
    day,
    flat,
    stop_before_commit,
    write_rows,
    write_tables,
)


def update(
    receipt_id: int, update_id: int, chat_id: int, text: str, offset: int, at=time(9)
) -> dict:
    body = {"update_id": update_id, "message": {"chat": {"id": chat_id}, "text": text}}
    received_at = datetime.combine(day(offset), at)
    return dict(
        receipt_id=receipt_id, received_at=received_at, payload=json.dumps(body)
    )


def make_send_attempt(
    attempt_id: int, offset: int, chat_id: int, status: int | None, message: int = 1
) -> dict:
    message_key = dict(run_date=day(offset), chat_id=chat_id, message_no=message)
    return dict(message_key, attempt_id=attempt_id, http_status=status)


FIXED_CHAT_ID = -9
UPDATES = [
    update(1, 10, 3, "/start", 0, time(13, 59, 59, 999_999)),
    update(2, 11, 1, "/start", 0, time(14)),
    update(3, 13, 5, "/stop", 1),
    update(4, 14, FIXED_CHAT_ID, "/start", 1),
    update(5, 12, 5, "/start", 2),
    update(6, 15, FIXED_CHAT_ID, "/stop", 2),
    update(7, 10, 3, "/start", 2),
]
TABLES = dict(
    listings=[flat("a", run_date=day(offset)) for offset in range(3)],
    subscribers=[dict(list_pos=1, chat_id=5), dict(list_pos=2, chat_id=5)],
    sent_links=[dict(seq=1, channel="digest", link="a", sent_on=day(0))],
    send_log=[
        *[
            make_send_attempt(1, 0, 3, 429),
            make_send_attempt(2, 0, 3, 399),
            make_send_attempt(3, 0, 5, None),
        ]
        * 2,
        make_send_attempt(4, 0, 5, 200, message=2),
        make_send_attempt(5, 1, 1, 400),
        make_send_attempt(6, 2, 5, 403),
    ],
)
EXPECTED = [
    (day(0), 3, 1, 10, 1, 1, 0),
    (day(0), 5, 2, None, 1, 0, 1),
    (day(0), FIXED_CHAT_ID, 3, None, 1, 0, 0),
    (day(1), FIXED_CHAT_ID, 1, 14, 1, 0, 0),
    (day(1), 1, 2, 11, 1, 0, 1),
    (day(1), 3, 3, 10, 1, 0, 0),
    (day(2), 1, 1, 11, 1, 0, 0),
    (day(2), 3, 2, 10, 1, 0, 0),
    (day(2), FIXED_CHAT_ID, 3, None, 1, 0, 0),
]


@pytest.mark.parametrize("commands", ["stream", "log", "both"])
def test_digest_recipients_are_subscribers_as_of_send_time(spark, tmp_path, commands):
    folder = write_tables(tmp_path, bot_updates=UPDATES, **TABLES)
    result = subscription_service(
        spark, folder, fixed_chat=FIXED_CHAT_ID, commands=commands
    )
    assert_same_rows(result, EXPECTED)


def test_stream_and_log_commands_merge_into_shared_state(spark, tmp_path):
    folder = write_tables(tmp_path, bot_updates=UPDATES[3:], **TABLES)
    out = f"{tmp_path}/out"
    with stop_before_commit("recipients"):
        subscription_service(spark, folder, out, fixed_chat=FIXED_CHAT_ID)
    merge_subscribers(
        spark, write_tables(tmp_path / "log", bot_updates=UPDATES[:3]), out
    )
    result = subscription_service(spark, folder, out, fixed_chat=FIXED_CHAT_ID)
    assert_same_rows(result, EXPECTED)

    single_day_df = subscription_service(
        spark, folder, out, day=day(2), fixed_chat=None
    )
    assert_same_rows(single_day_df, EXPECTED[6:8])
    recipients_df = DailyTable(spark, f"{out}/recipients").read(result.schema.toDDL())
    assert_same_rows(recipients_df, EXPECTED[:8])
    messages_df = DailyTable(spark, f"{out}/digest_messages").read(
        "run_date date, n_listings int"
    )
    assert_same_rows(messages_df, [(day(0), 1), (day(1), 0), (day(2), 0)])


def test_out_of_order_duplicate_command_uses_earliest_receipt_time(spark, tmp_path):
    folder = write_tables(tmp_path, **TABLES)
    out = f"{tmp_path}/out"
    for batch_id, rows in enumerate([UPDATES[-1:], UPDATES[:-1]]):
        write_rows(
            tmp_path / "bot_updates.parquet" / f"{batch_id}.parquet",
            "bot_updates",
            rows,
        )
        bot_webhook_stream(spark, folder, out)
    result = subscription_service(
        spark, folder, out, fixed_chat=FIXED_CHAT_ID, commands="stored"
    )
    assert_same_rows(result, EXPECTED)
    assert_same_rows(
        Log(spark, f"{out}/outbox").read("update_id bigint"), zip(range(10, 16))
    )


@pytest.mark.parametrize(
    "options, subscribers, status",
    [
        ([], TABLES["subscribers"], 2),
        (["--day", str(day(2))], TABLES["subscribers"], 0),
        (["--day", str(day(9))], TABLES["subscribers"], 1),
        (["--fixed-chat", "none"], [], 1),
    ],
    ids=["failed digest", "failed notice of no news", "no lot", "no recipient"],
)
def test_exit_status(spark, tmp_path, options, subscribers, status):
    folder = write_tables(tmp_path, **(TABLES | {"subscribers": subscribers}))
    assert (
        main(["subscription_service", folder, "--commands", "stored", *options])
        == status
    )

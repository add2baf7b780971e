"""Tests for the follow-up status of listings that triggered an alert."""

from lotwise.jobs.alerts import alert_follow_up
from tests.support import assert_same_rows, day, flat, write_tables


def sends(*rows: tuple) -> list[dict]:
    return [
        dict(seq=seq, channel=channel, link=link, sent_on=day(offset))
        for seq, (channel, link, offset) in enumerate(rows)
    ]


def test_alerted_listings_are_evaluated_as_of_last_seen_date(spark, tmp_path):
    listings = [
        flat(link, 6e6, run_date=day(offset)) for link in "vwxyz" for offset in (0, 1)
    ] + [
        flat("gone", 3e6),
        flat("open", 4e6, run_date=day(-1)),
        flat("open", 0),
        flat("open", 3e6, run_date=day(1)),
        flat("unpriced", run_date=day(3)),
        flat("unpriced", run_date=day(4), precio=None),
    ]
    sent_links = sends(
        *(
            ("alert", link, 0)
            for link in ("gone", "open", "unpriced", "open ", "", None)
        ),
        ("alert", "open", 1),
        ("digest", "gone", -5),
        ("digest", "v", 0),
    )
    result = alert_follow_up(
        spark, write_tables(tmp_path, listings=listings, sent_links=sent_links)
    )
    assert_same_rows(
        result,
        [
            ("gone", day(0), 210_000_000, day(0), 210_000_000, "gone", 0.5, 78),
            ("open", day(0), 280_000_000, day(1), 210_000_000, "candidate", 0.5, 78),
            ("unpriced", day(0), None, day(4), None, "bad_price", None, None),
            ("open ", day(0), None, None, None, "never_listed", None, None),
        ],
    )


def test_status_is_never_listed_when_listings_are_empty(spark, tmp_path):
    input_dir = write_tables(tmp_path, listings=[], sent_links=sends(("alert", "a", 0)))
    expected = [("a", day(0), None, None, None, "never_listed", None, None)]
    assert_same_rows(alert_follow_up(spark, input_dir), expected)

"""Report tests on small synthetic tables with hand-computed results, covering ties and boundaries."""

from datetime import datetime

import pytest

from lotwise.jobs import ads, cleaning, digest, opportunities, statistics, valuation
from tests.support import DAY, assert_same_rows, day, flat, to_tuples, write_tables

MILLION = 1_000_000
CHAPINERO = dict(ubicacion="Chicó, Chapinero")
SUBA = dict(ubicacion="Niza, Suba")


@pytest.fixture(scope="module")
def lot(tmp_path_factory) -> str:
    """Write 50 m² flats in three markets with a median of 8 million. Unspecified criteria score 27.5."""
    listings = [
        flat("a", 4e6, 50, parqueaderos=2),  # score 88, margin 200 million
        flat("b", 4e6, 50),  # score 78
        flat("c", 4e6, 50, ubicacion="  CÉDRITOS ,Usaquen"),  # score 78
        flat(
            "d", 6e6, 50, ubicacion="Bella Suiza, Usaquén"
        ),  # score 73, margin 100 million
        flat(
            "e", 7e6, 50, parqueaderos=2, piso=5, ubicacion="Usaquén"
        ),  # score 60, margin 50 million
        flat("f", 7e6, 50, parqueaderos=2, ubicacion=", Usaquén"),  # score 59
        flat("g", 4e6, 50, ascensor="No"),
        flat(
            "h", 4e6, 50, parqueaderos=2, precio=500 * MILLION
        ),  # score 62, margin -100 million
        flat("i", 4e6, 50, parqueaderos=2, precio=500 * MILLION + 1),
        flat(
            "j", 4e6, 50, parqueaderos=1, **CHAPINERO
        ),  # score 84, exactly five comparables
        flat("k", 4e6, 50, **SUBA),
        flat("alone", 2e6, 250),
        flat("nowhere", ubicacion=None),
        flat("unpriced", precio=None),
        flat("small", area=24.9),
        flat("dear", 30 * MILLION + 1),
        *(flat(f"u{n}", 8e6, 50) for n in range(15)),
        *(flat(f"c{n}", 8e6, 50, **CHAPINERO) for n in range(5)),
        *(flat(f"s{n}", 8e6, 50, **SUBA) for n in range(5)),
    ]
    settings = [
        dict(setting_id=1),
        dict(setting_id=2, localities=" CHAPINERO ,, chapinero"),
        dict(
            setting_id=3,
            localities="Usaquén",
            max_price=300 * MILLION,
            min_discount=0.25,
            min_score=73,
        ),
        dict(setting_id=4, localities=""),
        dict(setting_id=5, localities="suba", min_score=0),
        dict(setting_id=6, localities="cedritos, usaquen, chapinero"),
    ]
    input_dir = tmp_path_factory.mktemp("lot")
    return write_tables(input_dir, listings=listings, analysis_settings=settings)


def make_price_history(
    link: str, prices: dict[int, int | None], **fields
) -> list[dict]:
    return [
        flat(link, run_date=day(n), precio=price, **fields)
        for n, price in prices.items()
    ]


def test_each_setting_has_its_own_market_thresholds_and_ranks(spark, lot):
    half_price = ("usaquen", 23, 0.5)
    metrics_by_link = dict(
        a=(*half_price, 88),
        b=(*half_price, 78),
        c=(*half_price, 78),
        h=(*half_price, 62),
    )
    metrics_by_link |= dict(d=("usaquen", 23, 0.25, 73), e=("usaquen", 23, 0.125, 60))
    metrics_by_link |= dict(j=("chapinero", 5, 0.5, 84))
    expected = [
        (setting_id, DAY, link, *metrics_by_link[link], rank)
        for setting_id, links in {1: "ajbcdhe", 2: "j", 3: "abcd", 6: "j"}.items()
        for rank, link in enumerate(links, 1)
    ]
    assert_same_rows(opportunities.opportunities_by_setting(spark, lot), expected)


def test_returns_top_five_opportunities_and_total_count_per_locality(spark, lot):
    assert_same_rows(
        opportunities.top_opportunities_by_locality(spark, lot),
        [
            (DAY, "usaquen", 1, "a", 1, 88, 0.5, 6),
            (DAY, "usaquen", 2, "b", 3, 78, 0.5, 6),
            (DAY, "usaquen", 3, "c", 4, 78, 0.5, 6),
            (DAY, "usaquen", 4, "d", 5, 73, 0.25, 6),
            (DAY, "usaquen", 5, "h", 6, 62, 0.5, 6),
            (DAY, "chapinero", 1, "j", 2, 84, 0.5, 1),
        ],
    )


def test_funnel_counts_each_listing_at_first_failed_rule(spark, lot):
    single_listing_stages = "no_locality bad_price bad_area bad_value over_budget few_comparables outside_target"
    counts = dict.fromkeys([*single_listing_stages.split(), "no_lift", "low_score"], 1)
    counts |= dict(small_discount=25, candidate=7)
    expected = [(DAY, stage, count, count / 41) for stage, count in counts.items()]
    assert_same_rows(opportunities.market_funnel(spark, lot), expected)


def test_sweep_price_and_score_thresholds_are_inclusive(spark, lot):
    results = {
        row[:3]: row[3:] for row in to_tuples(opportunities.threshold_sweep(spark, lot))
    }
    assert len(results) == 80
    assert (
        results[300 * MILLION, 20, 70]
        == results[400 * MILLION, 16, 50]
        == (5, 5, 1, 180 * MILLION)
    )
    assert results[500 * MILLION, 12, 60] == (7, 7, 1, pytest.approx(850 * MILLION / 7))
    assert results[700 * MILLION, 12, 50] == (
        9,
        9,
        1,
        pytest.approx((800 * MILLION - 1) / 9, rel=1e-12),
    )
    assert results[1000 * MILLION, 8, 80] == (2, 2, 1, 200 * MILLION)


def test_neighbourhood_ranking_normalises_spelling_and_breaks_ties_by_name(spark, lot):
    assert_same_rows(
        opportunities.neighbourhood_ranking(spark, lot),
        [
            ("usaquen", "cedritos", 22, 22, 4, 8e6, 1),
            ("usaquen", "bella suiza", 1, 1, 1, 6e6, 2),
            ("usaquen", "usaquen", 1, 1, 1, 7e6, 3),
            ("chapinero", "chico", 6, 6, 1, 8e6, 1),
            ("suba", "niza", 6, 6, 0, 8e6, 1),
        ],
    )


def test_comparables_are_ranked_by_area_difference_then_link(spark, tmp_path):
    areas = {
        "z": 100,
        "n": 99,
        "m": 101,
        "y": 110,
        "x": 70,
        "w": 130,
        "b": 69.9,
        "c": 130.1,
    }
    listings = [
        flat("a", 4e6, 100),
        *(flat(link, 8e6, area) for link, area in areas.items()),
    ]
    expected = [
        (DAY, "a", rank, link, float(areas[link]), 8 * MILLION * areas[link], 8e6)
        for rank, link in enumerate("zmnyw", 1)
    ]
    input_dir = write_tables(tmp_path, listings=listings)
    assert_same_rows(opportunities.comparable_evidence(spark, input_dir), expected)


def test_trailing_week_uses_latest_record_per_link(spark, tmp_path):
    rows = [
        ("a", 0, 4e6, 100),
        ("b", 1, 9e6, 100),
        ("b", 2, 6e6, 70),
        ("c", 6, 4e6, 100),
    ]
    rows.append(("c", 7, 3e6, 100))
    listings = [
        flat(link, value, area, run_date=day(n)) for link, n, value, area in rows
    ]
    assert_same_rows(
        valuation.trailing_comparables(
            spark, write_tables(tmp_path, listings=listings)
        ),
        [
            (day(0), "a", 0, None, None),
            (day(1), "b", 1, 4e6, -1.25),
            (day(2), "b", 0, None, None),
            (day(6), "c", 2, 5e6, 0.2),
            (day(7), "c", 1, 6e6, 0.5),
        ],
    )


def test_price_periods_span_gaps_and_restart_when_price_reverts(spark, tmp_path):
    listings = make_price_history("a", {0: 100, 1: None, 2: 0, 5: 100, 6: 90, 7: 100})
    listings += make_price_history("b", {0: None})
    assert_same_rows(
        ads.price_history(spark, write_tables(tmp_path, listings=listings)),
        [
            ("a", 1, 100, day(0), day(6), 2, None),
            ("a", 2, 90, day(6), day(7), 1, -10),
            ("a", 3, 100, day(7), None, 1, 10),
        ],
    )


def test_each_lot_is_compared_with_previous_available_lot(spark, tmp_path):
    listings = make_price_history("a", {0: None, 1: None, 4: 5}) + make_price_history(
        "b", {0: 7, 4: 7}
    )
    listings += make_price_history("a ", {1: 3})
    assert_same_rows(
        ads.lot_changes(spark, write_tables(tmp_path, listings=listings)),
        [
            (day(1), "a ", "new", None, 3),
            (day(1), "b", "removed", 7, None),
            (day(4), "a", "repriced", None, 5),
            (day(4), "a ", "removed", 3, None),
            (day(4), "b", "returned", None, 7),
        ],
    )


def test_ad_is_delisted_only_after_more_than_three_days_absent(spark, tmp_path):
    spans = {"a": (0,), "b": (4, 6), "c": (5, 7), "d": (0, 10)}
    listings = [
        flat(link, run_date=day(n)) for link, span in spans.items() for n in span
    ]
    listings += [flat("e"), flat("e", run_date=day(1), ubicacion=None)]
    assert_same_rows(
        ads.time_on_market(spark, write_tables(tmp_path, listings=listings)),
        [
            ("usaquen", 1, 4, 1, 0, 0.75),
            ("usaquen", 3, 3, 1, 1, 0.5),
            ("usaquen", 11, 1, 0, 1, 0.5),
            ("other", 2, 1, 1, 0, 0.0),
        ],
    )


def test_backtest_uses_seven_day_horizon_and_requires_fourteen_day_follow_up(
    spark, tmp_path
):
    price = 350 * MILLION
    listings = make_price_history("gone and cut", {0: price, 7: price - 1})
    listings += make_price_history("cut too late", {0: price, 3: 0, 8: price - 1})
    listings += make_price_history("gone", {0: price}) + make_price_history(
        "too recent", {1: price, 14: price}
    )
    listings += make_price_history("without comparables", {0: price}, **SUBA)
    assert_same_rows(
        ads.score_backtest(spark, write_tables(tmp_path, listings=listings)),
        [("usaquen", 20, 3, 2, 1, 2 / 3), ("suba", 0, 1, 1, 0, 1.0)],
    )


def test_summary_distinguishes_unknown_values_from_rollup_totals(spark, tmp_path):
    listings = [
        flat("a", 9e6, 100, estrato=6, run_date=day(-1)),
        flat("a", 4e6, 100, estrato=4, habitaciones=2),
        flat("b", 5e6, 100, estrato=4),
        flat("c", 8e6, 100, **SUBA),
    ]
    suba_stats = (1, 0, 8e6, 8e6, 8e6, 8e8)
    usaquen_stats = (2, 2, 4.25e6, 4.5e6, 4.75e6, 4.5e8)
    assert_same_rows(
        statistics.market_summary(spark, write_tables(tmp_path, listings=listings)),
        [
            (3, "usaquen", "4", "2", 1, 1, 4e6, 4e6, 4e6, 4e8),
            (3, "usaquen", "4", "unknown", 1, 1, 5e6, 5e6, 5e6, 5e8),
            (3, "suba", "unknown", "unknown", *suba_stats),
            (2, "usaquen", "4", "all", *usaquen_stats),
            (2, "suba", "unknown", "all", *suba_stats),
            (1, "usaquen", "all", "all", *usaquen_stats),
            (1, "suba", "all", "all", *suba_stats),
            (0, "all", "all", "all", 3, 2, 4.5e6, 5e6, 6.5e6, 5e8),
        ],
    )


def test_price_index_uses_only_matched_ads(spark, tmp_path):
    values = {0: dict(a=4e6, b=6e6), 6: dict(a=9e6, b=6e6, c=20e6), 7: dict(d=3e6)}
    listings = [
        flat(link, value, run_date=day(n))
        for n in values
        for link, value in values[n].items()
    ]
    assert_same_rows(
        statistics.locality_value_trend(
            spark, write_tables(tmp_path, listings=listings)
        ),
        [
            ("usaquen", day(0), 2, 5e6, 5e6, 0, 100.0),
            ("usaquen", day(6), 3, 9e6, 6e6, 2, 150.0),
            ("usaquen", day(7), 1, 3e6, 7.5e6, 0, 150.0),
        ],
    )


def make_raw_rows(*rows: tuple) -> list[dict]:
    return [
        dict(row_id=row_id, run_date=DAY, portal=portal, link=link, precio=price)
        for row_id, (portal, link, price) in enumerate(rows)
    ]


def test_field_quality_distinguishes_missing_from_unparseable(spark, tmp_path):
    prices = [None, "", " ", "a", "a", "Z", "Z", "$ 100.000", "250000"]
    input_dir = write_tables(
        tmp_path, raw_listings=make_raw_rows(*((1, None, text) for text in prices))
    )
    other_fields = (
        "administracion area habitaciones banos estrato parqueaderos piso".split()
    )
    assert_same_rows(
        cleaning.raw_field_quality(spark, input_dir),
        [(DAY, 1, "precio", 2, 2, 5, 1e5, 2.5e5, "Z")]
        + [(DAY, 1, field, 9, 0, 0, None, None, None) for field in other_fields],
    )


def test_conflicts_report_prices_dropped_by_deduplication(spark, tmp_path):
    rows = [
        (2, "a", "300000"),
        (1, "a", "consultar"),
        (1, "a", "$ 200.000"),
        (2, "a", "200000"),
    ]
    rows += [(1, "b", None), (1, "b", ""), (1, "b ", "100000")] + [
        (1, "", "100000")
    ] * 2
    input_dir = write_tables(tmp_path, raw_listings=make_raw_rows(*rows))
    assert_same_rows(
        cleaning.repeated_link_conflicts(spark, input_dir),
        [
            (DAY, "a", 4, 1, None, 2, 200_000, 300_000, True),
            (DAY, "b", 2, 4, None, 0, None, None, False),
        ],
    )


def test_days_without_attempts_do_not_reset_failure_streak(spark, tmp_path):
    attempts_by_chat = {
        1: [(0, 399), (1, 400), (3, None), (3, None), (9, 500)],
        2: [(0, 403), (1, 403), (2, 500), (2, 200), (3, 429)],
        3: [(0, None), (1, 403)],
    }
    send_log = [
        dict(
            chat_id=chat_id,
            run_date=day(n),
            http_status=status,
            attempted_at=datetime(2026, 3, 2),
        )
        for chat_id, attempts in attempts_by_chat.items()
        for n, status in attempts
    ]
    assert_same_rows(
        digest.unreachable_chats(spark, write_tables(tmp_path, send_log=send_log)),
        [
            (1, 4, 3, 3, 3, day(0), True),
            (2, 4, 3, 2, 1, day(2), False),
            (3, 2, 2, 2, 2, None, False),
        ],
    )

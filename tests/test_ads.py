"""Tests for listing master upserts and duplicate ad detection."""

import itertools
import random

import pytest

from lotwise.jobs.ads import (
    relisted_flats,
    same_flat_clusters,
    same_flat_pairs,
    upsert_listing_master,
)
from lotwise.jobs.opportunities import distinct_opportunities
from lotwise.plans.duplicates import HOT_CELL_THRESHOLD
from lotwise.statements import render_statement
from tests.brute_force import components, group_rows
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    flat,
    load,
    stop_before_commit,
    write_tables,
)


def test_master_upsert_handles_late_and_duplicate_lots_and_recovers_from_failure(
    spark, sample, tmp_path
):
    listings = load(sample, "listings")
    output_dir = f"{tmp_path}/out"
    march_dir = write_tables(
        tmp_path / "a", listings=[r for r in listings if r["run_date"].month == 3]
    )
    late_dir = write_tables(
        tmp_path / "b", listings=[r for r in listings if r["run_date"].day >= 16]
    )
    upsert_listing_master(spark, march_dir, output_dir)
    with stop_before_commit("listing_master"):
        upsert_listing_master(spark, late_dir, output_dir)
    expected = (
        connect_duckdb(sample).sql(render_statement("upsert_listing_master")).fetchall()
    )
    assert_same_rows(upsert_listing_master(spark, late_dir, output_dir), expected)

    with stop_before_commit("listing_master_merged"):
        upsert_listing_master(spark, march_dir, output_dir, rewrite_after=3)
    upsert_listing_master(spark, march_dir, output_dir, rewrite_after=3)
    master_df = upsert_listing_master(
        spark, late_dir, output_dir, increments=1, rewrite_after=3
    )
    assert_same_rows(master_df, expected)
    assert len({file.rpartition("/")[0] for file in master_df.inputFiles()}) == 2


def make_near_duplicate_ads(floor: int, area_price_pairs) -> list[dict]:
    """Build ads with unique links that otherwise differ only in area and price."""
    common_fields = dict(habitaciones=2, banos=1, piso=floor, administracion=0)
    return [
        flat(f"{floor}-{n:05d}", area_m2=area, precio=price, **common_fields)
        for n, (area, price) in enumerate(area_price_pairs)
    ]


@pytest.fixture(scope="module")
def near_copies(sample, tmp_path_factory) -> str:
    rng = random.Random(6)
    random_points = [
        (round(rng.uniform(60, 85), 1), rng.randint(300, 520) * 10**6)
        for _ in range(500)
    ]
    transitive_chain = [(50.0 + n, 5 * 10**8) for n in rng.sample(range(40), 40)]
    boundary_cases = itertools.product(
        [0.1, 1.1, 69.3, 70.3, 71.31], [5000, 5100, 5203, 2**63 - 1]
    )
    listings = (
        make_near_duplicate_ads(101, random_points)
        + make_near_duplicate_ads(102, transitive_chain)
        + make_near_duplicate_ads(103, boundary_cases)
    )
    listings += load(sample, "listings")
    return write_tables(tmp_path_factory.mktemp("copies"), listings=listings)


def test_pairs_and_clusters_match_brute_force(spark, near_copies):
    query = connect_duckdb(near_copies).sql
    pairs = query(render_statement("same_flat_pairs")).fetchall()
    assert_same_rows(same_flat_pairs(spark, near_copies), pairs)

    roots = components(pair[:2] for pair in pairs)
    prices = query(
        "SELECT link, last(precio ORDER BY run_date) FROM listings GROUP BY link"
    )
    latest_prices = prices.fetchall()
    expected = []
    for root, ads in group_rows(
        [(roots.get(ad[0], ad[0]), *ad) for ad in latest_prices], 0
    ).items():
        priced_ads = [(price, link) for _, link, price in ads if (price or 0) > 0]
        price, cheapest_link = min(priced_ads, default=(None, None))
        expected += [(link, root, len(ads), cheapest_link, price) for _, link, _ in ads]
    assert_same_rows(same_flat_clusters(spark, near_copies), expected)


def test_hot_cell_emits_each_pair_once(spark, tmp_path):
    n = HOT_CELL_THRESHOLD + 100
    input_dir = write_tables(
        tmp_path,
        listings=make_near_duplicate_ads(
            1, [(70.0, 10**8)] * (n - 1) + [(71.0, 10**8)]
        ),
    )
    pairs_df = same_flat_pairs(spark, input_dir).select("link_a", "link_b")
    assert pairs_df.count() == pairs_df.distinct().count() == n * (n - 1) // 2


def test_clustering_many_duplicates_does_not_materialize_all_pairs(spark, tmp_path):
    """These ads form over a billion matching pairs."""
    area_price_pairs = [(70 + n / 30_000, 10**8 + 50 * n) for n in range(60_000)]
    clusters_df = same_flat_clusters(
        spark,
        write_tables(tmp_path, listings=make_near_duplicate_ads(1, area_price_pairs)),
    )
    assert_same_rows(
        clusters_df.drop("link").distinct(), [("1-00000", 60_000, "1-00000", 10**8)]
    )


def test_relisting_requires_previous_ad_to_have_ended(spark, tmp_path):
    ads = make_near_duplicate_ads(
        1, [(70.0, 300_000_000), (70.5, 299_000_000), (70.0, 295_000_000)]
    )
    active_intervals = [(0, 2), (2, 4), (9, 10)]
    listings = [
        {**ad, "run_date": day(n)}
        for ad, interval in zip(ads, active_intervals)
        for n in interval
    ]
    assert_same_rows(
        relisted_flats(spark, write_tables(tmp_path, listings=listings)),
        [("1-00002", "1-00000", day(9), 295_000_000, "1-00001", day(4), 299_000_000)],
    )


def test_opportunities_are_deduplicated_by_flat(spark, tmp_path):
    duplicate_ads = make_near_duplicate_ads(
        1, [(70.0, 212_000_000), (70.0, 210_000_000)]
    )
    listings = [{**ad, "valor_m2": ad["precio"] / 70} for ad in duplicate_ads] + [
        flat("other", 4e6)
    ]
    listings += [flat(f"peer-{n}", 6e6) for n in range(7)]
    opportunities_df = distinct_opportunities(
        spark, write_tables(tmp_path, listings=listings)
    )
    expected = [(1, "1-00001", "1-00000", 2), (2, "other", "other", 1)]
    assert_same_rows(
        opportunities_df.select("rank_no", "link", "flat_link", "n_ads"), expected
    )


def test_flat_still_active_under_another_link_is_not_relisted(spark, tmp_path):
    ads = make_near_duplicate_ads(1, [(70.0, 300_000_000)] * 4)
    active_intervals = [(0, 10), (1, 2), (5, 6), (11, 12)]
    listings = [
        {**ad, "run_date": day(n)}
        for ad, interval in zip(ads, active_intervals)
        for n in interval
    ]
    relisted_df = relisted_flats(spark, write_tables(tmp_path, listings=listings))
    actual_df = relisted_df.select("link", "previous_link", "previous_last_seen")
    assert_same_rows(actual_df, [("1-00003", "1-00000", day(10))])

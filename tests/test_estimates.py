"""Tests that estimates meet their error bounds, even on inputs too large for an exact sketch."""

import random

import numpy as np

from lotwise.jobs import statistics
from lotwise.statements import render_statement
from tests.brute_force import group_rows, trimmed
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    flat,
    to_tuples,
    write_tables,
)


def test_trimmed_bounds(spark, sample):
    values = connect_duckdb(sample).sql(
        f"""SELECT run_date, localidad, list(valor_m2)
            FROM listings JOIN ({render_statement("infer_locality")}) USING (run_date, link)
            WHERE localidad IS NOT NULL AND valor_m2 > 0 AND isfinite(valor_m2) GROUP BY ALL"""
    )
    expected = [(*row[:2], *trimmed(row[2])) for row in values.fetchall()]
    assert_same_rows(statistics.trimmed_value_bounds(spark, sample), expected)


def test_comparable_medians_are_within_half_a_percent(spark, sample):
    reference_rows = (
        connect_duckdb(sample).sql(render_statement("comparable_medians")).fetchall()
    )
    exact_by_key = {row[:2]: row[3:5] for row in reference_rows}
    estimates = to_tuples(statistics.approx_comparable_medians(spark, sample))
    assert len(estimates) == len(exact_by_key)
    for run_date, link, count, estimate, _ in estimates:
        exact_count, exact_median = exact_by_key[run_date, link]
        assert count == exact_count
        assert abs(estimate / exact_median - 1) < 0.00502 if count else estimate is None


def test_quantile_rank_error_is_within_one_percent(spark, tmp_path):
    rng = random.Random(8)
    values_by_date = {
        day(offset): [
            rng.choice([5e6, rng.uniform(2e6, 9e6 + 1e6 * offset)]) for _ in range(size)
        ]
        for offset, size in ((0, 1), (1, 30_000), (5, 7), (9, 20_000))
    }
    listings = [
        flat(str(n), v, run_date=run_date)
        for run_date in values_by_date
        for n, v in enumerate(values_by_date[run_date])
    ]
    input_dir = write_tables(tmp_path, listings=listings)
    rows = to_tuples(statistics.approx_value_quantiles(spark, input_dir))
    assert len(rows) == 5 * len(values_by_date)
    for _, run_date, percentile, n_day, n_to_date, day_m2, to_date_m2 in rows:
        cumulative_values = np.concatenate(
            [
                values_by_date[value_date]
                for value_date in values_by_date
                if value_date <= run_date
            ]
        )
        daily_values = np.array(values_by_date[run_date])
        for values, n, estimate in (daily_values, n_day, day_m2), (
            cumulative_values,
            n_to_date,
            to_date_m2,
        ):
            assert n == len(values) and values.min() <= estimate <= values.max()
            assert (values < estimate).sum() <= (percentile + 1) / 100 * n + 1
            assert (values <= estimate).sum() >= (percentile - 1) / 100 * n - 1


def test_distinct_link_counts_are_within_two_percent_and_ignore_duplicates_and_order(
    spark, tmp_path
):
    link_ids_by_day = {
        0: range(3),
        1: range(70_000),
        7: range(50_000, 130_000),
        8: range(10),
    }
    raw_rows = [
        dict(run_date=day(n), portal=1, link=f"ad-{i}")
        for n in link_ids_by_day
        for i in link_ids_by_day[n]
    ]
    raw_rows += [dict(run_date=day(2), portal=2, link=link) for link in ("", None)]

    def estimate_distinct_links(rows: list[dict]) -> list[tuple]:
        input_dir = write_tables(tmp_path / str(len(rows)), raw_listings=rows)
        return sorted(to_tuples(statistics.approx_distinct_links(spark, input_dir)))

    baseline = estimate_distinct_links(raw_rows)
    with_duplicates = estimate_distinct_links(raw_rows[::-1] + raw_rows)
    assert [row[3:] for row in baseline] == [row[3:] for row in with_duplicates]
    assert [row[:3] for row in baseline] == [
        (1, day(n), len(link_ids_by_day[n])) for n in link_ids_by_day
    ]
    for n, row in zip(link_ids_by_day, baseline):
        for window_days, estimate in zip((1, 7, 99), row[3:]):
            exact_count = len(
                set().union(
                    *(
                        link_ids_by_day[m]
                        for m in link_ids_by_day
                        if 0 <= n - m < window_days
                    )
                )
            )
            assert abs(estimate - exact_count) <= 0.02 * exact_count


def test_history_summary_filters_all_sent_links_without_storing_them(
    spark, sample, tmp_path
):
    never_sent = connect_duckdb(sample).sql(
        """SELECT link, run_date, valor_m2 FROM listings
           ANTI JOIN (FROM sent_links WHERE channel = 'digest') USING (link)
           WHERE isfinite(valor_m2)"""
    )
    expected = {max(rows) for rows in group_rows(never_sent.fetchall(), 0).values()}
    actual = set(
        to_tuples(statistics.approx_unsent_listings(spark, sample, str(tmp_path)))
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    summary_df = spark.read.parquet(f"{tmp_path}/history_summary").drop("version")
    assert {dtype for _, dtype in summary_df.dtypes} == {"bigint"}

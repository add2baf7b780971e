"""Grouped jobs return the same rows whether or not their groups are split across tasks."""

from functools import partial

import pytest

from lotwise.cli import get_all_jobs
from lotwise.operators.groups import TASK_ROWS_SETTING
from lotwise.sources.schemas import SCHEMAS
from tests.support import JOBS_ON_GROUPS, assert_same_rows, day, load, write_tables

JOBS = get_all_jobs()
# Iterative fitting converges to slightly different weights depending on the partitioning.
MODEL_FITTING_JOBS = ("delisting_risk", "calibrate_score_weights")


def assert_split_as_whole(spark, folder: str, job: str) -> None:
    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_SETTING, "12")
    expected = JOBS[job](spark, folder).toArrow()
    assert len(expected)
    assert_same_rows(
        JOBS[job](small_task_session, folder),
        expected,
        1e-3 if job in MODEL_FITTING_JOBS else 1e-9,
    )


@pytest.fixture(scope="module")
def comparisons(spark, sample, tmp_path_factory, side_by_side):
    tables = {table: load(sample, table) for table in SCHEMAS}
    run_dates = set(map(day, (-14, -13, -8, 0, 1, 15)))
    for table in ("listings", "raw_listings", "crawls", "zone_pages"):
        tables[table] = [row for row in tables[table] if row["run_date"] in run_dates]
    folder = write_tables(tmp_path_factory.mktemp("days"), **tables)
    return side_by_side(
        test_split_as_whole, partial(assert_split_as_whole, spark, folder)
    )


@pytest.mark.parametrize("job", JOBS_ON_GROUPS)
def test_split_as_whole(comparisons, job):
    comparisons[job].result()

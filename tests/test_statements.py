"""Every job with a reference SQL query matches its rows, column names and types exactly."""

from functools import partial

import pytest

from lotwise.cli import get_all_jobs
from lotwise.statements import names, render_statement
from tests.support import assert_same_rows, connect_duckdb

JOBS = get_all_jobs()
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def assert_as_stated(spark, folder: str, name: str) -> None:
    result_df = JOBS[name](spark, folder)
    reference = connect_duckdb(folder).sql(render_statement(name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in reference.types
    ]
    assert result_df.dtypes == list(zip(reference.columns, expected_types))
    expected_rows = reference.fetchall()
    assert expected_rows
    assert_same_rows(result_df, expected_rows)


@pytest.fixture(scope="module")
def comparisons(spark, sample, side_by_side):
    return side_by_side(
        test_job_matches_its_statement, partial(assert_as_stated, spark, sample)
    )


@pytest.mark.parametrize("job", [name for name in names() if name in JOBS])
def test_job_matches_its_statement(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize("name", ["top_opportunities_by_locality", "digest_messages"])
def test_matches_sql_when_lots_exceed_task_row_limit(spark, sample, small_tasks, name):
    small_tasks(60)
    assert_as_stated(spark, sample, name)


@pytest.mark.parametrize("name", ["comparable_medians", "digest_messages"])
def test_matches_sql_with_arrow_large_var_types(spark, sample, name):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    assert_as_stated(session, sample, name)

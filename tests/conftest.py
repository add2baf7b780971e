from __future__ import annotations

import random
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lotwise.operators.groups import TASK_ROWS_SETTING
from lotwise.runtime import build_session
from lotwise.sources.schemas import SCHEMAS
from tests.support import load, sample_folder, write_tables

# Non-nullable columns by table. All other columns are nullable.
NON_NULL_COLUMNS = {
    "crawls": {"crawl_id", "run_date", "start_url", "started_at"},
    "result_pages": {"crawl_id", "fetch_id", "fetched_at", "page_no"},
    "detail_pages": {"crawl_id", "fetch_id", "fetched_at", "url"},
    "zone_pages": {"fetch_id", "fetched_at", "run_date", "url"},
    "raw_listings": {"portal", "row_id", "run_date", "scraped_at"},
    "listings": {"link", "run_date"},
    "analysis_settings": {"setting_id"},
    "sent_links": {"channel", "sent_on", "seq"},
    "subscribers": {"chat_id", "list_pos"},
    "send_log": {"attempt_id", "attempted_at", "chat_id", "message_no", "run_date"},
    "bot_updates": {"receipt_id", "received_at"},
    "state_files": {"file_id", "file_kind", "saved_at", "store_id"},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the session time zone. This one starts DST in March.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(tmp_path_factory) -> str:
    """Write the sample tables in random row order, with injected nulls and duplicate log rows."""
    rng, tables = random.Random(7), {}
    for table, columns in SCHEMAS.items():
        rows = load(sample_folder("sf0.01"), table)
        if table == "send_log":
            rows = list({row["attempt_id"]: row for row in rows}.values())
        for row in rows:
            for column in columns:
                if column not in NON_NULL_COLUMNS[table] and rng.random() < 0.01:
                    row[column] = None
        if table == "send_log":
            rows += rng.sample(rows, 200)
        tables[table] = rng.sample(rows, len(rows))
    return write_tables(tmp_path_factory.mktemp("sample"), **tables)


@pytest.fixture
def small_tasks(spark):
    """Yield a setter for the per-task row limit, used to force splitting of small groups."""
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"

    def set_row_limit(max_rows: int) -> None:
        spark.conf.set(TASK_ROWS_SETTING, str(max_rows))
        spark.conf.set(coalesce_setting, "false")

    yield set_row_limit
    spark.conf.unset(TASK_ROWS_SETTING)
    spark.conf.unset(coalesce_setting)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request, small_tasks) -> None:
    if request.param == "split groups":
        small_tasks(16)


@pytest.fixture(scope="session")
def side_by_side(request):
    """Run a test's selected ``job`` cases concurrently, since query planning dominates small jobs.

    The runner returns one future per job, from which each test case reads its own result.
    """

    def run_concurrently(test_func, check_job) -> dict[str, Future]:
        cases = (item for item in request.session.items if item.function is test_func)
        with ThreadPoolExecutor(max_workers=4) as pool:
            jobs = (case.callspec.params["job"] for case in cases)
            return {job: pool.submit(check_job, job) for job in jobs}

    return run_concurrently

"""Check physical plans for performance problems that would not show up on small inputs."""

import re
from contextvars import ContextVar
from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, spark_partition_id

from lotwise.cli import get_jobs_with_defaults
from lotwise.models.locality import apply_rules
from lotwise.operators.groups import (
    TASK_ROWS_SETTING,
    GroupSpec,
    join_evenly,
    join_lookup,
)
from lotwise.plans.lots import Lots
from lotwise.plans.opportunities import find_candidates_by_setting
from lotwise.runtime import literal_frame
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.tables import read_table
from tests.support import JOBS_ON_GROUPS, flat, recorded_writes, write_tables

JOBS = get_jobs_with_defaults()


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(job: str) -> str:
        JOBS[job](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_market_listings_pushes_down_filters_and_avoids_python_udfs(plan_of):
    plan = plan_of("market_listings")
    filters, schema = (
        re.search(f"{name}: (.*)", plan)[1] for name in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThan(precio,0)" in filters
        and "LessThanOrEqual(area_m2,250.0)" in filters
    )
    assert "title" in schema and "administracion" not in schema
    assert not any("Python" in node for node in nodes(plan))


def test_analysis_sends_no_free_text_to_python_and_avoids_pairwise_joins(plan_of):
    plan = plan_of("alert_blocks")
    [inputs] = re.findall(
        r"^\(\d+\) FlatMapGroupsInArrow\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    string_columns = {
        name for name, dtype in SCHEMAS["listings"].items() if dtype == "string"
    }
    assert string_columns & set(re.findall(r"(\w+)#", inputs)) == {"link"}
    assert all("link" in join_keys for join_keys in re.findall("Left keys.*", plan))


@pytest.mark.parametrize("job", ["digest_messages", "broadcast_digest", "daily_run"])
def test_digest_joins_send_history_once(spark, sample, job):
    with recorded_writes() as dfs:
        dfs.append(JOBS[job](spark, sample))
    plans = map(optimized_plan, dfs)
    first_send_pattern = (
        r"Aggregate \[link#\d+\], \[link#\d+, min\(sent_on.*\n.*\n.*= digest"
    )
    assert len(re.findall(first_send_pattern, "".join(plans))) == 1


def optimized_plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins and AQE skew join handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


def largest_partition_share(frame) -> float:
    sizes = [
        row["count"] for row in frame.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_many_settings_for_one_market_do_not_skew_partitions(
    without_broadcasts, tmp_path
):
    listings = [flat(str(n), 3e6 if n % 3 == 0 else 6e6) for n in range(1500)]
    settings = [dict(setting_id=n, min_score=n % 100) for n in range(2000)]
    folder = write_tables(tmp_path, listings=listings, analysis_settings=settings)
    candidates_df = find_candidates_by_setting(
        Lots.read(without_broadcasts, folder),
        read_table(without_broadcasts, folder, "analysis_settings"),
    )
    assert (
        candidates_df.count() == 500 * 79 * 20
        and largest_partition_share(candidates_df) < 0.4
    )


def test_locality_rule_join_salts_hot_keys(without_broadcasts):
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    clues_expr = "array('*', 'venta', concat('place:', id)) AS clues"
    listings_df = without_broadcasts.range(3000).selectExpr(
        "string(id) AS link", clues_expr
    )
    rules_df = literal_frame(
        without_broadcasts,
        [("*", "suba", 0.5), ("venta", "bosa", 0.4), ("place:7", "usme", 0.9)],
        "clue string, predicted_locality string, confidence double",
    )
    result = apply_rules(listings_df, rules_df)
    assert dict(result.groupBy("predicted_locality").count().collect()) == dict(
        suba=2999, usme=1
    )
    assert "_salt" in optimized_plan(result)
    exploded_df = listings_df.select("link", explode("clues").alias("clue"))
    assert (
        largest_partition_share(join_evenly(exploded_df, rules_df, ["clue"], ["link"]))
        < 0.3
    )


@pytest.mark.parametrize(
    "job", ["crawl_frontier", "detail_label_fields", "selector_drift"]
)
def test_each_page_is_parsed_once(plan_of, job):
    assert nodes(plan_of(job)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", ["bot_replies", "state_revision_changes"])
def test_filters_do_not_reparse_json(plan_of, job):
    assert not re.search(r"^Condition : .*from_json", plan_of(job), re.MULTILINE)


@pytest.mark.parametrize(
    "job", ["unsent_listings", "fee_benchmark", "digest_statistics"]
)
def test_windows_and_percentiles_do_not_buffer_entire_large_snapshot(
    plan_of, small_tasks, job
):
    small_tasks(100)
    plan = plan_of(job)
    assert all(
        "_range" in keys for keys in re.findall(r"windowspecdefinition\(([^(]*)", plan)
    )
    assert all(".low" in expr for expr in re.findall(r"percentile\(([^,]*)", plan))


@pytest.mark.parametrize(
    "n_keys, strategy", [(50, "BroadcastHashJoin"), (5000, "skew=true")]
)
def test_join_lookup_uses_broadcast_if_small_and_skew_join_otherwise(
    spark, capsys, n_keys, strategy
):
    session = spark.newSession()
    for name, value in {
        TASK_ROWS_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    df = session.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, 0, id % {n_keys}) AS key"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.toArrow()) == 300_000
    joined_df.explain()
    assert strategy in capsys.readouterr().out


@pytest.fixture(scope="module")
def rows_from_empty_tables(spark, tmp_path_factory, side_by_side):
    folder = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    current_job = ContextVar("running")
    original_bounded = GroupSpec.bounded

    def run_job(job: str) -> list:
        current_job.set(job)
        return JOBS[job](spark, folder).collect()

    def checked_bounded(*args) -> GroupSpec:
        assert current_job.get() in JOBS_ON_GROUPS
        return original_bounded(*args)

    with patch.object(GroupSpec, "bounded", checked_bounded):
        return side_by_side(test_empty_tables, run_job)


@pytest.mark.parametrize("job", sorted(JOBS))
def test_empty_tables(rows_from_empty_tables, job):
    parameter_row_counts = {"threshold_sweep": 80, "calibrate_score_weights": 19}
    assert len(rows_from_empty_tables[job].result()) == parameter_row_counts.get(job, 0)

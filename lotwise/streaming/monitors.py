"""Streaming jobs that monitor the crawler and the message sender."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    make_dt_interval,
    window,
)

from lotwise.plans import delivery, pages
from lotwise.sources.outputs import Log, resolve_output_folder
from lotwise.sources.tables import stream_table
from lotwise.streaming.runner import append_to_log, materialize_aggregate

# Maximum delay between discovering a link and fetching its detail page.
MAX_FETCH_DELAY_SECONDS = 30 * 60
HTTP_TOO_MANY_REQUESTS = 429
LINK_SCHEMA = (
    "crawl_id bigint, link string, fetch_id bigint, pos int, fetched_at timestamp_ntz"
)
MATCH_SCHEMA = "fetch_id bigint, pos int, link string, detail_fetch_id bigint, delay_seconds bigint"


def match_fetches(links: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Join each link to its detail pages fetched by the same crawl within the maximum delay.

    The join key includes a 30-minute time bucket, so a link that appears all day is compared only
    with fetches close in time.
    """
    time_bucket = expr(
        f"CAST(fetched_at - TIMESTAMP_NTZ '1970-01-01' AS BIGINT) div {MAX_FETCH_DELAY_SECONDS}"
    )
    bucketed_pages = detail_pages.select(
        "*", explode(array(time_bucket - 1, time_bucket)).alias("period")
    )
    delay = col("page.fetched_at") - col("seen.fetched_at")
    key_conditions = [
        col(f"seen.{k}") == col(f"page.{k}") for k in ("crawl_id", "link", "period")
    ]
    within_max_delay = delay.between(
        make_dt_interval(), make_dt_interval(secs=lit(MAX_FETCH_DELAY_SECONDS))
    )
    return (
        links.withColumn("period", time_bucket)
        .alias("seen")
        .join(bucketed_pages.alias("page"), [*key_conditions, within_max_delay])
        .select(
            "seen.fetch_id",
            "seen.pos",
            "seen.link",
            col("page.fetch_id").alias("detail_fetch_id"),
            delay.cast("bigint").alias("delay_seconds"),
        )
    )


def detail_fetch_match_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``link_matches``, which pairs each discovered link with its detail page, if any.

    A stream-stream outer join requires a watermark, which would drop late pages and delay unmatched
    links. Instead, each link is logged once without a page, and an inner join, which keeps both
    sides in the state store, logs each match once both sides have arrived. Result pages are parsed
    only once, into ``seen_links``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    link_log = Log(spark, f"{output_root}/seen_links")
    match_log = Log(spark, f"{output_root}/link_matches")
    result_pages = stream_table(
        spark, data_dir, "result_pages", files_per_batch, spread_by="fetch_id"
    )
    append_to_log(pages.explode_links(pages.with_links(result_pages)), link_log)

    links = link_log.stream(LINK_SCHEMA)
    detail_pages = stream_table(spark, data_dir, "detail_pages", files_per_batch)
    fetched_pages = detail_pages.filter(pages.was_fetched()).withColumnRenamed(
        "url", "link"
    )
    link_keys = links.select("fetch_id", "pos", "link")
    append_to_log(
        match_fetches(links, fetched_pages).unionByName(link_keys, True), match_log
    )

    rows = match_log.read(MATCH_SCHEMA)
    has_page = col("detail_fetch_id").isNotNull()
    unmatched = rows.filter(~has_page).join(
        rows.filter(has_page), link_keys.columns, "left_anti"
    )
    return rows.filter(has_page).unionByName(unmatched)


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    This reduces skew, as streaming ``dropDuplicates`` sends all duplicates of a key to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()


def send_failures_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count failed, throttled and timed-out sends per 15-minute window in ``send_figures``."""
    status = col("http_status")
    send_log = stream_table(spark, data_dir, "send_log", files_per_batch)
    attempts = send_log.select("attempt_id", "attempted_at", status)
    window_counts = (
        attempts.mapInArrow(_deduplicate_within_partition, attempts.schema)
        .dropDuplicates(["attempt_id"])
        .groupBy(window("attempted_at", "15 minutes")["start"].alias("window_start"))
        .agg(
            count("*").alias("n_attempts"),
            count_if(~delivery.send_succeeded()).alias("n_failed"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("n_throttled"),
            count_if(status.isNull()).alias("n_timeouts"),
        )
    )
    return materialize_aggregate(
        window_counts,
        f"{resolve_output_folder(spark, out_dir)}/send_figures",
        lambda df: df.withColumn("failure_share", col("n_failed") / col("n_attempts")),
    )

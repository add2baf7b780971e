"""Parse and diff the JSON state files holding small installations' subscribers and histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    lit,
    max_by,
    parse_json,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from lotwise.functions import json
from lotwise.operators.groups import GroupSpec, last_per_key
from lotwise.operators.ordering import with_previous
from lotwise.runtime import spread, with_pushdown_barrier

# LIST_KEYS maps file kinds stored as objects to their array's key; LIST_KINDS are top-level arrays.
LIST_KEYS = {"subscribers": "chat_ids", "sent_history": "links"}
LIST_KINDS = ("alert_history", "alert_pending")
RECORD_KIND = "alert_pending"
DOCUMENT_KEY = ("store_id", "file_kind")
REVISION_ORDER = ("saved_at", "file_id")


def parse_documents(state_files: DataFrame) -> DataFrame:
    """Parse each document, adding ``read_status`` and, when that is 'ok', its ``entries``."""
    kind = col("file_kind")
    document = col("document")

    def get_list_field(key: str) -> Column:
        value = coalesce(json.get_field(document, key), parse_json(lit("[]")))
        return when(json.as_object(document).isNotNull(), value)

    def parse_entry(item: Column) -> Column:
        link = json.as_string(json.get_field(item, "link"))
        return when(kind == RECORD_KIND, link).otherwise(json.as_identifier(item))

    items = coalesce(
        *(when(kind == name, get_list_field(key)) for name, key in LIST_KEYS.items()),
        when(kind.isin(*LIST_KINDS), document),
    )
    entries = F.filter(
        transform(json.as_list(items), parse_entry), lambda text: text != ""
    )
    status = (
        when(col("json_text").isNull(), "missing")
        .when(col("entries").isNull(), "malformed")
        .otherwise("ok")
    )
    content = json.parse_document(state_files.sparkSession, col("json_text"))
    parsed = spread(state_files, "file_id").withColumn("document", content)
    with_entries = with_pushdown_barrier(parsed, "entries", entries)
    return with_entries.withColumn("read_status", status).drop("document")


def explode_entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry, numbered from 1. A document with none gets one row numbered 0."""
    exploded = documents.select(
        "*", posexplode_outer("entries").alias("index", "entry")
    )
    entry_no = zeroifnull(col("index") + 1).alias("entry_no")
    return exploded.select(
        "file_id", entry_no, "store_id", "file_kind", "read_status", "entry"
    )


def get_current_entries(state_files: DataFrame) -> DataFrame:
    """Return the entries of each document's latest valid revision, numbered from 1."""
    valid_documents = parse_documents(state_files).filter(col("read_status") == "ok")
    revisions = valid_documents.select(*DOCUMENT_KEY, *REVISION_ORDER, "entries")
    latest = last_per_key(revisions, DOCUMENT_KEY, REVISION_ORDER)
    entries = latest.select("*", posexplode("entries").alias("entry_no", "entry"))
    return entries.withColumn("entry_no", col("entry_no") + 1).drop("entries")


def pivot_latest_by_store(documents: DataFrame) -> DataFrame:
    """Pivot the latest valid entries into one row per ``store_id`` and one column per file kind.

    Each array comes from a single input row, and partial aggregation keeps only the latest
    revisions before the shuffle, so this scales to any number of revisions per store.
    """

    def get_latest_entries(kind: str) -> Column:
        revision = when(col("file_kind") == kind, struct(*REVISION_ORDER))
        return coalesce(max_by("entries", revision), array()).alias(kind)

    valid_documents = documents.filter(col("read_status") == "ok")
    return valid_documents.groupBy("store_id").agg(
        *map(get_latest_entries, (*LIST_KEYS, *LIST_KINDS))
    )


def commit_pending_alerts(stores: DataFrame, history_size: int) -> DataFrame:
    """Return the entries from :func:`pivot_latest_by_store` with pending alerts marked as sent.

    Subscribers and digest links are deduplicated; the alert history keeps its duplicates. Pending
    links missing from it are appended and flagged ``confirmed``, and it is then truncated to its
    last ``history_size`` entries.
    """
    lists = {kind: array_distinct(kind) for kind in LIST_KEYS}
    lists["alert_history"] = concat(
        "alert_history", array_except(RECORD_KIND, "alert_history")
    )
    per_kind = (
        struct(
            lit(kind).alias("file_kind"),
            size(kind).alias("n_saved"),
            entries.alias("kept"),
        )
        for kind, entries in lists.items()
    )
    excess = when(col("file_kind") == "alert_history", size("kept") - history_size)
    index = col("index")
    n_dropped = col("n_dropped")
    return (
        stores.select("store_id", inline(array(*per_kind)))
        .withColumn("n_dropped", greatest(excess, lit(0)))
        .select("*", posexplode("kept").alias("index", "entry"))
        .filter(index >= n_dropped)
        .select(
            *DOCUMENT_KEY,
            (index - n_dropped + 1).alias("pos"),
            "entry",
            (index >= col("n_saved")).alias("confirmed"),
        )
    )


def _pair_consecutive_revisions(state_files: DataFrame) -> DataFrame:
    """Pair each valid revision with the previous one, omitting first revisions and pending alerts."""
    persistent_files = state_files.filter(col("file_kind") != RECORD_KIND)
    group_spec = GroupSpec.measure(persistent_files, *DOCUMENT_KEY)
    valid_revisions = (
        parse_documents(persistent_files)
        .filter(col("read_status") == "ok")
        .select(
            *group_spec.keys,
            *REVISION_ORDER,
            array_distinct("entries").alias("entries"),
        )
    )
    paired = with_previous(
        *group_spec.settle(valid_revisions), REVISION_ORDER, "file_id", "entries"
    )
    is_wipe = (size("previous_entries") >= 2) & ~arrays_overlap(
        "previous_entries", "entries"
    )
    return paired.filter(col("previous_file_id").isNotNull()).withColumn(
        "wiped", is_wipe
    )


def diff_revisions(state_files: DataFrame) -> DataFrame:
    """Count entries added and removed per revision. Removing all of two or more sets ``wiped``."""
    arrays_by_metric = {
        "n_before": col("previous_entries"),
        "n_added": array_except("entries", "previous_entries"),
        "n_removed": array_except("previous_entries", "entries"),
    }
    counts = (
        size(entries).cast("bigint").alias(name)
        for name, entries in arrays_by_metric.items()
    )
    revisions = _pair_consecutive_revisions(state_files)
    return revisions.select(
        "file_id", *DOCUMENT_KEY, "previous_file_id", *counts, "wiped"
    )


def find_lost_entries(state_files: DataFrame) -> DataFrame:
    """Find entries that were wiped and never restored, with the revision that removed them."""
    key = [*DOCUMENT_KEY, "entry"]
    combined_entries = when(col("wiped"), concat("previous_entries", "entries"))
    occurrences = _pair_consecutive_revisions(state_files).select(
        *DOCUMENT_KEY,
        *REVISION_ORDER,
        when(col("wiped"), size("previous_entries")).otherwise(0).alias("n_lost"),
        posexplode(combined_entries.otherwise(col("entries"))).alias("index", "entry"),
    )
    lost_entries = last_per_key(occurrences, key, REVISION_ORDER).filter(
        col("index") < col("n_lost")
    )
    return lost_entries.select(*key, "file_id", "saved_at")

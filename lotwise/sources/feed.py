"""Change data feed for built lots, recording every row a build inserts, replaces or removes.

A daily lot is rebuilt whenever more data is scraped for it. Each job that builds lots appends the
changed rows to ``lot_feed`` as one numbered *revision*. Streams read the feed instead of the lots,
so each stream receives a late-arriving row once and never reprocesses an unchanged row.
Each change includes its pre-image, so consumers can retract the old row without a lookup.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from lotwise.operators.groups import last_per_key
from lotwise.sources.outputs import DailyLog
from lotwise.sources.schemas import LOT_KEY, SCHEMAS, to_ddl

INSERTED = "inserted"
REPLACED = "replaced"
REMOVED = "removed"
LISTING_VALUE_COLUMNS = {
    name: dtype for name, dtype in SCHEMAS["listings"].items() if name not in LOT_KEY
}
# Value columns are null for removals, and ``previous`` is null for inserts. For each key, the
# change with the highest revision is current.
CHANGE_COLUMNS = {
    **SCHEMAS["listings"],
    "change": "string",
    "revision": "int",
    "previous": f"struct<{to_ddl(LISTING_VALUE_COLUMNS)}>",
}
# Maximum number of keys in a scan's IN filter. Above this, the join reads full date partitions.
MAX_FILTER_KEYS = 500


class LotFeed:
    """A snapshot of an output directory's change feed, plus any writes made by this instance."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.log = DailyLog(spark, f"{out_dir}/lot_feed").held()

    def exists(self) -> bool:
        return bool(self.log.versions())

    @property
    def days(self) -> list[date]:
        """The days that have been built, including empty ones."""
        return sorted(self.log.history())

    @property
    def revision(self) -> int:
        """The latest revision, which :meth:`current` reflects."""
        return self.log.next_version() - 1

    @property
    def has_upserts(self) -> bool:
        """Whether the feed has row-level upserts, which full-build snapshots do not include."""
        return bool(self.log.labels())

    def publish(self, lots: DataFrame, days: Iterable[date]) -> None:
        """Append the diff between ``lots`` and the feed's current rows for the given days.

        Diffing against the feed itself makes this idempotent: republishing adds no rows, and a
        build that follows an interrupted one emits the changes of both.
        """
        days = set(days)
        if days.isdisjoint(self.days):
            self._append(_as_inserts(lots), days)
        else:
            self._append(_diff_listings(lots, self.current(days), "full"), days)

    def upsert(
        self,
        df: DataFrame,
        days: Iterable[date],
        label: str,
        max_keys: int = MAX_FILTER_KEYS,
    ) -> None:
        """Upsert rows for the given days, at most once per ``label``.

        Rows flagged ``is_new`` have keys that were never upserted and are appended without a
        lookup. The rest are diffed against the current rows, as are all rows for any day that has
        also been published in full.
        """
        days, labels = set(days), self.log.labels()
        history = {
            day: versions for day, versions in self.log.history().items() if day in days
        }
        published_days = [
            day for day, versions in history.items() if versions.keys() - labels
        ]
        is_insert = col("is_new") & ~col("run_date").isin(published_days)
        changes = _as_inserts(df.filter(is_insert) if history else df)
        if history:
            updates_df = df.filter(~is_insert)
            existing_df = self._rows_with(
                updates_df.select(*LOT_KEY), history, max_keys
            )
            changes = changes.unionByName(
                _diff_listings(updates_df, existing_df, "left")
            )
        self._append(changes, days, label, order=["link"])

    def current(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return current lots for ``days`` (default: all). Only revised days need a merge."""
        history = self.log.history()
        selected_days = history.keys() if days is None else history.keys() & set(days)
        revised_days = {day for day in selected_days if len(history[day]) > 1}
        df = self.changes(selected_days - revised_days).select(*SCHEMAS["listings"])
        if revised_days:
            df = df.unionByName(_get_current_listings(self.changes(revised_days)))
        return df

    def changes(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return all change records, optionally limited to ``days``."""
        return self.log.read(to_ddl(CHANGE_COLUMNS), days)

    def stream(
        self, files_per_batch: int | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Stream :meth:`changes`. Excluded days are picked up by a later run that includes them."""
        return self.log.stream(to_ddl(CHANGE_COLUMNS), files_per_batch, days)

    def _append(
        self,
        changes: DataFrame,
        days: set[date],
        label: str = "",
        order: Iterable[str] = (),
    ) -> None:
        df = changes.withColumn("revision", lit(self.log.next_version()))
        self.log.write(
            df.select(*CHANGE_COLUMNS), days - set(self.days), order, label=label
        )

    def _rows_with(
        self, keys: DataFrame, days: Iterable[date], max_keys: int
    ) -> DataFrame:
        """Look up current rows by key. Upserts are sorted by link, which enables page skipping."""
        key_rows = keys.take(max_keys + 1)
        if len(key_rows) <= max_keys:
            link_filter = col("link").isin([key.link for key in key_rows])
            changes = self.changes({key.run_date for key in key_rows}).filter(
                link_filter
            )
        else:
            changes = self.changes(days)
        return _get_current_listings(changes.join(keys, list(LOT_KEY), "left_semi"))


def get_post_images(changes: DataFrame) -> DataFrame:
    """Return the new values of inserted and replaced listings."""
    return changes.filter(col("change") != REMOVED).select(*SCHEMAS["listings"])


def get_pre_images(changes: DataFrame) -> DataFrame:
    """Return the previous values of replaced and removed listings."""
    pre_images = changes.filter(col("change") != INSERTED).select(
        *LOT_KEY, "previous.*"
    )
    return pre_images.select(*SCHEMAS["listings"])


def _get_current_listings(changes: DataFrame) -> DataFrame:
    return get_post_images(
        last_per_key(changes.drop("previous"), LOT_KEY, ["revision"])
    )


def _as_inserts(df: DataFrame) -> DataFrame:
    previous = lit(None).cast(CHANGE_COLUMNS["previous"]).alias("previous")
    return df.select(*SCHEMAS["listings"], lit(INSERTED).alias("change"), previous)


def _diff_listings(new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
    new, old = col("new"), col("old")
    change_type = (
        when(old.isNull(), INSERTED).when(new.isNull(), REMOVED).otherwise(REPLACED)
    )
    values = struct(*LISTING_VALUE_COLUMNS)
    return (
        new_df.select(*LOT_KEY, values.alias("new"))
        .join(old_df.select(*LOT_KEY, values.alias("old")), list(LOT_KEY), how)
        .filter(~new.eqNullSafe(old))
        .select(*LOT_KEY, "new.*", change_type.alias("change"), old.alias("previous"))
    )

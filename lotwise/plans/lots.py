"""Daily batches (lots) of typed listings and their row count statistics."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import lit, unix_date

from lotwise.operators.groups import GroupSpec, hash_prefixed_keys
from lotwise.runtime import literal_frame
from lotwise.sources.tables import read_table

WEEK_DAYS = 7


class Lots:
    """Listings with one row per ``run_date`` and ``link``.

    Daily row counts are computed lazily, by scanning only the date column, and then cached. They
    give an upper bound on the size of any downstream group within a day, a week or the whole table.
    ``covered_days`` lists dates to include even if they have no rows.
    """

    def __init__(self, rows: DataFrame, covered_days: Iterable[date] = ()):
        self.rows = rows
        self.spark = rows.sparkSession
        self._covered = dict.fromkeys(covered_days, 0)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lots:
        return cls(read_table(spark, data_dir, "listings"))

    def subset(self, rows: DataFrame) -> Lots:
        """Wrap a subset of these rows, with any schema, reusing the known dates and size bounds."""
        subset_lots = Lots(rows)
        subset_lots.sizes = self.sizes
        return subset_lots

    @cached_property
    def sizes(self) -> dict[date, int]:
        return dict(sorted({**self._covered, **count_rows_by_day(self.rows)}.items()))

    @property
    def days(self) -> list[date]:
        return list(self.sizes)

    @property
    def first_day(self) -> Column:
        return lit(min(self.days, default=None)).cast("date")

    @property
    def last_day(self) -> Column:
        return lit(max(self.days, default=None)).cast("date")

    def calendar(self) -> DataFrame:
        """Return one row per ``run_date``."""
        return literal_frame(self.spark, zip(self.days), "run_date date")

    def by_day(self, *keys: str) -> GroupSpec:
        """Define groups by ``run_date`` and ``keys`` that contain each of a day's rows at most once."""
        return self._groups(("run_date", *keys), 1)

    def by_week(self, *keys: str) -> GroupSpec:
        """Define groups that span up to seven days and contain each row at most once."""
        return self._groups(keys, WEEK_DAYS)

    def across_days(self, *keys: str) -> GroupSpec:
        """Define groups that may span all days and contain each row at most once."""
        return self._groups(keys, len(self.sizes))

    def _groups(self, keys: tuple[str, ...], n_days: int) -> GroupSpec:
        largest_counts = sorted(self.sizes.values(), reverse=True)[:n_days]
        return GroupSpec.bounded(self.spark, keys, sum(largest_counts))


def count_rows_by_day(df: DataFrame, date_col: str = "run_date") -> dict[date, int]:
    """Count rows per day, in date order. Only one row per date is collected to the driver."""
    return dict(sorted(df.groupBy(date_col).count().collect()))


def link_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window per link. With at most one row a day, no link is a hot key."""
    return Window.partitionBy(*hash_prefixed_keys("link", *keys)).orderBy("run_date")


def day_range_window(start: int, end: int, *keys: str) -> WindowSpec:
    """Return a range window between calendar-day offsets, for tables with a row per day and key."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("run_date"))
        .rangeBetween(start, end)
    )

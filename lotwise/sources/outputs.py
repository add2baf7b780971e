"""Versioned outputs with atomic commits, so that readers never see a partial write.

Every write goes to a new ``version=...`` directory and is committed by adding a marker file.
Readers use the latest committed version, so an interrupted job leaves the previous version current,
and a job can read a table while writing its next version. Nothing is deleted: the storage owner is
responsible for expiring the directories listed by ``superseded``.

A write can specify a version number, or a label when several jobs take turns writing to one output.
Such writes are idempotent, so a stream can replay a batch and an interrupted job can be rerun
without duplicating rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.runtime import empty_frame, new_folder
from lotwise.sources.files import FORMAT_OPTIONS, Location, stream_options

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new path in the shared directory."""
    if not out_dir:
        out_dir = new_folder(spark, "output")
        log.info("No out_dir was given, so any outputs go to %s", out_dir)
    return out_dir.rstrip("/")


@dataclass(frozen=True)
class _VersionedFolder:
    """A directory of numbered versions in one file format."""

    spark: SparkSession
    path: str
    form: str = "parquet"
    _remembered: dict[int, str] | None = field(
        default=None, kw_only=True, compare=False
    )

    def held(self) -> Self:
        """Return a copy that caches its version listing, for a sole writer such as a stream."""
        return replace(self, _remembered=self._list())

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number, oldest first."""
        paths = self._list() if self._remembered is None else self._remembered
        return {n: paths[n] for n in sorted(paths) if before is None or n < before}

    def _list(self) -> dict[int, str]:
        root = Location(self.spark, self.path)
        return {
            int(name.removeprefix("version=").split("-")[0]): f"{self.path}/{name}"
            for name in root.names()
            if root.has(f"{name}/{COMMIT_MARKER}")
        }

    def labels(self) -> dict[int, str]:
        """Return the label of each committed version that has one."""
        name_parts = {
            n: path.rpartition("/")[2].split("-", 2)
            for n, path in self.versions().items()
        }
        return {n: parts[2] for n, parts in name_parts.items() if len(parts) > 2}

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _stream(
        self,
        schema: str,
        files_per_batch: int | None,
        **partition_filters: Iterable[str],
    ) -> DataFrame:
        """Stream committed rows. ``partition_filters`` maps partition columns to values to read."""
        versions = (
            path.rpartition("/version=")[2] for path in self.versions().values()
        )
        partitions = {"version": versions, **partition_filters}
        globs = (
            f"{name}={{{','.join(values) or 'none'}}}"
            for name, values in partitions.items()
        )
        # Spark moves discovered partition columns to the end of the schema. A run may discover none
        # yet replay a batch that has them, so always declare them last.
        struct = StructType.fromDDL(f"{schema}, version string")
        col_order = [
            *(name for name in struct.names if name not in partitions),
            *partitions,
        ]
        options = {**FORMAT_OPTIONS[self.form], **stream_options(files_per_batch)}
        reader = self.spark.readStream.schema(
            StructType([struct[name] for name in col_order])
        )
        reader = reader.format(self.form).options(basePath=self.path, **options)
        df = reader.load("/".join([self.path, *globs]))
        return df.select(struct.names[:-1])

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        partition_by: Iterable[str] = (),
        partition_dirs: Iterable[str] = (),
        label: str = "",
    ) -> str:
        versions = self._list() if self._remembered is None else self._remembered
        suffix = label and f"-{label}"
        if version is None:
            label_matches = (
                n for n, path in versions.items() if label and path.endswith(suffix)
            )
            version = next(label_matches, max(versions, default=-1) + 1)
        if version not in versions:
            path = f"{self.path}/version={version:08d}-{uuid.uuid4().hex[:12]}{suffix}"
            self._save(df, path, partition_by)
            version_dir = Location(self.spark, path)
            placeholder = "empty.txt" if self.form == "text" else "_EMPTY"
            for name in partition_dirs:
                if not version_dir.has(name):
                    version_dir.touch(f"{name}/{placeholder}")
            version_dir.touch(COMMIT_MARKER)
            versions[version] = path
        return versions[version]

    def _save(self, df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
        writer = df.write.format(self.form).options(**FORMAT_OPTIONS[self.form])
        writer.partitionBy(*partition_by).save(path)

    def _load(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.format(self.form).schema(schema)
        df = reader.options(basePath=self.path, **FORMAT_OPTIONS[self.form]).load(paths)
        return df.select(StructType.fromDDL(schema).names)


class Table(_VersionedFolder):
    """An output that is fully replaced by each write."""

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Iterable[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read back the written rows."""
        return self._load([self._write(df, version, partition_by)], df.schema.toDDL())

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Read the latest version, or the last prior to ``before``. A missing table is empty."""
        return self._load(list(self.versions(before).values())[-1:], schema)

    def superseded(self) -> list[str]:
        """Return the version directories that contain no current rows."""
        return list(self.versions().values())[:-1]


class Log(_VersionedFolder):
    """An append-only output with one version per batch."""

    def append(
        self, df: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Append a batch of rows."""
        self._write(df, version, label=label)

    def read(self, schema: str, since: int = 0) -> DataFrame:
        """Read all batches from version ``since`` onward. A missing log is empty."""
        return self._load(
            [path for n, path in self.versions().items() if n >= since], schema
        )

    def stream(self, schema: str) -> DataFrame:
        """Stream all batches committed so far."""
        return self._stream(schema, None)


@dataclass(frozen=True)
class DailyTable(_VersionedFolder):
    """A date-partitioned output in which each run overwrites only the partitions it covers."""

    day_column: str = "run_date"
    # Committed versions are immutable, so their partition listings are cached.
    _days: dict[str, list[date]] = field(
        default_factory=dict, kw_only=True, compare=False
    )

    def write(
        self,
        df: DataFrame,
        days: Iterable[date] = (),
        order: Iterable[str] = (),
        version: int | None = None,
        label: str = "",
    ) -> str:
        """Overwrite the date partitions present in ``df`` and return the new version's path.

        Any of ``days`` with no rows become empty partitions instead of keeping stale data.
        ``order`` sorts the rows within each file.
        """
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = df.hint("rebalance", self.day_column)
        sorted_df = rebalanced_df.sortWithinPartitions(self.day_column, *order)
        partition_dirs = [f"{self.day_column}={day}" for day in days]
        return self._write(sorted_df, version, [self.day_column], partition_dirs, label)

    def replace(
        self, df: DataFrame, days: Iterable[date] = (), order: Iterable[str] = ()
    ) -> DataFrame:
        """Like :meth:`write`, but read back the written rows."""
        return self._load([self.write(df, days, order)], df.schema.toDDL())

    def folders(self) -> dict[date, str]:
        """Return the current partition path for each day."""
        return {day: paths[max(paths)] for day, paths in self.history().items()}

    def history(self) -> dict[date, dict[int, str]]:
        """Return each day's partition paths, keyed by version number."""
        paths_by_day: dict[date, dict[int, str]] = {}
        for version, path in self.versions().items():
            for day in self._days_in(path):
                paths_by_day.setdefault(day, {})[
                    version
                ] = f"{path}/{self.day_column}={day}"
        return paths_by_day

    def latest_days(self) -> list[date]:
        """Return the days covered by the latest write, including empty partitions."""
        return [
            day
            for path in list(self.versions().values())[-1:]
            for day in self._days_in(path)
        ]

    def _days_in(self, version: str) -> list[date]:
        if version not in self._days:
            prefix = f"{self.day_column}="
            names = Location(self.spark, version).names()
            days = (
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            )
            self._days[version] = list(map(date.fromisoformat, days))
        return self._days[version]

    def read(self, schema: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``days``. A missing table is empty."""
        paths = self.folders()
        selected_days = paths.keys() if days is None else paths.keys() & set(days)
        return self._load([paths[day] for day in sorted(selected_days)], schema)

    def superseded(self) -> list[str]:
        """Return the version directories that contain no current rows."""
        active_paths = {path.rsplit("/", 1)[0] for path in self.folders().values()}
        return [
            path
            for path in list(self.versions().values())[:-1]
            if path not in active_paths
        ]


class DailyLog(DailyTable):
    """A date-partitioned output in which writes append to partitions instead of overwriting."""

    def read(self, schema: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read all versions, optionally limited to ``days``. A missing log is empty."""
        history = self.history()
        selected_days = history.keys() if days is None else history.keys() & set(days)
        return self._load(
            [path for day in selected_days for path in history[day].values()], schema
        )

    def stream(
        self,
        schema: str,
        files_per_batch: int | None = None,
        days: Iterable[date] | None = None,
    ) -> DataFrame:
        """Stream all versions committed so far, optionally limited to ``days``."""
        day_patterns = ["*"] if days is None else map(str, days)
        return self._stream(schema, files_per_batch, **{self.day_column: day_patterns})

    def superseded(self) -> list[str]:
        return []

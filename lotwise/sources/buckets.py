"""History tables bucketed by link, so that link lookups never shuffle the history.

A history grows without bound, unlike a daily lot. A bucketed table is already partitioned by link
when read, so aggregations need no exchange and joins shuffle only the incoming rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from lotwise.runtime import empty_frame
from lotwise.sources.files import Location
from lotwise.sources.outputs import Log

# Number of appends to the send history before it is compacted into one version.
COMPACTION_THRESHOLD = 30

_BUCKETS_MARKER = "_BUCKETS-"
_WHOLE = "whole"
_CHECKSUM = "decimal(30,0)"
SEND_SCHEMA = (
    f"channel string, link string, sent_on date, last_seq bigint, checksum {_CHECKSUM}"
)


@dataclass(frozen=True, kw_only=True)
class LinkLog(Log):
    """A log with the given ``schema``, stored as a link-bucketed table with a partition per batch.

    Spark reads bucketing metadata only from the catalog, so the directory is registered as an
    external table. The bucket count is the shuffle partition count of the session that created it.
    """

    schema: str

    @cached_property
    def n_buckets(self) -> int:
        root = Location(self.spark, self.path)
        for name in root.names():
            if name.startswith(_BUCKETS_MARKER):
                return int(name.removeprefix(_BUCKETS_MARKER))
        count = self.spark.conf.get("spark.sql.shuffle.partitions")
        root.touch(f"{_BUCKETS_MARKER}{count}/{uuid.uuid4().hex}")
        return int(count)

    @cached_property
    def _table(self) -> str:
        uri = Location(self.spark, self.path).uri()
        name = (
            "lotwise_"
            + hashlib.sha256(f"{uri} {self.n_buckets}".encode()).hexdigest()[:24]
        )
        escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}, version string) USING parquet "
            f"PARTITIONED BY (version) CLUSTERED BY (link) INTO {self.n_buckets} BUCKETS "
            f"LOCATION '{escaped_uri}'"
        )
        return name

    def _save(self, df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
        """Write each batch as its own table, so that writers never share a staging directory."""
        name = f"lotwise_{uuid.uuid4().hex}"
        fields = StructType.fromDDL(self.schema)
        typed_df = df.select([col(field.name).cast(field.dataType) for field in fields])
        writer = typed_df.repartition(self.n_buckets, "link").write.bucketBy(
            self.n_buckets, "link"
        )
        writer.saveAsTable(name, "parquet", path=Location(self.spark, path).uri())
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {name}")

    def _load(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        versions = [path.rpartition("/version=")[2] for path in paths]
        partitions = " ".join(
            f"PARTITION (version = '{version}')" for version in versions
        )
        self.spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partitions}")
        df = self.spark.table(self._table).filter(col("version").isin(versions))
        return df.select(StructType.fromDDL(schema).names)


class SendHistory:
    """The ``send_history`` output, which records the first send date per channel and link.

    Each append writes one file per bucket. To limit the number of files a join opens, the history
    is periodically compacted into one version aggregated by link. Readers start from that version.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.log = LinkLog(spark, f"{out_dir}/send_history", schema=SEND_SCHEMA)

    def catch_up(
        self, sent_links: DataFrame, compact_after: int = COMPACTION_THRESHOLD
    ) -> DataFrame:
        """Incrementally load ``sent_links`` and return the history to use in its place.

        Usually only rows after the last stored ``seq`` are shuffled. A checksum detects late or
        changed rows up to that point, in which case a full comparison finds the affected links.
        Sends deleted from ``sent_links`` are retained in the history.
        """
        stored = self._stored()
        checksum = pmod(xxhash64("seq", "channel", "link", "sent_on"), lit(2**48)) + 1
        sends = sent_links.select(
            "channel", "link", "sent_on", "seq", checksum.cast(_CHECKSUM)
        )
        deltas = sends.toDF(*stored.columns)
        if self.log.versions():
            deltas = _compute_send_deltas(deltas, stored)
        if deltas is not None:
            self.log.append(
                _aggregate_sends_by_link(deltas).filter(col("checksum") != 0)
            )
        version = self.log.next_version()
        if version - self._start() > max(compact_after, 1):
            self.log.append(_aggregate_sends_by_link(self._stored()), version, _WHOLE)
        return self._stored().select("channel", "link", "sent_on")

    def superseded(self) -> list[str]:
        """Return the version directories made obsolete by compaction."""
        return list(self.log.versions(before=self._start()).values())

    def _start(self) -> int:
        paths = self.log.versions()
        return max((n for n in paths if paths[n].endswith(f"-{_WHOLE}")), default=0)

    def _stored(self) -> DataFrame:
        return self.log.read(SEND_SCHEMA, since=self._start())


def _aggregate_sends_by_link(sends: DataFrame) -> DataFrame:
    return sends.groupBy("channel", "link").agg(
        F.min("sent_on").alias("sent_on"),
        F.max("last_seq").alias("last_seq"),
        F.sum("checksum").cast(_CHECKSUM).alias("checksum"),
    )


def _compute_send_deltas(sends: DataFrame, stored: DataFrame) -> DataFrame | None:
    """Return rows that aggregate to the changes missing from ``stored``, or None if up to date."""
    checksum = col("checksum")
    seq = col("last_seq")
    stored_checksum, last_seq = stored.agg(F.sum(checksum), F.max(seq)).first()
    if last_seq is None:
        return None if sends.isEmpty() else sends
    source_checksum, n_new = sends.agg(
        F.sum(when(seq <= last_seq, checksum)), count_if(seq > last_seq)
    ).first()
    if source_checksum != stored_checksum:
        return sends.union(stored.withColumn("checksum", -checksum))
    return sends.filter(seq > last_seq) if n_new else None

"""File format options and Hadoop FileSystem helpers for any storage that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Standard CSV that round-trips every value: quotes are doubled rather than backslash-escaped,
# leading and trailing whitespace is preserved, and values may span multiple lines.
_BASE_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# External files may use any line ending, so let Spark detect it.
EXTERNAL_CSV_OPTIONS = _BASE_CSV_OPTIONS
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        **_BASE_CSV_OPTIONS,
        "lineSep": "\n",
        # Multiline CSV files are not splittable, so keep them small.
        "maxRecordsPerFile": "500000",
    },
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
    "text": {},
}


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return options for a streaming file source.

    Raise ``maxFileAge``, as by default Spark silently skips files a week older than the newest.
    """
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether the relative path exists under this directory."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the Parquet row group count, which caps read parallelism; 1 for other formats."""
        if not self.path.endswith(".parquet"):
            return 1
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._system.getConf(), self._path).getBlocks().size()

    def touch(self, name: str) -> None:
        """Create an empty file under this directory, including any missing parent directories."""
        self._system.create(self._child(name), False).close()

    def release_on_exit(self) -> None:
        """Mark a scratch directory that this application just created for deletion on exit."""
        self._system.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete this directory now if it was marked for deletion on exit; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

"""Versioned folders: write a new version, then publish it with one commit marker.

Parquet has no multi-table transaction. A set of tables is written into a
fresh version folder; only when every write has succeeded is an empty
marker created under ``_commits``. Readers resolve the newest committed
version, so they see either the previous set or the new one, never a mix,
and a run stopped part-way leaves only an uncommitted folder that no reader
ever opens. Publishing needs only file creation, no rename, so this works on
any Hadoop-compatible file system, including object stores. Nothing is ever
deleted, so a reader keeps the version it opened; expire old version folders
by the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, unpacked if its name says that it is compressed; None if it is empty."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return lines.readLine()
    finally:
        lines.close()


def write_by_month(events: DataFrame, path: str) -> None:
    """Write rows in one folder for each ``month``, those without a month in a folder of their own.

    Rows are gathered by month before the write, so that a month gets few files;
    adaptive execution divides a month that is too large for one task.
    """
    events.hint("rebalance", "month").write.partitionBy("month").parquet(path)


#: Leading digits of a version, a time in nanoseconds, that stay the same for about a day.
_DAY_DIGITS = 6


class VersionedFolder:
    """A folder holding numbered versions of a set of tables.

    Commit markers lie in one folder for about each day, so that finding the newest
    version lists one day's markers, however many versions a stream has published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_version() -> str:
        """A version id that sorts after every earlier one."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str | None = None) -> str:
        base = f"{self.root}/versions/{version}"
        return base if table is None else f"{base}/{table}"

    def commit(self, version: str) -> None:
        touch(self.spark, f"{self.root}/_commits/{version[:_DAY_DIGITS]}/{version}")

    def _days(self) -> list[str]:
        return [f"{self.root}/_commits/{day}" for day in list_names(self.spark, f"{self.root}/_commits")]

    def committed(self) -> list[str]:
        """All published versions, oldest first."""
        return [version for day in self._days() for version in list_names(self.spark, day)]

    def current(self) -> str | None:
        """The newest published version. A day whose first marker was never finished is passed over."""
        return next((versions[-1] for day in reversed(self._days()) if (versions := list_names(self.spark, day))), None)

    def current_path(self, table: str | None = None) -> str:
        """Folder of the newest committed version, or of one of its tables."""
        version = self.current()
        if version is None:
            raise LookupError(f"nothing published under {self.root}")
        return self.path(version, table)

    def latest_before(self, version: str) -> str | None:
        earlier = [v for v in self.committed() if v < version]
        return earlier[-1] if earlier else None

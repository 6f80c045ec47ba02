"""Directory utilities for any file system Spark supports: local, HDFS or an object store."""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class Folder:
    """A wrapper around Hadoop's FileSystem API for file operations that DataFrames lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_of = self._class("org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def usage(self) -> StorageUsage:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        entries = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM, so a long listing takes one Py4J call instead of one per entry.
        listing = self._class("scala.Predef").genericWrapArray(entries).mkString("\n")
        names = map(posixpath.basename, listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self, until_exit: bool = False) -> None:
        """Create the directory if missing. With `until_exit`, a new one is deleted on JVM exit."""
        if not self.exists():
            self._files.mkdirs(self._path)
            if until_exit:
                self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create the directory, which must not exist yet, and delete it when the block exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        try:
            yield self.path
        finally:
            self._files.delete(self._path, True)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path_of(self._path, name), False).close()

    def move_to(self, path: str) -> None:
        if not self._files.rename(self._path, self._path_of(path)):
            raise OSError(f"Could not move {self.path} to {path}")

    def _class(self, name: str) -> JavaClass:
        # Look up the fully qualified name; chained attributes would cost one JVM call per package.
        return getattr(self._jvm, name)


class CommitLog:
    """An append-only log of names, each stored as a marker file in a numbered subdirectory.

    The log is never listed in full, so the cost of a lookup or append is independent of its size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._known = 0

    def __getitem__(self, number: int) -> str:
        return self._entry(number).names()[0]

    def __len__(self) -> int:
        """Find the number of entries by exponential search from the last known length."""
        step = 1
        while self._entry(self._known + step - 1).names():
            self._known, step = self._known + step, 2 * step
        while step := step // 2:
            if self._entry(self._known + step - 1).names():
                self._known += step
        return self._known

    def record(self, number: int, name: str) -> None:
        self._entry(number).add_marker(name)

    def _entry(self, number: int) -> Folder:
        return Folder(self._spark, f"{self._path}/{number}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return spark.range(0).limit(0).to(nullable_schema)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files recursively. With no paths, return an empty DataFrame with the schema."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_batch_bytes: int | None
) -> DataFrame:
    """Stream the Parquet files under a path, reading up to `max_batch_bytes` per micro-batch."""
    Folder(spark, path).create()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark ignores files more than a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)

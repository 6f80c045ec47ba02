"""Parquet tables bucketed by a join key so Spark can join them without a shuffle.

Spark only reads bucketing metadata from its catalog, so each folder is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct
from pyspark.sql.types import StructType

from tillstream.folders import Folder, empty_dataframe
from tillstream.operators.joins import fits_broadcast
from tillstream.session import get_shuffle_partitions
from tillstream.sources.tables import validate_tag

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Version(NamedTuple):
    """Table version metadata, encoded in the version's subfolder name."""

    number: int
    buckets: int
    attempt: str
    tag: str


class BucketedTable:
    """A bucketed table with a unique, non-null key. Each version is a full Parquet snapshot.

    Readers use the latest version with a `_SUCCESS` marker, so failed writes are never visible.
    Stored rows are never shuffled. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Upsert rows by key into a new version. This is a no-op if `tag` is already committed."""
        validate_tag(tag)
        versions = self._versions()
        if any(version.tag == tag and self._is_whole(version) for version in versions):
            return
        current = self._current()
        num_buckets = current.buckets if current else get_shuffle_partitions(self.spark)
        rows = rows.to(self.schema).repartition(num_buckets, self.key)
        if current:
            existing_df = self._load(current).select(
                self.key, struct("*").alias("_old")
            )
            updates_df = rows.select(self.key, struct("*").alias("_new"))
            joined_df = existing_df.join(updates_df, self.key, "full")
            rows = joined_df.select(coalesce("_new", "_old").alias("row")).select(
                "row.*"
            )
        version_number = versions[-1].number + 1 if versions else 0
        folder = self._folder(
            _Version(version_number, num_buckets, uuid.uuid4().hex[:8], tag)
        )
        with _temp_table_name(self.spark) as name:
            writer = rows.write.bucketBy(num_buckets, self.key).option(
                _SUCCESS_MARKER_SETTING, True
            )
            writer.saveAsTable(name, format="parquet", path=folder.uri())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to keys in `matching`. Nulls never match."""
        current = self._current()
        rows = (
            self._load(current) if current else empty_dataframe(self.spark, self.schema)
        )
        if matching is None:
            return rows
        keys = matching.hint(
            "broadcast" if fits_broadcast(matching) else "shuffle_hash"
        )
        return rows.join(keys, self.key, "left_semi")

    def superseded(self) -> list[str]:
        """Return glob patterns for superseded data files that a retention job can delete.

        The patterns exclude `_SUCCESS` markers, which are still needed to identify committed tags.
        """
        committed_versions = list(filter(self._is_whole, self._versions()))
        return [
            f"{self._folder(version).path}/*.parquet"
            for version in committed_versions[:-1]
        ]

    def _versions(self) -> list[_Version]:
        names = [name.split("-", 3) for name in Folder(self.spark, self.path).names()]
        if any(len(parts) != len(_Version._fields) for parts in names):
            raise ValueError(
                f"{self.path} holds something other than versions of a table"
            )
        return sorted(
            _Version(int(number), int(buckets), *rest)
            for number, buckets, *rest in names
        )

    def _current(self) -> _Version | None:
        return next(filter(self._is_whole, reversed(self._versions())), None)

    def _is_whole(self, version: _Version) -> bool:
        return Folder(self.spark, f"{self._folder(version).path}/_SUCCESS").exists()

    def _folder(self, version: _Version) -> Folder:
        return Folder(self.spark, f"{self.path}/{'-'.join(map(str, version))}")

    def _load(self, version: _Version) -> DataFrame:
        location = self._folder(version).uri().replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {version.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tillstream_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

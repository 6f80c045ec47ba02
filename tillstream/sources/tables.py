"""Parquet tables with atomic, idempotent writes.

Each write goes to its own subdirectory and is committed once that subdirectory is recorded in the
table's commit log. A failed write leaves no log entry, so readers never see it. Each write has a
tag, such as a micro-batch ID, and an already committed tag is skipped, which makes replay after a
crash safe. Files are never renamed, overwritten or deleted. A table supports only one writer at
a time.
"""

import re
import uuid
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstream.folders import Folder, CommitLog, read_parquet
from tillstream.operators.joins import null_safe_join, filter_by_keys
from tillstream.session import cached

# A row passed to `KeyedTable.upsert` with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_deleted"

_WRITE_NUMBER_COLUMN = "_write_number"


def validate_tag(tag: str) -> None:
    """Raise ValueError if the tag cannot be used in a directory name."""
    if not re.fullmatch(r"[\w.-]+", tag):
        raise ValueError(
            f"A tag has only letters, digits, '_', '.' and '-', not {tag!r}"
        )


class _Write(NamedTuple):
    """Write metadata, encoded in a directory name. Supersedes earlier writes from `since` on."""

    number: int
    since: int
    attempt: str
    tag: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        number, since, attempt, tag = name.split("-", 3)
        return cls(int(number), int(since), attempt, tag)

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


class _BaseTable:
    """Base table that compacts streaming writes to limit the number of directories per read.

    If `sorted_by` is set, files are sorted by that column so filters on it can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: str | None = None,
        max_folders: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()
        self.sorted_by = sorted_by
        self.max_folders = max_folders
        self._stored_schema = self.schema
        self._ledger = CommitLog(spark, f"{path}/done")
        self._write = lru_cache(2 * max_folders)(
            lambda number: _Write.named(self._ledger[number])
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return len(self._ledger) > 0

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(write.tag == tag for write in self._current()) or self._is_old_tag(
            tag
        )

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to expire."""
        active_writes = self._current()
        all_writes = map(self._write, range(len(self._ledger)))
        return [
            self._folder(write) for write in all_writes if write not in active_writes
        ]

    def _current(self) -> list[_Write]:
        active_writes, end = [], len(self._ledger)
        while end:
            active_writes.insert(0, self._write(end - 1))
            end = active_writes[0].since
        return active_writes

    def _is_old_tag(self, tag: str) -> bool:
        return Folder(self.spark, f"{self.path}/old_tags/tag.{tag}").exists()

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/data/{write.name}"

    def _save(self, df: DataFrame, write: _Write) -> None:
        output_df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        output_df.write.parquet(self._folder(write))

    def _store(self, df: DataFrame, tag: str, since: int | None = None) -> DataFrame:
        """Write `df` unless the tag is committed. Return the tag's rows (empty if superseded)."""
        validate_tag(tag)
        if not self.holds(tag):
            number = len(self._ledger)
            write = _Write(
                number, number if since is None else since, uuid.uuid4().hex[:8], tag
            )
            self._save(
                df.withColumn(_WRITE_NUMBER_COLUMN, lit(number)).to(
                    self._stored_schema
                ),
                write,
            )
            for previous in self._current():
                if previous.number >= write.since and not self._is_old_tag(
                    previous.tag
                ):
                    Folder(self.spark, f"{self.path}/old_tags").add_marker(
                        f"tag.{previous.tag}"
                    )
            self._ledger.record(number, write.name)
        return self._load([write for write in self._current() if write.tag == tag])

    def _load(self, writes: Sequence[_Write]) -> DataFrame:
        return read_parquet(
            self.spark, [self._folder(w) for w in writes], self._stored_schema
        )

    def _combined(self, writes: Sequence[_Write]) -> DataFrame:
        return self._load(writes)

    def _extend(self, df: DataFrame, tag: str) -> DataFrame:
        """Commit a new write, first compacting the most recent writes if there are too many.

        An older write is only rewritten once the newer ones add up to its size, so write
        amplification stays logarithmic however long the stream runs.
        """
        writes = self._current()
        if len(writes) >= self.max_folders and not self.holds(tag):
            sizes = [
                Folder(self.spark, self._folder(write)).usage().bytes
                for write in writes
            ]
            eligible_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            to_compact = writes[next(eligible_indices, -2) :]
            self._store(
                self._combined(to_compact),
                f"fold.{uuid.uuid4().hex}",
                to_compact[0].since,
            )
        return self._store(df, tag)


class LogTable(_BaseTable):
    """An unkeyed table that supports appends and full overwrites."""

    def append(self, df: DataFrame, tag: str) -> DataFrame:
        """Append `df` once per tag and return the stored rows."""
        return self._extend(df, tag)

    def replace(self, df: DataFrame, tag: str) -> DataFrame:
        """Replace the table's contents with `df` once per tag and return the stored rows."""
        return self._store(df, tag, since=0)

    def read(self) -> DataFrame:
        return self._load(self._current())


class KeyedTable(_BaseTable):
    """A table where each write replaces all rows for its keys and leaves other keys unchanged.

    Keys need not be unique (a date may have one row per brand), and null is a valid key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.keys = list(keys)
        self._stored_schema = StructType([*self.schema])
        self._stored_schema.add(_WRITE_NUMBER_COLUMN, "long").add(
            TOMBSTONE_COLUMN, "boolean"
        )

    def upsert(self, df: DataFrame, tag: str) -> DataFrame:
        """Replace the rows for each key in `df`, once per tag, and return the new stored rows."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        return self._visible(self._extend(df, tag))

    def add(self, deltas: DataFrame, tag: str) -> DataFrame:
        """Increment each key's value columns by `deltas`, once per tag; return the new totals."""
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        return self.merge(deltas, sum_exprs, tag)

    def merge(self, df: DataFrame, agg_exprs: Sequence[Column], tag: str) -> DataFrame:
        """Aggregate `df` with the existing rows for its keys, once per tag; return the new rows.

        The aggregates are reapplied to their own results, so they must be mergeable (sum, max).
        """
        updates = df.groupBy(self.keys).agg(*agg_exprs)
        if self.holds(tag) or not self.exists():
            return self.upsert(updates, tag)
        with cached(updates, measure=True):
            combined = self.read(matching=updates.select(self.keys)).unionByName(
                updates
            )
            return self.upsert(combined.groupBy(self.keys).agg(*agg_exprs), tag)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by the key columns in `matching`."""
        return self._visible(self._combined(self._current(), matching))

    def _combined(
        self, writes: Sequence[_Write], matching: DataFrame | None = None
    ) -> DataFrame:
        # The oldest write contains most of the data, so it is only filtered, never aggregated.
        base = self._load(writes[:1])
        changes = self._load(writes[1:])
        if matching is not None:
            base = filter_by_keys(base, matching, "left_semi")
            changes = filter_by_keys(changes, matching)
        if len(writes) < 2:
            return base
        latest_writes = changes.groupBy(self.keys).agg(
            F.max(_WRITE_NUMBER_COLUMN).alias(_WRITE_NUMBER_COLUMN)
        )
        if len(writes) > 2:
            changes = null_safe_join(
                changes, latest_writes, [*self.keys, _WRITE_NUMBER_COLUMN], "left_semi"
            )
        return filter_by_keys(
            base, latest_writes.drop(_WRITE_NUMBER_COLUMN), "left_anti"
        ).unionByName(changes)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(TOMBSTONE_COLUMN)).select(self.columns)

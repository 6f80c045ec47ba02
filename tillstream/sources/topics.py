"""Topics backed by Kafka in production, or by a Parquet directory when there is no broker.

Both return rows with `schemas.RECORD_SCHEMA` and accept messages with a `value` and an optional
`key`, so jobs are independent of the transport.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillstream.folders import (
    Folder,
    CommitLog,
    empty_dataframe,
    read_parquet,
    stream_parquet,
)
from tillstream.schemas import RECORD_SCHEMA
from tillstream.sources.tables import LogTable

# Where a new subscription starts. A timestamp resolves to the latest offsets as of that time.
StartPosition = Literal["latest", "earliest"] | datetime

# Maps partition to offset. Not every partition has to be present.
Offsets = Mapping[int, int]

# Sentinel that Spark's Kafka connector uses for a partition's earliest offset.
EARLIEST_OFFSET = -2

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
OFFSETS_PER_WRITE = 1 << 33


class Source(Protocol):
    def read(self, since: Offsets | None = None) -> DataFrame:
        """Read retained records. Partitions listed in `since` start at that offset, inclusive."""

    def subscribe(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        """Return a stream of records. `start` applies only if no position is checkpointed."""


class Topic(Source, Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Append messages with at-least-once delivery."""


# Factory that returns a topic by name. Used by jobs that write to multiple topics.
Broker = Callable[[str], Topic]


def get_last_offsets(records: DataFrame, cutoff: datetime) -> Offsets:
    """Return each partition's highest offset among records sent before `cutoff`."""
    prior_records = records.filter(col("msg_time") < cutoff)
    return dict(
        prior_records.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
    )


def is_after_offsets(offsets: Offsets) -> Column:
    """Return a predicate for records past their partition's offset or in an unlisted partition."""
    offset_map = create_map([lit(value) for pair in offsets.items() for value in pair])
    last_offset = offset_map.cast("map<int, long>")[col("msg_partition")]
    return last_offset.isNull() | (col("msg_offset") > last_offset)


def _filter_from_offsets(records: DataFrame, since: Offsets | None) -> DataFrame:
    # Use simple comparisons so predicate pushdown skips Parquet files that end before the offset.
    for partition, offset in (since or {}).items():
        records = records.filter(
            f"msg_partition != {partition} OR msg_offset >= {offset}"
        )
    return records


def _validate_start(start: StartPosition) -> None:
    if start not in ("latest", "earliest") and getattr(start, "tzinfo", None) is None:
        raise ValueError(
            f"start must be 'latest', 'earliest' or a time with a zone, not {start!r}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` (security, rate limits, etc.) are passed to Spark's connector.

    The connector needs an offset for every partition, so reads seek only if `partitions` is set.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int | None = None

    def read(self, since: Offsets | None = None) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options(since))
        return _filter_from_offsets(normalize_kafka_records(reader.load()), since)

    def subscribe(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start)
        )
        return normalize_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self.sink_options()).save()

    def source_options(self, start: StartPosition) -> dict[str, str]:
        _validate_start(start)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            # Split large partitions by offset range so a hot partition is read by multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        return {**options, **self.options}

    def read_options(self, since: Offsets | None) -> dict[str, str]:
        options = self.source_options("earliest")
        if since and self.partitions:
            offsets = {p: since.get(p, EARLIEST_OFFSET) for p in range(self.partitions)}
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return options

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def normalize_kafka_records(df: DataFrame) -> DataFrame:
    """Select and rename Kafka source columns to match `schemas.RECORD_SCHEMA`."""
    columns = ("topic", "partition", "offset", "timestamp", "key", "value")
    return df.select(*columns).toDF(*RECORD_SCHEMA.fieldNames())


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports only one writer at a time.

    Each micro-batch reads up to `batch_bytes` of new files, or all new files if it is None.
    """

    spark: SparkSession
    path: str
    name: str
    batch_bytes: int | None = None

    def read(self, since: Offsets | None = None) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return empty_dataframe(self.spark, RECORD_SCHEMA)
        return _filter_from_offsets(
            read_parquet(self.spark, [self.path], RECORD_SCHEMA), since
        )

    def subscribe(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        _validate_start(start)
        records = stream_parquet(self.spark, self.path, RECORD_SCHEMA, self.batch_bytes)
        return self._skip_backlog(records, start, checkpoint_dir)

    def publish(self, messages: DataFrame) -> None:
        commit_log = CommitLog(self.spark, f"{self.path}/_writes")
        write_id = len(commit_log)
        commit_log.record(write_id, "reserved")
        offset = (
            monotonically_increasing_id() % OFFSETS_PER_WRITE
            + write_id * OFFSETS_PER_WRITE
        )
        key = col("key") if "key" in messages.columns else lit(None)
        messages.select(
            lit(self.name).alias("topic"),
            spark_partition_id().alias("msg_partition"),
            offset.alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            key.cast("binary").alias("msg_key"),
            col("value").cast("binary").alias("msg_value"),
        ).write.mode("append").parquet(self.path)

    def _skip_backlog(
        self, records: DataFrame, start: StartPosition, checkpoint_dir: str
    ) -> DataFrame:
        """Filter out records before `start`, using offsets saved once and reused on restart."""
        state_dir = Folder(self.spark, f"{checkpoint_dir}/backlog/{self.name}")
        backlog = LogTable(
            self.spark, state_dir.path, "msg_partition int, last_offset long"
        )
        if "none" in state_dir.names():
            return records
        if not backlog.holds("subscription"):
            if start == "earliest":
                state_dir.add_marker("none")
                return records
            existing = self.read()
            if isinstance(start, datetime):
                existing = existing.filter(col("msg_time") < start)
            last_offsets = existing.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("last_offset")
            )
            backlog.append(last_offsets, "subscription")
        # Safe to broadcast: one row per topic partition, regardless of the record count.
        joined = records.join(broadcast(backlog.read()), "msg_partition", "left")
        is_new = col("last_offset").isNull() | (col("msg_offset") > col("last_offset"))
        return joined.filter(is_new).select(RECORD_SCHEMA.fieldNames())


@dataclass(frozen=True)
class TopicGroup:
    """Multiple topics read as one source. The `topic` column identifies each record's origin."""

    topics: Sequence[Source]

    def read(self, since: Offsets | None = None) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (topic.read(since) for topic in self.topics)
        )

    def subscribe(self, start: StartPosition, checkpoint_dir: str) -> DataFrame:
        streams = (topic.subscribe(start, checkpoint_dir) for topic in self.topics)
        return reduce(DataFrame.unionByName, streams)


def kafka_broker(
    spark: SparkSession,
    servers: str,
    options: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> Broker:
    """Return a topic factory for a Kafka cluster."""
    return lambda name: KafkaTopic(spark, servers, name, options or {}, partitions)


def folder_broker(
    spark: SparkSession, root: str, batch_bytes: int | None = None
) -> Broker:
    """Return a topic factory that stores each topic in a subdirectory of `root`."""
    return lambda name: FolderTopic(spark, f"{root}/{name}", name, batch_bytes)

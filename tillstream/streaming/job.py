"""Base classes and helpers for starting, checkpointing and monitoring streaming queries."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import SHUFFLE_PARTITIONS_SETTING, is_local, scoped_settings
from tillstream.sources.topics import Source, StartPosition
from tillstream.sources.workspace import Workspace

IMMEDIATE_TRIGGER = "0 seconds"
POLL_INTERVAL_SECONDS = 0.2

# Hook for observing the input rows of a job's queries. The rows include partition and offset.
Tap = Callable[[DataFrame], DataFrame]


def untapped(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Output:
    """Definition of a single streaming query and its sink.

    `write` is either a callback or a directory path. A callback receives each micro-batch and an
    idempotency key, which is stable across replays and unique per batch, even after checkpoint
    loss. A path selects Spark's built-in Parquet sink, which is configured by `sink_options` and
    can be read by other streams. `settings` overrides session settings for this query only.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], object] | str
    mode: str = "append"
    interval: str = IMMEDIATE_TRIGGER
    settings: Mapping[str, str] = field(default_factory=dict)
    sink_options: Mapping[str, str] = field(default_factory=dict)

    def start(self, checkpoint_path: str, live: bool) -> StreamingQuery:
        spark = self.rows.sparkSession
        trigger = {"processingTime": self.interval} if live else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.mode).trigger(**trigger)
        if callable(self.write):
            writer = writer.foreachBatch(self._write_batch)
        else:
            writer = writer.format("parquet").options(
                path=self.write, **self.sink_options
            )
        with scoped_settings(spark, self.settings):
            return writer.option("checkpointLocation", checkpoint_path).start()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.write(batch_df, f"{query_id}.{batch_id}")


class RunningJob:
    """A job's started queries, keyed by output name. They fail and stop as a group."""

    def __init__(self, outputs: Sequence[Output], checkpoint_root: str, live: bool):
        self.queries: dict[str, StreamingQuery] = {}
        self._checkpoints = checkpoint_root
        self._live = live
        self.add(outputs)

    def add(self, outputs: Sequence[Output]) -> None:
        """Start a query for each output, with its own checkpoint location."""
        try:
            for output in outputs:
                checkpoint_path = f"{self._checkpoints}/{output.name}"
                self.queries[output.name] = output.start(checkpoint_path, self._live)
        except BaseException:
            self.stop()
            raise

    def wait(self, timeout_seconds: float = math.inf) -> bool:
        """Wait for all queries to terminate and return whether they did before the timeout.

        If any query fails, stop all of them and re-raise the error.
        """
        deadline = time.monotonic() + timeout_seconds
        running = list(self.queries.values())
        try:
            while running and time.monotonic() < deadline:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_INTERVAL_SECONDS)
                ]
        except BaseException:
            self.stop()
            raise
        return not running

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


class StreamJob(ABC):
    """Base class for streaming jobs that consume a single topic.

    A job recreated in the same workspace resumes from its checkpoints.
    """

    name: str

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def outputs(self, records: DataFrame) -> list[Output]:
        """Return the query definitions to run on a stream of records."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results the job has written so far."""

    def prepare(self) -> None:
        """Run batch setup on every start, before any records are processed."""

    def start(
        self,
        source: Source,
        start: StartPosition = "latest",
        live: bool = True,
        tap: Tap = untapped,
    ) -> RunningJob:
        """Start all queries. If `live` is false, they process the available records and stop."""
        self.prepare()
        checkpoint_root = self.workspace.checkpoints(self.name)
        return self._launch(
            source.subscribe(start, checkpoint_root), checkpoint_root, live, tap
        )

    def catch_up(
        self, source: Source, start: StartPosition = "earliest", tap: Tap = untapped
    ) -> RunningJob:
        """Process all currently available records, blocking until complete."""
        running_job = self.start(source, start, live=False, tap=tap)
        running_job.wait()
        return running_job

    def _launch(
        self, records: DataFrame, checkpoint_root: str, live: bool, tap: Tap
    ) -> RunningJob:
        return RunningJob(self.outputs(tap(records)), checkpoint_root, live)


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for low-cardinality aggregations, such as by brand or hour.

    Map-side aggregation emits one row per key per task, so a few state partitions suffice; more
    would only add files to each batch. The partition count is fixed once a checkpoint is created.
    """
    num_partitions = min(max(spark.sparkContext.defaultParallelism // 4, 1), 32)
    return {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep per-sale state on disk in RocksDB, since it outgrows the heap.

    Uses the configured shuffle partition count on a cluster and one partition per core locally.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        settings[SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings

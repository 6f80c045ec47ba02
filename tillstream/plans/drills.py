"""Recovery tests that replay the recorded topic while stopping, crashing or pausing the job."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, zeroifnull

from tillstream.operators.joins import null_safe_join
from tillstream.operators.totals import BY_HOUR
from tillstream.schemas import SALES_TOPIC
from tillstream.session import checkpoint_dataframe
from tillstream.sources.database import get_configured_table
from tillstream.sources.replay import Replay
from tillstream.sources.shop import open_recorded_sales
from tillstream.sources.topics import is_after_offsets, get_last_offsets
from tillstream.sources.workspace import Workspace
from tillstream.streaming.archiving import RecordArchiver
from tillstream.streaming.freshness import FreshnessMonitor, report_intake
from tillstream.streaming.sales_job import StagedSalesJob

STOPPED_AT = datetime(2025, 3, 24, tzinfo=UTC)


def sales_stream_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Restart the streaming job at `stopped_at` and return its pre-restart and final outputs."""
    records = open_recorded_sales(spark, data_dir).read()
    replay = Replay(records, SALES_TOPIC, stretch=col("msg_time") >= stopped_at)
    job = StagedSalesJob(Workspace.scratch(spark), get_configured_table(spark))

    replay.release(0)
    job.catch_up(replay.topic)
    column_renames = {"total_sales": "total_at_stop", "archived_rows": "rows_at_stop"}
    pre_restart_df = checkpoint_dataframe(job.read().withColumnsRenamed(column_renames))

    replay.release(1)
    job.catch_up(replay.topic)
    return null_safe_join(
        job.read(), pre_restart_df, ["output_name", "group_key"], "left"
    )


def stream_archive_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the archiver right after it writes a batch, restart it, and return its table."""
    replay = _split_replay_at_median(open_recorded_sales(spark, data_dir).read())
    job = _CrashingArchiver(Workspace.scratch(spark), get_configured_table(spark))
    for _ in replay:
        try:
            job.catch_up(replay.topic)
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                raise
            job.catch_up(replay.topic)
    return job.read().drop("msg_time")


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    paused: Collection[str] = (BY_HOUR.topic,),
    stopped_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Stop the `paused` outputs at `stopped_at` and return the lag reported by the monitor."""
    records = open_recorded_sales(spark, data_dir).read()
    replay = Replay(
        records,
        SALES_TOPIC,
        stretch=is_after_offsets(get_last_offsets(records, stopped_at)),
    )
    max_partition = records.agg(zeroifnull(F.max("msg_partition"))).first()[0]
    intake_reporter = partial(report_intake, partitions=max_partition + 1)
    job = StagedSalesJob(Workspace.scratch(spark), get_configured_table(spark))
    monitor = FreshnessMonitor(job, replay.topic, [output.name for output in job.parts])
    for _ in replay:
        monitor.check(job.catch_up(replay.topic, tap=intake_reporter))
        job.parts = [output for output in job.parts if output.name not in paused]
    return monitor.history.read()


class PlannedCrash(Exception):
    """Raised deliberately to simulate a crash during a recovery test."""


class _CrashingArchiver(RecordArchiver):
    has_crashed = False

    def store(self, sales: DataFrame, tag: str) -> None:
        super().store(sales, tag)
        if not self.has_crashed:
            self.has_crashed = True
            raise PlannedCrash(
                f"Batch {tag} is stored, but the checkpoint does not say so."
            )


def _split_replay_at_median(records: DataFrame) -> Replay:
    """Return a replay split into two segments at the approximate median send time."""
    median_time = records.agg(percentile_approx("msg_time", 0.5, 100)).scalar()
    return Replay(records, SALES_TOPIC, stretch=col("msg_time") > median_time)

"""Consumer lag monitoring for a job's outputs."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import MICROS_PER_SECOND
from tillstream.operators.messages import encode_rows
from tillstream.sources.topics import (
    Offsets,
    Source,
    is_after_offsets,
    get_last_offsets,
)
from tillstream.streaming.job import RunningJob, StreamJob

METRIC_NAME = "intake"
PARTITIONS = 64


def report_intake(rows: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Report each batch's highest offset per partition as an observed metric in query progress.

    `partitions` must be at least the topic's partition count, or the rest will appear unconsumed.
    """
    offset_exprs = ", ".join(
        f"max(if(msg_partition = {p}, msg_offset, null))" for p in range(partitions)
    )
    return rows.observe(METRIC_NAME, expr(f"array({offset_exprs})").alias("offsets"))


class FreshnessMonitor:
    """Compares each output's consumed offsets with the offsets available in its source topic.

    Start the job with `tap=report_intake` and call `check` periodically. An output is `current`
    if it has no backlog, `stalled` if it has made no progress since the last check and its lag
    exceeds `stall_threshold`, and `lagging` otherwise. Send times are used only to measure lag
    against the topic's latest record, so an idle topic raises no alert and producer clock skew
    cannot hide a backlog. For a job that skips the backlog, set `since` to its subscription time.
    """

    def __init__(
        self,
        job: StreamJob,
        source: Source,
        outputs: Sequence[str],
        stall_threshold: timedelta = timedelta(minutes=5),
        since: datetime | None = None,
    ):
        self.source = source
        self.outputs = outputs
        self.patience = stall_threshold
        self.since = since
        self.alerts = job.workspace.topic(f"{job.name}_stalls")
        self.history = job.workspace.log_table(
            f"{job.name}_freshness",
            "check_number int, output_name string, topic_newest timestamp, "
            "consumed_offsets string, records_behind long, lag_seconds double, status string",
        )

    def check(self, running_job: RunningJob) -> DataFrame:
        """Append a row per output to `history`, publish stalls to `alerts`, and return the rows."""
        last_checks = (
            self.history.read()
            .groupBy("output_name")
            .agg(F.max("check_number"), max_by("consumed_offsets", "check_number"))
            .collect()
        )
        skipped_offsets = (
            get_last_offsets(self.source.read(), self.since)
            if self.since and not last_checks
            else {}
        )
        prev_offsets = dict.fromkeys(self.outputs, skipped_offsets)
        for name, _, offsets_json in last_checks:
            prev_offsets[name] = {
                int(p): offset for p, offset in json.loads(offsets_json).items()
            }
        consumed = {
            name: _get_consumed_offsets(
                running_job.queries.get(name), prev_offsets[name]
            )
            for name in self.outputs
        }
        check_number = max((number for _, number, _ in last_checks), default=0) + 1

        progressing = [
            name for name in self.outputs if consumed[name] != prev_offsets[name]
        ]
        lag = zeroifnull((col("newest") - col("oldest_waiting")) / MICROS_PER_SECOND)
        is_stalled = ~col("output_name").isin(progressing) & (
            lag > self.patience.total_seconds()
        )
        status = when(col("records_behind") == 0, "current").when(is_stalled, "stalled")
        results = self._backlogs(consumed).withColumns(
            {
                "check_number": lit(check_number),
                "topic_newest": timestamp_micros("newest"),
                "lag_seconds": lag,
                "status": status.otherwise("lagging"),
            }
        )
        stored_results = self.history.append(results, f"check.{check_number}")
        self.alerts.publish(
            encode_rows(stored_results.filter(col("status") == "stalled"))
        )
        return stored_results

    def _backlogs(self, consumed: dict[str, Offsets]) -> DataFrame:
        """Compute one backlog row per output in a single scan from the lowest consumed offsets."""
        common_partitions = set.intersection(*map(set, consumed.values()))
        min_offsets = {
            p: min(offsets[p] for offsets in consumed.values())
            for p in common_partitions
        }
        records = self.source.read(since=min_offsets)
        sent_at = unix_micros("msg_time")
        backlogs = [
            struct(
                lit(name).alias("output_name"),
                lit(json.dumps(offsets, sort_keys=True)).alias("consumed_offsets"),
                F.max(sent_at).alias("newest"),
                count_if(is_after_offsets(offsets)).alias("records_behind"),
                F.min(when(is_after_offsets(offsets), sent_at)).alias("oldest_waiting"),
            )
            for name, offsets in consumed.items()
        ]
        return records.agg(array(backlogs).alias("backlogs")).select(inline("backlogs"))


def _get_consumed_offsets(
    query: StreamingQuery | None, prev_offsets: Offsets
) -> Offsets:
    """Return `prev_offsets` updated with the highest offsets from the query's completed batches."""
    consumed = dict(prev_offsets)
    for progress in query.recentProgress if query else []:
        if METRIC_NAME in progress.observedMetrics:
            for partition, offset in enumerate(
                progress.observedMetrics[METRIC_NAME].offsets
            ):
                if offset is not None:
                    consumed[partition] = max(offset, consumed.get(partition, offset))
    return consumed

"""Hourly totals that are published once and never revised."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType, TimestampType

from tillstream.functions.amounts import sum_or_zero
from tillstream.functions.rows import all_not_null
from tillstream.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from tillstream.operators.messages import decode_sales
from tillstream.operators.totals import BY_HOUR
from tillstream.schemas import RECORD_SCHEMA, struct_of
from tillstream.session import cached
from tillstream.sources.workspace import Workspace
from tillstream.streaming.job import Output, StreamJob

HOURLY_TOTAL_SCHEMA = "transaction_hour timestamp, sale_count long, total_sales double"
END_OF_INPUT = "end-of-input"
# Placeholder for partitions that had no records in the first batch.
UNSEEN_PARTITION = -1


class FinalizedHourlyTotals(StreamJob):
    """Finalizes each hour `allowance` microseconds after it ends; stores late sales separately.

    The watermark is based on message send time. With transaction time, one till with a wrong date
    could close every earlier window. Partitions are consumed at different rates, so the slowest
    one determines the watermark. A partition that is idle in a batch, or not yet seen at startup,
    delays the watermark by at most `idle`. A message that arrives after its hour was published is
    also treated as late, even if it was sent on time.
    """

    name = "closed_hours"

    def __init__(
        self,
        workspace: Workspace,
        allowance: int = MICROS_PER_MINUTE,
        idle: int = 5 * MICROS_PER_MINUTE,
    ):
        super().__init__(workspace)
        self.allowance = allowance
        self.idle = idle
        sale_schema = struct_of(
            transaction_hour=TimestampType(), totalPrice=DoubleType()
        )
        self.closed = workspace.log_table(self.name, HOURLY_TOTAL_SCHEMA)
        self.late = workspace.log_table(
            "late_records", StructType([*RECORD_SCHEMA, *sale_schema])
        )
        # Hourly windows that were open during the last batch.
        self.pending = workspace.log_table("pending_hours", HOURLY_TOTAL_SCHEMA)
        # The watermark after the last batch and each partition's latest send time, in microseconds.
        self.clocks = workspace.log_table(
            "closing_clock", "clock long, newest map<int, long>"
        )

    def outputs(self, records: DataFrame) -> list[Output]:
        if self.closed.holds(END_OF_INPUT):
            raise RuntimeError(
                "All hours are closed, so this job cannot take more input."
            )
        sales = decode_sales(
            records, ["transactionDate", "totalPrice"], keep=RECORD_SCHEMA.fieldNames()
        )
        return [
            Output(self.name, sales.select("*", BY_HOUR.key_of_sale()), self._advance)
        ]

    def close_all(self) -> None:
        """Publish all remaining open windows. Call only after the input has permanently ended."""
        open_windows = self.pending.read().where(
            ~self._closed_by(self._stored_clock()[0])
        )
        self.closed.append(open_windows, END_OF_INPUT)

    def read(self) -> DataFrame:
        """Return the published and late-arriving totals for each hour."""
        late_sales = self.late.read().select(
            "transaction_hour",
            lit(1).alias("late_count"),
            col("totalPrice").alias("late_sales"),
        )
        combined = self.closed.read().unionByName(late_sales, allowMissingColumns=True)
        metric_cols = ("sale_count", "total_sales", "late_count", "late_sales")
        sum_exprs = [sum_or_zero(name).alias(name) for name in metric_cols]
        return combined.groupBy("transaction_hour").agg(*sum_exprs)

    def _advance(self, sales: DataFrame, tag: str) -> None:
        watermark, latest_times = self._stored_clock()
        effective_time = greatest(unix_micros("msg_time"), lit(watermark))
        is_on_time = all_not_null("transaction_hour") & ~self._closed_by(effective_time)
        is_accepted = col("accepted")
        flagged = sales.withColumn("accepted", is_on_time).withColumn(
            "msg_value", when(~is_accepted, col("msg_value"))
        )
        with cached(flagged):
            self.late.append(flagged.where(~is_accepted), tag)
            accepted = flagged.where(is_accepted).select(
                "transaction_hour", lit(1), "totalPrice"
            )
            open_windows = (
                self.pending.read().where(~self._closed_by(watermark)).union(accepted)
            )
            totals = open_windows.groupBy("transaction_hour").agg(
                F.sum("sale_count").alias("sale_count"),
                sum_or_zero("total_sales").alias("total_sales"),
            )
            pending = self.pending.replace(totals, tag)
            watermark, latest_times = self._moved_on(flagged, watermark, latest_times)
        self.closed.append(pending.where(self._closed_by(watermark)), tag)
        # Commit the watermark last so a replayed batch uses the same one as its first attempt.
        watermark_state = pa.Table.from_pylist(
            [{"clock": watermark, "newest": latest_times}],
            to_arrow_schema(self.clocks.schema),
        )
        self.clocks.replace(self.workspace.spark.createDataFrame(watermark_state), tag)

    def _stored_clock(self) -> tuple[int | None, dict[int, int]]:
        return self.clocks.read().first() or (None, {})

    def _moved_on(
        self, batch: DataFrame, watermark: int | None, latest_times: dict[int, int]
    ) -> tuple[int | None, dict[int, int]]:
        sent_at = unix_micros("msg_time")
        time_ranges = (
            batch.groupBy("msg_partition").agg(F.min(sent_at), F.max(sent_at)).collect()
        )
        if not time_ranges:
            return watermark, latest_times
        active_times = {
            p: max(end, latest_times.get(p, end)) for p, _, end in time_ranges
        }
        initial_times = {
            UNSEEN_PARTITION: min(start for _, start, _ in time_ranges) - self.idle
        }
        latest_times = (latest_times or initial_times) | active_times
        idle_cutoff = max(latest_times.values()) - self.idle
        min_time = min(
            active_times.get(p, max(ts, idle_cutoff)) for p, ts in latest_times.items()
        )
        return min_time if watermark is None else max(watermark, min_time), latest_times

    def _closed_by(self, time_micros: Column | int | None) -> Column:
        close_time = unix_micros("transaction_hour") + MICROS_PER_HOUR + self.allowance
        return coalesce(lit(time_micros) > close_time, lit(False))

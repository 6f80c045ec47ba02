"""Data quality checks for topic records: offsets, timestamps and JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    struct,
    try_parse_json,
    unix_micros,
    when,
)

from tillstream.functions.amounts import sum_or_zero
from tillstream.functions.json import json_type, decode_utf8
from tillstream.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    utc_date,
    utc_hour,
)
from tillstream.operators.messages import decode_sales
from tillstream.schemas import SALE_FIELDS

# Offsets are unique within a partition, so a block never has more than 2**16 records.
OFFSET_BLOCK_BITS = 16


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Count messages per top-level JSON field and type, with first and last seen timestamps."""
    messages = records.select(
        "msg_time", try_parse_json(decode_utf8(col("msg_value"))).alias("message")
    )
    fields = records.sparkSession.tvf.variant_explode(col("message").outer())
    return (
        messages.lateralJoin(fields)
        # Drop the elements of top-level arrays, which explode with a null key.
        .filter(col("key").isNotNull())
        .groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*SALE_FIELDS))
    )


def compute_partition_health(
    records: DataFrame,
    topic_keys: Sequence[str] = ("topic",),
    block_bits: int = OFFSET_BLOCK_BITS,
) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps per topic partition.

    `topic_keys` lists the columns that identify a topic. A skewed partition can hold most of a
    topic, so adjacent records are compared within offset blocks first, then at block boundaries.
    """
    partition_keys = [*topic_keys, "msg_partition"]
    offset_ranges = records.select(
        *partition_keys,
        shiftright("msg_offset", block_bits).alias("block"),
        lit(1).alias("records"),
        octet_length("msg_value").alias("value_bytes"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        col("msg_time").alias("first_time"),
        col("msg_time").alias("last_time"),
        lit(0).alias("gaps"),
        lit(0).alias("time_reversals"),
    )
    blocks = _merge_runs(offset_ranges, *partition_keys, "block")
    missing_offsets = col("last_offset") - col("first_offset") + 1 - col("records")
    return _merge_runs(blocks, *partition_keys).select(
        *partition_keys,
        "records",
        "value_bytes",
        "first_offset",
        "last_offset",
        "gaps",
        missing_offsets.alias("missing_offsets"),
        "time_reversals",
    )


def _merge_runs(offset_ranges: DataFrame, *group_keys: str) -> DataFrame:
    """Merge each group's offset ranges, counting gaps and out-of-order timestamps between them."""
    offset_window = Window.partitionBy(*group_keys).orderBy("first_offset")
    flagged_ranges = offset_ranges.withColumns(
        {
            "skips": col("first_offset") - 1 > lag("last_offset").over(offset_window),
            "reverses": col("first_time") < lag("last_time").over(offset_window),
        }
    )
    return flagged_ranges.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        sum_or_zero("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_time", "first_offset").alias("first_time"),
        max_by("last_time", "last_offset").alias("last_time"),
        (F.sum("gaps") + count_if("skips")).alias("gaps"),
        (F.sum("time_reversals") + count_if("reverses")).alias("time_reversals"),
    )


def profile_message_delays(records: DataFrame) -> DataFrame:
    """Aggregate messages and revenue per arrival date, bucketed by event-to-send delay."""
    sales = decode_sales(records, ["transactionDate", "totalPrice"], keep=["msg_time"])
    delay = unix_micros("msg_time") - unix_micros("transactionDate")
    delay_class = (
        when(delay.isNull(), "unknown")
        .when(delay < 0, "early")
        .when(delay <= MICROS_PER_MINUTE, "on_time")
        .when(delay <= MICROS_PER_HOUR, "minutes")
        .when(delay <= MICROS_PER_DAY, "hours")
        .otherwise("days")
    )
    return sales.groupBy(
        utc_date("msg_time").alias("arrival_date"), delay_class.alias("delay_class")
    ).agg(
        count("*").alias("messages"),
        F.sum("totalPrice").alias("total_sales"),
        (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


def evaluate_allowed_lateness(
    records: DataFrame, lateness_minutes: Sequence[int]
) -> DataFrame:
    """Measure the timestamped sales that hourly windows would drop at each allowed lateness."""
    sales = decode_sales(records, ["transactionDate", "totalPrice"], keep=["msg_time"])
    lateness_micros = (
        unix_micros("msg_time")
        - unix_micros(utc_hour("transactionDate"))
        - MICROS_PER_HOUR
    )

    def aggregate_late_sales(allowed_minutes: int) -> Column:
        is_late = lateness_micros > allowed_minutes * MICROS_PER_MINUTE
        return struct(
            lit(allowed_minutes).alias("allowance_minutes"),
            count_if(is_late).alias("late_count"),
            sum_or_zero(when(is_late, col("totalPrice"))).alias("late_sales"),
            avg(is_late.cast("double")).alias("late_share"),
        )

    return sales.agg(
        array(*map(aggregate_late_sales, lateness_minutes)).alias("costs")
    ).select(inline("costs"))


def compute_clock_corrected_revenue(
    records: DataFrame, max_lead: int, max_delay: int
) -> DataFrame:
    """Compute daily revenue before and after correcting event times for clock skew.

    An event time is replaced with the send time if it is null, more than `max_lead` microseconds
    after the send time, or more than `max_delay` microseconds before it.
    """
    sales = decode_sales(records, ["transactionDate", "totalPrice"], keep=["msg_time"])
    delay = unix_micros("msg_time") - unix_micros("transactionDate")
    valid_event_time = when(delay.between(-max_lead, max_delay), col("transactionDate"))
    date_pair_totals = sales.groupBy(
        utc_date("transactionDate").alias("stated"),
        utc_date(coalesce(valid_event_time, "msg_time")).alias("corrected"),
    ).agg(
        F.sum("totalPrice").alias("amount"),
        count_if(valid_event_time.isNull()).alias("redated"),
    )

    def sum_for_view(column: str, view: str) -> Column:
        return sum_or_zero(when(col("view") == view, col(column)))

    return (
        date_pair_totals.unpivot(
            ["amount", "redated"], ["stated", "corrected"], "view", "transaction_date"
        )
        .groupBy("transaction_date")
        .agg(
            sum_for_view("amount", "stated").alias("stated_sales"),
            sum_for_view("amount", "corrected").alias("corrected_sales"),
            sum_for_view("redated", "corrected").alias("redated_count"),
        )
    )

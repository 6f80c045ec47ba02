"""Changelog operations for the totals topics.

Each message holds a key's cumulative total, so messages must never be summed. Take the maximum or
latest total per key instead.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillstream.functions.amounts import share_of_group_total
from tillstream.functions.json import decode_object
from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_date
from tillstream.operators.messages import decode_totals
from tillstream.operators.ordering import with_previous_non_null
from tillstream.operators.totals import ROLLUPS
from tillstream.schemas import POSITION_COLUMNS, SEND_ORDER_COLUMNS
from tillstream.session import cached

# The key as a string and in its native type. The other three topics' typed columns are null.
KEY_COLUMNS = ("topic", "group_key", *(rollup.key for rollup in ROLLUPS))


def with_group_key(records: DataFrame) -> DataFrame:
    """Decode the records and add each topic's key as the string column `group_key`."""
    group_key = coalesce(*(rollup.key_as_text() for rollup in ROLLUPS))
    return decode_totals(records).withColumn("group_key", group_key)


def filter_valid_totals(records: DataFrame) -> DataFrame:
    """Decode the records and drop those with a null key or total."""
    return with_group_key(records).filter(all_not_null("group_key", "total_sales"))


def latest(value: Column | str) -> Column:
    """Return the latest value by send order, since offsets are only ordered within a partition."""
    return max_by(value, struct(*SEND_ORDER_COLUMNS))


def compact_changelog(
    records: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, including null keys, of a changelog from `encode_rows`."""
    value_cols = [name for name in schema.fieldNames() if name not in keys]
    return (
        records.select(*SEND_ORDER_COLUMNS, decode_object(col("msg_value"), schema))
        .groupBy(*keys)
        .agg(latest(struct(*value_cols)).alias("last"))
        .select(*keys, "last.*")
    )


def build_snapshot(
    totals: DataFrame, pick: Literal["greatest", "latest"] = "greatest"
) -> DataFrame:
    """Aggregate the totals to one row per topic and key.

    The two `pick` strategies agree only if totals never decrease. "greatest" is order-independent
    and unaffected by replays, but overstates the total after a refund.
    """
    agg_func = {"greatest": F.max, "latest": latest}[pick]
    return totals.groupBy(*KEY_COLUMNS).agg(
        agg_func("total_sales").alias("total_sales")
    )


def compare_latest_to_max(totals: DataFrame) -> DataFrame:
    """Return the latest total per key and flag keys whose maximum total exceeds it."""
    return (
        totals.groupBy(*KEY_COLUMNS)
        .agg(
            latest("total_sales").alias("total_sales"),
            F.max("msg_time").alias("updated_at"),
            F.max("total_sales").alias("greatest_sales"),
            count("*").alias("messages"),
        )
        .withColumn("is_stale", col("greatest_sales") > col("total_sales"))
    )


def compute_deltas(totals: DataFrame) -> DataFrame:
    """Compute each record's change from its key's previous total. Deltas are safe to sum."""
    key = struct("topic", "group_key")
    order_by = ["topic", "group_key", *SEND_ORDER_COLUMNS]
    # Cache so that sampling for range partitioning does not decode every message a second time.
    with cached(totals.select(*order_by, "total_sales")) as rows:
        ordered = with_previous_non_null(
            rows, order_by, "before", struct(key.alias("key"), "total_sales")
        )
    previous_total = when(col("before.key") == key, col("before.total_sales"))
    return ordered.select(
        "topic",
        *POSITION_COLUMNS,
        "group_key",
        "total_sales",
        (col("total_sales") - zeroifnull(previous_total)).alias("sales_change"),
        coalesce(col("total_sales") < previous_total, lit(False)).alias("fell"),
    )


def sum_totals_across_resets(totals: DataFrame, start_log: DataFrame) -> DataFrame:
    """Return each key's latest total and the sum of its latest totals across checkpoints.

    An output restarts from zero if its checkpoint is lost, or resumes from an older one if that is
    restored. Only `start_log` distinguishes this from a refund: each message is assigned to the
    checkpoint of its topic's most recent start. Messages before any logged start are treated as
    one separate checkpoint.
    """
    start_events = start_log.selectExpr(
        "topic", "started_at AS msg_time", "start_id", "checkpoint_id"
    )
    messages = totals.select("topic", "group_key", *SEND_ORDER_COLUMNS, "total_sales")
    timeline = start_events.unionByName(messages, allowMissingColumns=True)
    order_by = ["topic", "msg_time", "is_message", "start_id", *POSITION_COLUMNS]
    start = when(~col("is_message"), struct("topic", "checkpoint_id"))
    with cached(timeline.withColumn("is_message", col("start_id").isNull())) as rows:
        ordered = with_previous_non_null(rows, order_by, "start", start)
    checkpoint_id = when(col("start.topic") == col("topic"), col("start.checkpoint_id"))
    return (
        ordered.filter("is_message")
        .groupBy("topic", "group_key", checkpoint_id)
        .agg(F.max(struct(*SEND_ORDER_COLUMNS, "total_sales")).alias("last"))
        .groupBy("topic", "group_key")
        .agg(
            count("*").alias("checkpoints"),
            F.max("last")["total_sales"].alias("latest_sales"),
            F.sum("last.total_sales").alias("lifetime_sales"),
        )
    )


def build_daily_snapshots(totals: DataFrame) -> DataFrame:
    """Return each key's end-of-day maximum and latest totals, with its share of the topic total.

    Each key is forward-filled from its first message date through the topic's last date. Messages
    are pre-aggregated by key and day to keep the window partitions small.
    """
    daily = totals.groupBy(
        "topic", "group_key", utc_date("msg_time").alias("sent_on")
    ).agg(
        F.max("total_sales").alias("greatest"),
        latest("total_sales").alias("latest_sales"),
    )
    key_window = Window.partitionBy("topic", "group_key").orderBy("sent_on")
    valid_through = coalesce(
        date_sub(lead("sent_on").over(key_window), 1),
        F.max("sent_on").over(Window.partitionBy("topic")),
    )
    intervals = daily.withColumns(
        {
            "total_sales": F.max("greatest").over(key_window),
            "valid_through": valid_through,
        }
    )
    return intervals.select(
        "topic",
        "group_key",
        explode(sequence("sent_on", "valid_through")).alias("as_of_date"),
        "total_sales",
        "latest_sales",
    ).withColumn("share", share_of_group_total("total_sales", "topic", "as_of_date"))

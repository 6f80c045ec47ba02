"""Values and labels for the dashboard charts.

The input is a snapshot with one row per chart point regardless of sales volume, so windows
partitioned by topic stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, when

from tillstream.functions.amounts import share_of_group_total
from tillstream.functions.labels import hour_range_label, share_label
from tillstream.functions.times import utc_hour_of_day
from tillstream.operators.totals import BY_BRAND, BY_HOUR, BY_PAYMENT

# Topics shown as pie charts; daily and hourly totals use line charts.
SHARE_TOPICS = (BY_BRAND.topic, BY_PAYMENT.topic)


def with_position(snapshot: DataFrame) -> DataFrame:
    """Number each topic's rows from 1 by ascending key. Missing days and hours leave no gap."""
    topic_window = Window.partitionBy("topic").orderBy("group_key")
    return snapshot.withColumn("position", row_number().over(topic_window))


def with_share(snapshot: DataFrame) -> DataFrame:
    """Add the `share` and legend `label` for brand and payment method rows."""
    share = when(
        col("topic").isin(*SHARE_TOPICS), share_of_group_total("total_sales", "topic")
    )
    label = share_label(col("group_key"), col("share"))
    return snapshot.withColumn("share", share).withColumn("label", label)


def with_hour_range(snapshot: DataFrame) -> DataFrame:
    """Add an `hour_range` label to hourly rows, without merging the same hour across days."""
    return snapshot.withColumn(
        "hour_range", hour_range_label(utc_hour_of_day(BY_HOUR.key))
    )


def panels(snapshot: DataFrame) -> DataFrame:
    """Return the data for all four panels in a single DataFrame."""
    return with_hour_range(with_share(with_position(snapshot))).select(
        "topic",
        "group_key",
        "position",
        "total_sales",
        "share",
        coalesce("label", "hour_range").alias("label"),
    )

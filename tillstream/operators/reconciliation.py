"""Reconcile the dashboard totals with each other and with the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from tillstream.functions.amounts import HALF_CENT
from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_date
from tillstream.operators.archive import deduplicate_sales
from tillstream.operators.totals import BY_DAY, BY_HOUR


def reconcile_daily_with_hourly(snapshot: DataFrame) -> DataFrame:
    """Compare daily totals with summed hourly totals. They diverge if an output stalls or resets."""
    is_day = col("topic") == BY_DAY.topic
    is_hour = col("topic") == BY_HOUR.topic
    date = coalesce(BY_DAY.key, utc_date(BY_HOUR.key))
    daily_totals = (
        snapshot.filter(is_day | is_hour)
        .groupBy(date.alias("transaction_date"))
        .agg(
            F.sum(when(is_day, col("total_sales"))).alias("day_sales"),
            F.sum(when(is_hour, col("total_sales"))).alias("hour_sales"),
            count_if(is_hour).alias("hour_count"),
        )
    )
    within_tolerance = F.abs(col("day_sales") - col("hour_sales")) <= HALF_CENT
    return daily_totals.withColumns(
        {
            "difference": zeroifnull("day_sales") - zeroifnull("hour_sales"),
            "consistent": coalesce(within_tolerance, lit(False)),
        }
    )


def reconcile_daily_with_archive(snapshot: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare published daily totals with archive totals before and after deduplication."""
    published = snapshot.filter(col("topic") == BY_DAY.topic).select(
        BY_DAY.key, col("total_sales").alias("published_sales")
    )
    archived = (
        deduplicate_sales(archive.filter(all_not_null("transactionDate")))
        .groupBy(BY_DAY.key_of_sale())
        .agg(
            F.sum(col("totalPrice") * col("copies")).alias("archived_sales"),
            F.sum("totalPrice").alias("unique_sales"),
        )
    )
    difference = col("published_sales") - col("unique_sales")
    return published.join(archived, BY_DAY.key, "full").withColumn(
        "difference", difference
    )

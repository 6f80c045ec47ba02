"""Time-series revenue reports.

Every report first aggregates sales into calendar buckets using map-side partial aggregation, so
downstream windows and collected lists are bounded by the number of buckets, not the sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    grouping_id,
    last_day,
    lit,
    map_from_entries,
    median,
    month,
    rank,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from tillstream.functions.amounts import share_of_group_total, sum_or_zero
from tillstream.functions.labels import hour_range_label
from tillstream.functions.rows import all_not_null
from tillstream.functions.times import (
    utc_timestamp_at_hour,
    local_date,
    utc_date,
    utc_hour_of_day,
    utc_month,
)
from tillstream.operators.archive import aggregate_daily_brand_totals

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_TO_Z_SCORE = 0.6745
ANOMALY_THRESHOLD = 3.5


def aggregate_by_local_day(sales: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate revenue by local date and count the sales whose UTC date differs."""
    sale_date = local_date("transactionDate", time_zone)
    return sales.groupBy(sale_date.alias("local_date")).agg(
        count("*").alias("sale_count"),
        F.sum("totalPrice").alias("total_sales"),
        count_if(sale_date != utc_date("transactionDate")).alias("moved_count"),
    )


def cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales over every combination of the brand, payment method and month dimensions.

    `rolled_up` is the grouping ID, with bits 4, 2 and 1 marking the rolled-up dimensions. Sales are
    pre-aggregated at the finest grain, so the cube's 8x expansion applies to far fewer rows.
    """
    base_totals = sales.groupBy(
        "productBrand",
        col("paymentMethod").alias("payment_method"),
        utc_month("transactionDate").alias("sale_month"),
    ).agg(
        count("*").alias("sale_count"),
        F.sum("productQuantity").alias("units"),
        F.sum("totalPrice").alias("total_sales"),
    )
    dimensions = ("productBrand", "payment_method", "sale_month")
    metrics = ("sale_count", "units", "total_sales")
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    totals = base_totals.cube(*dimensions).agg(
        rolled_up, *(F.sum(name).alias(name) for name in metrics)
    )
    return totals.select("rolled_up", *dimensions, *metrics)


def build_daily_series(sales: DataFrame) -> DataFrame:
    """Return daily revenue per brand with a 7-day moving average and a month-to-date total.

    Missing dates are zero-filled within each month in which the brand had sales.
    """
    daily_totals = aggregate_daily_brand_totals(
        sales.filter(all_not_null("productBrand", "transactionDate"))
    )
    revenue_by_date = map_from_entries(
        collect_list(struct("transaction_date", "total_sales"))
    )
    zero_filled = (
        daily_totals.groupBy(
            "productBrand", trunc("transaction_date", "month").alias("month")
        )
        .agg(revenue_by_date.alias("by_date"))
        .withColumn("transaction_date", explode(sequence("month", last_day("month"))))
        .withColumn(
            "total_sales", zeroifnull(try_element_at("by_date", "transaction_date"))
        )
    )
    epoch_day = unix_date("transaction_date")
    rolling_7d_window = (
        Window.partitionBy("productBrand").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy("productBrand", "month").orderBy(
        epoch_day
    )
    return zero_filled.select(
        "productBrand",
        "transaction_date",
        "total_sales",
        (F.sum("total_sales").over(rolling_7d_window) / 7).alias("avg_7d"),
        F.sum("total_sales").over(month_to_date_window).alias("month_to_date"),
    )


def compute_monthly_shares(sales: DataFrame) -> DataFrame:
    """Compute each brand's monthly revenue share, rank and month-over-month growth."""
    monthly_totals = (
        sales.filter(all_not_null("productBrand", "transactionDate", "totalPrice"))
        .groupBy(utc_month("transactionDate").alias("sale_month"), "productBrand")
        .agg(F.sum("totalPrice").alias("total_sales"))
    )
    rank_window = Window.partitionBy("sale_month").orderBy(desc("total_sales"))
    month_index = year("sale_month") * 12 + month("sale_month")
    prev_month_window = (
        Window.partitionBy("productBrand").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_sales = col("previous_sales")
    return monthly_totals.withColumns(
        {
            "share": share_of_group_total("total_sales", "sale_month"),
            "brand_rank": rank().over(rank_window),
            "previous_sales": first("total_sales").over(prev_month_window),
        }
    ).withColumn(
        "growth", when(prev_sales > 0, (col("total_sales") - prev_sales) / prev_sales)
    )


def build_hourly_series(sales: DataFrame) -> DataFrame:
    """Return totals for all 24 hours of each date with sales, zero-filling missing hours."""
    hourly_totals = (
        sales.filter(all_not_null("transactionDate"))
        .groupBy(
            utc_date("transactionDate").alias("date"),
            utc_hour_of_day("transactionDate").alias("hour_of_day"),
        )
        .agg(
            struct(count("*").alias("rows"), F.sum("totalPrice").alias("sum")).alias(
                "sold"
            )
        )
    )
    hour_metrics = try_element_at("by_hour", "hour_of_day")
    return (
        hourly_totals.groupBy("date")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "sold"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .select(
            utc_timestamp_at_hour("date", col("hour_of_day")).alias("transaction_hour"),
            (weekday("date") + 1).alias("weekday"),
            "hour_of_day",
            zeroifnull(hour_metrics["rows"]).alias("sale_count"),
            zeroifnull(hour_metrics["sum"]).alias("total_sales"),
        )
    )


def aggregate_by_hour_of_week(sales: DataFrame) -> DataFrame:
    """Return total revenue and the average per trading day for all 168 hours of the week."""
    hour_grid = sales.sparkSession.range(7 * 24, numPartitions=1).select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour_of_day"),
    )
    return (
        build_hourly_series(sales)
        .unionByName(hour_grid, allowMissingColumns=True)
        .groupBy("weekday", "hour_of_day")
        .agg(
            hour_range_label(col("hour_of_day")).alias("hour_range"),
            sum_or_zero("sale_count").alias("sale_count"),
            sum_or_zero("total_sales").alias("total_sales"),
            count("transaction_hour").alias("trading_days"),
        )
        .withColumn("avg_sales", try_divide("total_sales", "trading_days"))
    )


def score_hourly_anomalies(sales: DataFrame) -> DataFrame:
    """Compute each hour's modified z-score against the same weekday and hour across weeks.

    Uses the median and median absolute deviation (MAD) so that spikes and outages do not skew the
    baseline.
    """
    hour_of_week_window = Window.partitionBy("weekday", "hour_of_day")
    deviation = col("total_sales") - col("usual_sales")
    return (
        build_hourly_series(sales)
        .withColumn("usual_sales", median("total_sales").over(hour_of_week_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_week_window))
        .withColumn("score", try_divide(MAD_TO_Z_SCORE * deviation, "spread"))
        .withColumn(
            "is_anomaly", coalesce(F.abs("score") > ANOMALY_THRESHOLD, lit(False))
        )
        .drop("weekday", "hour_of_day", "sale_count")
    )

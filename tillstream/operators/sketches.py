"""Approximate aggregations using fixed-size sketches, mergeable across tasks, days and batches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_date, utc_month

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# With this many counters, estimates overcount by at most 0.022% of all rows and never undercount.
MAX_TRACKED_CUSTOMERS = 10_000
NUM_MERGE_GROUPS = 256

DAILY_SKETCH_SCHEMA = "transaction_date date, sale_count long, customers binary"


def customer_sketch() -> Column:
    """Build a HyperLogLog sketch of customer IDs, hashed because it ignores empty strings."""
    customer_hash = when(all_not_null("customerId"), xxhash64("customerId"))
    return hll_sketch_agg(customer_hash, HLL_LG_CONFIG_K)


def build_daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build one customer sketch per date, as rows matching `DAILY_SKETCH_SCHEMA`."""
    return (
        sales.filter(all_not_null("customerId", "transactionDate"))
        .groupBy(utc_date("transactionDate").alias("transaction_date"))
        .agg(count("*").alias("sale_count"), customer_sketch().alias("customers"))
    )


def estimate_rolling_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over each trailing window, using only the daily sketches."""
    age_days = col("age")

    def estimate_distinct_customers(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age_days < days, col("customers")))
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    daily_sale_count = F.sum(when(age_days == 0, col("sale_count")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("transaction_date", age_days).alias("transaction_date"))
        .agg(
            daily_sale_count.alias("sale_count"),
            *map(estimate_distinct_customers, window_days),
        )
        .filter(all_not_null("sale_count"))
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate sale amount percentiles per brand and month, without interpolation."""
    quantiles = percentile_approx(
        "totalPrice", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        sales.filter(all_not_null("totalPrice"))
        .groupBy("productBrand", utc_month("transactionDate").alias("sale_month"))
        .agg(
            count("*").alias("sale_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_customers(
    sales: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all customers with at least `min_share` of the rows. May include some just below it.

    Each task builds one frequent-items sketch, which avoids shuffling customer IDs. Sketches are
    merged in two stages to bound the final task's input regardless of the number of tasks.
    """
    if min_share * MAX_TRACKED_CUSTOMERS < 10:
        raise ValueError(
            f"A share of {min_share} is too small to tell from the sketch's error"
        )
    max_tracked = lit(MAX_TRACKED_CUSTOMERS)
    sketch = call_function("approx_top_k_accumulate", col("customerId"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_share))
    )
    return (
        sales.filter(all_not_null("customerId"))
        .select("customerId", (spark_partition_id() % NUM_MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant to handle empty input, as Spark cannot combine zero sketches.
        .groupBy(lit("everyone"))
        .agg(top_k.alias("leaders"), F.sum("rows").alias("all_sales"))
        .select(inline("leaders"), "all_sales")
        .toDF("customerId", "approx_sales", "all_sales")
        .filter(col("approx_sales") / col("all_sales") >= min_share)
    )

"""Per-product outlier removal for sale amounts, using iterative sigma clipping.

Each iteration drops amounts too far from the current mean, until no more are dropped. Sales are
pre-aggregated to a count per distinct amount. The retained amounts always form a contiguous range,
so the state between iterations is one row per product, and only unconverged products are
re-aggregated. The state is materialised to Parquet to truncate the lineage and keep query planning
cost constant across iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, zeroifnull

from tillstream.functions.amounts import HALF_CENT
from tillstream.functions.rows import all_not_null
from tillstream.operators.joins import null_safe_join
from tillstream.session import materialize_to_parquet

OUTLIER_STDDEVS = 3


def trim_outlier_amounts(sales: DataFrame) -> DataFrame:
    """Sigma-clip each product's positive amounts and return statistics for the inliers.

    `rounds` is the number of iterations that removed outliers.
    """
    amounts = materialize_to_parquet(
        sales.filter(all_not_null("productId") & (col("totalPrice") > 0))
        .groupBy("productId", col("totalPrice").alias("amount"))
        .count()
    )
    amount = col("amount")
    mean = col("mean_amount")
    threshold = col("reach")
    has_outliers = (
        greatest(col("max_amount") - mean, mean - col("min_amount")) > threshold
    )
    is_inlier = amount.between(col("min_amount"), col("max_amount")) & (
        F.abs(amount - mean) <= threshold
    )
    iteration = 0
    stats = materialize_to_parquet(
        _compute_product_stats(amounts.withColumn("all_rows", lit(None)), iteration)
    )
    while not stats.filter(has_outliers).isEmpty():
        iteration += 1
        inliers = _join_product_stats(amounts, stats.filter(has_outliers)).filter(
            is_inlier
        )
        total_count = (col("kept_count") + col("removed_count")).alias("all_rows")
        updated_stats = _compute_product_stats(
            inliers.select(*amounts.columns, total_count), iteration
        )
        stats = materialize_to_parquet(
            stats.filter(~has_outliers).unionByName(updated_stats)
        )
    return stats.drop("reach")


def _compute_product_stats(amounts: DataFrame, iteration: int) -> DataFrame:
    """Compute each product's amount statistics and clipping threshold.

    Uses two-pass variance, because a single-pass sum of squares would lose precision.
    """
    row_count = F.sum("count")
    means = amounts.groupBy("productId").agg(
        (F.sum(col("amount") * col("count")) / row_count).alias("mean")
    )
    sum_squared_deviations = F.sum(col("count") * (col("amount") - col("mean")) ** 2)
    stddev = sqrt(sum_squared_deviations / greatest(row_count - 1, lit(1)))
    return (
        _join_product_stats(amounts, means)
        .groupBy("productId")
        .agg(
            row_count.alias("kept_count"),
            zeroifnull(F.max("all_rows") - row_count).alias("removed_count"),
            F.max("mean").alias("mean_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            lit(iteration).alias("rounds"),
            (OUTLIER_STDDEVS * stddev + HALF_CENT).alias("reach"),
        )
    )


def _join_product_stats(amounts: DataFrame, stats: DataFrame) -> DataFrame:
    """Join amounts to per-product statistics with a shuffle hash join.

    Broadcasts would accumulate across iterations, each holding a memory page.
    """
    return null_safe_join(amounts, stats.hint("shuffle_hash"), ["productId"], "inner")

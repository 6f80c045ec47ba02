"""RFM (recency, frequency, monetary) customer segmentation using k-means."""

import sys
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_midnight, utc_date
from tillstream.session import checkpoint_dataframe

FEATURES = ("recency_days", "active_days", "total_sales")

# Training converges once no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 0.01


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM features as of a date and segment, numbered by ascending spend."""
    customers = checkpoint_dataframe(_compute_rfm_features(sales, as_of))
    features, customer_count = _standardise_features(customers)
    if customer_count < 2:
        return customers.withColumn("segment", lit(0))
    # Spark would choose the block solver, which fails with fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=CENTROID_TOLERANCE, maxIter=100, solver="row"
    )
    model = kmeans.fit(
        customers.select(array_to_vector(array(features)).alias("features"))
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    distances = array([_squared_distance(features, centroid) for centroid in centroids])
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _compute_rfm_features(sales: DataFrame, as_of: date) -> DataFrame:
    sale_date = utc_date("transactionDate")
    is_prior_purchase = (col("totalPrice") > 0) & (
        col("transactionDate") < utc_midnight(as_of)
    )
    return (
        sales.filter(all_not_null("customerId") & is_prior_purchase)
        .groupBy("customerId")
        .agg(
            datediff(lit(as_of), F.max(sale_date)).alias("recency_days"),
            count_distinct(sale_date).alias("active_days"),
            F.sum("totalPrice").alias("total_sales"),
        )
    )


def _standardise_features(customers: DataFrame) -> tuple[list[Column], int]:
    """Return the z-scores of the log-transformed features, and the customer count."""
    # Cap the values, or a single infinite amount would corrupt every customer's z-score.
    log_features = [log1p(least(name, lit(sys.float_info.max))) for name in FEATURES]
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    count, *stats = customers.agg(F.count("*"), *stat_exprs).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return scaled, count


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))

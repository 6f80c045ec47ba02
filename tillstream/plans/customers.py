"""Customer reports over the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.repeat_purchases import score_customers
from tillstream.models.segments import segment_customers
from tillstream.operators import customers, sketches, switching
from tillstream.sources.shop import read_archive
from tillstream.sources.workspace import Workspace


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer with spending, activity and favourite brand."""
    return customers.build_customer_profiles(read_archive(spark, data_dir))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with cumulative shares."""
    return customers.rank_customers_by_revenue(read_archive(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort retention and spending by months since first purchase."""
    return customers.compute_cohort_activity(read_archive(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return customers.match_refunds(read_archive(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand transition matrix from each customer's consecutive purchases."""
    return switching.build_transition_matrix(read_archive(spark, data_dir))


def brand_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute steady-state brand shares from the observed transition probabilities."""
    return switching.compute_steady_state_shares(read_archive(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day active customers from one stored sketch per day."""
    table = Workspace.scratch(spark).log_table(
        "daily_customers", sketches.DAILY_SKETCH_SCHEMA
    )
    table.append(
        sketches.build_daily_customer_sketches(read_archive(spark, data_dir)), "archive"
    )
    return sketches.estimate_rolling_customers(table.read())


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers have at least 0.5% of all sales, without grouping by customer."""
    return sketches.estimate_frequent_customers(read_archive(spark, data_dir))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 10)
) -> DataFrame:
    """Assign customers to five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_archive(spark, data_dir), as_of)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 9)
) -> DataFrame:
    """Return each customer's 13-week repeat purchase probability and the actual outcome."""
    return score_customers(read_archive(spark, data_dir), cutoff)

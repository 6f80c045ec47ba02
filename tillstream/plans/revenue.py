"""Revenue reports over the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.forecast import forecast_hours
from tillstream.operators import revenue, totals
from tillstream.operators.sketches import estimate_amount_quantiles
from tillstream.sources.shop import read_archive


def sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived revenue by brand."""
    return totals.BY_BRAND.totals(read_archive(spark, data_dir))


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived revenue by UTC day."""
    return totals.BY_DAY.totals(read_archive(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived revenue by day and hour."""
    return totals.BY_HOUR.totals(read_archive(spark, data_dir))


def sales_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived revenue by payment method."""
    return totals.BY_PAYMENT.totals(read_archive(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived revenue by UTC year and month."""
    return totals.aggregate_monthly_totals(read_archive(spark, data_dir))


def sales_by_local_day(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Lisbon"
) -> DataFrame:
    """Aggregate revenue by day in the shop's local time zone."""
    return revenue.aggregate_by_local_day(read_archive(spark, data_dir), zone)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over brand, payment method and month, including subtotals."""
    return revenue.cube(read_archive(spark, data_dir))


def daily_brand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per brand, with a 7-day average and month-to-date total."""
    return revenue.build_daily_series(read_archive(spark, data_dir))


def monthly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's monthly revenue share, rank and growth."""
    return revenue.compute_monthly_shares(read_archive(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical revenue by day of week and hour of day."""
    return revenue.aggregate_by_hour_of_week(read_archive(spark, data_dir))


def hourly_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trading hour against its baseline revenue to flag spikes and outages."""
    return revenue.score_hourly_anomalies(read_archive(spark, data_dir))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per brand and month."""
    return estimate_amount_quantiles(read_archive(spark, data_dir))


def hourly_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 24)
) -> DataFrame:
    """Return forecast and actual hourly revenue for the two weeks from `cutoff`."""
    return forecast_hours(read_archive(spark, data_dir), cutoff)

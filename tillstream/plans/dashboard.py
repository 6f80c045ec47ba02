"""Dashboard queries and other reports over the totals topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.batch import dashboard, producer, republishing
from tillstream.operators import changelog, panels, reconciliation
from tillstream.operators.messages import decode_totals
from tillstream.operators.totals import BY_BRAND, BY_DAY, BY_HOUR, BY_PAYMENT, Rollup
from tillstream.schemas import SALES_TOPIC
from tillstream.sources.database import get_configured_table
from tillstream.sources.shop import (
    read_archive,
    read_catalog,
    read_checkouts,
    read_output_starts,
    open_recorded_totals,
)
from tillstream.sources.workspace import Workspace
from tillstream.streaming.sales_job import StagedSalesJob


def _read_valid_totals(spark: SparkSession, data_dir: str, *only: Rollup) -> DataFrame:
    records = open_recorded_totals(spark, data_dir).read()
    if only:
        records = records.filter(col("topic").isin([rollup.topic for rollup in only]))
    return changelog.filter_valid_totals(records)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four dashboard panels, with ordered series, revenue shares and hour labels."""
    return dashboard.build_panels(open_recorded_totals(spark, data_dir))


def checkout_to_dashboard(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the producer, streaming job and dashboard end to end on positive-amount checkouts.

    The dashboard uses the maximum total per key, which is only correct when there are no refunds.
    """
    workspace = workspace or Workspace.scratch(spark)
    topic = workspace.topic(SALES_TOPIC)
    checkouts = read_checkouts(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    producer.publish(checkouts, catalog, topic, only=col("totalPrice") > 0)
    StagedSalesJob(workspace, get_configured_table(spark)).catch_up(topic)
    return dashboard.build_panels(dashboard.totals_topics(workspace.topic))


def changelog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record of the totals topics into a typed row, keeping its position columns."""
    return decode_totals(open_recorded_totals(spark, data_dir).read())


def changelog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum total per key, the snapshot used by every panel."""
    snapshot = changelog.build_snapshot(_read_valid_totals(spark, data_dir))
    return snapshot.select("topic", "group_key", "total_sales")


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue shares and legend labels for the brand and payment method pie charts."""
    snapshot = changelog.build_snapshot(
        _read_valid_totals(spark, data_dir, BY_BRAND, BY_PAYMENT)
    )
    return panels.with_share(snapshot).select(
        "topic", "group_key", "total_sales", "share", "label"
    )


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily chart's points in date order, without filling gaps."""
    daily_totals = panels.with_position(
        changelog.build_snapshot(_read_valid_totals(spark, data_dir, BY_DAY))
    )
    return daily_totals.select("position", BY_DAY.key, "total_sales").orderBy(
        "position"
    )


def hour_range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table's totals with labels such as `9:00 - 10:00`."""
    hourly_totals = panels.with_hour_range(
        changelog.build_snapshot(_read_valid_totals(spark, data_dir, BY_HOUR))
    )
    return hourly_totals.select(BY_HOUR.key, "hour_range", "total_sales")


def changelog_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the totals to the latest value per key, and show where the maximum is stale."""
    compacted_topic = Workspace.scratch(spark).topic("latest_totals")
    republishing.compact_totals(open_recorded_totals(spark, data_dir), compacted_topic)
    return republishing.read_compacted(compacted_topic)


def changelog_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each totals message's delta, including decreases from refunds or checkpoint loss."""
    return changelog.compute_deltas(_read_valid_totals(spark, data_dir))


def totals_across_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals across the state resets caused by checkpoint loss."""
    return changelog.sum_totals_across_resets(
        _read_valid_totals(spark, data_dir), read_output_starts(spark, data_dir)
    )


def changelog_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build historical end-of-day snapshots of the brand and payment panels."""
    return changelog.build_daily_snapshots(
        _read_valid_totals(spark, data_dir, BY_BRAND, BY_PAYMENT)
    )


def day_hour_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's daily totals with the sum of its hourly totals."""
    snapshot = changelog.build_snapshot(
        _read_valid_totals(spark, data_dir, BY_DAY, BY_HOUR)
    )
    return reconciliation.reconcile_daily_with_hourly(snapshot)


def published_vs_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's daily revenue with the archive, with and without replayed rows."""
    snapshot = changelog.build_snapshot(_read_valid_totals(spark, data_dir, BY_DAY))
    return reconciliation.reconcile_daily_with_archive(
        snapshot, read_archive(spark, data_dir)
    )


def rebuild_totals_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four totals topics from the archive to recover from checkpoint loss."""
    topic_factory = Workspace.scratch(spark).topic
    republishing.rebuild_totals(read_archive(spark, data_dir), topic_factory)
    published = changelog.with_group_key(dashboard.totals_topics(topic_factory).read())
    return published.select("topic", "group_key", "total_sales")

"""Queries that run each streaming job over the recorded topic until it has caught up."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tillstream.functions.times import utc_week
from tillstream.operators.totals import BY_BRAND, BY_DAY, BY_HOUR, BY_PAYMENT
from tillstream.schemas import SALES_TOPIC
from tillstream.sources.database import (
    DatabaseTable,
    get_configured_table,
    get_configured_or_embedded_table,
)
from tillstream.sources.replay import Replay
from tillstream.sources.shop import (
    read_archive,
    read_catalog,
    open_recorded_sales,
    open_recorded_totals,
)
from tillstream.sources.workspace import Workspace
from tillstream.streaming.archiving import Archiver, Quarantine, RecordArchiver
from tillstream.streaming.boards import DashboardSnapshot, Leaderboard
from tillstream.streaming.closed_hours import FinalizedHourlyTotals
from tillstream.streaming.deduplication import DeduplicatedTotals, TotalsFromArchive
from tillstream.streaming.episodes import CustomerVisits, DuplicateChargeDetector
from tillstream.streaming.job import StreamJob
from tillstream.streaming.running_totals import (
    CatalogRevenue,
    DistinctCustomers,
    RunningTotals,
    SlidingRevenue,
    WeeklyHourTotals,
)
from tillstream.streaming.sales_job import StagedSalesJob
from tillstream.streaming.unusual_sales import SaleAnomalyDetector

SUBSCRIBED_AT = datetime(2025, 3, 24, tzinfo=UTC)


def _run_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    job.catch_up(open_recorded_sales(job.workspace.spark, data_dir))
    return job.read()


def sales_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every sale, publish all four running totals, and return each output's final state."""
    return _run_and_read(
        StagedSalesJob(Workspace.scratch(spark), get_configured_table(spark)), data_dir
    )


def archive_transactions_stream(
    spark: SparkSession, data_dir: str, table: DatabaseTable | None = None
) -> DataFrame:
    """Append every decoded message to a database table and return the table's contents."""
    return _run_and_read(
        Archiver(
            Workspace.scratch(spark), table or get_configured_or_embedded_table(spark)
        ),
        data_dir,
    )


def stream_sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running total published for each brand."""
    return _run_and_read(RunningTotals(Workspace.scratch(spark), BY_BRAND), data_dir)


def stream_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running total published for each UTC day, including late sales."""
    return _run_and_read(RunningTotals(Workspace.scratch(spark), BY_DAY), data_dir)


def stream_sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running total published for each hour, including late sales."""
    return _run_and_read(RunningTotals(Workspace.scratch(spark), BY_HOUR), data_dir)


def stream_sales_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running total published for each payment method."""
    return _run_and_read(RunningTotals(Workspace.scratch(spark), BY_PAYMENT), data_dir)


def stream_from_latest_offsets(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Return the records consumed when starting from the latest offsets as of `subscribed_at`."""
    job = RecordArchiver(Workspace.scratch(spark))
    job.catch_up(open_recorded_sales(spark, data_dir), start=subscribed_at)
    return job.read().select(
        *job.kept, "transactionId", "transactionDate", "totalPrice"
    )


def running_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic one week per batch and return every hourly total published."""
    job = WeeklyHourTotals(Workspace.scratch(spark))
    records = open_recorded_sales(spark, data_dir).read()
    weekly_replay = Replay(
        records, SALES_TOPIC, stretch=unix_date(utc_week("msg_time"))
    )
    for _ in weekly_replay:
        job.catch_up(weekly_replay.topic)
    return job.read()


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid sales and rejected records, and return each record's status."""
    return _run_and_read(Quarantine(Workspace.scratch(spark)), data_dir)


def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per brand, deduplicating retries and applying corrected amounts."""
    return _run_and_read(DeduplicatedTotals(Workspace.scratch(spark)), data_dir)


def stream_totals_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap brand totals from the archive, then add streamed sales not already in it."""
    job = TotalsFromArchive(Workspace.scratch(spark), read_archive(spark, data_dir))
    return _run_and_read(job, data_dir)


def stream_catalog_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue by catalog brand, storage size and colour."""
    job = CatalogRevenue(Workspace.scratch(spark), read_catalog(spark, data_dir))
    return _run_and_read(job, data_dir)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per brand over one-hour windows that slide every 15 minutes."""
    return _run_and_read(SlidingRevenue(Workspace.scratch(spark)), data_dir)


def stream_approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running approximate count of distinct customers per day and brand."""
    return _run_and_read(DistinctCustomers(Workspace.scratch(spark)), data_dir)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final hourly totals, allowing one minute of lateness, and the late sales excluded."""
    job = FinalizedHourlyTotals(Workspace.scratch(spark))
    replay = Replay.in_send_order(open_recorded_sales(spark, data_dir))
    for _ in replay:
        job.catch_up(replay.topic)
    job.close_all()
    return job.read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's sales using a 30-minute inactivity gap."""
    return _run_and_read(CustomerVisits(Workspace.scratch(spark)), data_dir)


def stream_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges within a minute with the same customer, product and quantity but a new ID."""
    return _run_and_read(DuplicateChargeDetector(Workspace.scratch(spark)), data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five products by revenue."""
    return _run_and_read(Leaderboard(Workspace.scratch(spark)), data_dir)


def stream_dashboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from the totals topics into the dashboard snapshot table and return it."""
    job = DashboardSnapshot(Workspace.scratch(spark))
    job.catch_up(open_recorded_totals(spark, data_dir))
    return job.read()


def unusual_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each streamed sale based on the customer's archived sales."""
    job = SaleAnomalyDetector(Workspace.scratch(spark), read_archive(spark, data_dir))
    return _run_and_read(job, data_dir)

"""Data quality audits for the topics and their sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.batch.repair import DeliveryAudit
from tillstream.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from tillstream.operators import sale_audits, topic_audits
from tillstream.operators.messages import decode_sales
from tillstream.operators.totals import ROLLUPS
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.shop import (
    SALES_TABLE,
    TOTALS_TABLE,
    read_archive,
    read_catalog,
    read_output_commits,
    open_recorded_sales,
    open_recorded_totals,
)
from tillstream.sources.workspace import Workspace
from tillstream.streaming.archiving import Archiver

OUTPUT_NAMES = (Archiver.name, *(rollup.topic for rollup in ROLLUPS))


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sales topic record into a typed row, keeping its position columns."""
    return decode_sales(
        open_recorded_sales(spark, data_dir).read(), keep=POSITION_COLUMNS
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON fields, their types and when they first appeared, to detect schema drift."""
    return topic_audits.profile_json_fields(open_recorded_sales(spark, data_dir).read())


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps for every topic partition."""
    sales = (
        open_recorded_sales(spark, data_dir)
        .read()
        .withColumn("source_table", lit(SALES_TABLE))
    )
    totals = (
        open_recorded_totals(spark, data_dir)
        .read()
        .withColumn("source_table", lit(TOTALS_TABLE))
    )
    return topic_audits.compute_partition_health(
        sales.unionByName(totals), ["source_table", "topic"]
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays and the revenue arriving beyond the one-minute allowed lateness."""
    return topic_audits.profile_message_delays(
        open_recorded_sales(spark, data_dir).read()
    )


def lateness_allowance_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales hourly windows would drop, to tune allowed lateness from zero to a week."""
    lateness_minutes = (0, 1, 5, 15, 60, 6 * 60, 24 * 60, 7 * 24 * 60)
    return topic_audits.evaluate_allowed_lateness(
        open_recorded_sales(spark, data_dir).read(), lateness_minutes
    )


def clock_corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue before and after replacing clock-skewed event times with send times."""
    records = open_recorded_sales(spark, data_dir).read()
    return topic_audits.compute_clock_corrected_revenue(
        records, max_lead=5 * MICROS_PER_MINUTE, max_delay=730 * MICROS_PER_DAY
    )


def output_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records and revenue per output as delivered once, duplicated, skipped or pending."""
    records = open_recorded_sales(spark, data_dir).read()
    commits = read_output_commits(spark, data_dir)
    return DeliveryAudit(Workspace.scratch(spark)).run(records, commits, OUTPUT_NAMES)


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs across the archive and the sales topic."""
    streamed = decode_sales(open_recorded_sales(spark, data_dir).read())
    return sale_audits.find_duplicate_ids(read_archive(spark, data_dir), streamed)


def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between messages and the catalogue, and flag unlisted or unsold products."""
    fields = [
        "productId",
        "productName",
        "productBrand",
        "productPrice",
        "productQuantity",
    ]
    sales = decode_sales(open_recorded_sales(spark, data_dir).read(), fields)
    return sale_audits.count_catalog_mismatches(sales, read_catalog(spark, data_dir))


def brand_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify misspelt brands in the archive that split a catalogue brand's revenue."""
    return sale_audits.map_brand_spellings(
        read_archive(spark, data_dir), read_catalog(spark, data_dir)
    )

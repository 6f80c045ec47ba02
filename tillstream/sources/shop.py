"""Readers for the shop's tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillstream.folders import Folder
from tillstream.schemas import (
    CATALOG_SCHEMA,
    CHECKOUT_SCHEMA,
    OUTPUT_COMMIT_SCHEMA,
    OUTPUT_START_SCHEMA,
    SALE_SCHEMA,
    SALES_TOPIC,
)
from tillstream.session import batch_bytes
from tillstream.sources.topics import FolderTopic

SALES_TABLE = "txn_messages"
TOTALS_TABLE = "totals_messages"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decoded sales. The archive has no key and is at-least-once, so duplicates can occur."""
    return _read_table(spark, f"{data_dir}/txn_archive.parquet", SALE_SCHEMA)


def read_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw point-of-sale checkouts, before pricing."""
    return _read_table(spark, f"{data_dir}/checkouts.parquet", CHECKOUT_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, which has one row per product with its current price."""
    return _read_table(spark, f"{data_dir}/phone_catalog.parquet", CATALOG_SCHEMA)


def read_output_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the start events of the outputs that wrote the totals topics."""
    return _read_table(spark, f"{data_dir}/totals_starts.parquet", OUTPUT_START_SCHEMA)


def read_output_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales topic offset ranges consumed by each output's batches."""
    return _read_table(
        spark, f"{data_dir}/output_commits.parquet", OUTPUT_COMMIT_SCHEMA
    )


def open_recorded_sales(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the retained records of the sales topic."""
    return _open_recorded_topic(spark, f"{data_dir}/{SALES_TABLE}.parquet", SALES_TOPIC)


def open_recorded_totals(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the retained records of all four totals topics."""
    return _open_recorded_topic(spark, f"{data_dir}/{TOTALS_TABLE}.parquet", "totals")


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Column names are lowercase in the files, but the jobs use the JSON field names.
    file_schema = StructType(
        [StructField(field.name.lower(), field.dataType) for field in schema]
    )
    return spark.read.schema(file_schema).parquet(path).toDF(*schema.fieldNames())


def _open_recorded_topic(spark: SparkSession, path: str, name: str) -> FolderTopic:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    return FolderTopic(spark, path, name, batch_bytes(spark))

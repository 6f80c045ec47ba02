"""Queries for pricing checkouts and publishing sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, size
from pyspark.sql.types import StringType

from tillstream.batch import producer
from tillstream.functions.json import decode_object, decode_utf8
from tillstream.operators import pricing
from tillstream.operators.messages import decode_sales, encode_sales
from tillstream.schemas import SALE_SCHEMA, SALES_TOPIC, struct_of
from tillstream.sources.shop import (
    read_archive,
    read_catalog,
    read_checkouts,
    open_recorded_sales,
)
from tillstream.sources.workspace import Workspace


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's raw time string and its parsed timestamp."""
    times = read_checkouts(spark, data_dir).select(
        "transactionId", col("transactionDate").alias("time_text"), "transactionDate"
    )
    return pricing.normalize_event_time(times)


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived sale's stated total and its computed total (price times quantity)."""
    sales = read_archive(spark, data_dir).withColumnRenamed(
        "totalPrice", "stated_total"
    )
    amounts = sales.select(
        "transactionId", "productPrice", "productQuantity", "stated_total"
    )
    return pricing.with_line_total(amounts)


def enrich_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert checkouts to typed, priced sales, keeping those with no catalog match."""
    checkouts = read_checkouts(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return pricing.price_checkouts(checkouts, catalog, "left")


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and return each message's key and fields, leaving the timestamp unparsed."""
    topic = Workspace.scratch(spark).topic(SALES_TOPIC)
    producer.publish(
        read_checkouts(spark, data_dir), read_catalog(spark, data_dir), topic
    )
    types = {field.name: field.dataType for field in SALE_SCHEMA} | {
        "transactionDate": StringType()
    }
    return topic.read().select(
        decode_utf8(col("msg_key")).alias("message_key"),
        decode_object(col("msg_value"), struct_of(**types)),
    )


def publish_unsent_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the producer and return the previously unsent sales it publishes."""
    topic = Workspace.scratch(spark).topic(SALES_TOPIC)
    checkouts = read_checkouts(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    producer.resume(checkouts, catalog, open_recorded_sales(spark, data_dir), topic)
    return decode_sales(topic.read())


def replay_archive_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive for consumers that need history beyond the topic's retention."""
    topic = Workspace.scratch(spark).topic(SALES_TOPIC)
    topic.publish(encode_sales(read_archive(spark, data_dir)))
    metadata_columns = {
        "message_key": decode_utf8(col("msg_key")),
        "field_count": size(json_object_keys(col("msg_value").cast("string"))),
    }
    return decode_sales(
        topic.read().withColumns(metadata_columns), keep=list(metadata_columns)
    )

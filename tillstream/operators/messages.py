"""Serialisation and deserialisation of messages on the sales and totals topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, StructType

from tillstream.functions.json import SALE_TIME_FORMAT, decode_object, encode_object
from tillstream.operators.totals import ROLLUPS
from tillstream.schemas import POSITION_COLUMNS, SALE_SCHEMA, SALE_FIELDS, struct_of


def decode_sales(
    records: DataFrame, fields: Sequence[str] = SALE_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each record into a row of its `keep` columns followed by the sale's `fields`.

    Malformed messages yield null fields rather than being dropped. Catalyst does not prune the
    parser's schema, so request only the fields you need to avoid converting the rest.
    """
    schema = StructType([SALE_SCHEMA[name] for name in fields])
    return records.select(*keep, decode_object(col("msg_value"), schema))


def encode_sales(sales: DataFrame) -> DataFrame:
    """Encode each sale as a message keyed by transaction id, truncating timestamps to seconds."""
    value = encode_object(*SALE_FIELDS, time_format=SALE_TIME_FORMAT)
    return sales.select(col("transactionId").alias("key"), value.alias("value"))


def encode_rows(rows: DataFrame) -> DataFrame:
    """Encode each row as an unkeyed message containing all its columns."""
    return rows.select(encode_object(*rows.columns).alias("value"))


def decode_totals(records: DataFrame) -> DataFrame:
    """Decode each record from the four totals topics, populating only its topic's key column."""
    schema = struct_of(**{r.key: r.key_type for r in ROLLUPS}, total_sales=DoubleType())
    metadata_cols = ["topic", *POSITION_COLUMNS, "msg_time"]
    key_cols = [when(col("topic") == r.topic, col(r.key)).alias(r.key) for r in ROLLUPS]
    return (
        records.filter(col("topic").isin([rollup.topic for rollup in ROLLUPS]))
        .select(*metadata_cols, decode_object(col("msg_value"), schema))
        .select(*metadata_cols, *key_cols, "total_sales")
    )

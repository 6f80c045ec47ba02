"""Batch and streaming revenue totals by brand, day, hour, payment method and month."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    month,
    substring_index,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampType

from tillstream.functions.times import utc_date, utc_hour, to_utc_timestamp_ntz


@dataclass(frozen=True)
class Rollup:
    """A sales aggregation, defined by its grouping key and output topic."""

    topic: str
    key: str
    key_type: DataType
    sale_field: str
    bucket: Callable[[str], Column] = col

    def key_of_sale(self) -> Column:
        return self.bucket(self.sale_field).alias(self.key)

    def key_as_text(self) -> Column:
        """Cast the key to an order-preserving string, with timestamps in UTC to the second."""
        if self.key_type == TimestampType():
            return substring_index(
                to_utc_timestamp_ntz(self.key).cast("string"), ".", 1
            )
        return col(self.key).cast("string")

    def totals(self, sales: DataFrame) -> DataFrame:
        """Sum `totalPrice` per key. Null keys form their own group, and null amounts are ignored.

        Streaming deliberately uses no watermark: daily and hourly windows never close, so late
        sales are always counted. State grows by only 25 keys a day.
        """
        return sales.groupBy(self.key_of_sale()).agg(
            F.sum("totalPrice").alias("total_sales")
        )


# Topic names and key fields are part of the contract between the feed's producers and consumers.
BY_BRAND = Rollup("sales_per_category", "productBrand", StringType(), "productBrand")
BY_DAY = Rollup(
    "sales_per_day", "transaction_date", DateType(), "transactionDate", utc_date
)
BY_HOUR = Rollup(
    "sales_per_hour", "transaction_hour", TimestampType(), "transactionDate", utc_hour
)
BY_PAYMENT = Rollup(
    "sales_per_payment", "payment_method", StringType(), "paymentMethod"
)
ROLLUPS = (BY_BRAND, BY_DAY, BY_HOUR, BY_PAYMENT)


def aggregate_all_rollups(sales: DataFrame) -> DataFrame:
    """Compute all four rollups in one pass, returning `topic`, the four keys and `total_sales`."""
    keys = [rollup.key for rollup in ROLLUPS]
    topic = coalesce(*(when(grouping(r.key) == 0, r.topic) for r in ROLLUPS))
    return (
        sales.select(*(rollup.key_of_sale() for rollup in ROLLUPS), "totalPrice")
        .groupingSets([[key] for key in keys], *keys)
        .agg(topic.alias("topic"), F.sum("totalPrice").alias("total_sales"))
    )


def aggregate_monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by UTC year and month."""
    date = utc_date("transactionDate")
    return sales.groupBy(year(date).alias("year"), month(date).alias("month")).agg(
        F.sum("totalPrice").alias("total_sales")
    )


def count_sales_by_brand(sales: DataFrame) -> DataFrame:
    """Count sales rows (not units sold) per brand, including duplicates."""
    return sales.groupBy("productBrand").count()

"""Stateful streaming aggregations published as changelogs.

Each micro-batch publishes the cumulative values of every key it updated. These jobs use no
watermark, so late-arriving sales are counted and future-dated sales do not trigger state eviction.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, window

from tillstream.folders import empty_dataframe
from tillstream.functions.times import utc_week
from tillstream.operators.changelog import compact_changelog
from tillstream.operators.joins import join_dimension
from tillstream.operators.messages import decode_sales, encode_rows
from tillstream.operators.sketches import customer_sketch
from tillstream.operators.totals import BY_DAY, BY_HOUR, BY_PAYMENT, Rollup
from tillstream.schemas import RECORD_SCHEMA
from tillstream.sources.workspace import Workspace
from tillstream.streaming.job import (
    IMMEDIATE_TRIGGER,
    Output,
    StreamJob,
    small_state_settings,
)

# Trigger interval for payment totals in live mode. The other three rollups trigger immediately.
PAYMENT_TRIGGER_INTERVAL = "10 seconds"


class ChangelogJob(StreamJob):
    """Publishes updates to `aggregate` as unkeyed JSON to the topic named after the job."""

    keys: Sequence[str]
    interval = IMMEDIATE_TRIGGER

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Aggregate the records into one row per key."""

    def outputs(self, records: DataFrame) -> list[Output]:
        return [self._changelog(self.aggregate(records))]

    def read(self) -> DataFrame:
        schema = self.aggregate(
            empty_dataframe(self.workspace.spark, RECORD_SCHEMA)
        ).schema
        return compact_changelog(
            self.workspace.topic(self.name).read(), schema, self.keys
        )

    def _changelog(self, totals: DataFrame) -> Output:
        settings = small_state_settings(self.workspace.spark)
        return Output(
            self.name, totals, self._publish, "update", self.interval, settings
        )

    def _publish(self, updated_totals: DataFrame, idempotency_key: str) -> None:
        # Replays are safe because they republish the same cumulative values.
        self.workspace.topic(self.name).publish(encode_rows(updated_totals))


class RunningTotals(ChangelogJob):
    """Running revenue by brand, day, hour or payment method."""

    def __init__(self, workspace: Workspace, rollup: Rollup):
        super().__init__(workspace)
        self.rollup = rollup
        self.name = rollup.topic
        self.keys = [rollup.key]
        self.interval = (
            PAYMENT_TRIGGER_INTERVAL if rollup == BY_PAYMENT else IMMEDIATE_TRIGGER
        )

    def aggregate(self, records: DataFrame) -> DataFrame:
        return self.rollup.totals(
            decode_sales(records, [self.rollup.sale_field, "totalPrice"])
        )

    def output_of(self, sales: DataFrame) -> Output:
        """Build the changelog output from already decoded sales."""
        return self._changelog(self.rollup.totals(sales))


class WeeklyHourTotals(ChangelogJob):
    """Running revenue by hour, with each total labelled by the week of its latest message.

    With one week per micro-batch, `batch_week` identifies the batch and `read` returns the full
    changelog.
    """

    name = "sales_per_hour_by_week"
    keys = ("batch_week", BY_HOUR.key)

    def aggregate(self, records: DataFrame) -> DataFrame:
        sales = decode_sales(
            records, ["transactionDate", "totalPrice"], keep=["msg_time"]
        )
        return sales.groupBy(BY_HOUR.key_of_sale()).agg(
            F.sum("totalPrice").alias("total_sales"),
            utc_week(F.max("msg_time")).alias("batch_week"),
        )


class SlidingRevenue(ChangelogJob):
    """Revenue by brand over a 60-minute window that slides every 15 minutes."""

    name = "sales_per_sliding_hour"
    keys = ("window_start", "window_end", "productBrand")

    def aggregate(self, records: DataFrame) -> DataFrame:
        sales = decode_sales(records, ["productBrand", "transactionDate", "totalPrice"])
        return (
            sales.groupBy(
                window("transactionDate", "60 minutes", "15 minutes"), "productBrand"
            )
            .agg(
                count("*").alias("sale_count"), F.sum("totalPrice").alias("total_sales")
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )


class CatalogRevenue(ChangelogJob):
    """Running revenue by catalogue brand, storage and colour. Unmatched products get null keys."""

    name = "sales_per_variant"
    keys = ("productBrand", "storage", "colour")

    def __init__(self, workspace: Workspace, catalog: DataFrame):
        super().__init__(workspace)
        self.catalog = catalog.select("productId", *self.keys)

    def aggregate(self, records: DataFrame) -> DataFrame:
        sales = decode_sales(records, ["productId", "productQuantity", "totalPrice"])
        return (
            join_dimension(sales, self.catalog, "productId", "left")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("sale_count"),
                F.sum("productQuantity").alias("units"),
                F.sum("totalPrice").alias("total_sales"),
            )
        )


class DistinctCustomers(ChangelogJob):
    """Approximate distinct customers per day and brand. State holds HLL sketches, not raw IDs."""

    name = "customers_per_day"
    keys = (BY_DAY.key, "productBrand")

    def aggregate(self, records: DataFrame) -> DataFrame:
        sales = decode_sales(records, ["productBrand", "customerId", "transactionDate"])
        return sales.groupBy(BY_DAY.key_of_sale(), "productBrand").agg(
            count("*").alias("sale_count"),
            hll_sketch_estimate(customer_sketch()).alias("approx_customers"),
        )

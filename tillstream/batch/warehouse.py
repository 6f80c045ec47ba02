"""Tables bootstrapped from the archive and updated incrementally from the sales topic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, lit
from pyspark.sql.types import StructType

from tillstream.folders import Folder
from tillstream.functions.amounts import share_of_group_total
from tillstream.operators.archive import (
    aggregate_daily_brand_totals,
    get_latest_per_id,
    deduplicate_by_id,
    merge_daily_brand_totals,
)
from tillstream.operators.joins import null_safe_join, salt_column
from tillstream.operators.messages import decode_sales
from tillstream.operators.totals import BY_DAY
from tillstream.schemas import RECORD_SCHEMA, SALE_SCHEMA, SEND_ORDER_COLUMNS
from tillstream.session import cached, checkpoint_dataframe, scoped_settings
from tillstream.sources.workspace import Workspace

SHARDS_PER_CORE = 8
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class CurrentSales:
    """A table holding the latest row for each transaction id.

    Each merge rewrites the whole table to a new Parquet directory. The table is bucketed by id, so
    neither merges nor reads shuffle it.
    """

    def __init__(self, workspace: Workspace):
        send_order_schema = StructType(
            [RECORD_SCHEMA[name] for name in SEND_ORDER_COLUMNS]
        )
        schema = (
            StructType([*SALE_SCHEMA])
            .add("merge_action", "string")
            .add("sent", send_order_schema)
        )
        self.table = workspace.bucketed_table("current_sales", schema, "transactionId")

    def load(self, archive: DataFrame) -> None:
        """Run the initial load from the archive, unless it is already loaded."""
        metadata_columns = {"merge_action": lit("kept"), "sent": lit(None)}
        self.table.upsert(
            deduplicate_by_id(archive).withColumns(metadata_columns), "archive"
        )

    def merge(self, records: DataFrame, delivery_id: str) -> None:
        """Upsert the latest message for each id, unless the stored row is from a later message.

        Deliveries can therefore be merged in any order. Merges are idempotent per `delivery_id`.
        """
        with cached(
            get_latest_per_id(decode_sales(records, keep=SEND_ORDER_COLUMNS)),
            measure=True,
        ) as latest:
            existing = self.table.read(
                matching=latest.select("transactionId")
            ).selectExpr(
                "transactionId", "sent AS stored_sent", "'replaced' AS merge_action"
            )
            updates = latest.join(existing, "transactionId", "left").filter(
                "stored_sent IS NULL OR sent >= stored_sent"
            )
            self.table.upsert(
                updates.fillna({"merge_action": "inserted"}), f"delivery.{delivery_id}"
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("sent")


class DailyTotals:
    """Revenue per day and brand. Each merge rewrites only the affected days.

    `previous_sales`, `added_sales` and `merge_action` describe the day's most recent merge.
    """

    def __init__(self, workspace: Workspace):
        self.table = workspace.keyed_table(
            "daily_brand_sales",
            "transaction_date date, productBrand string, previous_sales double, "
            "added_sales double, total_sales double, merge_action string",
            ["transaction_date"],
        )

    def load(self, archive: DataFrame) -> None:
        """Run the initial load from the archive, unless it is already loaded."""
        totals = aggregate_daily_brand_totals(archive)
        self.table.upsert(
            merge_daily_brand_totals(totals, added=totals.limit(0)), "archive"
        )

    def merge(self, records: DataFrame, delivery_id: str) -> None:
        """Add the records' sales to the daily totals. Idempotent per `delivery_id`."""
        sales = decode_sales(records, ["productBrand", "totalPrice", "transactionDate"])
        added_totals = checkpoint_dataframe(aggregate_daily_brand_totals(sales))
        existing_totals = self.table.read(
            matching=added_totals.select("transaction_date").distinct()
        )
        self.table.upsert(
            merge_daily_brand_totals(existing_totals, added_totals),
            f"delivery.{delivery_id}",
        )


class DailyExport:
    """A plain Parquet export of sales, partitioned by UTC date, for reports that read single days.

    Data is never deleted: replaced partitions are moved under `_replaced`, which Parquet readers
    ignore.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        schema = StructType([*SALE_SCHEMA]).add(BY_DAY.key, BY_DAY.key_type)
        # By default Spark runs one listing task per subdirectory, which is slow to schedule.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with scoped_settings(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return self.spark.read.schema(schema).parquet(self.folder)

    def write(self, sales: DataFrame) -> None:
        """Stage all the sales, then replace only the date partitions they belong to."""
        export_id = uuid.uuid4().hex
        staging_path, backup_path = (
            f"{self.folder}/{subdir}/{export_id}" for subdir in ("_new", "_replaced")
        )
        self._in_shards(sales).write.partitionBy(BY_DAY.key).parquet(staging_path)
        existing_partitions = set(Folder(self.spark, self.folder).names())
        for partition in Folder(self.spark, staging_path).names():
            if partition in existing_partitions:
                Folder(self.spark, backup_path).create()
                Folder(self.spark, f"{self.folder}/{partition}").move_to(
                    f"{backup_path}/{partition}"
                )
            Folder(self.spark, f"{staging_path}/{partition}").move_to(
                f"{self.folder}/{partition}"
            )

    def _in_shards(self, sales: DataFrame) -> DataFrame:
        dated_sales = sales.select(*SALE_SCHEMA.fieldNames(), BY_DAY.key_of_sale())
        # Shard each day in proportion to its row count, so a low-volume day becomes one file.
        # The window and the broadcast only process one row per calendar day.
        total_shards = (
            SHARDS_PER_CORE * sales.sparkSession.sparkContext.defaultParallelism
        )
        num_shards = ceil(share_of_group_total("count") * total_shards).alias("shards")
        shards_per_day = (
            dated_sales.groupBy(BY_DAY.key).count().select(BY_DAY.key, num_shards)
        )
        sharded = null_safe_join(
            dated_sales, broadcast(shards_per_day), [BY_DAY.key], "left"
        ).withColumn("shard", salt_column(["transactionId"], col("shards")))
        # Rebalancing splits any shard that is still skewed, such as one full of duplicate rows.
        return sharded.hint("rebalance", BY_DAY.key, "shard").select(
            dated_sales.columns
        )

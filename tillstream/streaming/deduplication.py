"""Running totals over deduplicated sales."""

from sys import float_info

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillstream.functions.amounts import sum_or_zero
from tillstream.functions.rows import all_not_null
from tillstream.operators.changelog import compact_changelog
from tillstream.operators.joins import null_safe_join
from tillstream.operators.messages import decode_sales, encode_rows
from tillstream.operators.totals import BY_DAY
from tillstream.schemas import SEND_ORDER_COLUMNS
from tillstream.session import cached, staged
from tillstream.sources.workspace import Workspace
from tillstream.streaming.job import Output, StreamJob, large_state_settings

# Width of a magnitude bucket in powers of two. Amounts in a bucket share one exact decimal sum.
MAGNITUDE_BITS = 40
_DAY_AND_BRAND = ["transaction_date", "productBrand"]
_PUBLISHED_SCHEMA = (
    "transaction_date date, productBrand string, sale_count long, total_sales double"
)


class DeduplicatedTotals(StreamJob):
    """Computes revenue per day and brand using only the latest message for each transaction ID.

    When an ID reappears, its previous contribution is retracted and its latest version is added.
    The state store keeps each ID's first message, so a batch looks up only its own IDs instead of
    scanning the full history. Only the few IDs with multiple messages are stored in `revisions`.

    Sums are decimals bucketed by magnitude, so retracting an outlier leaves no rounding error.
    """

    name = "deduplicated_sales"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.topic = workspace.topic(self.name)
        self.sums = workspace.keyed_table(
            self.name,
            "transaction_date date, productBrand string, magnitude long, sale_count long, "
            "units decimal(38, 12)",
            [*_DAY_AND_BRAND, "magnitude"],
        )
        self.revisions = workspace.keyed_table(
            "revised_sales",
            "transactionId string, "
            "counted struct<transaction_date date, productBrand string, amount double>",
            ["transactionId"],
        )

    def outputs(self, records: DataFrame) -> list[Output]:
        fields = ["transactionId", "productBrand", "totalPrice", "transactionDate"]
        amount = zeroifnull("totalPrice").alias("amount")
        send_order = struct(*SEND_ORDER_COLUMNS).alias("sent")
        version = struct(BY_DAY.key_of_sale(), "productBrand", amount).alias("version")
        transactions = (
            decode_sales(records, fields, keep=SEND_ORDER_COLUMNS)
            .filter(all_not_null("transactionId"))
            .groupBy("transactionId")
            .agg(
                count("*").alias("messages"),
                max_by(version, send_order).alias("latest"),
                # An arbitrary message from the ID's first batch, kept in state across batches.
                first(struct(send_order, version)).alias("first"),
            )
        )
        # Include the batch's record positions to detect whether an ID was first seen in this batch.
        combined = transactions.unionByName(
            records.select(send_order), allowMissingColumns=True
        )
        settings = large_state_settings(self.workspace.spark)
        return [Output(self.name, combined, self._apply, "update", settings=settings)]

    def read(self) -> DataFrame:
        totals = compact_changelog(
            self.topic.read(), StructType.fromDDL(_PUBLISHED_SCHEMA), _DAY_AND_BRAND
        )
        # A key whose sales were all retracted is published with a count of 0.
        return totals.filter(col("sale_count") > 0)

    def _apply(self, batch: DataFrame, tag: str) -> None:
        with staged(self.workspace.spark, batch) as df:
            transactions = df.filter("messages > 0")
            positions = df.filter("sent IS NOT NULL")
            duplicates = transactions.filter("messages > 1").withColumn(
                "sent", col("first.sent")
            )
            deltas = _signed_contributions(transactions, col("latest"), sign=1)
            if self.sums.exists():
                already_seen = duplicates.join(
                    positions.select("sent"), "sent", "left_anti"
                )
                revisions = self.revisions.read(
                    matching=duplicates.select("transactionId")
                )
                previous = already_seen.join(revisions, "transactionId", "left")
                retractions = _signed_contributions(
                    previous, coalesce("counted", "first.version"), sign=-1
                )
                deltas = deltas.unionByName(retractions)
            # Write the sums first because they depend on the revisions from before this batch.
            updated_keys = self.sums.add(deltas, tag).select(_DAY_AND_BRAND)
            self.revisions.upsert(
                duplicates.withColumnRenamed("latest", "counted"), tag
            )
        self.topic.publish(
            encode_rows(_aggregate_totals(self.sums.read(matching=updated_keys)))
        )


def _signed_contributions(
    transactions: DataFrame, version: Column, sign: int
) -> DataFrame:
    amount = greatest(
        least(version["amount"], lit(float_info.max)), lit(-float_info.max)
    )
    magnitude = floor(log2(F.abs(amount) + 1) / MAGNITUDE_BITS)
    return transactions.select(
        *(version[name].alias(name) for name in _DAY_AND_BRAND),
        magnitude.alias("magnitude"),
        lit(sign).alias("sale_count"),
        (sign * amount / _scale_factor(magnitude))
        .cast("decimal(28, 12)")
        .alias("units"),
    )


def _aggregate_totals(sums: DataFrame) -> DataFrame:
    return sums.groupBy(_DAY_AND_BRAND).agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum(col("units") * _scale_factor(col("magnitude"))).alias("total_sales"),
    )


def _scale_factor(magnitude: Column) -> Column:
    return F.pow(2.0, magnitude * MAGNITUDE_BITS)


class TotalsFromArchive(StreamJob):
    """Maintains brand totals seeded from an archive, skipping sales that are already archived.

    The archive is read only on the first run; restarts use the stored results. Archived IDs are
    kept in a bucketed table, so lookups never shuffle them, regardless of batch size.
    """

    name = "lifetime_sales_per_brand"

    def __init__(self, workspace: Workspace, archive: DataFrame):
        super().__init__(workspace)
        self.archive = archive
        self.topic = workspace.topic(self.name)
        self.archived_ids = workspace.bucketed_table(
            "archived_ids", "transactionId string", "transactionId"
        )
        self.totals = workspace.keyed_table(
            self.name,
            "productBrand string, opening_sales double, skipped_count long, added_count long, "
            "total_sales double",
            ["productBrand"],
        )

    def prepare(self) -> None:
        ids = (
            self.archive.filter(all_not_null("transactionId"))
            .select("transactionId")
            .distinct()
        )
        self.archived_ids.upsert(ids, "opening")
        initial_amounts = self.archive.select(
            "productBrand",
            zeroifnull("totalPrice").alias("opening_sales"),
            lit(0).alias("skipped_count"),
            lit(0).alias("added_count"),
            zeroifnull("totalPrice").alias("total_sales"),
        )
        self.totals.add(initial_amounts, "opening")
        # Publish the current totals, since the initial ones would be stale after a restart.
        self.topic.publish(encode_rows(self.totals.read()))

    def outputs(self, records: DataFrame) -> list[Output]:
        sales = decode_sales(records, ["transactionId", "productBrand", "totalPrice"])
        return [Output(self.name, sales, self._add)]

    def read(self) -> DataFrame:
        return compact_changelog(
            self.topic.read(), self.totals.schema, self.totals.keys
        )

    def _add(self, sales: DataFrame, tag: str) -> None:
        sales_by_id = sales.groupBy("transactionId", "productBrand").agg(
            count("*").alias("messages"), sum_or_zero("totalPrice").alias("amount")
        )
        with cached(sales_by_id, measure=True):
            ids = sales_by_id.select("transactionId")
            archived = self.archived_ids.read(matching=ids).withColumn(
                "is_archived", lit(True)
            )
            is_new = col("is_archived").isNull()
            deltas = null_safe_join(sales_by_id, archived, ids.columns, "left").select(
                "productBrand",
                lit(0.0).alias("opening_sales"),
                when(is_new, 0).otherwise(col("messages")).alias("skipped_count"),
                when(is_new, col("messages")).otherwise(0).alias("added_count"),
                when(is_new, col("amount")).otherwise(0).alias("total_sales"),
            )
            updated_totals = self.totals.add(deltas, tag)
        self.topic.publish(encode_rows(updated_totals))

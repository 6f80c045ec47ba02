"""Maintenance of the sales archive, which has at-least-once writes and no primary key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    lit,
    some,
    struct,
    when,
)

from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_date
from tillstream.operators.changelog import latest
from tillstream.schemas import SALE_FIELDS, SEND_ORDER_COLUMNS

_NON_KEY_COLUMNS = [name for name in SALE_FIELDS if name != "transactionId"]


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate on all ten sale fields, adding each row's occurrence count as `copies`.

    Identical rows with a null id may be separate sales, so they are all kept and skip the shuffle.
    """
    has_id = col("transactionId").isNotNull()
    deduplicated = (
        sales.filter(has_id).groupBy(*SALE_FIELDS).agg(count("*").alias("copies"))
    )
    null_id_sales = sales.filter(~has_id).select(
        *SALE_FIELDS, lit(1).cast("long").alias("copies")
    )
    return deduplicated.unionByName(null_id_sales)


def deduplicate_by_id(sales: DataFrame) -> DataFrame:
    """Keep the maximum row per id, a deterministic choice given that the archive is unordered."""
    return _aggregate_by_id(sales, F.max)


def get_latest_per_id(messages: DataFrame) -> DataFrame:
    """Return the sale from the latest decoded message per id, with its send order as `sent`."""
    return _aggregate_by_id(messages, latest, struct(*SEND_ORDER_COLUMNS).alias("sent"))


def _aggregate_by_id(
    sales: DataFrame, agg_func: Callable[[Column], Column], *extra_cols: Column
) -> DataFrame:
    return (
        sales.filter(all_not_null("transactionId"))
        .groupBy("transactionId")
        .agg(agg_func(struct(*_NON_KEY_COLUMNS, *extra_cols)).alias("sale"))
        .select("transactionId", "sale.*")
    )


def aggregate_daily_brand_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        utc_date("transactionDate").alias("transaction_date"), "productBrand"
    ).agg(F.sum("totalPrice").alias("total_sales"))


def merge_daily_brand_totals(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Sum existing and added daily brand totals, reporting both amounts and the merge action."""
    is_added = col("is_added")
    combined = existing.select(added.columns).withColumn("is_added", lit(False))
    combined = combined.unionByName(added.withColumn("is_added", lit(True)))
    action = when(every(is_added), "inserted").when(some(is_added), "updated")
    return combined.groupBy("transaction_date", "productBrand").agg(
        F.sum(when(~is_added, col("total_sales"))).alias("previous_sales"),
        F.sum(when(is_added, col("total_sales"))).alias("added_sales"),
        F.sum("total_sales").alias("total_sales"),
        action.otherwise("kept").alias("merge_action"),
    )


def build_daily_manifest(exported: DataFrame) -> DataFrame:
    """Summarise an export by day so it can be reconciled with its source."""
    return exported.groupBy("transaction_date").agg(
        count("*").alias("row_count"),
        count_distinct("transactionId").alias("distinct_ids"),
        F.sum("totalPrice").alias("total_sales"),
        F.min("transactionDate").alias("first_sale"),
        F.max("transactionDate").alias("last_sale"),
    )

"""Customer reports.

Sales can be heavily skewed towards one account, such as the walk-in account. To avoid sending all
of a customer's rows to one task, these reports pre-aggregate by day, month or brand, or use the
range-partitioned scans in `operators.ordering`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    lit,
    months_between,
    struct,
    try_divide,
    when,
)

from tillstream.functions.amounts import sum_or_zero
from tillstream.functions.rows import all_not_null, is_purchase, is_refund
from tillstream.functions.times import utc_date, utc_month
from tillstream.operators.joins import fits_broadcast, null_safe_join, filter_by_keys
from tillstream.operators.ordering import with_previous_non_null, with_running_sums
from tillstream.session import cached


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Return one row per customer with spend, activity and favourite brand."""
    # Grouping sets compute each customer's per-brand and per-date aggregates in a single scan.
    subtotals = (
        sales.filter(all_not_null("customerId"))
        .withColumn("date", utc_date("transactionDate"))
        .groupingSets(
            [["customerId", "productBrand"], ["customerId", "date"]],
            *("customerId", "productBrand", "date"),
        )
        .agg(
            (grouping("date") == 1).alias("is_brand"),
            count("*").alias("rows"),
            F.sum("productQuantity").alias("units"),
            F.sum("totalPrice").alias("amount"),
            F.min("transactionDate").alias("first_sale"),
            F.max("transactionDate").alias("last_sale"),
        )
    )

    def sum_over_brands(name: str) -> Column:
        return F.sum(when(col("is_brand"), col(name)))

    brand_sort_key = when(
        all_not_null("productBrand"), struct(-col("rows"), "productBrand")
    )
    return subtotals.groupBy("customerId").agg(
        sum_over_brands("rows").alias("sale_count"),
        sum_over_brands("units").alias("units"),
        sum_over_brands("amount").alias("total_sales"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        count("date").alias("active_days"),
        count("productBrand").alias("brand_count"),
        F.min(brand_sort_key)["productBrand"].alias("top_brand"),
    )


def rank_customers_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, with individual and cumulative revenue shares."""
    revenue = (
        sales.filter(all_not_null("customerId", "totalPrice"))
        .groupBy("customerId")
        .agg(F.sum("totalPrice").alias("total_sales"))
    )
    order_by = [desc("total_sales"), "customerId"]
    ranked = with_running_sums(
        revenue, order_by, position=lit(1), revenue=col("total_sales")
    )
    return ranked.select(
        "customerId",
        "position",
        "total_sales",
        try_divide("total_sales", "revenue_overall").alias("share"),
        try_divide("revenue", "revenue_overall").alias("cumulative_share"),
    )


def compute_cohort_activity(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    active_months = (
        sales.filter(is_purchase("customerId", "transactionDate"))
        .groupBy("customerId", utc_month("transactionDate").alias("month"))
        .agg(F.sum("totalPrice").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerId"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    counts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("customers"), sum_or_zero("amount").alias("total_sales"))
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (col("customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def match_refunds(sales: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest purchase of that product as of the refund time.

    The as-of join runs as one ordered scan over purchases and refund times. Joining on customer
    and product would pair every walk-in refund with every walk-in purchase of the product.
    """
    item_keys = ["customerId", "productId"]
    event_keys = [*item_keys, "transactionDate"]
    refunds = sales.filter(is_refund())
    events = sales.filter(
        all_not_null(*event_keys) & (is_refund() | is_purchase("transactionId"))
    )
    purchase = struct(
        struct(*item_keys).alias("item"), "transactionId", "transactionDate"
    )
    with cached(refunds.select(item_keys).distinct(), measure=True) as refunded_items:
        # Most items are never refunded, so filter them out early if a broadcast join is possible.
        if fits_broadcast(refunded_items):
            events = filter_by_keys(events, refunded_items)
        # Collapse duplicates and simultaneous sales to one row per item, timestamp and event type.
        unique_events = events.groupBy(*event_keys, is_refund().alias("is_refund")).agg(
            F.max("transactionId").alias("transactionId")
        )
        ordered = with_previous_non_null(
            unique_events,
            [*event_keys, "is_refund"],
            "purchase",
            when(~col("is_refund"), purchase),
        )
    matches = ordered.filter(
        col("is_refund") & (col("purchase.item") == struct(*item_keys))
    )
    return null_safe_join(
        refunds, matches.select(*event_keys, "purchase"), event_keys, "left"
    ).select(
        col("transactionId").alias("refund_id"),
        *item_keys,
        col("transactionDate").alias("refund_time"),
        col("totalPrice").alias("refund_total"),
        col("purchase.transactionId").alias("purchase_id"),
        col("purchase.transactionDate").alias("purchase_time"),
    )

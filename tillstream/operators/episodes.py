"""Time-based grouping of sales: visit sessionisation and duplicate charge detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.rows import all_not_null, is_purchase
from tillstream.functions.times import MICROS_PER_MINUTE, periods_since_epoch
from tillstream.operators.joins import null_safe_join
from tillstream.operators.ordering import with_previous_non_null, with_running_sums

VISIT_GAP = 30 * MICROS_PER_MINUTE
DUPLICATE_CHARGE_WINDOW = MICROS_PER_MINUTE
CHARGE_BUCKET_DURATION = 5 * MICROS_PER_MINUTE

CHARGE_COLUMNS = (
    "transactionId",
    "customerId",
    "productId",
    "productQuantity",
    "transactionDate",
)
CHARGE_BUCKET_KEYS = ("customerId", "productId", "productQuantity", "slot")


def aggregate_partial_visits(sales: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's sales into 30-minute buckets, which never span two visits.

    This is a plain aggregation that yields at most 48 rows per customer per day.
    """
    return (
        sales.filter(all_not_null("customerId", "transactionDate"))
        .groupBy(
            "customerId",
            periods_since_epoch("transactionDate", VISIT_GAP).alias("slot"),
        )
        .agg(
            F.min("transactionDate").alias("first_sale"),
            F.max("transactionDate").alias("last_sale"),
            count("*").alias("sale_count"),
            F.sum("totalPrice").alias("total_sales"),
        )
        .drop("slot")
    )


def merge_visits(visits: DataFrame) -> DataFrame:
    """Merge each customer's partial or complete visits that are at most `VISIT_GAP` apart."""
    customer_window = Window.partitionBy("customerId").orderBy(
        "first_sale", "last_sale"
    )
    previous_end = F.max("last_sale").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = unix_micros("first_sale") - unix_micros(previous_end) <= VISIT_GAP
    return (
        visits.withColumn(
            "opens_at", when(is_same_visit, None).otherwise(col("first_sale"))
        )
        .withColumn("visit", F.max("opens_at").over(customer_window))
        .groupBy("customerId", col("visit").alias("first_sale"))
        .agg(
            F.max("last_sale").alias("last_sale"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def charges(sales: DataFrame) -> DataFrame:
    """Return purchases with all charge columns set, deduplicated so message retries count once."""
    return sales.filter(is_purchase(*CHARGE_COLUMNS)).select(*CHARGE_COLUMNS).distinct()


def assign_charge_buckets(charge_rows: DataFrame) -> DataFrame:
    """Assign each charge to its time bucket, and also the next if its duplicate window overlaps it.

    Buckets can then be processed independently, and a hot customer key is spread over many of them.
    """
    window_end = timestamp_micros(
        unix_micros("transactionDate") + DUPLICATE_CHARGE_WINDOW
    )
    buckets = sequence(
        _charge_bucket_index(), periods_since_epoch(window_end, CHARGE_BUCKET_DURATION)
    )
    return charge_rows.withColumn("slot", explode(buckets))


def find_duplicate_charges(bucketed_charges: DataFrame) -> DataFrame:
    """Find charges that match other transaction ids in the preceding minute, and count those ids.

    A sweep line avoids generating pairs. Each charge keeps its id active for one minute, extending
    the id's previous interval if they overlap, so a running sum of start and expiry events counts
    the active ids. The sum returns to 0 between buckets, so it can run over the whole table and
    split a skewed bucket across tasks.
    """
    unique_charges = bucketed_charges.distinct()
    # Most buckets hold a single charge and can skip the sorts below.
    multi_charge_buckets = (
        unique_charges.groupBy(*CHARGE_BUCKET_KEYS).count().filter("count > 1")
    )
    candidates = null_safe_join(
        unique_charges, multi_charge_buckets, CHARGE_BUCKET_KEYS, "left_semi"
    )

    charged_at = unix_micros("transactionDate")
    charge_key = struct(*CHARGE_BUCKET_KEYS, "transactionId")
    expires_at = charged_at + DUPLICATE_CHARGE_WINDOW + 1
    order_by = [*CHARGE_BUCKET_KEYS, "transactionId", "transactionDate"]
    interval = struct(charge_key.alias("holder"), expires_at.alias("goes"))
    overlaps_previous = (col("before.holder") == charge_key) & (
        col("before.goes") > charged_at
    )
    overlap_flag = when(overlaps_previous, 1).otherwise(0)
    events = array(
        _event_struct(charged_at, 1 - overlap_flag, is_charge=True),
        _event_struct(col("before.goes"), overlap_flag),
        _event_struct(expires_at, lit(-1)),
    )
    timeline = (
        with_previous_non_null(candidates, order_by, "before", interval)
        .select(*CHARGE_COLUMNS, "slot", inline(events))
        .filter("is_charge OR change != 0")
    )
    order_by = [*CHARGE_BUCKET_KEYS, "at", "is_charge", "transactionId", "change"]
    return (
        with_running_sums(timeline, order_by, present=col("change"))
        .filter(
            col("is_charge")
            & (col("present") > 1)
            & (col("slot") == _charge_bucket_index())
        )
        .select(*CHARGE_COLUMNS, (col("present") - 1).alias("earlier_ids"))
    )


def _event_struct(event_time: Column, delta: Column, is_charge: bool = False) -> Column:
    return struct(
        event_time.alias("at"), delta.alias("change"), lit(is_charge).alias("is_charge")
    )


def _charge_bucket_index() -> Column:
    return periods_since_epoch("transactionDate", CHARGE_BUCKET_DURATION)

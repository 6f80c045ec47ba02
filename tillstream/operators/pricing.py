"""Enrich checkouts with catalogue prices to produce sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampType

from tillstream.functions.times import parse_time
from tillstream.operators.joins import join_dimension, null_safe_join
from tillstream.schemas import SALE_FIELDS


def normalize_event_time(rows: DataFrame, column: str = "transactionDate") -> DataFrame:
    """Convert a column to `TimestampType`, treating values without a time zone as UTC."""
    if rows.schema[column].dataType == TimestampType():
        return rows
    return rows.withColumn(column, parse_time(col(column).cast("string")))


def with_line_total(rows: DataFrame) -> DataFrame:
    """Add `totalPrice`. Downstream consumers use this amount as is and never recompute it."""
    return rows.withColumn("totalPrice", col("productPrice") * col("productQuantity"))


def price_checkouts(
    checkouts: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return sales with the catalogue's product name, brand and price, and an `in_catalog` flag.

    `how="left"` keeps checkouts of unknown products, with null prices.
    """
    flagged_catalog = catalog.withColumn("in_catalog", lit(True))
    joined = join_dimension(checkouts, flagged_catalog, "productId", how)
    priced = with_line_total(normalize_event_time(joined))
    return priced.select(
        *SALE_FIELDS, col("in_catalog").isNotNull().alias("in_catalog")
    )


def find_unsent_checkouts(checkouts: DataFrame, sent_sales: DataFrame) -> DataFrame:
    """Return checkouts whose transaction id is null or missing from `sent_sales`."""
    has_id = col("transactionId").isNotNull()
    sent_ids = sent_sales.select("transactionId").distinct()
    unsent = null_safe_join(
        checkouts.filter(has_id), sent_ids, ["transactionId"], "left_anti"
    )
    # Rows with a null id bypass the join, which would shuffle them all to one partition.
    return unsent.unionByName(checkouts.filter(~has_id))

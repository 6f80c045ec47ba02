"""Data quality checks for sales: producer rules, duplicates and catalogue consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from tillstream.functions.amounts import HALF_CENT, sum_or_zero
from tillstream.functions.rows import all_not_null
from tillstream.operators.joins import join_dimension
from tillstream.schemas import SALE_FIELDS

# Valid values that the producer can emit.
PAYMENT_METHODS = ("credit_card", "debit_card", "cash")
MIN_QUANTITY, MAX_QUANTITY = 1, 10


def verdict() -> Column:
    """Return the first validation rule that a decoded sale fails, or `ok`. Requires `msg_key`."""
    null_count = sum(col(name).isNull().cast("int") for name in SALE_FIELDS)
    line_total = col("productPrice") * col("productQuantity")
    return (
        when(null_count == len(SALE_FIELDS), "undecodable")
        .when(null_count > 0, "missing_field")
        .when(
            ~col("productQuantity").between(MIN_QUANTITY, MAX_QUANTITY), "bad_quantity"
        )
        .when(~col("paymentMethod").isin(*PAYMENT_METHODS), "bad_payment")
        .when(F.abs(col("totalPrice") - line_total) > HALF_CENT, "bad_total")
        .when(
            ~col("msg_key").eqNullSafe(col("transactionId").cast("binary")), "bad_key"
        )
        .otherwise("ok")
    )


def find_duplicate_ids(archived: DataFrame, streamed: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs in the combined sources. `versions` > 1 means a conflict."""
    combined = archived.select(
        *SALE_FIELDS, lit(True).alias("is_archived")
    ).unionByName(streamed.select(*SALE_FIELDS, lit(False).alias("is_archived")))
    versions = (
        combined.filter(all_not_null("transactionId"))
        .groupBy(*SALE_FIELDS)
        .agg(
            count_if("is_archived").alias("archived_rows"),
            count_if(~col("is_archived")).alias("topic_rows"),
        )
    )
    row_count = col("archived_rows") + col("topic_rows")
    return (
        versions.groupBy("transactionId")
        .agg(
            F.sum("archived_rows").alias("archived_rows"),
            F.sum("topic_rows").alias("topic_rows"),
            count("*").alias("versions"),
            F.min("totalPrice").alias("min_total"),
            F.max("totalPrice").alias("max_total"),
            F.sum(col("totalPrice") * row_count).alias("counted_sales"),
        )
        .filter(row_count > 1)
    )


def count_catalog_mismatches(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the sales per product whose name, brand or price differs from the catalogue."""
    compared_columns = ("productName", "productBrand", "productPrice")
    catalog_lookup = catalog.select(
        "productId", struct(*compared_columns).alias("listed")
    )

    def count_mismatches(column: str) -> Column:
        is_mismatch = ~col(column).eqNullSafe(col("listed")[column])
        return count_if(col("listed").isNotNull() & is_mismatch)

    overcharge = (col("productPrice") - col("listed.productPrice")) * col(
        "productQuantity"
    )
    product_stats = (
        join_dimension(sales, catalog_lookup, "productId", "left")
        .groupBy("productId")
        .agg(
            count("*").alias("messages"),
            count_mismatches("productName").alias("name_mismatches"),
            count_mismatches("productBrand").alias("brand_mismatches"),
            count_mismatches("productPrice").alias("price_mismatches"),
            sum_or_zero(overcharge).alias("revenue_gap"),
        )
    )
    status = (
        when(col("messages").isNull(), "unsold")
        .when(col("listed").isNull(), "unlisted")
        .otherwise("listed")
    )
    metrics = [
        zeroifnull(name).alias(name)
        for name in product_stats.columns
        if name != "productId"
    ]
    all_products = product_stats.join(catalog_lookup, "productId", "full")
    return all_products.select("productId", status.alias("status"), *metrics)


def map_brand_spellings(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each brand spelling in the sales to its most frequent catalogue brand.

    Matching on product ID rather than text also handles typos, blanks and nulls. `agreement` is
    the fraction of the spelling's sales of catalogued products that belong to the mapped brand.
    """
    metric_sums = [F.sum(name).alias(name) for name in ("sale_count", "total_sales")]
    product_totals = sales.groupBy("productBrand", "productId").agg(
        count("*").alias("sale_count"), F.sum("totalPrice").alias("total_sales")
    )
    catalog_lookup = catalog.select(
        "productId", col("productBrand").alias("catalog_brand")
    )
    match_count = when(all_not_null("catalog_brand"), col("sale_count"))
    top_brand = F.min(when(match_count > 0, struct(-match_count, "catalog_brand")))[
        "catalog_brand"
    ]
    is_mismatch = ~col("productBrand").eqNullSafe(col("catalog_brand"))
    return (
        join_dimension(product_totals, catalog_lookup, "productId", "left")
        .groupBy("productBrand", "catalog_brand")
        .agg(*metric_sums)
        .groupBy("productBrand")
        .agg(
            *metric_sums,
            top_brand.alias("catalog_brand"),
            (F.max(match_count) / F.sum(match_count)).alias("agreement"),
        )
        .withColumn("is_misspelt", all_not_null("catalog_brand") & is_mismatch)
    )

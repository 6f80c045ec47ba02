"""Product reports: top sellers and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    min_by,
    row_number,
    struct,
)

from tillstream.functions.amounts import share_of_group_total, sum_or_zero
from tillstream.functions.rows import all_not_null, is_purchase
from tillstream.functions.times import utc_date
from tillstream.operators.joins import join_dimension


def select_top_sellers(totals: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the top N products per group by `total_sales`, breaking ties by ascending id."""
    rank_window = Window.partitionBy(group_col).orderBy(
        desc("total_sales"), "productId"
    )
    ranked = totals.withColumn("product_rank", row_number().over(rank_window))
    return ranked.filter(col("product_rank") <= top_n)


def get_top_products_by_brand(
    sales: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top N products per catalogue brand, with their share of its total revenue."""
    totals = (
        sales.filter(all_not_null("productId", "totalPrice"))
        .groupBy("productId")
        .agg(
            sum_or_zero("productQuantity").alias("units"),
            F.sum("totalPrice").alias("total_sales"),
        )
    )
    enriched = join_dimension(totals, catalog, "productId").withColumn(
        "share", share_of_group_total("total_sales", "productBrand")
    )
    return select_top_sellers(enriched, "productBrand", top_n).select(
        "productBrand",
        "product_rank",
        "productId",
        "productName",
        "units",
        "total_sales",
        "share",
    )


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and period of unchanged price.

    The daily price is the mode, so a single mistyped price does not start a new period.
    """
    mode_price = min_by("productPrice", struct(-col("count"), "productPrice"))
    daily_prices = (
        sales.filter(is_purchase("productId", "productPrice", "transactionDate"))
        .groupBy("productId", utc_date("transactionDate").alias("date"), "productPrice")
        .count()
        .groupBy("productId", "date")
        .agg(mode_price.alias("productPrice"))
    )
    product_window = Window.partitionBy("productId").orderBy("date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_price": lag("productPrice").over(product_window),
            "days_left": count("*").over(unbounded_window)
            - row_number().over(product_window)
            + 1,
        }
    ).filter(~col("productPrice").eqNullSafe(col("previous_price")))
    return price_changes.select(
        "productId",
        col("date").alias("valid_from"),
        lead("date").over(product_window).alias("valid_to"),
        "productPrice",
        (col("days_left") - lead("days_left", 1, 0).over(product_window)).alias(
            "selling_days"
        ),
    )

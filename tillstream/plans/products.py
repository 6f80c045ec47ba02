"""Product reports over the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.recommendations import recommend
from tillstream.operators.baskets import find_copurchased_products
from tillstream.operators.products import build_price_history, get_top_products_by_brand
from tillstream.operators.trimming import trim_outlier_amounts
from tillstream.sources.shop import read_archive, read_catalog


def top_products_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top three products by revenue, with their share of brand revenue."""
    return get_top_products_by_brand(
        read_archive(spark, data_dir), read_catalog(spark, data_dir)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its sales."""
    return build_price_history(read_archive(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same customers, with their lift."""
    return find_copurchased_products(read_archive(spark, data_dir))


def trimmed_sale_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's baseline range of sale amounts, excluding outliers."""
    return trim_outlier_amounts(read_archive(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 9)
) -> DataFrame:
    """Recommend five phones per customer as of `cutoff` and flag those purchased later."""
    return recommend(
        read_archive(spark, data_dir), read_catalog(spark, data_dir), cutoff
    )

"""Market basket analysis: find products bought by the same customers.

Products are mapped to integer indices and each basket becomes a sorted array. Pairs are aggregated
map-side, so only partial counts are shuffled. Large baskets are first split into blocks, and the
block pairs are distributed across tasks. Results are exact, with no capping or sampling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillstream.functions.rows import is_purchase
from tillstream.operators.joins import null_safe_join
from tillstream.operators.ordering import with_running_sums
from tillstream.session import checkpoint_dataframe, get_shuffle_partitions

MIN_COMMON_CUSTOMERS = 2
PRODUCTS_PER_BLOCK = 512


def find_copurchased_products(
    sales: DataFrame, block_size: int = PRODUCTS_PER_BLOCK
) -> DataFrame:
    """Return every product pair with at least two customers in common, along with its lift."""
    customer_products = checkpoint_dataframe(
        sales.filter(is_purchase("customerId", "productId"))
        .select("customerId", "productId")
        .distinct()
    )
    basket_sizes = customer_products.groupBy("customerId").count()
    customer_count, top_customer_id = basket_sizes.agg(
        count("*"), max_by("customerId", "count")
    ).first()
    # Skip pair generation for the largest basket, which may contain every product. Any reported
    # pair also occurs in another basket, so the largest can be added to those counts afterwards.
    in_largest_basket = col("customerId") == top_customer_id
    products = (
        customer_products.groupBy("productId")
        .agg(
            count("*").alias("owners"), count_if(in_largest_basket).alias("in_largest")
        )
        .filter(col("owners") >= MIN_COMMON_CUSTOMERS)
    )
    products = with_running_sums(products, ["productId"], number=lit(1))
    indexed_items = null_safe_join(
        customer_products.filter(~in_largest_basket),
        products.select("productId", "number"),
        ["productId"],
        "inner",
    )

    pairs = _count_common_customers(indexed_items, basket_sizes, block_size)
    product = struct("productId", "owners", "in_largest")
    for side in ("left", "right"):
        lookup = products.select(
            col("number").alias(f"{side}_number"), product.alias(side)
        )
        pairs = pairs.join(lookup, f"{side}_number")
    product_a = col("left")
    product_b = col("right")
    common_customers = col("owners") + col("left.in_largest") * col("right.in_largest")
    lift_denominator = col("left.owners").cast("double") * col("right.owners")
    return pairs.filter(common_customers >= MIN_COMMON_CUSTOMERS).select(
        product_a["productId"].alias("product_a"),
        product_b["productId"].alias("product_b"),
        common_customers.alias("customers"),
        product_a["owners"].alias("customers_a"),
        product_b["owners"].alias("customers_b"),
        (common_customers * float(customer_count) / lift_denominator).alias("lift"),
    )


def _count_common_customers(
    indexed_items: DataFrame, basket_sizes: DataFrame, block_size: int
) -> DataFrame:
    """Count customers (`owners`) per co-occurring product pair, with the smaller index first."""
    large_baskets = basket_sizes.filter(col("count") > block_size)
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    blocks = (
        null_safe_join(indexed_items, large_baskets, ["customerId"], "left")
        .groupBy("customerId", pmod(F.hash("number"), num_blocks).alias("block"))
        .agg(sort_array(collect_list(col("number").cast("int"))).alias("numbers"))
    )
    remaining_indices = F.slice("numbers", col("place") + 2, size("numbers"))
    within_block_pairs = blocks.select(
        "numbers", posexplode("numbers").alias("place", "one")
    ).select("one", explode(remaining_indices).alias("other"))
    other_blocks = blocks.toDF("customerId", "other_block", "other_numbers")
    cross_block_pairs = (
        blocks.filter("block > 0")
        .withColumn("other_block", expr("explode(sequence(0, block - 1))"))
        .repartition(
            get_shuffle_partitions(indexed_items.sparkSession),
            "customerId",
            "other_block",
        )
        .join(other_blocks, ["customerId", "other_block"])
        .select(explode("numbers").alias("one"), "other_numbers")
        .select("one", explode("other_numbers"))
    )
    return (
        within_block_pairs.union(cross_block_pairs)
        .selectExpr(
            "least(one, other) AS left_number", "greatest(one, other) AS right_number"
        )
        .groupBy("left_number", "right_number")
        .agg(count("*").alias("owners"))
    )

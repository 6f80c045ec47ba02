"""Product recommendations based on purchases by similar customers.

Customers form peer groups by favourite brand and price band. Products are ranked once per peer
group rather than per customer. If a customer owns n products, their top k new products are among
the first n + k of that ranking. The result is therefore exact, and the cost scales with the number
of purchases rather than with the customer-product cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    min_by,
    row_number,
    sequence,
    some,
    struct,
    when,
    zeroifnull,
)

from tillstream.functions.rows import is_purchase
from tillstream.functions.times import utc_midnight
from tillstream.operators.joins import join_dimension, null_safe_join
from tillstream.operators.ordering import with_running_sums
from tillstream.session import checkpoint_dataframe

PEER_GROUP_COLUMNS = ["brand", "band"]

# Prices are compared as 100 * ln(price), so a band spans a factor of about 1.4.
PRICE_BAND_WIDTH = 35

# Weight of the brand-level prior that smooths small peer groups, as an equivalent number of peers.
PRIOR_PEERS = 20


def recommend(
    sales: DataFrame, catalog: DataFrame, cutoff: date, places: int = 5
) -> DataFrame:
    """Return the top `places` new products for each existing customer, with a `bought_later` flag.

    `score` is the smoothed fraction of the customer's peers who bought the product before `cutoff`.
    """
    purchases = checkpoint_dataframe(_aggregate_purchases(sales, catalog, cutoff))
    rank_window = Window.partitionBy("customerId").orderBy(desc("offer"))
    # Aggregating candidates together with purchases replaces an anti join and a join with one shuffle.
    return (
        purchases.select("customerId", "productId", "owned", "bought_later")
        .unionByName(
            _generate_candidates(purchases.filter("owned"), catalog, places),
            allowMissingColumns=True,
        )
        .groupBy("customerId", "productId")
        .agg(
            F.max("offer").alias("offer"), _any_true("owned"), _any_true("bought_later")
        )
        .filter(col("offer").isNotNull() & ~col("owned"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= places)
        .select("customerId", "position", "productId", "offer.score", "bought_later")
    )


def _generate_candidates(
    owned: DataFrame, catalog: DataFrame, places: int
) -> DataFrame:
    """Return enough candidates to cover each customer's top new products. Higher `offer` is better."""
    customers = checkpoint_dataframe(_assign_peer_groups(owned))
    rankings = checkpoint_dataframe(_rank_by_peer_group(owned, customers))
    max_rank = col("products") + places
    ranks = explode(sequence(lit(1), max_rank)).alias("rank")
    output_columns = [
        "customerId",
        "productId",
        struct("score", -col("rank")).alias("offer"),
    ]
    peer_candidates = null_safe_join(
        customers.select("*", ranks), rankings, [*PEER_GROUP_COLUMNS, "rank"], "inner"
    )

    # Fall back to the overall best sellers when the peer group's ranking is too short.
    ranking_sizes = rankings.groupBy(PEER_GROUP_COLUMNS).count()
    fallback_customers = null_safe_join(
        customers, ranking_sizes, PEER_GROUP_COLUMNS, "inner"
    ).filter(col("count") < max_rank)
    global_ranking = _rank_by_popularity(owned, catalog)
    fallback_candidates = null_safe_join(
        fallback_customers.select("customerId", ranks),
        global_ranking,
        ["rank"],
        "inner",
    )
    return peer_candidates.select(output_columns).union(
        fallback_candidates.select(output_columns)
    )


def _any_true(flag: str) -> Column:
    return (count_if(flag) > 0).alias(flag)


def _aggregate_purchases(
    sales: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per customer and catalog product purchased, before or after the cutoff."""
    before_cutoff = col("transactionDate") < utc_midnight(cutoff)
    customer_products = (
        sales.filter(is_purchase("customerId", "productId", "transactionDate"))
        .groupBy("customerId", "productId")
        .agg(
            some(before_cutoff).alias("owned"),
            some(~before_cutoff).alias("bought_later"),
        )
    )
    # Use integers so that the mean does not depend on row order.
    price_level = (log("productPrice") * 100).try_cast("long").alias("price_level")
    product_dim = catalog.select("productId", "productBrand", price_level)
    return join_dimension(customer_products, product_dim, "productId")


def _assign_peer_groups(owned: DataFrame) -> DataFrame:
    num_products = F.sum("products")
    return (
        owned.groupBy("customerId", "productBrand")
        .agg(count("*").alias("products"), F.sum("price_level").alias("price_levels"))
        .groupBy("customerId")
        .agg(
            min_by("productBrand", struct(-col("products"), "productBrand")).alias(
                "brand"
            ),
            floor(F.sum("price_levels") / num_products / PRICE_BAND_WIDTH).alias(
                "band"
            ),
            num_products.alias("products"),
        )
    )


def _rank_by_peer_group(owned: DataFrame, customers: DataFrame) -> DataFrame:
    """For each peer group, rank the products owned by any customer with its favourite brand."""
    group_sizes = (
        customers.groupBy(PEER_GROUP_COLUMNS)
        .agg(count("*").alias("peers"))
        .withColumn("brand_peers", F.sum("peers").over(Window.partitionBy("brand")))
    )
    # Price bands are logarithmic, so each brand has few and the join on brand has low fan-out.
    owner_counts = (
        null_safe_join(owned, customers, ["customerId"], "inner")
        .groupBy("brand", col("band").alias("owner_band"), "productId")
        .count()
    )
    peer_owners = F.sum(when(col("owner_band").eqNullSafe(col("band")), col("count")))
    prior = PRIOR_PEERS * F.sum("count") / col("brand_peers")
    score = (zeroifnull(peer_owners) + prior) / (col("peers") + PRIOR_PEERS)
    rank_window = Window.partitionBy(PEER_GROUP_COLUMNS).orderBy(
        desc("score"), "productId"
    )
    return (
        owner_counts.join(group_sizes, "brand")
        .groupBy(*PEER_GROUP_COLUMNS, "productId", "peers", "brand_peers")
        .agg(score.alias("score"))
        .select(
            *PEER_GROUP_COLUMNS,
            "productId",
            "score",
            row_number().over(rank_window).alias("rank")
        )
    )


def _rank_by_popularity(owned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank the full catalog by owner count, with a zero score so peer candidates come first."""
    owner_counts = catalog.select("productId").join(
        owned.groupBy("productId").count(), "productId", "left"
    )
    ranked = with_running_sums(owner_counts, [desc("count"), "productId"], rank=lit(1))
    return ranked.select("productId", lit(0.0).alias("score"), "rank")

"""Customer purchase profiles and anomaly scoring for new sales.

Each sale has four categorical features (traits). A trait value's probability is its frequency in
the customer's history, smoothed with its global frequency. New customers use the global frequency
alone. The anomaly score is the sum of the traits' surprisals, -ln(probability).

Sales with the same customer and traits have the same score, so they are aggregated first and scored
once. This leaves few rows to join, even for the most active customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    count,
    element_at,
    explode,
    floor,
    lit,
    log,
    log2,
    map_from_arrays,
    percentile,
    signum,
    when,
    zeroifnull,
)

from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_hour_of_day
from tillstream.operators.joins import null_safe_join

TRAITS = ("amount", "brand", "payment", "time_of_day")
TRAIT_FIELDS = ("totalPrice", "productBrand", "paymentMethod", "transactionDate")

# Weight of the global prior, as an equivalent number of the customer's own sales.
PRIOR_SALES = 10

# Sale count per trait value. The total count is stored under the trait `ANY_SALE`.
PROFILE_SCHEMA = "trait string, value string, sales long"
ANY_SALE = "any"

_CUSTOMER_TRAIT_COLUMNS = ["customerId", *TRAITS]
_THRESHOLD_STEPS = 1000


def fit_customer_profiles(archive: DataFrame) -> DataFrame:
    """Return `PROFILE_SCHEMA` rows for each `customerId`."""
    return _count_traits(archive.filter(all_not_null("customerId")), "customerId")


def fit_global_profile(archive: DataFrame) -> DataFrame:
    """Return `PROFILE_SCHEMA` rows aggregated over all sales."""
    return _count_traits(archive)


def fit_alert_threshold(
    archive: DataFrame,
    customer_profiles: DataFrame,
    global_profile: DataFrame,
    alert_rate: float,
) -> DataFrame:
    """Return the leave-one-out score exceeded by a fraction `alert_rate` of archived sales."""
    scored = _score_trait_combinations(
        _with_traits(archive), customer_profiles, global_profile, own_count=1
    )
    # Round up so that the quantile is computed over only a few thousand distinct scores.
    rounded = ceil(col("score") * _THRESHOLD_STEPS) / _THRESHOLD_STEPS
    return scored.agg(
        percentile(rounded, 1 - alert_rate, col("count")).alias("threshold")
    )


def with_anomaly_score(
    sales: DataFrame, customer_profiles: DataFrame, global_profile: DataFrame
) -> DataFrame:
    """Add the customer's `known_sales` count, the `score`, and its largest trait as `reason`."""
    features = _with_traits(sales)
    scored = _score_trait_combinations(
        features, customer_profiles, global_profile, own_count=0
    )
    return null_safe_join(features, scored, _CUSTOMER_TRAIT_COLUMNS, "inner").select(
        *sales.columns, "known_sales", "score", "reason"
    )


def _score_trait_combinations(
    features: DataFrame,
    customer_profiles: DataFrame,
    global_profile: DataFrame,
    own_count: int,
) -> DataFrame:
    traits = _explode_traits(
        features.groupBy(_CUSTOMER_TRAIT_COLUMNS).count(),
        *_CUSTOMER_TRAIT_COLUMNS,
        "count"
    )
    for name, profile in (("shop", global_profile), ("own", customer_profiles)):
        join_keys = profile.drop("sales").columns
        traits = null_safe_join(
            traits, profile.withColumnRenamed("sales", name), join_keys, "left"
        )

    def count_other_sales(count_column: str, trait: str) -> Column:
        return zeroifnull(
            F.max(when(col("trait") == trait, col(count_column))) - own_count
        )

    def compute_surprisal(trait: str) -> Column:
        prior = (count_other_sales("shop", trait) + 1) / (
            count_other_sales("shop", ANY_SALE) + 1
        )
        smoothed_count = count_other_sales("own", trait) + PRIOR_SALES * prior
        return -log(smoothed_count / (count_other_sales("own", ANY_SALE) + PRIOR_SALES))

    surprisals = col("surprises")
    max_position = array_position(surprisals, array_max(surprisals)).cast("int")
    return (
        traits.groupBy(*_CUSTOMER_TRAIT_COLUMNS, "count")
        .agg(
            count_other_sales("own", ANY_SALE).alias("known_sales"),
            array([compute_surprisal(trait) for trait in TRAITS]).alias("surprises"),
        )
        .withColumn("score", sum(surprisals[index] for index in range(len(TRAITS))))
        .withColumn("reason", element_at(lit(list(TRAITS)), max_position))
    )


def _with_traits(sales: DataFrame) -> DataFrame:
    """Add the trait columns. Null is treated as a separate, rare category."""
    amount = col("totalPrice")
    log2_bucket = log2(F.abs(amount) + 1).try_cast("int")
    values = (
        signum(amount).try_cast("int") * (log2_bucket + 1),
        col("productBrand"),
        col("paymentMethod"),
        floor(utc_hour_of_day("transactionDate") / 4),
    )
    return sales.withColumns(
        {t: v.cast("string") for t, v in zip(TRAITS, values, strict=True)}
    )


def _explode_traits(features: DataFrame, *id_columns: str) -> DataFrame:
    trait_map = map_from_arrays(lit([*TRAITS, ANY_SALE]), array(*TRAITS, lit(None)))
    return features.select(*id_columns, explode(trait_map).alias("trait", "value"))


def _count_traits(sales: DataFrame, *keys: str) -> DataFrame:
    traits = _explode_traits(_with_traits(sales), *keys)
    return traits.groupBy(traits.columns).agg(count("*").alias("sales"))

"""Markov chain model of brand switching: transition probabilities and steady-state shares."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct, when

from tillstream.functions.amounts import share_of_group_total, sum_or_zero
from tillstream.functions.rows import all_not_null, is_purchase
from tillstream.operators.joins import null_safe_join
from tillstream.operators.ordering import with_previous_non_null
from tillstream.session import checkpoint_dataframe

# PageRank-style damping factor: the fraction of a brand's share that follows its transitions. The
# rest is distributed uniformly across brands, which makes the stationary distribution unique.
DAMPING = 0.99

# Each step shrinks the error by the damping factor, so a delta this small bounds it below 1e-10.
CONVERGENCE_TOLERANCE = 1e-10 * (1 - DAMPING)

# Number of power iteration steps run as one query before the lineage is truncated.
STEPS_PER_EXTRAPOLATION = 8


def extract_brand_transitions(sales: DataFrame) -> DataFrame:
    """Pair each distinct purchase's `to_brand` with the customer's prior `from_brand`, if any."""
    sort_keys = ["customerId", "transactionDate", "productBrand"]
    purchases = sales.filter(is_purchase(*sort_keys)).select(sort_keys).distinct()
    lagged = with_previous_non_null(
        purchases, sort_keys, "before", struct("customerId", "productBrand")
    )
    is_same_customer = col("before.customerId") == col("customerId")
    return lagged.select(
        "customerId",
        when(is_same_customer, col("before.productBrand")).alias("from_brand"),
        col("productBrand").alias("to_brand"),
    )


def build_transition_matrix(sales: DataFrame) -> DataFrame:
    """Compute the transition count and probability for each pair of brands."""
    return (
        extract_brand_transitions(sales)
        .filter(all_not_null("from_brand"))
        .groupBy("from_brand", "to_brand")
        .agg(count("*").alias("moves"), count_distinct("customerId").alias("customers"))
        .withColumn("probability", share_of_group_total("moves", "from_brand"))
    )


def compute_steady_state_shares(sales: DataFrame) -> DataFrame:
    """Compute each brand's current and steady-state share of purchases."""
    transition_counts = checkpoint_dataframe(
        extract_brand_transitions(sales).groupBy("from_brand", "to_brand").count()
    )
    brands = transition_counts.groupBy(col("to_brand").alias("productBrand")).agg(
        F.sum("count").alias("purchases")
    )
    transitions = transition_counts.filter(all_not_null("from_brand")).select(
        "from_brand",
        "to_brand",
        (DAMPING * share_of_group_total("count", "from_brand")).alias("part"),
    )
    steady_state = _solve_steady_state(
        brands.select("productBrand"), checkpoint_dataframe(transitions)
    )
    current_share = col("purchases") / transition_counts.agg(F.sum("count")).scalar()
    return brands.join(steady_state, "productBrand").select(
        "productBrand",
        current_share.alias("current_share"),
        col("share").alias("long_run_share"),
    )


def _solve_steady_state(brands: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate to the fixed point `weight = 1 + incoming weight`, then normalise to shares.

    The uniform term is the same for every brand, so it only affects the scale of the weights.
    """
    weights = brands.withColumn("weight", lit(1.0))
    while True:
        deltas = checkpoint_dataframe(_compute_step_deltas(weights, transitions))
        total_weight, residual_norm = deltas.agg(
            sum_or_zero("weight"), sum_or_zero(F.abs(_delta_column(0)))
        ).first()
        if residual_norm <= CONVERGENCE_TOLERANCE * total_weight:
            return deltas.select(
                "productBrand", (col("weight") / total_weight).alias("share")
            )
        weights = deltas.select(
            "productBrand",
            (col("weight") + _extrapolation_coefficients(deltas)).alias("weight"),
        )


def _compute_step_deltas(weights: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each brand's weight and its delta for each of the next power iteration steps."""

    def propagate(brand_values: DataFrame) -> DataFrame:
        return (
            null_safe_join(
                transitions,
                brand_values.toDF("from_brand", "amount"),
                ["from_brand"],
                "inner",
            )
            .groupBy("to_brand")
            .agg(F.sum(col("amount") * col("part")))
        )

    deltas = [
        weights.select("productBrand", 1 - col("weight")).union(propagate(weights))
    ]
    for _ in range(STEPS_PER_EXTRAPOLATION):
        deltas.append(propagate(deltas[-1]))
    named_deltas = [
        df.toDF("productBrand", f"change_{step}") for step, df in enumerate(deltas)
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        named_deltas,
        weights,
    )
    sums = [sum_or_zero(name).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("productBrand").agg(*sums)


def _extrapolation_coefficients(deltas: DataFrame) -> Column:
    """Return the linear combination of step deltas that minimises the residual.

    Plain power iteration needs thousands of steps when customers rarely switch brands. The
    coefficients are fitted by least squares on a few aggregates, with a fallback to plain
    iteration if that gives a smaller residual.
    """
    steps = range(STEPS_PER_EXTRAPOLATION)
    delta_diffs = [f"(change_{step} - change_{step + 1})" for step in steps]
    dot_products = [
        f"sum({left} * {right})"
        for left in delta_diffs
        for right in [*delta_diffs, "change_0"]
    ]
    normal_equations = np.reshape(
        deltas.selectExpr(*dot_products).first(), (len(steps), -1)
    )
    coefficients = np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[
        0
    ].tolist()
    residual = _delta_column(0) - sum(
        coefficients[step] * expr(delta_diffs[step]) for step in steps
    )
    should_extrapolate = deltas.agg(
        F.sum(F.abs(residual)) < F.sum(F.abs(_delta_column(len(steps))))
    ).first()[0]
    return sum(
        (coefficients[step] if should_extrapolate else 1) * _delta_column(step)
        for step in steps
    )


def _delta_column(step: int) -> Column:
    return col(f"change_{step}")

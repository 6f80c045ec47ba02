"""Repeat-purchase prediction with logistic regression.

Training features are computed as of one horizon before the cutoff, and labels come from purchases
between that date and the cutoff. No data from after the cutoff leaks into the model.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    some,
    struct,
    when,
)

from tillstream.functions.rows import is_purchase
from tillstream.functions.times import utc_midnight, utc_date
from tillstream.session import checkpoint_dataframe

HORIZON = timedelta(weeks=13)
RIDGE_PENALTY = 0.01

# Coefficients are rounded because the last digits of a distributed fit depend on row order.
COEFFICIENT_DIGITS = 4


def score_customers(
    sales: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each existing customer's `score` and whether they `bought_again` within the horizon."""
    customers = checkpoint_dataframe(
        sales.filter(is_purchase("customerId"))
        .filter(col("transactionDate") < utc_midnight(cutoff + horizon))
        .select("customerId", utc_date("transactionDate").alias("day"))
        .distinct()
        .groupBy("customerId")
        .agg(
            _features_and_label_as_of(cutoff - horizon, horizon).alias("then"),
            _features_and_label_as_of(cutoff, horizon).alias("now"),
        )
    )
    has_purchases = col("active_days") > 0
    score = _fit_model(customers.select("then.*").filter(has_purchases))
    return (
        customers.select("customerId", "now.*")
        .filter(has_purchases)
        .select(
            "customerId",
            "active_days",
            "recency_days",
            "bought_again",
            score.alias("score"),
        )
    )


def _features_and_label_as_of(as_of_date: date, horizon: timedelta) -> Column:
    """Aggregate purchase days into features before `as_of_date` and a label for the next horizon."""
    age_days = datediff(lit(as_of_date), "day")
    is_past = age_days > 0
    return struct(
        count_if(is_past).alias("active_days"),
        count_if(is_past & (age_days <= horizon.days)).alias("recent_days"),
        F.min(when(is_past, age_days)).alias("recency_days"),
        F.max(when(is_past, age_days)).alias("tenure_days"),
        some(~is_past & (-age_days < horizon.days)).alias("bought_again"),
    )


def _fit_model(training_data: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over feature columns."""
    total, positives = training_data.agg(count("*"), count_if("bought_again")).first()
    if positives in (0, total):
        # With only one class there is no classifier to fit, so use Laplace's rule of succession.
        return lit((positives + 1) / (total + 2))
    count_columns = ("active_days", "recent_days", "recency_days", "tenure_days")
    overdue_ratio = col("recency_days") * col("active_days") / col("tenure_days")
    features = [*map(log1p, count_columns), log1p(overdue_ratio)]
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(
        training_data.select(
            array_to_vector(array(features)).alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
    )
    *weights, intercept = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (*model.coefficients, model.intercept)
    )
    log_odds = sum((w * x for w, x in zip(weights, features, strict=True)), intercept)
    return 1 / (1 + exp(-log_odds))

"""Hourly revenue forecasting from a weekly seasonal profile scaled to the recent level."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    zeroifnull,
)

from tillstream.functions.amounts import sum_or_zero
from tillstream.functions.times import (
    utc_timestamp_at_hour,
    utc_midnight,
    utc_date,
    utc_hour_of_day,
)
from tillstream.operators.revenue import build_hourly_series
from tillstream.session import checkpoint_dataframe

BASELINE_WINDOW = timedelta(weeks=4)

# All history is used with exponential decay, so timestamps from reset clocks get negligible weight.
LEVEL_HALF_LIFE_DAYS = 21
SHAPE_HALF_LIFE_DAYS = 365

# Hourly revenue is clipped at this quantile so that a one-off spike is not forecast every week.
SPIKE_QUANTILE = 0.995

# Weight of each (weekday, hour) slot's own mean. The rest goes to the product of the weekday and
# hour-of-day factors, which has 31 parameters instead of 168 and is more stable.
OWN_SLOT_WEIGHT = 0.25


def forecast_hours(sales: DataFrame, cutoff: date, days: int = 14) -> DataFrame:
    """Return actual revenue, a flat baseline and the forecast for each hour from the cutoff.

    The baseline and forecast use only sales before the cutoff.
    """
    time = col("transactionDate")
    hour = col("transaction_hour")
    hourly = checkpoint_dataframe(
        build_hourly_series(sales.filter(time < utc_midnight(cutoff + timedelta(days))))
    )
    history = hourly.filter(hour < utc_midnight(cutoff))
    recent = history.filter(hour >= utc_midnight(cutoff - BASELINE_WINDOW))
    baseline = recent.agg(
        sum_or_zero("total_sales") / (BASELINE_WINDOW.days * 24)
    ).scalar()

    forecast_hour = utc_timestamp_at_hour(lit(cutoff), col("id"))
    horizon = sales.sparkSession.range(days * 24, numPartitions=1).select(
        forecast_hour.alias("transaction_hour"),
        (weekday(utc_date(forecast_hour)) + 1).alias("weekday"),
        utc_hour_of_day(forecast_hour).alias("hour_of_day"),
    )
    # Weekdays with no sales history fall back to the mean of the same hour on other weekdays.
    fallback = avg("expected").over(Window.partitionBy("hour_of_day"))
    return (
        horizon.join(
            hourly.select("transaction_hour", "total_sales"), "transaction_hour", "left"
        )
        .join(
            _compute_weekly_profile(history, cutoff), ["weekday", "hour_of_day"], "left"
        )
        .select(
            "transaction_hour",
            zeroifnull("total_sales").alias("actual_sales"),
            baseline.alias("baseline_sales"),
            F.round(coalesce("expected", fallback, lit(0.0)), 2).alias(
                "forecast_sales"
            ),
        )
    )


def _compute_weekly_profile(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute `expected` revenue per weekday and hour. The history excludes closed days."""
    positive_hours = history.filter(col("total_sales") > 0)
    revenue_cap = positive_hours.agg(percentile("total_sales", SPIKE_QUANTILE)).scalar()
    age_days = datediff(lit(cutoff), utc_date("transaction_hour"))
    clipped = history.withColumns(
        {
            "revenue": greatest(least("total_sales", revenue_cap), lit(0.0)),
            "weight": F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS),
            "slow_weight": F.pow(0.5, age_days / SHAPE_HALF_LIFE_DAYS),
        }
    )
    slots = clipped.groupBy("weekday", "hour_of_day").agg(
        expr("try_divide(sum(revenue * slow_weight), sum(slow_weight))").alias("mean"),
        F.sum(col("revenue") * col("weight")).alias("weighted"),
        F.sum("weight").alias("weight"),
    )
    # These windows cover at most 168 rows, one per hour of the week.
    week_window = Window.partitionBy()
    level = try_divide(
        F.sum("weighted").over(week_window), F.sum("weight").over(week_window)
    )
    slot_factor, day_factor, hour_factor = (
        try_divide(mean, avg("mean").over(week_window))
        for mean in (
            col("mean"),
            avg("mean").over(Window.partitionBy("weekday")),
            avg("mean").over(Window.partitionBy("hour_of_day")),
        )
    )
    seasonality = (
        OWN_SLOT_WEIGHT * slot_factor + (1 - OWN_SLOT_WEIGHT) * day_factor * hour_factor
    )
    return slots.select(
        "weekday", "hour_of_day", (level * seasonality).alias("expected")
    )

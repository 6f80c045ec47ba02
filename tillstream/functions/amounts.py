"""Sum and share expressions with explicit null and zero handling."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

# Absolute tolerance (inclusive) for treating two amounts as equal.
HALF_CENT = 0.005


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def share_of_group_total(amount_column: str, *group_columns: str) -> Column:
    """Divide an amount by its group's total, returning null if that total is 0.

    This uses a window function, so it is intended for pre-aggregated rows.
    """
    return try_divide(
        amount_column, F.sum(amount_column).over(Window.partitionBy(*group_columns))
    )

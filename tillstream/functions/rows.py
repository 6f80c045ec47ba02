"""Predicates on sale rows. They are simple comparisons, so they push down to the Parquet scan."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike dropna(), this supports predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def is_purchase(*required_columns: str) -> Column:
    """Check that the quantity is positive and all required columns are non-null."""
    return (col("productQuantity") > 0) & all_not_null(*required_columns)


def is_refund() -> Column:
    return col("productQuantity") < 0

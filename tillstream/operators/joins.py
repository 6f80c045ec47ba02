"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tillstream.session import get_shuffle_partitions

# Applies to the compressed file size; the in-memory size is several times larger.
BROADCAST_LIMIT_BYTES = 32 << 20
SALTS = 64


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether Catalyst's size estimate, from files or a populated cache, fits the limit."""
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= limit_bytes
    )


def salt_column(columns: Sequence[str], num_salts: Column) -> Column:
    """Return a salt in [0, `num_salts`) to distribute a key's rows, including duplicates.

    Unlike rand(), it is independent of row order, so a retried task produces the same salts.
    """
    return pmod(F.hash(*columns, spark_partition_id()), num_salts)


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a much smaller dimension table with unique keys.

    The dimension is broadcast if it fits the limit. Otherwise the join key is salted, because
    stateful streams cannot use adaptive query execution (AQE) to split hot keys like best sellers.
    """
    if fits_broadcast(dimension, broadcast_limit):
        return rows.join(broadcast(dimension), key, how)
    salted = rows.withColumn("_salt", salt_column(rows.columns, lit(SALTS)))
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    # Pin the partition count now, as a stream may run with fewer partitions to suit its small state.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salted, replicated = (
        side.repartition(num_partitions, key, "_salt") for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns.

    Spark broadcasts a side if its measured size allows. Otherwise both sides are shuffled on the
    null-safe key expressions, even if one was just grouped by those keys. That plan lets AQE's
    skew join optimisation split a hot key across tasks.
    """
    right_aliases = {key: f"_right{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that match `keys` on all its columns, or exclude them with "left_anti".

    `keys` is broadcast if it fits, so looking up a small batch does not shuffle the full history.
    """
    hinted_keys = broadcast(keys) if fits_broadcast(keys) else keys
    return null_safe_join(rows, hinted_keys, keys.columns, how)

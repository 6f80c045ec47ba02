"""Skew-resistant running calculations over a globally ordered DataFrame.

A window partitioned by customer sends all of a hot key's rows to one task, and an unpartitioned
window does so for the whole table. Instead, rows are range-partitioned into roughly equal sizes,
splitting hot keys if needed. Each range is scanned independently and gets its carryover from
earlier ranges through a summary with one row per range. The summary has at most one row per
shuffle partition, so it is safe to sort in a single task and to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillstream.session import checkpoint_dataframe, get_shuffle_partitions

_RANGE_ID_COLUMN = "_range"


def with_running_sums(
    rows: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add each amount's inclusive running sum as `<name>` and its grand total as `<name>_overall`.

    `order_by` must uniquely identify each row.
    """
    partitioned = _partition_by_range(rows, order_by)
    range_sums = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover = range_sums.select(
        _RANGE_ID_COLUMN,
        *(
            F.sum(name).over(_preceding_ranges_window()).alias(f"_carried_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(global_window).alias(f"{name}_overall") for name in amounts),
    )
    running_window = _within_range_window(order_by, Window.currentRow)
    running_sums = {
        name: zeroifnull(f"_carried_{name}")
        + zeroifnull(F.sum(amount).over(running_window))
        for name, amount in amounts.items()
    }
    new_cols = [*amounts, *(f"{name}_overall" for name in amounts)]
    return (
        _join_range_carryover(partitioned, carryover)
        .withColumns(running_sums)
        .select(*rows.columns, *new_cols)
    )


def with_previous_non_null(
    rows: DataFrame, order_by: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add column `name` with the last non-null `value` from the preceding rows.

    To look back within a group, start `order_by` with the group keys, include them in `value`, and
    compare them with the current row's keys. `order_by` must uniquely identify each row.
    """
    partitioned = _partition_by_range(rows, order_by)
    last_non_null = max_by(value, when(value.isNotNull(), struct(*order_by)))
    carryover = (
        partitioned.groupBy(_RANGE_ID_COLUMN)
        .agg(last_non_null.alias("_last"))
        .select(
            _RANGE_ID_COLUMN,
            last("_last", ignorenulls=True)
            .over(_preceding_ranges_window())
            .alias("_carried"),
        )
    )
    previous_in_range = last(value, ignorenulls=True).over(
        _within_range_window(order_by, -1)
    )
    previous_value = coalesce(previous_in_range, col("_carried"))
    return _join_range_carryover(partitioned, carryover).select(
        *rows.columns, previous_value.alias(name)
    )


def _partition_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure the summary and scan use the same ones.
    return checkpoint_dataframe(
        rows.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def _join_range_carryover(partitioned: DataFrame, carryover: DataFrame) -> DataFrame:
    # Keep one range per partition; hash partitioning on the range id would spread them unevenly.
    num_partitions = get_shuffle_partitions(partitioned.sparkSession)
    return partitioned.repartitionById(num_partitions, _RANGE_ID_COLUMN).join(
        broadcast(carryover), _RANGE_ID_COLUMN
    )


def _preceding_ranges_window() -> WindowSpec:
    return Window.orderBy(_RANGE_ID_COLUMN).rowsBetween(Window.unboundedPreceding, -1)


def _within_range_window(
    order_by: Sequence[Column | str], frame_end: int
) -> WindowSpec:
    window = Window.partitionBy(_RANGE_ID_COLUMN).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)

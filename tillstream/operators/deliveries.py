"""Derive the delivery status of each topic record from a streaming job's commit log.

A commit covers an offset range in one partition. A sweep line avoids a range join: the range
boundaries are sorted together with the records, and a running sum counts the open ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays, when

from tillstream.functions.amounts import sum_or_zero
from tillstream.functions.rows import all_not_null
from tillstream.functions.times import utc_date
from tillstream.operators.joins import join_dimension
from tillstream.operators.messages import decode_sales
from tillstream.operators.ordering import with_running_sums
from tillstream.schemas import POSITION_COLUMNS
from tillstream.session import checkpoint_dataframe


def classify_deliveries(
    records: DataFrame, commits: DataFrame, outputs: Sequence[str]
) -> DataFrame:
    """Return the `delivery` status, position, arrival date and amount per record and output.

    The status is `once` if one commit covers the record and `repeated` if several do. An uncovered
    record is `skipped` if the output has committed past it, and `pending` otherwise. Failed
    attempts are ignored and duplicate commit log entries count once.
    """
    successful_commits = commits.filter(
        all_not_null("committed_at") & col("output_name").isin(*outputs)
    ).distinct()
    output_filters = [col("output_name") == name for name in outputs]
    boundaries = (
        successful_commits.filter("start_offset < end_offset")
        .selectExpr(
            "*", "stack(2, start_offset, 1, end_offset, -1) AS (msg_offset, change)"
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            array(
                [F.sum(when(is_output, col("change"))) for is_output in output_filters]
            ).alias("changes")
        )
    )
    max_end_offsets = successful_commits.groupBy("msg_partition").agg(
        array(
            [F.max(when(is_output, col("end_offset"))) for is_output in output_filters]
        ).alias("reached")
    )
    sales = decode_sales(records, ["totalPrice"], keep=[*POSITION_COLUMNS, "msg_time"])
    is_record = col("changes").isNull()
    coverage = with_running_sums(
        sales.unionByName(boundaries, allowMissingColumns=True),
        [*POSITION_COLUMNS, is_record],
        **{f"open_{index}": col("changes")[index] for index in range(len(outputs))},
    )

    def delivery_status(index: int) -> Column:
        commit_count = col(f"open_{index}")
        return (
            when(commit_count == 1, "once")
            .when(commit_count > 1, "repeated")
            .when(col("msg_offset") < col("reached")[index], "skipped")
            .otherwise("pending")
        )

    status_by_output = map_from_arrays(
        lit(list(outputs)), array(*map(delivery_status, range(len(outputs))))
    )
    joined = join_dimension(
        coverage.filter(is_record),
        checkpoint_dataframe(max_end_offsets),
        "msg_partition",
        "left",
    )
    return joined.select(
        *POSITION_COLUMNS,
        utc_date("msg_time").alias("arrival_date"),
        "totalPrice",
        explode(status_by_output).alias("output_name", "delivery"),
    )


def aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("output_name", "arrival_date", "delivery").agg(
        count("*").alias("records"), sum_or_zero("totalPrice").alias("total_sales")
    )


def find_delivery_errors(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return skipped and repeated deliveries joined to their source records."""
    errors = deliveries.filter(col("delivery").isin("skipped", "repeated"))
    return errors.join(records, list(POSITION_COLUMNS))

"""Streaming sessionization of customer visits and duplicate charge detection.

A sale can arrive arbitrarily late and still change an earlier result, which rules out Spark's
watermark-based session windows and stream-stream joins. History is stored in tables instead, and
each batch recomputes only the time ranges around its own sales.
"""

import operator
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from tillstream.functions.times import MICROS_PER_DAY, periods_since_epoch
from tillstream.operators.episodes import (
    CHARGE_COLUMNS,
    CHARGE_BUCKET_KEYS,
    CHARGE_BUCKET_DURATION,
    VISIT_GAP,
    assign_charge_buckets,
    charges,
    merge_visits,
    find_duplicate_charges,
    aggregate_partial_visits,
)
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.messages import decode_sales
from tillstream.schemas import SALE_SCHEMA
from tillstream.session import cached
from tillstream.sources.tables import TOMBSTONE_COLUMN
from tillstream.sources.workspace import Workspace
from tillstream.streaming.job import Output, StreamJob

MAX_FILTER_DAYS = 200


class CustomerVisits(StreamJob):
    """Maintains a table of shopping visits, replacing rows when visits are extended or merged."""

    name = "visits"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.visits = workspace.keyed_table(
            self.name,
            "customerId string, first_sale timestamp, last_sale timestamp, sale_count long, "
            "total_sales double",
            ["customerId", "first_sale"],
            sorted_by="first_sale",
        )

    def outputs(self, records: DataFrame) -> list[Output]:
        sales = decode_sales(records, ["customerId", "transactionDate", "totalPrice"])
        return [Output(self.name, sales, self._merge)]

    def read(self) -> DataFrame:
        return self.visits.read()

    def _merge(self, sales: DataFrame, tag: str) -> None:
        partial_visits = aggregate_partial_visits(sales)
        if not self.visits.exists():
            self.visits.upsert(merge_visits(partial_visits), tag)
            return
        with cached(partial_visits, measure=True), cached(
            self._visits_near(partial_visits)
        ) as existing:
            merged = merge_visits(existing.unionByName(partial_visits)).withColumn(
                TOMBSTONE_COLUMN, lit(False)
            )
            self.visits.upsert(
                merged.unionByName(existing.withColumn(TOMBSTONE_COLUMN, lit(True))),
                tag,
            )

    def _visits_near(self, partial_visits: DataFrame) -> DataFrame:
        time_ranges = partial_visits.groupBy("customerId").agg(
            (unix_micros(F.min("first_sale")) - VISIT_GAP).alias("since"),
            (unix_micros(F.max("last_sale")) + VISIT_GAP).alias("until"),
        )
        existing = self.visits.read(matching=time_ranges.select("customerId"))
        return (
            existing.filter(
                build_date_range_filter(
                    partial_visits, "first_sale", "last_sale", VISIT_GAP
                )
            )
            .join(time_ranges, "customerId")
            .filter(unix_micros("last_sale") >= col("since"))
            .filter(unix_micros("first_sale") <= col("until"))
            .select(self.visits.columns)
        )


class DuplicateChargeDetector(StreamJob):
    """Flags charges with different IDs but the same customer, product and quantity in a minute."""

    name = "double_charges"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        charge_schema = StructType([SALE_SCHEMA[name] for name in CHARGE_COLUMNS])
        self.charges = workspace.log_table(
            "charges", charge_schema, sorted_by="transactionDate"
        )
        alert_schema = StructType([*charge_schema]).add("earlier_ids", "long")
        self.alerts = workspace.keyed_table(self.name, alert_schema, CHARGE_COLUMNS)

    def outputs(self, records: DataFrame) -> list[Output]:
        return [Output(self.name, decode_sales(records, CHARGE_COLUMNS), self._alert)]

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _alert(self, sales: DataFrame, tag: str) -> None:
        has_history = self.charges.exists()
        new_charges = self.charges.append(charges(sales), tag)
        bucketed_charges = assign_charge_buckets(new_charges)
        if has_history:
            date_filter = build_date_range_filter(
                new_charges,
                "transactionDate",
                "transactionDate",
                CHARGE_BUCKET_DURATION,
            )
            affected_buckets = bucketed_charges.select(*CHARGE_BUCKET_KEYS).distinct()
            stored_charges = assign_charge_buckets(
                self.charges.read().filter(date_filter)
            )
            bucketed_charges = filter_by_keys(stored_charges, affected_buckets)
        self.alerts.upsert(find_duplicate_charges(bucketed_charges), tag)


def build_date_range_filter(
    batch: DataFrame, start_col: str, end_col: str, margin: int
) -> Column:
    """Build a predicate for rows whose time range is within `margin` of the batch's dates.

    It uses literal bounds so Parquet predicate pushdown can skip other dates. This is only an
    optimization: if the batch has more than `MAX_FILTER_DAYS` distinct dates, all rows match.
    """
    day_rows = (
        batch.select(periods_since_epoch(start_col, MICROS_PER_DAY))
        .distinct()
        .take(MAX_FILTER_DAYS + 1)
    )
    if len(day_rows) > MAX_FILTER_DAYS:
        return lit(True)
    predicates = []
    indexed_days = enumerate(sorted(day for (day,) in day_rows))
    for _, consecutive_days in groupby(
        indexed_days, key=lambda pair: pair[1] - pair[0]
    ):
        days = [day for _, day in consecutive_days]
        lower_bound = timestamp_micros(lit(days[0] * MICROS_PER_DAY - margin))
        upper_bound = timestamp_micros(lit((days[-1] + 1) * MICROS_PER_DAY + margin))
        predicates.append(
            (col(end_col) >= lower_bound) & (col(start_col) <= upper_bound)
        )
    return reduce(operator.or_, predicates, lit(False))

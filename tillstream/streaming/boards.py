"""Streaming jobs that maintain serving tables for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, unix_micros

from tillstream.functions.rows import all_not_null
from tillstream.operators.changelog import filter_valid_totals
from tillstream.operators.messages import decode_sales
from tillstream.operators.products import select_top_sellers
from tillstream.operators.totals import BY_DAY
from tillstream.sources.workspace import Workspace
from tillstream.streaming.job import Output, StreamJob


class DashboardSnapshot(StreamJob):
    """Tracks the maximum total per key in the totals topics, regardless of order or duplicates."""

    name = "dashboard_snapshot"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.table = workspace.keyed_table(
            self.name,
            "topic string, group_key string, total_sales double, reached_at timestamp, "
            "last_seen timestamp",
            ["topic", "group_key"],
        )

    def outputs(self, records: DataFrame) -> list[Output]:
        timestamp_cols = {"reached_at": col("msg_time"), "last_seen": col("msg_time")}
        totals = (
            filter_valid_totals(records)
            .withColumns(timestamp_cols)
            .select(self.table.columns)
        )
        return [Output(self.name, totals, self._merge)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, totals: DataFrame, tag: str) -> None:
        sort_key = struct("total_sales", -unix_micros("reached_at"))
        agg_exprs = [
            F.max("total_sales").alias("total_sales"),
            max_by("reached_at", sort_key).alias("reached_at"),
            F.max("last_seen").alias("last_seen"),
        ]
        self.table.merge(totals, agg_exprs, tag)


class Leaderboard(StreamJob):
    """Ranks the best-selling products for each day.

    Totals are kept for all products, since a refund can move any of them back into the top N.
    """

    name = "leaderboard"

    def __init__(self, workspace: Workspace, places: int = 5):
        super().__init__(workspace)
        self.places = places
        self.totals = workspace.keyed_table(
            "daily_product_sales",
            "transaction_date date, productId string, total_sales double",
            ["transaction_date", "productId"],
        )
        self.board = workspace.keyed_table(
            self.name,
            "transaction_date date, product_rank int, productId string, total_sales double",
            ["transaction_date"],
        )

    def outputs(self, records: DataFrame) -> list[Output]:
        fields = ["productId", "totalPrice", "transactionDate"]
        amounts = (
            decode_sales(records, fields)
            .filter(all_not_null(*fields))
            .select(
                BY_DAY.key_of_sale(),
                "productId",
                col("totalPrice").alias("total_sales"),
            )
        )
        return [Output(self.name, amounts, self._rank)]

    def read(self) -> DataFrame:
        return self.board.read()

    def _rank(self, amounts: DataFrame, tag: str) -> None:
        affected_dates = (
            self.totals.add(amounts, tag).select("transaction_date").distinct()
        )
        product_totals = self.totals.read(matching=affected_dates)
        self.board.upsert(
            select_top_sellers(product_totals, "transaction_date", self.places), tag
        )

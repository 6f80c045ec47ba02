"""Streaming anomaly detection for sales, using customer profiles fitted on the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillstream.models import habits
from tillstream.operators.joins import filter_by_keys
from tillstream.operators.messages import decode_sales
from tillstream.schemas import POSITION_COLUMNS
from tillstream.session import cached
from tillstream.sources.workspace import Workspace
from tillstream.streaming.job import Output, StreamJob


class SaleAnomalyDetector(StreamJob):
    """Stores an anomaly score for each record and flags scores above the alert threshold.

    The threshold is calibrated so that only an `alert_rate` fraction of archived sales reach it.
    The model is fitted and saved on the first start. Starting with a different `model_version`
    refits it on the current archive.
    """

    name = "sale_scores"

    def __init__(
        self,
        workspace: Workspace,
        archive: DataFrame,
        alert_rate: float = 0.01,
        model_version: str = "first",
    ):
        super().__init__(workspace)
        self.archive = archive
        self.alert_rate = alert_rate
        self.edition = model_version
        self.customers = workspace.log_table(
            "customer_habits", f"customerId string, {habits.PROFILE_SCHEMA}"
        )
        self.everyone = workspace.log_table("shop_habits", habits.PROFILE_SCHEMA)
        self.threshold = workspace.log_table("score_threshold", "threshold double")
        self.scores = workspace.log_table(
            self.name,
            "msg_partition int, msg_offset long, transactionId string, customerId string, "
            "totalPrice double, known_sales long, score double, reason string, is_unusual boolean",
        )

    def prepare(self) -> None:
        customer_profiles = self.customers.replace(
            habits.fit_customer_profiles(self.archive), self.edition
        )
        global_profile = self.everyone.replace(
            habits.fit_global_profile(self.archive), self.edition
        )
        threshold = habits.fit_alert_threshold(
            self.archive, customer_profiles, global_profile, self.alert_rate
        )
        self.threshold.replace(threshold, self.edition)

    def outputs(self, records: DataFrame) -> list[Output]:
        fields = ["transactionId", "customerId", *habits.TRAIT_FIELDS]
        return [
            Output(
                self.name,
                decode_sales(records, fields, keep=POSITION_COLUMNS),
                self._score,
            )
        ]

    def read(self) -> DataFrame:
        return self.scores.read()

    def _score(self, sales: DataFrame, idempotency_key: str) -> None:
        # Join per micro-batch: a stream-static join would shuffle all profiles for each small batch.
        with cached(sales, measure=True):
            customer_profiles = filter_by_keys(
                self.customers.read(), sales.select("customerId").distinct()
            )
            scored_sales = habits.with_anomaly_score(
                sales, customer_profiles, self.everyone.read()
            )
            is_unusual = coalesce(
                col("score") > self.threshold.read().scalar(), lit(False)
            )
            self.scores.append(
                scored_sales.withColumn("is_unusual", is_unusual), idempotency_key
            )

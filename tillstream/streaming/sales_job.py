"""Main streaming job: reads the sales topic and writes to the archive and four totals topics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from tillstream.batch.dashboard import totals_topics
from tillstream.folders import stream_parquet
from tillstream.operators.changelog import with_group_key, build_snapshot
from tillstream.operators.messages import decode_sales
from tillstream.operators.totals import ROLLUPS
from tillstream.schemas import POSITION_COLUMNS, sale_schema_with_metadata
from tillstream.session import batch_bytes
from tillstream.sources.database import DatabaseTable
from tillstream.sources.workspace import Workspace
from tillstream.streaming.archiving import Archiver
from tillstream.streaming.job import Output, RunningJob, StreamJob, Tap
from tillstream.streaming.running_totals import RunningTotals

# Stored alongside the checkpoints because the file sink's metadata log is only valid with them.
STAGING_NAME = "decoded_sales"


class SalesJob(StreamJob):
    """Runs five separately checkpointed queries so a slow database does not delay the totals."""

    name = "sales"

    def __init__(self, workspace: Workspace, database: DatabaseTable | None = None):
        super().__init__(workspace)
        self.archiver = Archiver(workspace, database)
        self.parts = [
            self.archiver,
            *(RunningTotals(workspace, rollup) for rollup in ROLLUPS),
        ]

    def outputs(self, records: DataFrame) -> list[Output]:
        return [output for job in self.parts for output in job.outputs(records)]

    def read(self) -> DataFrame:
        """Return the latest total per topic and key, plus a summary row for the archive."""
        records = totals_topics(self.workspace.topic).read()
        snapshot = build_snapshot(with_group_key(records), pick="latest")
        totals = snapshot.select(
            col("topic").alias("output_name"), "group_key", "total_sales"
        )
        archive_summary = self.archiver.read().agg(
            lit(self.archiver.name).alias("output_name"),
            F.sum("totalPrice").alias("total_sales"),
            count("*").alias("archived_rows"),
        )
        return totals.unionByName(archive_summary, allowMissingColumns=True)


class StagedSalesJob(SalesJob):
    """Variant of `SalesJob` whose five queries read decoded sales from staged Parquet files.

    A sixth query reads and parses the topic once, so each aggregation scans only two columns. Use
    this for high throughput or a large backlog. For low volumes, prefer `SalesJob`, which avoids
    an extra micro-batch of latency and a second copy of the sales.

    Staged data expires like topic data: files older than `retention` are no longer visible to
    downstream queries and are listed by `expired`. Query downtime must not exceed `retention`.
    """

    name = "staged_sales"
    retention = timedelta(days=7)

    def expired(self) -> DataFrame:
        """Return the `path` of each staged file older than the retention period."""
        staging_path = f"{self.workspace.checkpoints(self.name)}/{STAGING_NAME}"
        files = self.workspace.spark.read.format("binaryFile").load(
            f"{staging_path}/*.parquet"
        )
        cutoff = current_timestamp() - self.retention
        return files.filter(col("modificationTime") < cutoff).select("path")

    def _launch(
        self, records: DataFrame, checkpoint_root: str, live: bool, tap: Tap
    ) -> RunningJob:
        spark = self.workspace.spark
        staging_path = f"{checkpoint_root}/{STAGING_NAME}"
        sink_options = {"retention": f"{self.retention // timedelta(seconds=1)}s"}
        decoded_sales = decode_sales(tap(records), keep=POSITION_COLUMNS)
        decoder = Output(
            "decoder", decoded_sales, staging_path, sink_options=sink_options
        )
        sales = tap(
            stream_parquet(
                spark,
                staging_path,
                sale_schema_with_metadata(*POSITION_COLUMNS),
                batch_bytes(spark),
            )
        )
        outputs = [job.output_of(sales) for job in self.parts]

        running_job = RunningJob([decoder], checkpoint_root, live)
        if not live:
            running_job.wait()
        running_job.add(outputs)
        return running_job

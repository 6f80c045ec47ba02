"""Storage locations for a job's tables, topics and checkpoints."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillstream.session import batch_bytes, scratch_folder
from tillstream.sources.buckets import BucketedTable
from tillstream.sources.tables import KeyedTable, LogTable
from tillstream.sources.topics import Broker, folder_broker


class Workspace:
    """A shared directory and a broker. Without a broker, topics are stored in subdirectories."""

    def __init__(self, spark: SparkSession, folder: str, broker: Broker | None = None):
        self.spark = spark
        self.folder = folder
        self.topic = broker or folder_broker(
            spark, f"{folder}/topics", batch_bytes(spark)
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty temporary workspace for the lifetime of the application."""
        return cls(spark, scratch_folder(spark))

    def checkpoints(self, job_name: str) -> str:
        return f"{self.folder}/checkpoints/{job_name}"

    def log_table(self, name: str, schema: StructType | str, **options) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/tables/{name}", schema, **options)

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/tables/{name}", schema, keys, **options
        )

    def bucketed_table(
        self, name: str, schema: StructType | str, key: str
    ) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.folder}/tables/{name}", schema, key)

"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstream.folders import Folder, read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BATCH_BYTES_SETTING = "spark.tillstream.batchBytes"
BATCH_BYTES_PER_CORE = 512 << 20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch may run a dozen small queries, which overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("tillstream")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def batch_bytes(spark: SparkSession) -> int:
    """Return the catch-up micro-batch size in bytes. The default is a few task waves' worth."""
    configured_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return int(
        configured_bytes or spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = f"{tempfile.gettempdir()}/tillstream-{uuid.uuid4().hex}"
        Folder(spark, folder).create(until_exit=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    folder = _new_temp_folder(spark)
    folder.create(until_exit=True)
    return folder.path


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet files that are deleted on application exit.

    This lets Spark plan joins using the actual data size. A checkpoint retains its plan's size
    estimate, which every join multiplies, so in a loop the estimate can grow to millions of digits.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, measure: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block and unpersist it on exit.

    If `measure` is set, populate the cache eagerly so joins are planned using the actual size. AQE
    also discovers that size, but only after it has started shuffling the other side of the join.
    """
    # Without this, a small batch is cached as one tiny block per shuffle partition.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with scoped_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        if measure:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Evaluate a DataFrame exactly once, staging it as Parquet for the duration of a `with` block.

    Intended for micro-batches of a stateful stream. Spark misses their cache when a plan reads them
    twice, and each cache miss reloads the state store.
    """
    with _new_temp_folder(spark).temporary() as path:
        rows.write.parquet(f"{path}/rows")
        yield read_parquet(spark, [f"{path}/rows"], rows.schema)


def _new_temp_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{get_shared_folder(spark)}/tillstream-{uuid.uuid4().hex}")

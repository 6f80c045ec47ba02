"""Stage intermediate tables in the shared directory."""

from pyspark.sql import DataFrame

from tillstream.session import scoped_settings, materialize_to_parquet

# Shuffle files are never read again once the table is written, so delete them to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet files that are retained until the application ends.

    The files survive executor loss, allow column pruning, and give the optimizer accurate size
    statistics for join planning.
    """
    with scoped_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(rows)

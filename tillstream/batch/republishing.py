"""Jobs that republish totals by rebuilding them from the archive or compacting their changelog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from tillstream.functions.json import EXACT_TIME_FORMAT, encode_object
from tillstream.operators.archive import deduplicate_sales
from tillstream.operators.changelog import (
    compact_changelog,
    compare_latest_to_max,
    filter_valid_totals,
)
from tillstream.operators.messages import encode_rows
from tillstream.operators.totals import ROLLUPS, aggregate_all_rollups
from tillstream.session import checkpoint_dataframe
from tillstream.sources.topics import Broker, Source, Topic

COMPACTED_SCHEMA = (
    "topic string, group_key string, total_sales double, updated_at timestamp, "
    "greatest_sales double, is_stale boolean, messages long"
)


def rebuild_totals(archive: DataFrame, broker: Broker) -> None:
    """Publish per-key totals from the deduplicated archive to the four totals topics."""
    totals = checkpoint_dataframe(aggregate_all_rollups(deduplicate_sales(archive)))
    for rollup in ROLLUPS:
        rollup_df = totals.filter(col("topic") == rollup.topic).select(
            rollup.key, "total_sales"
        )
        broker(rollup.topic).publish(encode_rows(rollup_df))


def compact_totals(totals: Source, compacted_topic: Topic) -> None:
    """Publish one `COMPACTED_SCHEMA` message per topic and group key.

    Messages are keyed so that Kafka log compaction retains the latest one.
    """
    fields = StructType.fromDDL(COMPACTED_SCHEMA).fieldNames()
    messages = compare_latest_to_max(filter_valid_totals(totals.read())).select(
        concat_ws("/", "topic", "group_key").alias("key"),
        encode_object(*fields, time_format=EXACT_TIME_FORMAT).alias("value"),
    )
    compacted_topic.publish(messages)


def read_compacted(source: Source) -> DataFrame:
    """Return the latest row published by `compact_totals` for each topic and group key."""
    return compact_changelog(
        source.read(), StructType.fromDDL(COMPACTED_SCHEMA), ["topic", "group_key"]
    )

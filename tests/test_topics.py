from datetime import UTC, datetime

import pytest

from tests.builders import NOON, make_dataframe
from tests.comparison import assert_rows_equal
from tillstream.schemas import POSITION_COLUMNS
from tillstream.sources.topics import kafka_broker, normalize_kafka_records


def offsets(job):
    return sorted(row.msg_offset for row in job.read().collect())


def test_published_records_have_unique_positions(spark, workspace):
    topic = workspace.topic("numbers")
    for _ in range(3):
        topic.publish(
            spark.range(10, numPartitions=2).selectExpr("string(id) AS value")
        )
    assert topic.read().select(*POSITION_COLUMNS).distinct().count() == 30


@pytest.mark.parametrize("start", ["newest", NOON])
def test_subscribe_rejects_invalid_start_position(workspace, feed, start):
    with pytest.raises(ValueError, match="start"):
        feed.topic.subscribe(start, workspace.checkpoints("job"))


def test_kafka_options(spark):
    topic = kafka_broker(spark, "kafka.example:9092", {"minPartitions": "3"})("sales")
    common_options = {
        "kafka.bootstrap.servers": "kafka.example:9092",
        "minPartitions": "3",
    }
    assert topic.sink_options() == common_options | {"topic": "sales"}
    assert topic.source_options("latest") == common_options | {
        "subscribe": "sales",
        "startingOffsets": "latest",
    }
    timestamp_options = topic.source_options(datetime(1970, 1, 2, tzinfo=UTC))
    assert timestamp_options["startingTimestamp"] == "86400000"


def test_normalizes_kafka_rows_to_record_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    )
    df = make_dataframe(spark, [(b"k", b"v", "sales", 2, 7, NOON, 0)], kafka_schema)
    columns = [
        "msg_key",
        "msg_value",
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_time",
    ]
    assert_rows_equal(
        normalize_kafka_records(df).select(columns), [(b"k", b"v", "sales", 2, 7, NOON)]
    )


def test_kafka_starting_offsets_cover_all_partitions_or_fall_back_to_earliest(spark):
    with_partition_count = kafka_broker(spark, "kafka.example:9092", partitions=2)(
        "sales"
    )
    assert (
        with_partition_count.read_options({1: 7})["startingOffsets"]
        == '{"sales": {"0": -2, "1": 7}}'
    )
    without_partition_count = kafka_broker(spark, "kafka.example:9092")("sales")
    assert without_partition_count.read_options({1: 7})["startingOffsets"] == "earliest"

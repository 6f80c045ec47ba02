"""Tests for the main streaming job: late data, restarts, failures and triggers."""

import json
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, make_sale
from tests.comparison import assert_rows_equal
from tillstream.operators.totals import BY_BRAND
from tillstream.sources.database import create_embedded_table
from tillstream.streaming.job import RunningJob
from tillstream.streaming.running_totals import RunningTotals
from tillstream.streaming.sales_job import SalesJob, StagedSalesJob


def make_brand_sale(brand, amount, time):
    return make_sale(
        productBrand=brand, totalPrice=amount, transactionDate=at(f"2025-04-{time}")
    )


def read_published_batches(workspace, topic):
    """Return the topic's message values grouped by batch, oldest batch first."""
    batches = {}
    for row in workspace.topic(topic).read().orderBy("msg_time", "msg_value").collect():
        assert row.msg_key is None
        batches.setdefault(row.msg_time, []).append(
            tuple(json.loads(row.msg_value).values())
        )
    return list(batches.values())


@pytest.mark.parametrize("job_class", [SalesJob, StagedSalesJob])
def test_each_batch_publishes_updated_keys_across_restarts(
    spark, workspace, feed, job_class
):
    database = create_embedded_table(spark)
    for batch in (
        [
            make_brand_sale("A", 100, "23 10:15:00"),
            make_brand_sale("B", 50, "23 10:59:59"),
        ],
        [make_brand_sale("A", 30, "24 12:00:00")],
        [make_brand_sale("B", -7, "23 10:20:00")],
    ):
        feed.send(*batch)
        job_class(workspace, database).catch_up(feed.topic)

    assert read_published_batches(workspace, "sales_per_category") == [
        [("A", 100), ("B", 50)],
        [("A", 130)],
        [("B", 43)],
    ]
    assert read_published_batches(workspace, "sales_per_day") == [
        [("2025-04-23", 150)],
        [("2025-04-24", 30)],
        [("2025-04-23", 143)],
    ]
    assert read_published_batches(workspace, "sales_per_hour")[-1] == [
        ("2025-04-23T10:00:00.000Z", 143)
    ]
    assert read_published_batches(workspace, "sales_per_payment")[-1] == [("cash", 173)]
    assert database.read().count() == 4


def test_only_archive_and_payment_outputs_use_ten_second_trigger(workspace, feed):
    outputs = SalesJob(workspace).outputs(feed.topic.read())
    assert {output.name: output.interval for output in outputs} == {
        "archive": "10 seconds",
        "sales_per_category": "0 seconds",
        "sales_per_day": "0 seconds",
        "sales_per_hour": "0 seconds",
        "sales_per_payment": "10 seconds",
    }


def test_live_job_processes_only_records_sent_after_start(workspace, feed):
    feed.send(make_sale(totalPrice=1))
    job = RunningTotals(workspace, BY_BRAND)
    running_job = job.start(feed.topic)
    try:
        feed.send(make_sale(totalPrice=20))
        running_job.queries[job.name].processAllAvailable()
        assert not running_job.wait(0.1)
    finally:
        running_job.stop()
    assert_rows_equal(job.read(), [("Alpha", 20.0)])


def test_live_staged_job_processes_new_records_through_both_stages(workspace, feed):
    running_job = StagedSalesJob(workspace).start(feed.topic)
    try:
        feed.send(make_sale())
        for query_name in ("decoder", "sales_per_category"):
            running_job.queries[query_name].processAllAvailable()
    finally:
        running_job.stop()
    assert read_published_batches(workspace, "sales_per_category") == [[("Alpha", 100)]]


def test_ignores_orphaned_staging_file_from_lost_task(workspace, feed):
    job = StagedSalesJob(workspace)
    feed.send(make_sale())
    job.catch_up(feed.topic)
    (staged_file,) = Path(workspace.checkpoints(job.name)).glob(
        "decoded_sales/*.parquet"
    )
    shutil.copy(staged_file, staged_file.with_name("part-of-a-lost-task.parquet"))
    job.catch_up(feed.topic)
    assert job.archiver.read().count() == 1


def test_staged_files_expire_after_retention_period(workspace, feed):
    job = StagedSalesJob(workspace)
    job.parts = [job.archiver]
    feed.send(make_sale())
    job.catch_up(feed.topic)
    assert job.expired().count() == 0
    job.retention = timedelta(0)
    assert job.expired().count() == 1


def test_output_failure_stops_all_queries(spark, workspace, feed):
    def fail_write(batch_df, tag):
        raise ConnectionError("the broker is down")

    feed.send(make_sale())
    checkpoint_dir = workspace.checkpoints("sales")
    outputs = SalesJob(workspace).outputs(
        feed.topic.subscribe("earliest", checkpoint_dir)
    )
    outputs[2] = replace(outputs[2], write=fail_write)
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        RunningJob(outputs, checkpoint_dir, live=True).wait(120)
    assert spark.streams.active == []


def test_starting_job_preserves_session_settings(spark, workspace, feed):
    original_conf = spark.conf.getAll
    RunningTotals(workspace, BY_BRAND).catch_up(feed.topic)
    assert spark.conf.getAll == original_conf

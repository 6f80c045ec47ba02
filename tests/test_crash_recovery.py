"""Test that jobs writing multiple tables per batch recover from a crash after any write."""

import string
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from tests.comparison import assert_matches_sql
from tillstream.folders import Folder
from tillstream.sources.replay import Replay
from tillstream.sources.shop import open_recorded_sales
from tillstream.streaming.boards import Leaderboard
from tillstream.streaming.closed_hours import FinalizedHourlyTotals
from tillstream.streaming.deduplication import DeduplicatedTotals
from tillstream.streaming.episodes import CustomerVisits, DuplicateChargeDetector


@pytest.mark.parametrize(
    ("job_class", "query"),
    [
        (DeduplicatedTotals, "stream_deduplicated_totals"),
        (FinalizedHourlyTotals, "stream_closed_hours"),
        (CustomerVisits, "stream_customer_sessions"),
        (DuplicateChargeDetector, "stream_double_charges"),
        (Leaderboard, "stream_top_products"),
    ],
)
def test_recovers_from_crash_after_each_write(
    spark, workspace, awkward_shop, monkeypatch, job_class, query
):
    records = open_recorded_sales(spark, awkward_shop).read()
    replay = Replay(
        records, "sales", col("msg_time") > datetime(2025, 3, 24, tzinfo=UTC)
    )
    job = job_class(workspace)
    replay.release(0)
    job.catch_up(replay.topic)

    original_add_marker = Folder.add_marker
    crashed_steps = set()

    def add_marker_and_crash(folder, name):
        original_add_marker(folder, name)
        # A topic reserves new offsets on every attempt, so crash that step only the first time.
        step = (folder.path.rstrip(string.digits), name)
        if step not in crashed_steps:
            crashed_steps.add(step)
            raise OSError("power cut")

    replay.release(1)
    crash_count = 0
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "add_marker", add_marker_and_crash)
        while not runs_to_completion(job, replay.topic):
            crash_count += 1
            assert crash_count == len(crashed_steps) <= 6
    assert crash_count > 0
    if isinstance(job, FinalizedHourlyTotals):
        job.close_all()
    assert_matches_sql(job.read(), awkward_shop, query)


def runs_to_completion(job, topic):
    try:
        job.catch_up(topic)
    except StreamingQueryException as error:
        assert "power cut" in str(error)
        return False
    return True

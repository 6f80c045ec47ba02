"""Tests for stateful jobs that update earlier results. Each batch also restarts the job."""

from datetime import date
from itertools import pairwise

import pytest

from tests.builders import NOON, at, make_dataframe, noon_plus, make_sale
from tests.comparison import assert_rows_equal
from tillstream.streaming.boards import Leaderboard
from tillstream.streaming.closed_hours import FinalizedHourlyTotals
from tillstream.streaming.deduplication import DeduplicatedTotals, TotalsFromArchive
from tillstream.streaming.episodes import CustomerVisits, DuplicateChargeDetector

TODAY = date(2025, 4, 23)


def process_batch(job, feed, *values, **send_options):
    feed.send(*values, **send_options)
    job.catch_up(feed.topic)
    return job.read()


def test_applies_correction_and_ignores_stale_message(workspace, feed):
    job = DeduplicatedTotals(workspace)
    process_batch(job, feed, make_sale(), make_sale())
    corrected_sale = make_sale(productBrand="Beta", totalPrice=70)
    assert_rows_equal(
        process_batch(job, feed, corrected_sale, sent=noon_plus(days=40)),
        [(TODAY, "Beta", 1, 70.0)],
    )
    stale_sale = make_sale(productBrand="Gamma")
    assert_rows_equal(
        process_batch(job, feed, stale_sale, sent=noon_plus(days=1)),
        [(TODAY, "Beta", 1, 70.0)],
    )


@pytest.mark.parametrize("cuts", [[5], [2, 5], [1, 3, 4, 5]])
def test_correcting_huge_amount_preserves_precision_for_any_batch_split(
    workspace, feed, cuts
):
    amounts = [
        ("typo", 1e21),
        ("other", 4500.25),
        ("typo", 1e300),
        ("typo", 1),
        ("typo", 9000),
    ]
    sales = [
        make_sale(transactionId=txn_id, totalPrice=amount) for txn_id, amount in amounts
    ]
    job = DeduplicatedTotals(workspace)
    for start, end in pairwise([0, *cuts]):
        totals = process_batch(job, feed, *sales[start:end])
    assert_rows_equal(totals, [(TODAY, "Alpha", 2, 13_500.25)])


def test_deduplication_does_not_use_wall_clock_time(workspace, feed):
    (output,) = DeduplicatedTotals(workspace).outputs(feed.topic.read())
    assert "current_" not in output.rows._jdf.queryExecution().analyzed().toString()


def test_state_store_is_updated_once_per_batch(workspace, feed):
    job = DeduplicatedTotals(workspace)
    process_batch(job, feed, make_sale())
    feed.send(make_sale())
    progress = job.catch_up(feed.topic).queries[job.name].lastProgress
    assert progress.stateOperators[0].numRowsUpdated == 1


def test_initial_totals_are_published_first_and_added_once(spark, workspace, feed):
    archive = make_dataframe(
        spark,
        [make_sale(), make_sale(), make_sale(transactionId=None, totalPrice=None)],
    )
    job = TotalsFromArchive(workspace, archive)
    job.catch_up(feed.topic)
    assert_rows_equal(job.read(), [("Alpha", 200.0, 0, 0, 200.0)])

    new_sales = [
        make_sale(transactionId=None, totalPrice=1),
        make_sale(transactionId="", totalPrice=2),
    ]
    assert_rows_equal(
        process_batch(job, feed, make_sale(), *new_sales),
        [("Alpha", 200.0, 1, 2, 203.0)],
    )


def test_late_sale_merges_two_visits_across_midnight(workspace, feed):
    job = CustomerVisits(workspace)
    first = at("2025-04-22 23:40")
    middle = at("2025-04-23 00:10")
    last = at("2025-04-23 00:40")
    separate_visits = process_batch(
        job, feed, make_sale(transactionDate=first), make_sale(transactionDate=last)
    )
    assert separate_visits.count() == 2
    merged_visits = process_batch(
        job, feed, make_sale(transactionDate=middle, totalPrice=None)
    )
    assert_rows_equal(merged_visits, [("ana", first, last, 3, 200.0)])


def test_detects_duplicate_charges_arriving_out_of_order(workspace, feed):
    def make_charge(txn_id, seconds):
        return make_sale(
            transactionId=txn_id, transactionDate=noon_plus(hours=12, seconds=seconds)
        )

    job = DuplicateChargeDetector(workspace)
    assert_rows_equal(
        process_batch(
            job,
            feed,
            make_charge("c", 30),
            make_charge("c", 30),
            make_charge("far", 91),
        ),
        [],
    )
    alerts = process_batch(
        job, feed, make_charge("a", -30), make_charge("b", -20), make_charge("b", -10)
    )
    assert_rows_equal(
        alerts.select("transactionId", "earlier_ids"), [("b", 1), ("b", 1), ("c", 2)]
    )


def test_refund_promotes_next_product_to_leaderboard(workspace, feed):
    job = Leaderboard(workspace, places=1)
    process_batch(
        job,
        feed,
        make_sale(productId="A", totalPrice=9),
        make_sale(productId="B", totalPrice=5),
    )
    assert_rows_equal(
        process_batch(job, feed, make_sale(productId="A", totalPrice=-9)),
        [(TODAY, 1, "B", 5.0)],
    )


def test_hour_is_published_once_when_send_time_exceeds_allowed_lateness(
    workspace, feed
):
    job = FinalizedHourlyTotals(workspace, idle=0)
    next_year = noon_plus(days=365)
    process_batch(
        job,
        feed,
        make_sale(),
        make_sale(transactionDate=next_year),
        sent=noon_plus(minutes=61),
    )
    assert_rows_equal(job.closed.read(), [])

    process_batch(
        job, feed, make_sale(totalPrice=7), sent=noon_plus(minutes=61, microseconds=1)
    )
    assert_rows_equal(job.closed.read(), [(NOON, 1, 100.0)])

    process_batch(job, feed, make_sale(totalPrice=2), sent=noon_plus(minutes=5))
    job.close_all()
    job.close_all()
    assert_rows_equal(job.closed.read(), [(NOON, 1, 100.0), (next_year, 1, 100.0)])
    assert_rows_equal(
        job.read(), [(NOON, 1, 100.0, 2, 9.0), (next_year, 1, 100.0, 0, 0.0)]
    )
    with pytest.raises(RuntimeError, match="closed"):
        job.catch_up(feed.topic)


@pytest.mark.parametrize("cuts", [[4], [1, 2, 3, 4]])
def test_small_partition_lag_does_not_drop_sales(workspace, feed, cuts):
    messages = [(0, 10), (1, -5), (0, 20), (1, 15)]
    job = FinalizedHourlyTotals(workspace)
    for start, end in pairwise([0, *cuts]):
        for partition, seconds in messages[start:end]:
            feed.send(
                make_sale(),
                partition=partition,
                sent=noon_plus(minutes=61, seconds=seconds),
            )
        job.catch_up(feed.topic)
    job.close_all()
    assert_rows_equal(job.read(), [(NOON, 1, 100.0, 3, 300.0)])


def test_lagging_partition_delays_finalization_until_idle(workspace, feed):
    job = FinalizedHourlyTotals(workspace)
    feed.send(make_sale(), partition=1)
    process_batch(job, feed, None, sent=noon_plus(hours=3))
    assert_rows_equal(job.closed.read(), [])
    process_batch(job, feed, None, sent=noon_plus(hours=3))
    assert_rows_equal(job.closed.read(), [(NOON, 1, 100.0)])

"""Tests for model accuracy on holdout data, data leakage and edge cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import at, make_dataframe, product, make_sale
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tillstream.functions.times import utc_midnight
from tillstream.models import habits
from tillstream.models.forecast import forecast_hours
from tillstream.models.recommendations import recommend
from tillstream.models.repeat_purchases import score_customers
from tillstream.models.segments import FEATURES, segment_customers
from tillstream.plans.customers import customer_segments
from tillstream.plans.streams import unusual_sale_scores
from tillstream.schemas import CATALOG_SCHEMA
from tillstream.sources.shop import read_archive, read_catalog
from tillstream.streaming.unusual_sales import SaleAnomalyDetector

CUTOFF = date(2024, 12, 9)
EARLIER = at("2024-12-08 23:59:59")
LATER = at("2024-12-09 00:00")


@pytest.fixture
def archive(spark, sample_shop):
    return read_archive(spark, sample_shop)


def before_cutoff(sales):
    return sales.where(col("transactionDate") < utc_midnight(CUTOFF)).repartition(3)


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_shop):
    customers = customer_segments(spark, sample_shop).toPandas()
    points = np.log1p(customers[list(FEATURES)])
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    inertia = distances[np.arange(len(points)), customers.segment].sum()
    assert inertia <= 0.45 * (points**2).to_numpy().sum()


def test_segment_features_match_sql_on_edge_cases(spark, awkward_shop):
    expected_sql = """
        SELECT customerid, DATE '2025-03-10' - max(transactiondate::DATE),
               count(DISTINCT transactiondate::DATE), sum(totalprice)
        FROM txn_archive
        WHERE customerid IS NOT NULL AND totalprice > 0 AND transactiondate < '2025-03-10'
        GROUP BY customerid"""
    features = customer_segments(spark, awkward_shop).drop("segment")
    assert_rows_equal(
        features, collect_sorted_rows(run_sql(awkward_shop, expected_sql))
    )


def test_identical_customers_share_one_segment(spark):
    sales = make_dataframe(
        spark, [make_sale(customerId=name, transactionDate=EARLIER) for name in "abc"]
    )
    assert_rows_equal(segment_customers(sales, CUTOFF).select("segment"), [(0,)] * 3)


def test_assigns_distinct_segments_when_fewer_customers_than_segments(spark):
    days = {"a": ["2024-01-01"], "b": ["2024-02-01", "2024-03-01"]}
    sales = [
        make_sale(customerId=c, transactionDate=at(day))
        for c in days
        for day in days[c]
    ]
    segments = segment_customers(make_dataframe(spark, sales), CUTOFF).select(
        "customerId", "segment"
    )
    assert_rows_equal(segments, [("a", 0), ("b", 1)])


def test_segmentation_treats_infinite_amount_as_outlier(spark):
    amounts = {"a": 5.0, "b": 5.0, "c": float("inf")}
    sales = [
        make_sale(customerId=c, totalPrice=x, transactionDate=EARLIER)
        for c, x in amounts.items()
    ]
    segments = segment_customers(make_dataframe(spark, sales), CUTOFF).select(
        "customerId", "segment"
    )
    assert_rows_equal(segments, [("a", 0), ("b", 0), ("c", 1)])


def test_forecast_beats_baseline_without_data_leakage(archive):
    forecast = forecast_hours(archive, CUTOFF)
    hours = forecast.toPandas()
    assert len(hours) == 336
    assert (hours.forecast_sales >= 0).all()
    squared_errors = (
        hours[["forecast_sales", "baseline_sales"]].sub(hours.actual_sales, axis=0) ** 2
    )
    assert squared_errors.forecast_sales.mean() < squared_errors.baseline_sales.mean()

    without_holdout = forecast_hours(before_cutoff(archive), CUTOFF)
    assert_rows_equal(
        without_holdout.drop("actual_sales"),
        collect_sorted_rows(forecast.drop("actual_sales")),
    )


def test_forecast_uses_full_sales_history(spark):
    recent_sales = [
        make_sale(transactionDate=at(f"2024-12-02 {hour}:00")) for hour in (10, 11)
    ]
    old_sale = make_sale(transactionDate=at("2022-12-05 11:00"))
    hours = (
        forecast_hours(make_dataframe(spark, [*recent_sales, old_sale]), CUTOFF)
        .sort("transaction_hour")
        .collect()
    )
    assert hours[11].forecast_sales > hours[10].forecast_sales


def test_baseline_and_actual_revenue_at_window_boundaries(spark):
    amounts = {
        "2024-11-10 23:59:59": 1e6,
        "2024-11-11 00:00:00": 1344.0,
        "2024-12-08 23:59:59": -672.0,
        "2024-12-09 00:00:00": 5.0,
        "2024-12-22 23:59:59": -7.0,
        "2024-12-23 00:00:00": 1e6,
    }
    sales = [
        make_sale(transactionDate=at(time), totalPrice=x) for time, x in amounts.items()
    ]
    forecast = forecast_hours(make_dataframe(spark, [*sales, {}]), CUTOFF)
    assert_rows_equal(
        forecast.where("actual_sales != 0").drop("forecast_sales"),
        [(LATER, 5.0, 1.0), (at("2024-12-22 23:00"), -7.0, 1.0)],
    )


def test_repeat_scores_rank_returning_customers_higher_without_data_leakage(archive):
    scored = score_customers(archive, CUTOFF)
    customers = scored.toPandas()
    returning_scores = customers.score[customers.bought_again].to_numpy()
    churned_scores = customers.score[~customers.bought_again].to_numpy()
    assert (np.sign(returning_scores[:, None] - churned_scores).mean() + 1) / 2 >= 0.7
    assert customers.score.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.1
    )

    without_holdout = score_customers(before_cutoff(archive), CUTOFF)
    assert_rows_equal(
        without_holdout.drop("bought_again"),
        collect_sorted_rows(scored.drop("bought_again")),
    )


def test_repeat_purchase_histories_match_sql_on_edge_cases(spark, awkward_shop):
    expected_sql = """
        SELECT customerid, count(DISTINCT day) FILTER (day < '2024-12-09') AS days,
               DATE '2024-12-09' - max(day) FILTER (day < '2024-12-09'),
               bool_or(day BETWEEN '2024-12-09' AND '2025-03-09')
        FROM (SELECT *, transactiondate::DATE AS day FROM txn_archive)
        WHERE customerid IS NOT NULL AND productquantity > 0
        GROUP BY customerid HAVING days > 0"""
    scored = score_customers(read_archive(spark, awkward_shop), CUTOFF)
    histories = scored.where(col("score").between(0, 1)).drop("score")
    assert_rows_equal(
        histories, collect_sorted_rows(run_sql(awkward_shop, expected_sql))
    )


def test_recommendations_beat_best_sellers_without_data_leakage(
    spark, sample_shop, archive
):
    best_sellers_sql = """
        WITH bought AS (
            SELECT customerid, productid, bool_or(transactiondate < '2024-12-09') AS owned,
                   bool_or(transactiondate >= '2024-12-09') AS later
            FROM txn_archive SEMI JOIN phone_catalog USING (productid)
            WHERE productquantity > 0 AND customerid IS NOT NULL GROUP BY ALL)
        SELECT coalesce(later, false) AS hit
        FROM (SELECT DISTINCT customerid FROM bought WHERE owned)
        JOIN (SELECT productid, count(*) AS owners FROM bought WHERE owned GROUP BY ALL) ON true
        LEFT JOIN bought USING (customerid, productid)
        WHERE owned IS NOT true
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY owners DESC, productid) <= 5"""
    baseline = run_sql(sample_shop, best_sellers_sql).to_pandas()
    catalog = read_catalog(spark, sample_shop)
    recommendations = recommend(archive, catalog, CUTOFF)
    ranked = recommendations.toPandas().sort_values("position")
    assert len(ranked) == len(baseline)
    assert ranked.groupby("customerId").score.is_monotonic_decreasing.all()
    assert ranked.bought_later.sum() > 1.5 * baseline.hit.sum()

    without_holdout = recommend(before_cutoff(archive), catalog, CUTOFF)
    assert_rows_equal(
        without_holdout.drop("bought_later"),
        collect_sorted_rows(recommendations.drop("bought_later")),
    )


def test_recommendations_exclude_purchased_and_fall_back_to_unsold_products(spark):
    catalog = make_dataframe(
        spark, [*map(product, "ABCD"), product("Z", brand="Zeta")], CATALOG_SCHEMA
    )
    purchases = {"all": "ABCDZ", "most": "ABCD", "one": "A", "loner": "Z"}
    sales = [
        make_sale(customerId=customer, productId=product_id, transactionDate=EARLIER)
        for customer, product_ids in purchases.items()
        for product_id in product_ids
    ]
    sales += [
        make_sale(customerId=customer, productId="C", transactionDate=LATER)
        for customer in ("one", "new")
    ]
    catalog = catalog.union(make_dataframe(spark, [product("unsold")], CATALOG_SCHEMA))
    assert_rows_equal(
        recommend(make_dataframe(spark, sales), catalog, CUTOFF, places=2).drop(
            "score"
        ),
        [
            ("all", 1, "unsold", False),
            ("most", 1, "Z", False),
            ("most", 2, "unsold", False),
            ("one", 1, "B", False),
            ("one", 2, "C", True),
            ("loner", 1, "A", False),
            ("loner", 2, "B", False),
        ],
    )


def test_sale_is_scored_against_its_customer_profile(spark, workspace, feed):
    bulk_order = {"totalPrice": 90_000.0}
    archive = make_dataframe(
        spark, [make_sale()] * 200 + [make_sale(customerId="trade", **bulk_order)] * 200
    )
    feed.send(
        make_sale(),
        make_sale(**bulk_order),
        make_sale(customerId="trade", **bulk_order),
        make_sale(paymentMethod="barter"),
    )
    job = SaleAnomalyDetector(workspace, archive)
    job.catch_up(feed.topic)
    flagged = job.read().where("is_unusual").select("msg_offset", "reason")
    assert_rows_equal(flagged, [(1, "amount"), (3, "payment")])


def test_scores_every_record_with_low_alert_rate(spark, sample_shop):
    scores = unusual_sale_scores(spark, sample_shop).toPandas()
    assert len(scores) == run_sql(sample_shop, "FROM txn_messages").num_rows
    assert np.isfinite(scores.score).all()
    assert 0.002 < scores.is_unusual.mean() < 0.04


def test_detects_injected_anomalies_and_scores_unseen_values_equally(spark, archive):
    customer_profiles = habits.fit_customer_profiles(archive)
    global_profile = habits.fit_global_profile(archive)
    threshold = (
        habits.fit_alert_threshold(archive, customer_profiles, global_profile, 0.01)
        .first()
        .threshold
    )
    sampled_sales = archive.where("totalPrice > 0 AND hash(transactionId) % 20 = 0")

    def compute_scores(**overrides):
        sales = sampled_sales.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        )
        return np.sort(
            habits.with_anomaly_score(sales, customer_profiles, global_profile)
            .toPandas()
            .score
        )

    voucher_scores = compute_scores(
        paymentMethod="concat('voucher_', 5551 + abs(hash(transactionId) % 9000))"
    )
    assert voucher_scores == pytest.approx(
        compute_scores(paymentMethod="'voucher_5551'")
    )
    assert (voucher_scores > threshold).mean() > 0.9
    assert (compute_scores(totalPrice="totalPrice * 10000") > threshold).mean() > 0.9

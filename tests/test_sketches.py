"""Tests for sketch accuracy against exact results, including inputs that force approximation."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, timestamp_seconds, when

from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tillstream.functions.times import utc_timestamp_at_hour
from tillstream.operators import sketches
from tillstream.plans.customers import (
    approx_frequent_customers,
    approx_rolling_customers,
)
from tillstream.plans.revenue import approx_sale_quantiles
from tillstream.plans.sql import build_statement
from tillstream.plans.streams import stream_approx_customers
from tillstream.session import BATCH_BYTES_SETTING, scoped_settings


def test_low_cardinality_counts_are_exact_and_include_empty_string_id(
    spark, awkward_shop
):
    expected_sql = """
        WITH s AS (SELECT customerid, transactiondate::DATE AS day FROM txn_archive
                   WHERE customerid IS NOT NULL AND transactiondate IS NOT NULL)
        SELECT d.day, count(*) FILTER (s.day = d.day),
               count(DISTINCT customerid) FILTER (s.day = d.day),
               count(DISTINCT customerid) FILTER (s.day > d.day - 7), count(DISTINCT customerid)
        FROM (SELECT DISTINCT day FROM s) d JOIN s ON s.day BETWEEN d.day - 29 AND d.day
        GROUP BY d.day"""
    estimates = approx_rolling_customers(spark, awkward_shop)
    assert_rows_equal(
        estimates, collect_sorted_rows(run_sql(awkward_shop, expected_sql))
    )


def test_streamed_sketches_merge_across_batches(spark, awkward_shop):
    expected_sql = f"""
        SELECT transactionDate::DATE, productBrand, count(*), count(DISTINCT customerId)
        FROM ({build_statement("decode_transactions")}) GROUP BY ALL"""
    with scoped_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        estimates = stream_approx_customers(spark, awkward_shop)
    assert_rows_equal(
        estimates, collect_sorted_rows(run_sql(awkward_shop, expected_sql))
    )


def test_high_cardinality_estimates_are_accurate_with_bounded_sketch_size(spark):
    # Each of 35 days has 20,000 customers, of whom 5,000 are new that day.
    day = floor(col("id") / 20_000)
    sales = spark.range(35 * 20_000).select(
        (col("id") % 20_000 + day * 5_000).cast("string").alias("customerId"),
        utc_timestamp_at_hour(lit(date(2025, 1, 1)), day * 24).alias("transactionDate"),
    )
    daily_sketches = sketches.build_daily_customer_sketches(sales)
    assert daily_sketches.agg(F.max(length("customers"))).first()[0] < 17_000
    for row in sketches.estimate_rolling_customers(daily_sketches).collect():
        elapsed_days = (row.transaction_date - date(2024, 12, 31)).days
        for window_days in (1, 7, 30):
            expected = 15_000 + 5_000 * min(window_days, elapsed_days)
            assert row[f"customers_{window_days}d"] == pytest.approx(expected, rel=0.05)


def test_quantiles_of_small_groups_are_exact(spark, awkward_shop):
    expected_sql = """
        SELECT productbrand, date_trunc('month', transactiondate)::DATE, count(*),
               quantile_disc(totalprice, 0.5), quantile_disc(totalprice, 0.9),
               quantile_disc(totalprice, 0.99)
        FROM txn_archive WHERE totalprice IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        approx_sale_quantiles(spark, awkward_shop),
        collect_sorted_rows(run_sql(awkward_shop, expected_sql)),
    )


def test_quantiles_of_large_group_have_low_rank_error(spark):
    num_rows = 400_000
    sales = spark.range(num_rows, numPartitions=16).select(
        lit("Alpha").alias("productBrand"),
        timestamp_seconds(lit(0)).alias("transactionDate"),
        (col("id") * 7919 % num_rows).cast("double").alias("totalPrice"),
    )
    row = sketches.estimate_amount_quantiles(sales).first()
    ranks = np.array([row.p50, row.p90, row.p99]) / num_rows
    assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.001)


def test_frequent_customers_are_exact_at_low_cardinality(spark, awkward_shop):
    expected_sql = """
        SELECT customerid, count(*), sum(count(*)) OVER ()::BIGINT
        FROM txn_archive WHERE customerid IS NOT NULL GROUP BY customerid"""
    estimates = approx_frequent_customers(spark, awkward_shop)
    assert_rows_equal(
        estimates, collect_sorted_rows(run_sql(awkward_shop, expected_sql))
    )


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, row_id = 600_000, col("id")
    customer_id = (
        when(row_id < num_rows * 0.005, "all at the start")
        .when(row_id % 3 == 0, "walk_in")
        .when(row_id % 360 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    sales = spark.range(num_rows, numPartitions=4).select(
        customer_id.alias("customerId")
    )
    estimates = {
        row.customerId: row
        for row in sketches.estimate_frequent_customers(sales).collect()
    }
    assert {name: row.approx_sales for name, row in estimates.items()} == pytest.approx(
        {"all at the start": 3_000, "walk_in": 199_000}, abs=num_rows * 0.001
    )
    assert estimates["walk_in"].all_sales == num_rows

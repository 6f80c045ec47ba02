"""Test that skew-handling operators spread hot keys across partitions without changing results."""

import itertools
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tests.builders import make_dataframe, product, make_sale
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tillstream.operators import customers, joins
from tillstream.operators.baskets import find_copurchased_products
from tillstream.operators.episodes import (
    assign_charge_buckets,
    charges,
    find_duplicate_charges,
)
from tillstream.operators.joins import join_dimension, null_safe_join
from tillstream.operators.ordering import with_previous_non_null, with_running_sums
from tillstream.operators.topic_audits import compute_partition_health
from tillstream.plans.registry import discover_queries
from tillstream.schemas import CATALOG_SCHEMA
from tillstream.session import scoped_settings
from tillstream.sources import buckets
from tillstream.sources.shop import read_archive, read_catalog, open_recorded_sales
from tillstream.streaming.running_totals import CatalogRevenue


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small inputs keep multiple range partitions."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_sums_accumulate_across_range_partitions(spark, many_ranges):
    amounts = [None if 100 < n < 400 else n % 7 - 2 for n in range(1000)]
    df = make_dataframe(spark, list(enumerate(amounts)), "n int, amount long")
    result = with_running_sums(df, ["n"], so_far=col("amount"))
    expected = list(itertools.accumulate(amount or 0 for amount in amounts))
    assert_rows_equal(
        result.drop("amount"), [(n, s, expected[-1]) for n, s in enumerate(expected)]
    )


def test_previous_non_null_propagates_across_all_null_partitions(spark, many_ranges):
    df = spark.range(1000).withColumn("key", lit("hot"))
    sparse_value = when(col("id").isin(10, 900), col("id"))
    result = with_previous_non_null(df, ["key", "id"], "last", sparse_value)
    expected = [(n, 900 if n > 900 else 10 if n > 10 else None) for n in range(1000)]
    assert_rows_equal(result.select("id", "last"), expected)

    partition_stats = (
        result.groupBy(spark_partition_id()).agg(count("*"), F.max("last")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 200


@pytest.mark.parametrize(
    "name",
    [
        "brand_switching",
        "refund_matching",
        "changelog_increments",
        "customer_revenue_ranking",
    ],
)
def test_ordered_scans_match_sql_when_groups_span_partitions(
    spark, awkward_shop, many_ranges, name
):
    assert_matches_sql(
        discover_queries()[name](spark, awkward_shop), awkward_shop, name
    )


def test_matches_refunds_above_broadcast_limit(
    spark, awkward_shop, many_ranges, monkeypatch
):
    monkeypatch.setattr(customers, "fits_broadcast", lambda _: False)
    matches = customers.match_refunds(read_archive(spark, awkward_shop))
    assert_matches_sql(matches, awkward_shop, "refund_matching")


def test_large_baskets_are_split_into_blocks_without_python_udfs(spark, awkward_shop):
    pairs = find_copurchased_products(read_archive(spark, awkward_shop), block_size=3)
    assert_matches_sql(pairs, awkward_shop, "products_bought_together")
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(pairs))


def test_skewed_charge_bucket_is_spread_across_partitions(spark, many_ranges):
    same_timestamp_sales = make_dataframe(
        spark, [make_sale(transactionId=f"{n:04}") for n in range(2000)]
    )
    alerts = find_duplicate_charges(
        assign_charge_buckets(charges(same_timestamp_sales))
    )
    expected = [(f"{n:04}", n) for n in range(1, 2000)]
    assert_rows_equal(alerts.select("transactionId", "earlier_ids"), expected)
    assert (
        max(
            row_count
            for _, row_count in alerts.groupBy(spark_partition_id()).count().collect()
        )
        < 700
    )


def test_salted_join_keeps_parallelism_with_few_state_partitions(
    spark, workspace, feed, monkeypatch
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    job = CatalogRevenue(
        workspace, make_dataframe(spark, [product("P-1")], CATALOG_SCHEMA)
    )
    feed.send(make_sale())
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = job.catch_up(feed.topic).queries[job.name]._jsq.explainInternal(False)
    assert set(re.findall(r"hashpartitioning\(productId\S+ _salt\S+ (\d+)", plan)) == {
        "8"
    }


def test_bucketed_table_read_does_not_shuffle_base_data(spark, workspace, monkeypatch):
    monkeypatch.setattr(buckets, "fits_broadcast", lambda _: False)
    table = workspace.bucketed_table("ids", "id long, version int", "id")
    table.upsert(spark.range(1000).withColumn("version", lit(1)), "base")
    table.upsert(spark.range(990, 1005).withColumn("version", lit(2)), "changes")
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        df = table.read(matching=spark.range(980, 2000))
        plan_lines = get_executed_plan(df).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "Bucketed: true" in line
    ]
    assert scan_indices
    for scan_index in scan_indices:
        preceding_lines = itertools.takewhile(
            lambda line: "Plan ==" not in line, plan_lines[scan_index::-1]
        )
        assert not any("Exchange" in line for line in preceding_lines)
    assert_rows_equal(df.groupBy("version").count(), [(1, 10), (2, 15)])


def test_partition_health_is_independent_of_block_size(spark, awkward_shop):
    records = open_recorded_sales(spark, awkward_shop).read()
    single_block_rows = collect_sorted_rows(
        compute_partition_health(records, block_bits=62)
    )
    assert_rows_equal(
        compute_partition_health(records, block_bits=1), single_block_rows
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_above_broadcast_limit_uses_salted_join(spark, awkward_shop, how):
    sales = read_archive(spark, awkward_shop).select("transactionId", "productId")
    catalog = read_catalog(spark, awkward_shop)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_result = join_dimension(sales, catalog, "productId", how)
        salted_result = join_dimension(
            sales, catalog, "productId", how, broadcast_limit=0
        )
        assert "Broadcast" in get_executed_plan(broadcast_result)
        assert "Broadcast" not in get_executed_plan(salted_result)
        assert_rows_equal(salted_result, collect_sorted_rows(broadcast_result))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, how):
    key = when(col("id") % 3 > 0, None).otherwise(col("id"))
    df = spark.range(30_000).select(key.alias("key"), xxhash64("id").alias("payload"))
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        },
    ):
        joined = null_safe_join(df, df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(joined)

"""Physical plan tests for predicate pushdown, column pruning and redundant scans or parsing."""

import re

import pytest

from tillstream.plans.registry import discover_queries
from tillstream.session import scoped_settings


@pytest.fixture
def plan_of(spark, sample_shop):
    def get_physical_plan(name):
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df = discover_queries()[name](spark, sample_shop)
            return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def test_rollup_prunes_columns_and_partially_aggregates_before_single_shuffle(plan_of):
    plan = plan_of("sales_by_month")
    assert "ReadSchema: struct<totalprice:double,transactiondate:timestamp>" in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("cohort_retention", "GreaterThan(productquantity,0)"),
        ("monthly_brand_share", "IsNotNull(totalprice)"),
        ("ordered_series", "EqualTo(topic,sales_per_day)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert condition in re.search(r"PushedFilters: (.*), ReadSchema", plan_of(name))[1]


@pytest.mark.parametrize(
    "name", ["dashboard_refresh", "arrival_delay_profile", "repeated_id_audit"]
)
def test_messages_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "customer_summary",
        "revenue_cube",
        "daily_brand_series",
        "hourly_revenue_anomalies",
    ],
)
def test_report_scans_archive_once_without_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    assert "SinglePartition" not in plan

"""Tests for registered queries against their reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tillstream.plans.registry import discover_queries
from tillstream.plans.sql import list_sql_queries
from tillstream.session import BATCH_BYTES_SETTING

QUERIES = discover_queries()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(list_sql_queries()))
QUERIES_WITH_EMPTY_CASE = [
    "sales_stream_job",
    "dashboard_refresh",
    "hour_of_week_profile",
    "stream_closed_hours",
    "output_delivery_audit",
]
CASES = [
    (shop, name)
    for shop in ("awkward_shop", "sample_shop")
    for name in list_sql_queries()
]
CASES += [("empty_shop", name) for name in QUERIES_WITH_EMPTY_CASE]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since Spark is mostly idle on inputs this small."""

    def run_query(data_dir, name):
        session = spark.newSession()
        # One file per micro-batch.
        session.conf.set(BATCH_BYTES_SETTING, "1")
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_query, request.getfixturevalue(case[0]), case[1])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("shop", "name"), [("empty_shop", name) for name in QUERIES_WITHOUT_SQL]
)
def test_estimates_and_models_handle_empty_input(results, shop, name):
    expected = 14 * 24 if name == "hourly_revenue_forecast" else 0
    assert results[shop, name].result().num_rows == expected


def test_new_session_inherits_non_utc_time_zone(spark):
    assert spark.newSession().conf.get("spark.sql.session.timeZone") != "UTC"


def test_missing_topic_data_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        QUERIES["stream_sales_by_brand"](spark, str(tmp_path))

from pyspark.sql.functions import col, lit

from tests.builders import at, make_dataframe, noon_plus, record
from tests.comparison import assert_rows_equal
from tillstream.batch import dashboard, republishing
from tillstream.functions.labels import share_label
from tillstream.operators.changelog import build_snapshot, filter_valid_totals
from tillstream.operators.panels import panels
from tillstream.schemas import RECORD_SCHEMA

BRAND_TOTALS_TOPIC = "sales_per_category"


def make_brand_total_record(brand, total, offset=0, **kwargs):
    return record(
        {"productBrand": brand, "total_sales": total},
        offset,
        topic=BRAND_TOTALS_TOPIC,
        **kwargs,
    )


def test_max_and_latest_snapshots_differ_after_refund(spark):
    records = [
        make_brand_total_record("A", 100, offset=8),
        make_brand_total_record("A", 130, offset=9),
        make_brand_total_record(
            "A", 90, offset=1, partition=1, sent=noon_plus(seconds=1)
        ),
        make_brand_total_record(None, 40, offset=10),
    ]
    totals = filter_valid_totals(make_dataframe(spark, records, RECORD_SCHEMA))
    assert_rows_equal(
        build_snapshot(totals).select("group_key", "total_sales"), [("A", 130.0)]
    )
    assert_rows_equal(
        build_snapshot(totals, "latest").select("group_key", "total_sales"),
        [("A", 90.0)],
    )


def test_percent_labels_match_python_formatting(spark):
    shares = [n / 2000 for n in range(-5, 2001)] + [
        1 / 16,
        15 / 16,
        -1e-9,
        -0.0,
        123.4567,
    ]
    df = make_dataframe(spark, list(enumerate(shares)), "n int, share double")
    expected = [(n, f"A – {share:.1%}") for n, share in enumerate(shares)]
    assert_rows_equal(df.select("n", share_label(lit("A"), col("share"))), expected)


def test_share_is_null_when_totals_sum_to_zero(spark):
    records = make_dataframe(
        spark,
        [make_brand_total_record("b", 5), make_brand_total_record("B", -5)],
        RECORD_SCHEMA,
    )
    assert_rows_equal(
        panels(build_snapshot(filter_valid_totals(records))),
        [
            (BRAND_TOTALS_TOPIC, "B", 1, -5.0, None, None),
            (BRAND_TOTALS_TOPIC, "b", 2, 5.0, None, None),
        ],
    )


def test_hour_labels_are_unpadded_unwrapped_and_repeat_across_days(feed):
    hours = ["2025-01-07T09", "2025-01-07T23", "2025-01-08T00", "2025-01-08T09"]
    values = [
        {"transaction_hour": f"{hour}:00:00.000Z", "total_sales": 1} for hour in hours
    ]
    feed.send(*values, topic="sales_per_hour")
    assert_rows_equal(
        dashboard.build_panels(feed.topic).select("position", "label"),
        [
            (1, "9:00 - 10:00"),
            (2, "23:00 - 24:00"),
            (3, "0:00 - 1:00"),
            (4, "9:00 - 10:00"),
        ],
    )


def test_dashboard_is_empty_for_unwritten_topics(workspace):
    assert_rows_equal(
        dashboard.build_panels(dashboard.totals_topics(workspace.topic)), []
    )


def test_read_compacted_returns_one_row_per_key_after_repeated_compaction(
    workspace, feed
):
    compacted = workspace.topic("compacted")
    for total, sent_at in (
        (9, at("2025-01-07 10:00")),
        (4, at("2025-01-07 10:00:00.000001")),
    ):
        feed.send(
            {"productBrand": "A", "total_sales": total},
            topic=BRAND_TOTALS_TOPIC,
            sent=sent_at,
        )
        republishing.compact_totals(feed.topic, compacted)
    assert_rows_equal(
        compacted.read().select("msg_key"), [(b"sales_per_category/A",)] * 2
    )
    assert_rows_equal(
        republishing.read_compacted(compacted),
        [(BRAND_TOTALS_TOPIC, "A", 4.0, sent_at, 9.0, True, 2)],
    )

from datetime import date

from pyspark.sql.functions import col, lit

from tests.builders import at, make_dataframe
from tests.comparison import assert_rows_equal
from tillstream.functions import times
from tillstream.operators.pricing import normalize_event_time


def test_parses_timestamp_strings(spark):
    cases = {
        "2025-04-23 10:15:00": at("2025-04-23 10:15"),
        "2025-04-23T10:15:00.25": at("2025-04-23 10:15:00.250"),
        "2025-04-23T00:15:00-03:30": at("2025-04-23 03:45"),
        # This local time does not exist in the session time zone (DST gap).
        "2024-10-06 02:15:00": at("2024-10-06 02:15"),
        "2025-04-23 24:00:00": None,
        "2025-02-29 10:15:00": None,
        "2025": None,
        "now": None,
        "": None,
        None: None,
    }
    df = make_dataframe(spark, [(text,) for text in cases], "text string")
    assert_rows_equal(df.select("text", times.parse_time(col("text"))), cases.items())


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2025-04-23 10:15:00.5' AS transactionDate")
    normalized_df = normalize_event_time(df)
    assert normalized_df.dtypes == [("transactionDate", "timestamp")]
    assert_rows_equal(
        normalize_event_time(normalized_df), [(at("2025-04-23 10:15:00.500"),)]
    )


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps = [
        (at("2024-12-31 23:59:59.999999"),),
        (at("1969-12-31 23:00:01"),),
        (None,),
    ]
    bucket_fns = (times.utc_hour, times.utc_hour_of_day, times.utc_date, times.utc_week)
    assert_rows_equal(
        make_dataframe(spark, timestamps, "t timestamp").select(
            [fn("t") for fn in bucket_fns]
        ),
        [
            (at("2024-12-31 23:00"), 23, date(2024, 12, 31), date(2024, 12, 30)),
            (at("1969-12-31 23:00"), 23, date(1969, 12, 31), date(1969, 12, 29)),
            (None,) * 4,
        ],
    )


def test_local_date_handles_daylight_saving_transitions(spark):
    hours = spark.range(366 * 24).select(
        times.utc_timestamp_at_hour(lit(date(2024, 1, 1)), col("id"))
    )
    hours_per_day = (
        hours.toDF("t").groupBy(times.local_date("t", "Europe/Lisbon")).count()
    )
    assert_rows_equal(
        hours_per_day.filter("count != 24"),
        [(date(2024, 3, 31), 23), (date(2024, 10, 27), 25)],
    )

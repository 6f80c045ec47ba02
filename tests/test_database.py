import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import at, make_dataframe, noon_plus, make_sale
from tests.comparison import assert_rows_equal
from tillstream.session import scoped_settings
from tillstream.sources import database
from tillstream.sources.database import (
    SETTING_PREFIX,
    get_configured_table,
    create_embedded_table,
    time_range_predicates,
)


def test_partitioned_read_returns_every_row_once_and_unchanged(spark):
    sales = [
        make_sale(transactionDate=noon_plus(hours=12 * step)) for step in range(16)
    ]
    sales += [
        make_sale(productName="long\n" * 10_000, productBrand="Alpha ", customerId=""),
        make_sale(
            productName="\U0001f4f1 é", transactionDate=at("2020-01-01 00:00:00.000001")
        ),
        dict.fromkeys(make_sale()),
    ]
    table = create_embedded_table(spark)
    for _ in range(2):
        table.append(make_dataframe(spark, sales))
    assert table.read().rdd.getNumPartitions() == 4
    assert_rows_equal(table.read(), [tuple(row.values()) for row in sales] * 2)


def test_embedded_database_requires_local_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(database, "scratch_folder", lambda _: tmp_path.as_uri())
    assert (
        create_embedded_table(spark).url
        == f"jdbc:derby:{tmp_path}/database;create=true"
    )
    monkeypatch.setattr(database, "scratch_folder", lambda _: "hdfs:///shared")
    with pytest.raises(RuntimeError, match="archive.url"):
        create_embedded_table(spark)


def test_range_predicates_balance_row_counts_despite_outlier_timestamps():
    daily_counts = [
        ("2020-01-01", 1),
        ("2025-03-01", 50),
        ("2025-03-02", 50),
        ("2031-01-01", 1),
    ]
    assert time_range_predicates(
        [(f"{{ts '{day} 00:00:00'}}", n) for day, n in daily_counts], 2
    ) == [
        """"transactionDate" < {ts '2025-03-02 00:00:00'} OR "transactionDate" IS NULL""",
        """"transactionDate" >= {ts '2025-03-02 00:00:00'}""",
    ]
    assert time_range_predicates([], 4) == ["1 = 1"]


def test_configured_table_uses_spark_conf_and_omits_password_from_repr(spark):
    assert get_configured_table(spark) is None
    # These are dummy credentials for the test.
    jdbc_options = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "ana",
        "password": "not-real",
    }
    with scoped_settings(
        spark, {SETTING_PREFIX + key: value for key, value in jdbc_options.items()}
    ):
        table = get_configured_table(spark, "sales")
    assert {"url": table.url, **table.properties} == jdbc_options
    assert "not-real" not in repr(table)


@pytest.mark.parametrize("made_by_caller", [False, True])
def test_high_volume_day_is_split_across_read_partitions(spark, made_by_caller):
    timestamps = [noon_plus(seconds=step / 2) for step in range(80)] + [
        noon_plus(days=-30_000),
        None,
    ]
    sales = make_dataframe(spark, [make_sale(transactionDate=ts) for ts in timestamps])
    table = create_embedded_table(spark)
    if made_by_caller:
        sales.limit(0).write.jdbc(table.url, table.table)
    table.append(sales)
    assert_rows_equal(
        table.read().select("transactionDate"), [(ts,) for ts in timestamps]
    )
    partition_counts = table.read().groupBy(spark_partition_id()).count().collect()
    assert max(row_count for _, row_count in partition_counts) < 25


def test_timestamps_round_trip_during_dst_overlap_in_jvm_timezone(spark):
    timestamps = [at("2024-10-27 00:30"), at("2024-10-27 01:30")]
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Europe/Berlin"))
    try:
        table = create_embedded_table(spark)
        table.append(
            make_dataframe(spark, [make_sale(transactionDate=ts) for ts in timestamps])
        )
        assert_rows_equal(
            table.read().select("transactionDate"), [(ts,) for ts in timestamps]
        )
    finally:
        timezone_class.setDefault(original_timezone)

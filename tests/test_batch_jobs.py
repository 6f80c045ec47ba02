"""Idempotency tests for batch jobs rerun against their existing output."""

from datetime import date
from pathlib import Path

from tests.builders import make_dataframe, noon_plus, product, record, make_sale
from tests.comparison import assert_rows_equal
from tillstream.batch import producer
from tillstream.batch.warehouse import CurrentSales, DailyExport, DailyTotals
from tillstream.operators.archive import deduplicate_sales
from tillstream.schemas import CATALOG_SCHEMA, CHECKOUT_SCHEMA, RECORD_SCHEMA

TODAY = date(2025, 4, 23)
TOMORROW = date(2025, 4, 24)


def test_resumed_producer_does_not_publish_duplicates(spark, workspace):
    def make_checkouts(*ids):
        return make_dataframe(
            spark,
            [(txn_id, "P-1", 1, "ana", None, "cash") for txn_id in ids],
            CHECKOUT_SCHEMA,
        )

    catalog = make_dataframe(spark, [product("P-1")], CATALOG_SCHEMA)
    topic = workspace.topic("sales")
    producer.publish(make_checkouts("a"), catalog, topic)
    for _ in range(2):
        producer.resume(make_checkouts("a", "b"), catalog, topic, topic)
    assert_rows_equal(topic.read().select("msg_key"), [(b"a",), (b"b",)])


def test_second_deduplication_pass_removes_no_rows(spark):
    sales = [
        make_sale(),
        make_sale(),
        make_sale(totalPrice=None),
        *[make_sale(transactionId=None)] * 2,
    ]
    deduplicated = deduplicate_sales(make_dataframe(spark, sales))
    assert_rows_equal(deduplicated.select("copies"), [(2,), (1,), (1,), (1,)])
    assert_rows_equal(deduplicate_sales(deduplicated).select("copies"), [(1,)] * 4)


def test_sales_merge_is_idempotent(spark, workspace):
    current_sales = CurrentSales(workspace)
    current_sales.load(make_dataframe(spark, [make_sale()]))
    corrected = make_sale(customerId=None, totalPrice=5.0)
    for batch_id in ("monday", "monday-again"):
        current_sales.merge(
            make_dataframe(spark, [record(corrected)], RECORD_SCHEMA), batch_id
        )
        assert_rows_equal(current_sales.read(), [(*corrected.values(), "replaced")])


def test_stale_message_does_not_overwrite_correction(spark, workspace):
    current_sales = CurrentSales(workspace)
    corrected = make_sale(totalPrice=70.0)
    older_message = record(make_sale())
    newer_message = record(corrected, 1, noon_plus(days=1))
    for batch_id, message in enumerate([older_message, newer_message, older_message]):
        current_sales.merge(
            make_dataframe(spark, [message], RECORD_SCHEMA), str(batch_id)
        )
    assert_rows_equal(current_sales.read(), [(*corrected.values(), "replaced")])


def test_restatement_is_idempotent_and_rewrites_only_affected_days(spark, workspace):
    totals = DailyTotals(workspace)
    archive = [
        make_sale(),
        make_sale(productBrand="Beta"),
        make_sale(transactionDate=noon_plus(days=1)),
    ]
    totals.load(make_dataframe(spark, archive))
    for _ in range(2):
        totals.merge(
            make_dataframe(spark, [record(make_sale(totalPrice=5))], RECORD_SCHEMA),
            "monday",
        )
    assert_rows_equal(
        totals.table.read(),
        [
            (TODAY, "Alpha", 100.0, 5.0, 105.0, "updated"),
            (TODAY, "Beta", 100.0, None, 100.0, "kept"),
            (TOMORROW, "Alpha", 100.0, None, 100.0, "kept"),
        ],
    )
    (merge_dir,) = Path(totals.table.path).glob("data/*monday")
    assert_rows_equal(
        spark.read.parquet(str(merge_dir)).select("transaction_date"), [(TODAY,)] * 2
    )


def test_reexport_overwrites_only_affected_date_partition(spark, tmp_path):
    unaffected_sales = [
        make_sale(transactionDate=noon_plus(days=1)),
        make_sale(transactionDate=None),
    ]
    export = DailyExport(spark, str(tmp_path))
    export.write(make_dataframe(spark, [make_sale(), make_sale(), *unaffected_sales]))
    export.write(make_dataframe(spark, [make_sale(totalPrice=1.0)]))
    exported = spark.read.parquet(str(tmp_path)).select(
        "transaction_date", "totalPrice"
    )
    assert_rows_equal(exported, [(TODAY, 1.0), (TOMORROW, 100.0), (None, 100.0)])
    assert len(list(tmp_path.glob("transaction_date=*"))) == 3
    plan = (
        exported.filter(exported.transaction_date == TODAY)
        ._jdf.queryExecution()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(transaction_date" in plan
    assert [path.name for path in tmp_path.glob("_replaced/*/*")] == [
        f"transaction_date={TODAY}"
    ]

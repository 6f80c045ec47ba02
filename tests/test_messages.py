"""Tests for message decoding and encoding. The malformed messages are synthetic test data."""

import json
from datetime import date

from tests.builders import at, make_dataframe, record, make_sale
from tests.comparison import assert_rows_equal
from tillstream.operators.messages import (
    decode_sales,
    decode_totals,
    encode_rows,
    encode_sales,
)
from tillstream.schemas import RECORD_SCHEMA


def assert_decodes(spark, field, cases):
    """Assert that each JSON literal decodes to its expected value without affecting ``productId``."""
    values = [f'{{"{field}": {literal}, "productId": "P"}}' for literal in cases]
    records = make_dataframe(
        spark,
        [record(value, offset) for offset, value in enumerate(values)],
        RECORD_SCHEMA,
    )
    decoded = decode_sales(records, [field, "productId"], keep=["msg_offset"])
    assert_rows_equal(
        decoded, [(offset, value, "P") for offset, value in enumerate(cases.values())]
    )


def test_malformed_message_decodes_to_all_null_row(spark):
    malformed_payloads = [
        None,
        b"",
        b"ping",
        b"null",
        b'[{"productId": "P"}]',
        b'{"productId": "P", "totalPrice": 5',
        b'{"productQuantity": "two", "productId": "P", "customerId": "an',
        b'{"productId": "P", "note": "\xc3\x01"}',
    ]
    records = make_dataframe(
        spark, [record(value) for value in malformed_payloads], RECORD_SCHEMA
    )
    assert_rows_equal(decode_sales(records), [(None,) * 10] * len(malformed_payloads))


def test_decodes_double_fields(spark):
    cases = {
        "10": 10.0,
        "1.5E7": 1.5e7,
        '"12.5"': None,
        '"NaN"': None,
        "true": None,
        "[1]": None,
    }
    assert_decodes(spark, "totalPrice", cases | {'{"totalPrice": 1}': None})


def test_decodes_integer_fields(spark):
    cases = {
        "-2": -2,
        "2.0": None,
        "1e1": None,
        "3000000000": None,
        '"2"': None,
        "null": None,
    }
    assert_decodes(spark, "productQuantity", cases)


def test_decodes_string_fields(spark):
    cases = {
        "77": "77",
        '""': "",
        '" a\\n\\"b\\" "': ' a\n"b" ',
        '"\\ud83d\\udcf1"': "\U0001f4f1",
    }
    assert_decodes(spark, "customerId", cases)


def test_decodes_timestamp_fields(spark):
    cases = {
        '"2025-04-23 10:15:00"': at("2025-04-23 10:15"),
        '"2025-04-23T10:15:00.5Z"': at("2025-04-23 10:15:00.500"),
        '"2025-04-23T10:15:00.000001+07:00"': at("2025-04-23 03:15:00.000001"),
        "1745403300": at("2025-04-23 10:15"),
        '"1745403300"': None,
        '"2025"': None,
        '"10:15:00"': None,
        '"2025-02-30 10:15:00"': None,
        '"yesterday"': None,
    }
    assert_decodes(spark, "transactionDate", cases)


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    value = {
        "TotalPrice": 1,
        "totalprice": 2,
        "till": {"totalPrice": 3},
        "productId": "P",
    }
    decoded = decode_sales(
        make_dataframe(spark, [record(value)], RECORD_SCHEMA),
        ["totalPrice", "productId"],
    )
    assert_rows_equal(decoded, [(None, "P")])


def test_encode_sales_keys_by_transaction_id_and_truncates_to_seconds(spark):
    sale = make_sale(transactionDate=at("2025-04-23 10:15:59.999999"), customerId=None)
    message = encode_sales(make_dataframe(spark, [sale])).first()
    expected = make_sale(transactionDate="2025-04-23 10:15:59")
    del expected["customerId"]
    assert (message.key, json.loads(message.value)) == ("t-1", expected)


def test_sales_encode_decode_round_trip(spark, workspace):
    sales = [
        make_sale(productName='7.4" é\r\n\\' * 2000),
        make_sale(customerId=""),
        dict.fromkeys(make_sale()),
    ]
    topic = workspace.topic("sales")
    topic.publish(encode_sales(make_dataframe(spark, sales)))
    assert_rows_equal(
        decode_sales(topic.read()), [tuple(row.values()) for row in sales]
    )


def test_encoded_totals_match_consumer_json_format(spark):
    rows = [(at("2025-01-07 10:00"), 8000.0), (None, 5.0), (None, None)]
    messages = encode_rows(
        make_dataframe(spark, rows, "transaction_hour timestamp, total_sales double")
    )
    hourly_total_json = (
        '{"transaction_hour":"2025-01-07T10:00:00.000Z","total_sales":8000.0}'
    )
    assert_rows_equal(
        messages, [(hourly_total_json,), ('{"total_sales":5.0}',), ("{}",)]
    )


def test_decode_totals_populates_only_key_column_of_source_topic(spark):
    value = {
        "productBrand": "Alpha",
        "transaction_date": "2025-01-07",
        "total_sales": 5,
    }
    records = [
        record(value, topic=topic) for topic in ("sales_per_day", "another_topic")
    ]
    decoded = decode_totals(make_dataframe(spark, records, RECORD_SCHEMA))
    assert_rows_equal(
        decoded.select("productBrand", "transaction_date"), [(None, date(2025, 1, 7))]
    )

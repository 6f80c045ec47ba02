"""Generate a small shop dataset of edge cases. All data, including corrupt records, is synthetic.

Values have low cardinality, so ties, duplicates and boundary values are frequent. Tables are split
round-robin across files, so a stream reading one file per micro-batch receives rows out of order.
"""

import random
from datetime import datetime, timedelta

from tests.builders import product, record, write_table
from tillstream.schemas import (
    CATALOG_SCHEMA,
    CHECKOUT_SCHEMA,
    OUTPUT_COMMIT_SCHEMA,
    OUTPUT_START_SCHEMA,
    RECORD_SCHEMA,
    SALE_SCHEMA,
    SALE_FIELDS,
)

BRANDS = ["Alpha", "Alpha", "alpha", "Alpha ", "Béta", "Béta", "", "ｚ", "\U0001f4f1"]
PRODUCTS = [
    "P-1",
    "P-1",
    "P-1",
    "P-2",
    "P-3",
    "P-4",
    "P-5",
    "P-6",
    "p-1",
    "unlisted",
    "",
]
CUSTOMERS = ["walk_in"] * 6 + ["ana", "Ana", "bo", "cy", "dee", "", "đo"]
PAYMENTS = ["cash", "cash", "credit_card", "debit_card", "CASH", ""]

# A year boundary, a leap day, both Lisbon DST transitions, and three clock-skewed timestamps.
BASE_TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 31, 23, 0),
    datetime(2024, 10, 26, 23, 30),
    datetime(2025, 3, 23, 23, 0),
    datetime(2025, 3, 23, 23, 0),
    datetime(2025, 3, 23, 23, 0),
    datetime(1969, 12, 31, 23, 30),
    datetime(2020, 1, 1),
    datetime(2026, 6, 1),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.5,
    59,
    60,
    60.000001,
    120,
    270,
    300,
    330,
    1800,
    3600,
    3600.000001,
    5400.000002,
]
SEND_DELAYS_SECONDS = [0, 60, 60.000001, 3600, 3660, 3660.000001, 3661, 86400, 86401]
CORRUPT_PAYLOADS = [
    None,
    b"",
    b"ping",
    b'{"productBrand": "Al',
    b'[{"totalPrice": 5}]',
    b"\xc3\x01",
    b"{}",
]
NUM_FILES = 3


def write_edge_case_dataset(data_dir, seed=1, size=600):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_event_time():
        return rng.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=rng.choice(TIME_OFFSETS_SECONDS)
        )

    def random_send_time():
        return datetime(2025, 3, 23, 23) + timedelta(
            seconds=rng.choice(SEND_DELAYS_SECONDS)
        )

    def random_output_start(start_id):
        topic = rng.choice(["sales_per_category", "sales_per_day", "sales_per_payment"])
        return start_id, topic, random_send_time(), rng.choice("abc")

    def random_commit(records):
        start_index = rng.randrange(2, len(records) - 80)
        length = rng.choice([-2, 0, 7, 78])
        start = records[start_index]["msg_offset"]
        end = records[start_index + length]["msg_offset"]
        output = rng.choice(["archive", "archive", "sales_per_day", "Archive", None])
        return (
            output,
            rng.choice([0, 0, 1, 7]),
            start,
            end,
            maybe_null(random_send_time()),
        )

    def random_sale():
        price = rng.choice([10.0, 10.0, 12.5, 0.0])
        quantity = rng.choice([1, 1, 1, 2, -1, 0, 11])
        transaction_ids = ["", f"t{rng.randrange(size)}", f"t{rng.randrange(30)}"]
        fields = {
            "transactionId": rng.choice(transaction_ids),
            "productId": rng.choice(PRODUCTS),
            "productName": rng.choice(["Alpha One", 'Fold 7.4"\nwide \\']),
            "productBrand": rng.choice(BRANDS),
            "productPrice": price,
            "productQuantity": quantity,
            "totalPrice": price * quantity + rng.choice([0, 0, 0, 0.25]),
            "customerId": rng.choice(CUSTOMERS),
            "transactionDate": random_event_time(),
            "paymentMethod": rng.choice(PAYMENTS),
        }
        return {name: maybe_null(value) for name, value in fields.items()}

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    def format_timestamp(timestamp):
        if timestamp is None:
            return rng.choice([None, "", "yesterday", "2025-02-30 10:00:00"])
        with_offset = (timestamp + timedelta(hours=7)).isoformat() + "+07:00"
        return rng.choice(
            [
                str(timestamp),
                timestamp.isoformat(),
                timestamp.isoformat() + "Z",
                with_offset,
            ]
        )

    def to_message(sale):
        schema_drift = rng.choice(
            [{}] * 12
            + [{"productQuantity": 2.0}, {"totalPrice": "12.5"}, {"customerId": 77}]
            + [
                {"transactionDate": 1742770800},
                {"till": {"totalPrice": 1}, "gift": True},
            ]
            + [{"TotalPrice": [1]}]
        )
        return (
            sale
            | {"transactionDate": format_timestamp(sale["transactionDate"])}
            | schema_drift
        )

    def to_records(topics_and_values):
        offset = 1 << 32
        for topic, value in topics_and_values:
            offset += rng.choice([1, 1, 1, 2, 70_000])
            sent_at = random_send_time()
            value = rng.choice(CORRUPT_PAYLOADS) if rng.random() < 0.04 else value
            kafka_record = record(
                value, offset, sent_at, rng.choice([0, 0, 0, 0, 1, 2]), topic
            )
            yield kafka_record | {"msg_key": maybe_null(kafka_record["msg_key"])}

    def random_total():
        hour = random_event_time().strftime("%Y-%m-%dT%H:00:00.000Z")
        topic, key = rng.choice(
            [
                (
                    "sales_per_category",
                    {"productBrand": maybe_null(rng.choice(BRANDS))},
                ),
                ("sales_per_payment", {"payment_method": rng.choice(PAYMENTS)}),
                ("sales_per_payment", {"productBrand": "Alpha"}),
                ("sales_per_day", {"transaction_date": maybe_null(hour[:10])}),
                ("sales_per_hour", {"transaction_hour": maybe_null(hour)}),
                ("sales_per_week", {"productBrand": "Alpha"}),
            ]
        )
        return topic, key | {
            "total_sales": maybe_null(rng.choice([-40, 0, 7.5, 50, 1e3, 1.2e7]))
        }

    archive = with_duplicates(
        [random_sale() for _ in range(size)] + [dict.fromkeys(SALE_FIELDS)] * 2
    )
    streamed = with_duplicates([random_sale() for _ in range(size)] + archive[:20])
    checkouts = [
        s | {"transactionDate": format_timestamp(s["transactionDate"])}
        for s in archive[:size]
    ]
    catalog = [product(f"P-{n}", "Alpha", 10.0, f"{n % 2 * 64}GB") for n in range(1, 6)]
    catalog += [product("P-6", "Béta", 12.5), product("P-7", "Béta", 99.0)]
    sales = list(
        to_records(("financial_transactions", to_message(sale)) for sale in streamed)
    )
    totals = to_records(random_total() for _ in range(size // 2))

    write_table(data_dir, "phone_catalog", catalog, CATALOG_SCHEMA)
    write_table(
        data_dir, "checkouts", with_duplicates(checkouts), CHECKOUT_SCHEMA, NUM_FILES
    )
    write_table(data_dir, "txn_archive", archive, SALE_SCHEMA, NUM_FILES)
    write_table(data_dir, "txn_messages", sales, RECORD_SCHEMA, NUM_FILES)
    write_table(data_dir, "totals_messages", list(totals), RECORD_SCHEMA, NUM_FILES)
    write_table(
        data_dir,
        "totals_starts",
        [random_output_start(n) for n in range(16)],
        OUTPUT_START_SCHEMA,
    )
    commits = with_duplicates([random_commit(sales) for _ in range(120)])
    write_table(data_dir, "output_commits", commits, OUTPUT_COMMIT_SCHEMA, NUM_FILES)


def write_empty_dataset(data_dir):
    for name, schema in (
        ("phone_catalog", CATALOG_SCHEMA),
        ("checkouts", CHECKOUT_SCHEMA),
        ("txn_archive", SALE_SCHEMA),
        ("txn_messages", RECORD_SCHEMA),
        ("totals_messages", RECORD_SCHEMA),
        ("totals_starts", OUTPUT_START_SCHEMA),
        ("output_commits", OUTPUT_COMMIT_SCHEMA),
    ):
        write_table(data_dir, name, [], schema)

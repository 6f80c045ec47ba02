"""Test data builders for sales, records and tables. All names and messages are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import RECORD_SCHEMA, SALE_SCHEMA, SALES_TOPIC
from tillstream.sources.topics import FolderTopic

NOON = datetime(2025, 4, 23, 12)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def noon_plus(**duration):
    return NOON + timedelta(**duration)


def make_sale(**overrides):
    """Build a valid sale with optional field overrides."""
    return {
        "transactionId": "t-1",
        "productId": "P-1",
        "productName": "Alpha One",
        "productBrand": "Alpha",
        "productPrice": 100.0,
        "productQuantity": 1,
        "totalPrice": 100.0,
        "customerId": "ana",
        "transactionDate": NOON,
        "paymentMethod": "cash",
    } | overrides


def product(product_id, brand="Alpha", price=100.0, storage="64GB", colour="Slate"):
    return {
        "productId": product_id,
        "productName": f"{brand} One",
        "productBrand": brand,
        "productPrice": price,
        "storage": storage,
        "colour": colour,
    }


def record(value, offset=0, sent=NOON, partition=0, topic=SALES_TOPIC):
    """Build a Kafka record from bytes, text or a dict (as JSON). Sales are keyed by their ID."""
    key = None
    if isinstance(value, dict):
        key = value.get("transactionId")
        value = json.dumps(value, default=str)
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": sent,
        "msg_key": key.encode() if isinstance(key, str) else None,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def make_arrow_table(rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.fieldNames()
    dicts = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema=SALE_SCHEMA):
    """Create a DataFrame from dicts or tuples. Naive timestamps are interpreted as UTC."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(data_dir, name, rows, schema, num_files=1):
    """Write rows as a Parquet table, distributed round-robin across `num_files` files."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir()
    for index in range(num_files):
        table = make_arrow_table(rows[index::num_files], schema)
        renamed_table = table.rename_columns(
            [column.lower() for column in table.column_names]
        )
        pq.write_table(renamed_table, table_dir / f"part-{index}.parquet")


class FakeTopic:
    """File-backed test topic that writes one Parquet file per `send` call."""

    def __init__(self, spark, folder):
        self.folder = Path(folder)
        self.topic = FolderTopic(spark, str(folder), SALES_TOPIC)
        self.next_offset = 0

    def send(self, *values, **kwargs):
        base_offset = self.next_offset
        self.next_offset += len(values)
        records = [
            record(value, base_offset + i, **kwargs) for i, value in enumerate(values)
        ]
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        temp_path = self.folder / f".{base_offset}.parquet"
        pq.write_table(make_arrow_table(records, RECORD_SCHEMA), temp_path)
        temp_path.rename(self.folder / f"{base_offset}.parquet")

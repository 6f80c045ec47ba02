"""Explicit schemas for everything the library reads. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The sales topic and message schema form the contract between producers and consumers.
SALES_TOPIC = "financial_transactions"
SALE_SCHEMA = struct_of(
    transactionId=StringType(),
    productId=StringType(),
    productName=StringType(),
    productBrand=StringType(),
    productPrice=DoubleType(),
    productQuantity=IntegerType(),
    totalPrice=DoubleType(),
    customerId=StringType(),
    transactionDate=TimestampType(),
    paymentMethod=StringType(),
)
SALE_FIELDS = tuple(SALE_SCHEMA.fieldNames())

# A raw point-of-sale record, before pricing and timestamp parsing.
CHECKOUT_SCHEMA = struct_of(
    transactionId=StringType(),
    productId=StringType(),
    productQuantity=IntegerType(),
    customerId=StringType(),
    transactionDate=StringType(),
    paymentMethod=StringType(),
)

CATALOG_SCHEMA = struct_of(
    productId=StringType(),
    productName=StringType(),
    productBrand=StringType(),
    productPrice=DoubleType(),
    storage=StringType(),
    colour=StringType(),
)

# A topic record, independent of the transport.
RECORD_SCHEMA = struct_of(
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# A start event for an output that writes a totals topic, with the checkpoint it reused or created.
OUTPUT_START_SCHEMA = struct_of(
    start_id=LongType(),
    topic=StringType(),
    started_at=TimestampType(),
    checkpoint_id=StringType(),
)

# The offset range an output's batch read from one partition. `end_offset` is exclusive, and
# `committed_at` is null if the batch failed.
OUTPUT_COMMIT_SCHEMA = struct_of(
    output_name=StringType(),
    msg_partition=IntegerType(),
    start_offset=LongType(),
    end_offset=LongType(),
    committed_at=TimestampType(),
)

# A record's unique key within its topic, and the sort key for ordering across partitions.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
SEND_ORDER_COLUMNS = ("msg_time", *POSITION_COLUMNS)


def sale_schema_with_metadata(*record_columns: str) -> StructType:
    """Return the sale schema with the given record metadata columns prepended."""
    return StructType([*(RECORD_SCHEMA[name] for name in record_columns), *SALE_SCHEMA])

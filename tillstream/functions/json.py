"""JSON helpers for messages: permissive parsing, and serialization to a canonical format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    schema_of_variant,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

# Timestamp wire formats. Sales use second precision; totals use Spark's ISO format.
SALE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ACCEPTED_TIME_FORMATS = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS][XXX]"

READ_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": ACCEPTED_TIME_FORMATS,
    "dateFormat": "yyyy-MM-dd",
    # Without these, Spark parses "2025" as a timestamp and "NaN" as a number.
    "enableDateTimeParsingFallback": "false",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def decode_object(payload: Column, schema: StructType) -> Column:
    """Parse a JSON payload into one column per schema field, for use in select().

    Missing or mistyped fields are null, and all fields are null if the payload is not a JSON
    object. Using a generator stops Catalyst from inlining from_json() into every filter and
    expression that references a field, so each payload is parsed only once.
    """
    return inline(array(from_json(decode_utf8(payload), schema, READ_OPTIONS)))


def encode_object(*fields: Column | str, time_format: str = ISO_TIME_FORMAT) -> Column:
    """Serialize the fields as a JSON object, with timestamps in UTC and null fields omitted."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": time_format,
        "ignoreNullFields": "true",
    }
    return to_json(struct(*fields), options)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )

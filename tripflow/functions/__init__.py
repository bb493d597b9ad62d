"""Column expressions shared by the operators."""

from tripflow.functions.parse import (
    format_wire_time,
    integer_text,
    strict_decimal,
    strict_int,
    wire_time,
)
from tripflow.functions.text import csv_fields, feed_fields, java_string_hash, record_key

__all__ = [
    "csv_fields",
    "feed_fields",
    "format_wire_time",
    "integer_text",
    "java_string_hash",
    "record_key",
    "strict_decimal",
    "strict_int",
    "wire_time",
]

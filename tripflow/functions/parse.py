"""Strict parsing of feed fields into typed values.

Every parser returns null for a malformed field instead of failing the
job; callers treat a null as a malformed record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.params import WIRE_TIME_FORMAT

# Patterns end with \z: Java's $ would also match before a final line terminator.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
WIRE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def strict_int(text: Column, sql_type: str = "int") -> Column:
    """Optional sign then ASCII digits, fitting ``sql_type``; else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def strict_decimal(text: Column) -> Column:
    """Optional sign, digits, optional fraction and exponent; else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def wire_time(text: Column) -> Column:
    """Exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ`` with a real calendar date and time.

    The trailing ``Z`` is read as UTC, independent of the session zone.
    Impossible dates (31 November, hour 25) give null.
    """
    pattern = WIRE_TIME_FORMAT.replace("'Z'", "X")
    return F.when(text.rlike(WIRE_TIME_TEXT), F.try_to_timestamp(text, F.lit(pattern)))


def format_wire_time(ts: Column) -> Column:
    """A timestamp written as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (session zone UTC)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def integer_text(value: Column) -> Column:
    """A JSON-read value as BIGINT when it is digits with at most a minus sign."""
    return F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))

"""Text column expressions: feed field splitting, CSV fields, string hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (spaces, tabs, control characters).
_LOW_CHARS = r"[\x00-\x20]"


def feed_fields(line: Column) -> Column:
    """Split a feed line at every comma, dropping trailing empty fields.

    No quoting and no trimming: spaces and carriage returns stay inside
    fields.  Trailing empty fields are removed first, so nine fields
    followed by commas count as nine, and an empty line is one empty field.
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def csv_fields(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes.

    A field wrapped in double quotes loses them (a doubled quote inside
    stands for one); every field then loses leading and trailing characters
    at or below U+0020.
    """
    # A comma splits when an even number of quotes follows it.
    raw = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*\z)', -1)

    def clean(field: Column) -> Column:
        unquoted = F.when(
            field.rlike(r'^"(?:[^"]|"")*"\z'),
            F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"'),
        ).otherwise(field)
        return F.regexp_replace(unquoted, rf"^{_LOW_CHARS}+|{_LOW_CHARS}+\z", "")

    return F.transform(raw, clean)


def java_string_hash(text: Column) -> Column:
    """The 32-bit string hash ``h = 31*h + u`` over UTF-16 code units.

    Computed JVM-side as a fold over the text's characters: a character
    outside the Basic Multilingual Plane counts as its two surrogate code
    units.  The fold wraps modulo 2^32 and the result is read as a signed
    32-bit number.  Returns BIGINT; null for null text.
    """
    modulus = F.lit(4294967296)
    code_points = F.transform(F.split(text, "", -1), lambda c: F.ascii(c).cast("bigint"))

    def step(h: Column, cp: Column) -> Column:
        offset = cp - 65536
        high = F.lit(0xD800) + F.shiftright(offset, 10)
        low = F.lit(0xDC00) + offset.bitwiseAND(F.lit(1023))
        single = F.pmod(h * 31 + cp, modulus)
        pair = F.pmod(F.pmod(h * 31 + high, modulus) * 31 + low, modulus)
        return F.when(cp >= 65536, pair).otherwise(single)

    folded = F.aggregate(code_points, F.lit(0).cast("bigint"), step)
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)


def record_key(text: Column) -> Column:
    """Message key of a published line: its string hash in decimal."""
    return java_string_hash(text).cast("string")

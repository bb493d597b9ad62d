"""Column functions checked against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions import csv_fields, feed_fields, java_string_hash, strict_decimal, strict_int, wire_time


def java_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def java_split_count(line: str) -> list[str]:
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


KNOWN_HASHES = {
    "": 0,
    "hello": 99162322,
    "Aa": 2112,
    "BB": 2112,
    "polygenelubricants": -2147483648,
    "a\U0001F600": 1866116,
    "1,0,2018-11-01T00:00:00.000Z,1,2,0.0,1,0.0,1": -383578846,
}


def test_java_string_hash_known_values(spark):
    rows = one_column(spark, list(KNOWN_HASHES)).select("v", java_string_hash(F.col("v")).alias("h")).collect()
    assert {r.v: r.h for r in rows} == KNOWN_HASHES


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_java_string_hash_matches_definition(spark, texts):
    rows = one_column(spark, texts).select("v", java_string_hash(F.col("v")).alias("h")).collect()
    assert [r.h for r in rows] == [java_hash(t) for t in texts]


@pytest.mark.parametrize(
    "line",
    ["", "a", "a,b", "a,b,,", ",,a", "1,2,3,4,5,6,7,8,9,,", "1,2,3,4,5,6,7,8,", "x,y\r", "x,\r", " a , b "],
)
def test_feed_fields_follow_java_split(spark, line):
    got = one_column(spark, [line]).select(feed_fields(F.col("v")).alias("f")).first().f
    assert got == java_split_count(line)


def test_csv_fields_quotes_and_trimming(spark):
    lines = ['5,"East","Pier","Outer"', ' 13 ,\tEastmere  ,New Terrace,Outer Zone', '109,Southfield,"Old Quay, Lower",Outer', ',a,"say ""hi""",b']
    got = [r.f for r in one_column(spark, lines).select(csv_fields(F.col("v")).alias("f")).collect()]
    assert got == [
        ["5", "East", "Pier", "Outer"],
        ["13", "Eastmere", "New Terrace", "Outer Zone"],
        ["109", "Southfield", "Old Quay, Lower", "Outer"],
        ["", "a", 'say "hi"', "b"],
    ]


@pytest.mark.parametrize(
    "text,ok",
    [("1", True), ("-1", True), ("+7", True), ("oops", False), ("", False), ("1.0", False), (" 1", False),
     ("1e0", False), ("1\r", False), ("3000000000", False), (None, False)],
)
def test_strict_int(spark, text, ok):
    value = one_column(spark, [text]).select(strict_int(F.col("v")).alias("x")).first().x
    assert (value is not None) == ok


def test_strict_trip_id_is_64_bit(spark):
    assert one_column(spark, ["3000000000"]).select(strict_int(F.col("v"), "bigint").alias("x")).first().x == 3000000000


@pytest.mark.parametrize("text,ok", [("4.5", True), ("-0.25", True), ("1e3", True), ("1.5E-2", True), (".5", False), ("1.", False), ("nan", False), ("1,5", False)])
def test_strict_decimal(spark, text, ok):
    value = one_column(spark, [text]).select(strict_decimal(F.col("v")).alias("x")).first().x
    assert (value is not None) == ok


@pytest.mark.parametrize(
    "text,want",
    [
        ("2018-11-01T00:00:00.000Z", dt.datetime(2018, 11, 1)),
        ("2018-12-31T23:59:59.999Z", dt.datetime(2018, 12, 31, 23, 59, 59, 999000)),
        ("2018-11-01T00:00:00Z", None),
        ("2018-11-31T00:00:00.000Z", None),
        ("2018-11-01T00:00:00.5Z", None),
        ("2018-11-01T00:00:00.000Zx", None),
        ("2018-11-01 00:00:00.000Z", None),
        ("2018-11-01T25:00:00.000Z", None),
    ],
)
def test_wire_time_is_strict(spark, text, want):
    assert one_column(spark, [text]).select(wire_time(F.col("v")).alias("t")).first().t == want

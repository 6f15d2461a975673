"""Column functions on awkward single values, compared with their plain statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgernest.functions.parsing import is_datetime_with_offset, parse_date, parse_datetime, parse_instant, parse_integer
from ledgernest.functions.values import digits_to_int, format_instant, midnight_utc, utc_date

UTC = dt.timezone.utc


def one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("r")).collect()[0].r


@pytest.mark.parametrize("text,want", [
    ("01337", 1337), ("0", 0), ("999999999", 999999999), ("0000000001", None), ("123\n", None),
    (" 123", None), ("12AB", None), ("-5", None), ("+5", None), ("", None), (None, None), ("١٢٣", None),
])
def test_digits_to_int(spark, text, want):
    assert one(spark, digits_to_int(F.col("v")), text) == want


@pytest.mark.parametrize("text,want", [
    ("2020-03-01T02:00:00.000+05:30", dt.datetime(2020, 2, 29, 20, 30, tzinfo=UTC)),
    ("2020-03-01T02:00:00+0530", dt.datetime(2020, 2, 29, 20, 30, tzinfo=UTC)),
    ("2020-03-01T02:00:00.1234567-05", dt.datetime(2020, 3, 1, 7, 0, 0, 123456, tzinfo=UTC)),
    ("2020-03-01T02:00:00Z", dt.datetime(2020, 3, 1, 2, 0, tzinfo=UTC)),
    ("2020-03-01T02:00:00", dt.datetime(2020, 3, 1, 2, 0, tzinfo=UTC)),
    ("2020-02-30T02:00:00Z", None), ("not-a-time", None), ("2020-03-01", None), ("", None),
])
def test_parse_datetime(spark, text, want):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one(spark, F.unix_micros(parse_datetime(F.col("v"))), text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == (None if want is None else int(want.timestamp() * 1_000_000))


def test_parse_instant_takes_dates_as_utc_midnight(spark):
    got = one(spark, F.unix_micros(parse_instant(F.col("v"))), "2024-01-05")
    assert got == int(dt.datetime(2024, 1, 5, tzinfo=UTC).timestamp() * 1_000_000)


@pytest.mark.parametrize("text,ok", [
    ("2020-03-01T02:00:00.000+05:30", True), ("2020-03-01T02:00:00.000Z", True),
    ("2020-03-01T02:00:00Z", False), ("2020-03-01T02:00:00.000", False), ("2020-03-01 02:00:00.000Z", False),
])
def test_strict_datetime_rule(spark, text, ok):
    assert one(spark, is_datetime_with_offset(F.col("v")), text) is ok


@pytest.mark.parametrize("text,kind,want", [
    ("2147483647", "int", 2147483647), ("2147483648", "int", None), ("-12", "bigint", -12),
    ("1e3", "int", None), ("N/A", "bigint", None),
])
def test_parse_integer(spark, text, kind, want):
    assert one(spark, parse_integer(F.col("v"), kind), text) == want


def test_parse_date(spark):
    assert one(spark, parse_date(F.col("v")), "2024-02-29") == dt.date(2024, 2, 29)
    assert one(spark, parse_date(F.col("v")), "2023-02-29") is None
    assert one(spark, parse_date(F.col("v")), "31/01/2024") is None


def test_formatting_ignores_session_zone(spark):
    instant = dt.datetime(2024, 2, 1, 3, 0, tzinfo=UTC)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = one(spark, format_instant(F.col("v"), "yyyy-MM-dd'T'HH:mm:ssZ", "+05:30"), instant, "v timestamp")
        utc = one(spark, format_instant(F.col("v"), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "UTC"), instant, "v timestamp")
        day = one(spark, utc_date(midnight_utc(F.col("v"))), dt.date(2024, 1, 5), "v date")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-02-01T08:30:00+0530"
    assert utc == "2024-02-01T03:00:00.000Z"
    assert day == dt.date(2024, 1, 5)

"""Landed CSV lines: splitting, typing, validation and quarantine reasons.

The landing table holds one row per physical line of each landed file.  Per
file, line 1 is the header and a line that is empty once one trailing
carriage return is removed is skipped; every other line is a data line.
Lines are split as CSV (comma separated; double-quoted fields may hold commas
and a doubled quote stands for one quote) by Spark's own CSV parser, row by
row on the executors, so files of any size split in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgernest.functions.parsing import (
    is_datetime_with_offset,
    parse_date,
    parse_instant,
    parse_integer,
)
from ledgernest.functions.values import digits_to_int
from ledgernest.schemas import FEED_COLUMNS, FEED_KEYS, feed_schema, stored_schema

_WIDEST = max(len(c) for c in FEED_COLUMNS.values())
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def without_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


# A quoted field, once doubled quotes are gone.  A quote opens a quoted field
# only at the start of a field.
_QUOTED_FIELD = r'(^|,)"[^"]*+"'


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line: one more than the commas outside quoted fields.

    Matching needs no stack, so fields may be of any length.
    """
    plain = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), _QUOTED_FIELD, "$1")
    return (F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1).cast("int")


def feed_width(feed: Column) -> Column:
    """Column count of the feed named in ``feed``."""
    width = None
    for name, columns in FEED_COLUMNS.items():
        width = (F.when(feed == name, F.lit(len(columns))) if width is None
                 else width.when(feed == name, F.lit(len(columns))))
    return width


def split_fields(line: Column, width: Column) -> Column:
    """Exactly ``width`` text fields: missing ones null, extra ones dropped, empty ones null."""
    schema = ", ".join(f"f{i} string" for i in range(_WIDEST))
    parsed = F.from_csv(line, schema, _CSV_OPTIONS)
    values = F.array(*[F.nullif(parsed[f"f{i}"], F.lit("")) for i in range(_WIDEST)])
    return F.slice(values, 1, width)


def data_lines(landing: DataFrame) -> DataFrame:
    """Data lines with their split fields: file_name, line_no, feed, line, received_at, n_fields, fields."""
    clean = without_carriage_return(F.col("line"))
    lines = landing.where((F.col("line_no") > 1) & (clean != ""))
    return lines.select(
        "file_name", "line_no", "feed", "line", "received_at",
        field_count(clean).alias("n_fields"),
        split_fields(clean, feed_width(F.col("feed"))).alias("fields"),
    )


def _typed(value: Column, kind: T.DataType, name: str) -> Column:
    if isinstance(kind, T.IntegerType):
        return digits_to_int(value) if name == "postal_code" else parse_integer(value, "int")
    if isinstance(kind, T.LongType):
        return parse_integer(value, "bigint")
    if isinstance(kind, T.DateType):
        return parse_date(value)
    if isinstance(kind, T.TimestampType):
        return parse_instant(value)
    return value


def typed_feed(lines: DataFrame, feed: str, profile: str = "typed", keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of one feed bound by position to its declared schema.

    A field that is empty, missing or does not parse is null and the row is
    kept.  ``profile="stored"`` gives the loaded-table types (postal code as
    text, address start as a date) instead of the declared typed ones.
    """
    schema = stored_schema(feed) if profile == "stored" else feed_schema(feed, profile)
    fields = [f for f in schema.fields if f.name != "ingested_at"]
    rows = lines.where(F.col("feed") == feed)
    return rows.select(
        "file_name", "line_no", *keep,
        *[_typed(F.col("fields")[i], f.dataType, f.name).alias(f.name) for i, f in enumerate(fields)],
    )


def _value_ok(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.IntegerType):
        return parse_integer(value, "int", signed=False).isNotNull()
    if isinstance(kind, T.LongType):
        return parse_integer(value, "bigint", signed=False).isNotNull()
    if isinstance(kind, T.DateType):
        return parse_date(value).isNotNull()
    if isinstance(kind, T.TimestampType):
        return is_datetime_with_offset(value)
    return F.lit(True)


def _feed_checks(feed: str) -> tuple[Column, Column]:
    fields = [f for f in stored_schema(feed).fields if f.name != "ingested_at"]
    keys = FEED_KEYS[feed]
    key_missing = F.lit(False)
    values_ok = F.lit(True)
    for i, f in enumerate(fields):
        value = F.col("fields")[i]
        if f.name in keys:
            key_missing = key_missing | value.isNull()
        values_ok = values_ok & (value.isNull() | _value_ok(value, f.dataType))
    return key_missing, values_ok


def rejection_reason(feed: Column | None = None) -> Column:
    """First rule a data line breaks (field_count, missing_key, bad_value), or null when valid."""
    feed = F.col("feed") if feed is None else feed
    width = feed_width(feed)
    reason = F.when(F.col("n_fields") != width, F.lit("field_count"))
    for name in FEED_COLUMNS:
        key_missing, values_ok = _feed_checks(name)
        reason = reason.when((feed == name) & key_missing, F.lit("missing_key"))
        reason = reason.when((feed == name) & ~values_ok, F.lit("bad_value"))
    return reason


def validated_lines(landing: DataFrame) -> DataFrame:
    """Data lines with their fields and ``reason`` (null for a valid line)."""
    return data_lines(landing).withColumn("reason", rejection_reason())

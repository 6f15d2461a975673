"""Parsing landed text fields into typed values, strictly and without the session zone.

Each parser returns null for text that does not have the expected form, so a
bad value never fails a job (Spark's ANSI casts would) and never parses
leniently (``" 5"`` is not an integer here).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date, time, optional fraction, optional offset (Z, +hh:mm, +hhmm or +hh).
_DATETIME = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.([0-9]+))?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_integer(text: Column, type_name: str = "int", signed: bool = True) -> Column:
    """Decimal digits (optionally signed) within the range of ``type_name``, else null."""
    pattern = _SIGNED_DIGITS if signed else _DIGITS
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_double(text: Column) -> Column:
    """A decimal number, else null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """A valid calendar date written yyyy-MM-dd, else null."""
    return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_datetime(text: Column) -> Column:
    """An ISO 8601 date-time with optional fraction and offset, as an instant, else null.

    A missing offset means UTC; fractions beyond microseconds are truncated.
    The text is rewritten to one fixed pattern carrying its own offset, so the
    result never depends on the session time zone.
    """
    day = F.regexp_extract(text, _DATETIME, 1)
    clock = F.regexp_extract(text, _DATETIME, 2)
    fraction = F.rpad(F.substring(F.regexp_extract(text, _DATETIME, 4), 1, 6), 6, "0")
    raw_offset = F.regexp_extract(text, _DATETIME, 5)
    offset = (
        F.when((raw_offset == "") | (raw_offset == "Z"), F.lit("+00:00"))
        .when(F.length(raw_offset) == 3, F.concat(raw_offset, F.lit(":00")))
        .when(F.length(raw_offset) == 5, F.concat(F.substring(raw_offset, 1, 3), F.lit(":"), F.substring(raw_offset, 4, 2)))
        .otherwise(raw_offset)
    )
    normal = F.concat(day, F.lit("T"), clock, F.lit("."), fraction, offset)
    return F.when(text.rlike(_DATETIME), F.try_to_timestamp(normal, F.lit(_INSTANT_PATTERN)))


def parse_instant(text: Column) -> Column:
    """A date-time as :func:`parse_datetime`, or a bare date meaning midnight UTC."""
    return F.coalesce(
        parse_datetime(text),
        F.when(text.rlike(_DATE), parse_datetime(F.concat(text, F.lit("T00:00:00Z")))),
    )


def is_datetime_with_offset(text: Column) -> Column:
    """True for an ISO 8601 date-time carrying a fraction and an offset that parses."""
    shaped = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+(Z|[+-][0-9]{2}:?[0-9]{2})\z")
    return shaped & parse_datetime(text).isNotNull()

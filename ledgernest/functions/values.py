"""Value conversions that must not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to nine ASCII digits and nothing else: always fits an int.
_DIGITS_1_TO_9 = r"\A[0-9]{1,9}\z"


def digits_to_int(text: Column) -> Column:
    """Integer value of a text of one to nine ASCII digits, else null.

    This is how the typed profile reads a postal code: ``01337`` becomes 1337
    and codes with letters, spaces or signs become null.
    """
    return F.when(text.rlike(_DIGITS_1_TO_9), text.cast("int"))


def midnight_utc(day: Column) -> Column:
    """Timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def format_instant(instant: Column, pattern: str, zone: str = "UTC") -> Column:
    """Print an instant with a datetime pattern in a given zone or offset.

    ``date_format`` always uses the session zone; the CSV writer accepts a zone
    per call, so formatting goes through ``to_csv`` of a one-field struct.
    """
    text = F.to_csv(F.struct(instant.alias("t")), {"timestampFormat": pattern, "timeZone": zone})
    return F.when(instant.isNotNull(), text)

"""Column functions: change wrappers, value builders, formatting and text rules.

All of them return Catalyst expressions, so they run inside whole-stage code
generation on the executors; none evaluates Python per row.
"""

from ledgernest.functions.changes import (
    address_value,
    insert_change,
    tax_identifier,
    title_lines,
)
from ledgernest.functions.parsing import (
    is_datetime_with_offset,
    parse_date,
    parse_datetime,
    parse_double,
    parse_instant,
    parse_integer,
)
from ledgernest.functions.values import (
    digits_to_int,
    format_instant,
    midnight_utc,
    utc_date,
)

__all__ = [
    "address_value",
    "digits_to_int",
    "format_instant",
    "insert_change",
    "is_datetime_with_offset",
    "midnight_utc",
    "parse_date",
    "parse_datetime",
    "parse_double",
    "parse_instant",
    "parse_integer",
    "tax_identifier",
    "title_lines",
    "utc_date",
]

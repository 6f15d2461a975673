"""Change-field builders of the event payload.

Every payload value travels as ``{operation, oldValue, newValue}``.  The feeds
are snapshots, so each value is an ``INSERT`` with an empty old value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT = "INSERT"

# Tags of the two legal title lines, in title order.
TITLE_LINE_TAGS = ("lgl_ttl_ln_1", "lgl_ttl_ln_2")


def insert_change(value: Column) -> Column:
    """Wrap ``value`` as an INSERT change.

    ``oldValue`` is a null of the value's own type (``when(false, value)`` folds
    to a typed null), so the wrapper has a concrete schema; ``to_json`` leaves
    the null out.  The wrapper itself is never null.
    """
    return F.struct(
        F.lit(INSERT).alias("operation"),
        F.when(F.lit(False), value).alias("oldValue"),
        value.alias("newValue"),
    )


def title_lines(title_1: Column, title_2: Column) -> Column:
    """Ordered array of 0 to 2 tagged title lines; only a null title is absent."""
    lines = [
        F.when(
            title.isNotNull(),
            F.struct(F.lit(tag).alias("contractTitleLineType"), title.alias("contractTitleLine")),
        )
        for tag, title in zip(TITLE_LINE_TAGS, (title_1, title_2))
    ]
    return F.array_compact(F.array(*lines))


def tax_identifier(id_type: Column, tax_id: Column) -> Column:
    """Tax id scheme and number as one struct, never null itself."""
    return F.struct(id_type.alias("taxIdType"), tax_id.alias("taxId"))


def address_value(
    line_1: Column,
    line_2: Column,
    city: Column,
    postal_code: Column,
    country: Column,
    start: Column,
) -> Column:
    """The six-field address value of a party address change."""
    return F.struct(
        line_1.alias("addressLine1"),
        line_2.alias("addressLine2"),
        city.alias("addressCity"),
        postal_code.alias("addressPostalCode"),
        country.alias("addressCountry"),
        start.alias("addressStartDate"),
    )

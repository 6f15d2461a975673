"""Declared schemas of the three feeds.

Two profiles exist (see :mod:`ledgernest.profiles`): ``typed`` keeps the types
the event job has always declared (ids as numbers, postal code as integer,
address start as timestamp) and ``text`` keeps ids and postal codes as text and
the address start as a date.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the landed feeds, as their CSV files and tables carry them.
ACCOUNT_COLUMNS = (
    "load_date", "active_ind", "account_id", "source_sys", "account_start_date",
    "legal_title_1", "legal_title_2", "tax_id_type", "tax_id", "branch_code", "country",
)
PARTY_COLUMNS = ("load_date", "account_id", "party_id", "relation_type", "relation_start_date")
ADDRESS_COLUMNS = (
    "load_date", "party_id", "address_line_1", "address_line_2", "city",
    "postal_code", "country_of_address", "address_start_date",
)

FEED_COLUMNS = {
    "accounts": ACCOUNT_COLUMNS,
    "parties": PARTY_COLUMNS,
    "party_address": ADDRESS_COLUMNS,
}

# Key fields of each feed: a landed row without them cannot be loaded.
FEED_KEYS = {
    "accounts": ("account_id",),
    "parties": ("account_id", "party_id"),
    "party_address": ("party_id",),
}


def _typed_types() -> dict[str, dict[str, T.DataType]]:
    return {
        "accounts": {
            "load_date": T.DateType(), "active_ind": T.IntegerType(), "account_id": T.LongType(),
            "source_sys": T.StringType(), "account_start_date": T.TimestampType(),
            "legal_title_1": T.StringType(), "legal_title_2": T.StringType(),
            "tax_id_type": T.StringType(), "tax_id": T.StringType(),
            "branch_code": T.StringType(), "country": T.StringType(),
        },
        "parties": {
            "load_date": T.DateType(), "account_id": T.LongType(), "party_id": T.LongType(),
            "relation_type": T.StringType(), "relation_start_date": T.TimestampType(),
        },
        "party_address": {
            "load_date": T.DateType(), "party_id": T.LongType(),
            "address_line_1": T.StringType(), "address_line_2": T.StringType(),
            "city": T.StringType(), "postal_code": T.IntegerType(),
            "country_of_address": T.StringType(), "address_start_date": T.TimestampType(),
        },
    }


def feed_schema(feed: str, profile: str = "typed") -> T.StructType:
    """Declared schema of ``feed`` (accounts, parties, party_address) in a profile.

    ``typed`` is the event job's schema; ``text`` turns ids and postal code into
    text and the address start into a date; ``raw`` makes every column text.
    """
    types = dict(_typed_types()[feed])
    if profile == "text":
        for name in ("account_id", "party_id", "postal_code"):
            if name in types:
                types[name] = T.StringType()
        if "address_start_date" in types:
            types["address_start_date"] = T.DateType()
    elif profile == "raw":
        types = {name: T.StringType() for name in types}
    elif profile != "typed":
        raise ValueError(f"unknown profile {profile!r}")
    return T.StructType([T.StructField(name, types[name], True) for name in FEED_COLUMNS[feed]])


def accounts_schema(profile: str = "typed") -> T.StructType:
    return feed_schema("accounts", profile)


def parties_schema(profile: str = "typed") -> T.StructType:
    return feed_schema("parties", profile)


def addresses_schema(profile: str = "typed") -> T.StructType:
    return feed_schema("party_address", profile)


def stored_schema(feed: str) -> T.StructType:
    """Schema of a loaded feed table: the text profile plus ``ingested_at``.

    Loaded tables keep ids as numbers and postal codes as text, because a
    postal code is an identifier, not a quantity.
    """
    fields = []
    for field in feed_schema(feed, "typed").fields:
        if field.name == "postal_code":
            field = T.StructField("postal_code", T.StringType(), True)
        elif field.name == "address_start_date":
            field = T.StructField("address_start_date", T.DateType(), True)
        fields.append(field)
    fields.append(T.StructField("ingested_at", T.TimestampType(), True))
    return T.StructType(fields)

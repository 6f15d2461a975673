"""Projections of the three feeds into change fields.

Each function takes a feed already conformed to a profile
(:func:`ledgernest.sources.conform_feed`) and keeps only what the event needs,
so column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgernest.functions.changes import address_value, insert_change, tax_identifier, title_lines

# Payload fields built from an account row, in payload order.
CONTRACT_FIELDS = (
    "contractIdentifier",
    "sourceSystemIdentifier",
    "contactStartDateTime",
    "taxIdentifier",
    "contractTitle",
    "contractBranchCode",
    "contractCountry",
)

# Fields of one party relation element, in element order.
RELATION_FIELDS = (
    "partyIdentifier",
    "partyRelationshipType",
    "partyRelationStartDateTime",
)


def project_contracts(accounts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``account_id`` plus the seven contract change fields of each account row.

    ``load_date`` and ``active_ind`` are not part of the payload and are dropped
    unless named in ``keep``.
    """
    c = F.col
    values = (
        c("account_id"),
        c("source_sys"),
        c("account_start_date"),
        tax_identifier(c("tax_id_type"), c("tax_id")),
        title_lines(c("legal_title_1"), c("legal_title_2")),
        c("branch_code"),
        c("country"),
    )
    return accounts.select(
        "account_id",
        *keep,
        *[insert_change(v).alias(name) for name, v in zip(CONTRACT_FIELDS, values)],
    )


def project_relations(parties: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both join keys plus the three relation change fields of each relation row."""
    c = F.col
    values = (c("party_id"), c("relation_type"), c("relation_start_date"))
    return parties.select(
        "account_id",
        "party_id",
        *keep,
        *[insert_change(v).alias(name) for name, v in zip(RELATION_FIELDS, values)],
    )


def project_addresses(addresses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``party_id`` plus one change around the six-field address.

    The change is built before the address meets the relations, so a relation
    without an address gets no ``partyAddress`` at all rather than an empty one.
    """
    c = F.col
    address = address_value(
        c("address_line_1"), c("address_line_2"), c("city"),
        c("postal_code"), c("country_of_address"), c("address_start_date"),
    )
    return addresses.select("party_id", *keep, insert_change(address).alias("partyAddress"))

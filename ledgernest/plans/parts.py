"""Jobs that expose each building block of the event job on the feed tables.

They let a team inspect one step of the event (a change wrapper, the title
lines, the nested relations of an account) on real data, and they are how the
steps are tested one at a time.  All read ``<tables_dir>/<feed>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.functions.changes import insert_change, tax_identifier, title_lines
from ledgernest.operators.envelope import event_header, event_json, event_keys
from ledgernest.operators.nesting import attach_metadata, attach_relations, left_join_skipping_null_keys, relation_counts
from ledgernest.operators.projections import (
    CONTRACT_FIELDS,
    RELATION_FIELDS,
    project_addresses,
    project_contracts,
    project_relations,
)
from ledgernest.plans.events import build_events, build_messages, nested_relations
from ledgernest.profiles import TYPED
from ledgernest.sinks.messages import read_json_lines, write_json_lines
from ledgernest.sources.feeds import conform_feed, read_feed, read_feeds
from ledgernest.storage import fresh_dir


def _json(column) -> F.Column:
    return F.to_json(column, TYPED.json_options())


def change_wrapper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch code and source system of each account row as INSERT changes."""
    accounts = read_feed(spark, tables_dir, "accounts")
    return accounts.select(
        "account_id",
        insert_change(F.col("branch_code")).alias("branch_change"),
        insert_change(F.col("source_sys")).alias("source_change"),
    )


def title_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged legal title lines of each account row."""
    accounts = read_feed(spark, tables_dir, "accounts")
    return accounts.select(
        "account_id", "load_date",
        title_lines(F.col("legal_title_1"), F.col("legal_title_2")).alias("title_lines"),
    )


def tax_identifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax identifier struct of each account row."""
    accounts = read_feed(spark, tables_dir, "accounts")
    return accounts.select(
        "account_id", "load_date",
        tax_identifier(F.col("tax_id_type"), F.col("tax_id")).alias("tax"),
    )


def contract_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract change fields of each account row, as compact JSON."""
    accounts = conform_feed(read_feed(spark, tables_dir, "accounts"), "accounts")
    contracts = project_contracts(accounts)
    return contracts.select("account_id", _json(F.struct(*CONTRACT_FIELDS)).alias("contract"))


def relation_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relation change fields of each relation row, as compact JSON."""
    parties = conform_feed(read_feed(spark, tables_dir, "parties"), "parties")
    relations = project_relations(parties)
    return relations.select("account_id", "party_id", _json(F.struct(*RELATION_FIELDS)).alias("relation"))


def address_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address change of each address row in the typed profile, as compact JSON."""
    addresses = conform_feed(read_feed(spark, tables_dir, "party_address"), "party_address")
    return project_addresses(addresses).select("party_id", _json(F.col("partyAddress")).alias("address"))


def header_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event metadata constants attached to every account row."""
    accounts = read_feed(spark, tables_dir, "accounts").select("account_id", "load_date")
    return attach_metadata(accounts, "Contract")


def event_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event header fields of each account row: random id, type, versions, run time."""
    accounts = read_feed(spark, tables_dir, "accounts").select("account_id")
    header = event_header().alias("h")
    return attach_metadata(accounts, "Contract").select("account_id", header).select("account_id", "h.*")


def event_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-key array of each account row."""
    accounts = read_feed(spark, tables_dir, "accounts")
    return accounts.select("account_id", event_keys(F.col("account_id")).alias("keys"))


def event_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full event of each account row as compact JSON, with its account id."""
    events = build_events(*read_feeds(spark, tables_dir))
    return events.select(
        F.col("payload.contractIdentifier.newValue").alias("account_id"),
        event_json().alias("event"),
    )


def party_address_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relation row paired with each address of its party, as stored."""
    parties = read_feed(spark, tables_dir, "parties").select(
        "account_id", "party_id", "relation_type", "relation_start_date"
    )
    addresses = read_feed(spark, tables_dir, "party_address").select(
        "party_id", "address_line_1", "address_line_2", "city", "postal_code",
        "country_of_address", "address_start_date",
    )
    return left_join_skipping_null_keys(parties, addresses, "party_id").select(
        "account_id", "party_id", "relation_type", "relation_start_date", "address_line_1",
        "address_line_2", "city", "postal_code", "country_of_address", "address_start_date",
    )


def nest_party_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's sorted relation array as JSON, with its element count."""
    _, parties, addresses = read_feeds(spark, tables_dir)
    nested = nested_relations(parties, addresses)
    return nested.select(
        "account_id",
        F.col("relation_elements").alias("n_elements"),
        _json(F.col("partyRelations")).alias("relations"),
    )


def contract_party_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account row with the element count of its attached relations (null if none)."""
    accounts, parties, addresses = read_feeds(spark, tables_dir)
    contracts = accounts.select("account_id", "load_date")
    joined = attach_relations(contracts, relation_counts(parties, addresses))
    return joined.select("account_id", "load_date", F.col("relation_elements").cast("int"))


def active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows flagged active (``active_ind = 1``), unchanged."""
    return read_feed(spark, tables_dir, "accounts").where(F.col("active_ind") == 1)


def load_date_snapshot(spark: SparkSession, tables_dir: str, load_date: str | dt.date = "2024-01-15") -> DataFrame:
    """Rows of one load date from all three feeds, with their ids and landing time.

    The filter sits directly on each scan, so it is pushed into the Parquet
    reader and prunes date partitions of partitioned tables.
    """
    day = F.lit(load_date).cast("date")
    parts = []
    for feed, account, party in (
        ("accounts", F.col("account_id"), F.lit(None).cast("bigint")),
        ("parties", F.col("account_id"), F.col("party_id")),
        ("party_address", F.lit(None).cast("bigint"), F.col("party_id")),
    ):
        rows = read_feed(spark, tables_dir, feed).where(F.col("load_date") == day)
        parts.append(rows.select(
            F.lit(feed).alias("feed"), account.alias("account_id"), party.alias("party_id"), "ingested_at"
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def json_sink_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all messages as JSON Lines into a folder, replacing it, and read them back."""
    messages = build_messages(*read_feeds(spark, tables_dir))
    target = output_dir or fresh_dir(spark, "json_sink")
    write_json_lines(messages, target)
    return read_json_lines(spark, target)


# DuckDB statements of the relational building blocks, over views named after the tables.
HEADER_ATTACH_SQL = """
SELECT account_id, load_date, 'Contract' AS eventType, CAST(1 AS BIGINT) AS majorSchemaVersion,
       CAST(0 AS BIGINT) AS minorSchemaVersion
FROM accounts
"""

ACTIVE_ACCOUNTS_SQL = "SELECT * FROM accounts WHERE active_ind = 1"

LOAD_DATE_SNAPSHOT_SQL = """
SELECT 'accounts' AS feed, account_id, CAST(NULL AS BIGINT) AS party_id, ingested_at FROM accounts WHERE load_date = DATE '2024-01-15'
UNION ALL
SELECT 'parties', account_id, party_id, ingested_at FROM parties WHERE load_date = DATE '2024-01-15'
UNION ALL
SELECT 'party_address', CAST(NULL AS BIGINT), party_id, ingested_at FROM party_address WHERE load_date = DATE '2024-01-15'
"""

PARTY_ADDRESS_JOIN_SQL = """
SELECT p.account_id, p.party_id, p.relation_type, p.relation_start_date, d.address_line_1, d.address_line_2,
       d.city, d.postal_code, d.country_of_address, d.address_start_date
FROM parties p LEFT JOIN party_address d ON p.party_id = d.party_id
"""

CONTRACT_PARTY_JOIN_SQL = """
WITH n AS (
  SELECT p.account_id, CAST(count(*) AS INTEGER) AS relation_elements
  FROM parties p LEFT JOIN party_address d ON p.party_id = d.party_id
  WHERE p.account_id IS NOT NULL GROUP BY p.account_id
)
SELECT a.account_id, a.load_date, n.relation_elements FROM accounts a LEFT JOIN n ON a.account_id = n.account_id
"""


# DuckDB statements of the JSON projections.  json_merge_patch onto an empty
# object drops null fields; timestamps print as UTC with milliseconds and Z.
def _ts_sql(column: str) -> str:
    return f"strftime({column} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"


def _change_sql(value: str) -> str:
    return f"json_merge_patch('{{}}', json_object('operation', 'INSERT', 'newValue', {value}))"


RELATION_PROJECTION_SQL = f"""
SELECT account_id, party_id, CAST(json_object(
  'partyIdentifier', {_change_sql('party_id')},
  'partyRelationshipType', {_change_sql('relation_type')},
  'partyRelationStartDateTime', {_change_sql(_ts_sql('relation_start_date'))}) AS VARCHAR) AS relation
FROM parties
"""

_POSTAL_INT_SQL = "CASE WHEN regexp_full_match(postal_code, '[0-9]{1,9}') THEN CAST(postal_code AS INTEGER) END"
_ADDRESS_SQL = (
    "json_merge_patch('{}', json_object('addressLine1', address_line_1, 'addressLine2', address_line_2, "
    f"'addressCity', city, 'addressPostalCode', {_POSTAL_INT_SQL}, 'addressCountry', country_of_address, "
    f"'addressStartDate', {_ts_sql('CAST(address_start_date AS TIMESTAMP)')}))"
)

ADDRESS_PROJECTION_SQL = f"""
SELECT party_id, CAST({_change_sql(_ADDRESS_SQL)} AS VARCHAR) AS address
FROM party_address
"""

_TITLES_SQL = (
    "to_json(list_filter(["
    "CASE WHEN legal_title_1 IS NOT NULL THEN {'contractTitleLineType': 'lgl_ttl_ln_1', 'contractTitleLine': legal_title_1} END, "
    "CASE WHEN legal_title_2 IS NOT NULL THEN {'contractTitleLineType': 'lgl_ttl_ln_2', 'contractTitleLine': legal_title_2} END"
    "], lambda x: x IS NOT NULL))::JSON"
)
_TAX_SQL = "json_merge_patch('{}', json_object('taxIdType', tax_id_type, 'taxId', tax_id))"

CONTRACT_PROJECTION_SQL = f"""
SELECT account_id, CAST(json_object(
  'contractIdentifier', {_change_sql('account_id')},
  'sourceSystemIdentifier', {_change_sql('source_sys')},
  'contactStartDateTime', {_change_sql(_ts_sql('account_start_date'))},
  'taxIdentifier', {_change_sql(_TAX_SQL)},
  'contractTitle', {_change_sql(_TITLES_SQL)},
  'contractBranchCode', {_change_sql('branch_code')},
  'contractCountry', {_change_sql('country')}) AS VARCHAR) AS contract
FROM accounts
"""


def _nested_sql() -> str:
    postal = _POSTAL_INT_SQL.replace("postal_code", "d.postal_code")
    address = (
        "json_merge_patch('{}', json_object('addressLine1', d.address_line_1, 'addressLine2', d.address_line_2, "
        f"'addressCity', d.city, 'addressPostalCode', {postal}, 'addressCountry', d.country_of_address, "
        f"'addressStartDate', {_ts_sql('CAST(d.address_start_date AS TIMESTAMP)')}))"
    )
    element = (
        f"json_merge_patch('{{}}', json_object('partyIdentifier', {_change_sql('p.party_id')}, "
        f"'partyRelationshipType', {_change_sql('p.relation_type')}, "
        f"'partyRelationStartDateTime', {_change_sql(_ts_sql('p.relation_start_date'))}, "
        f"'partyAddress', CASE WHEN d.party_id IS NOT NULL THEN {_change_sql(address)} END))"
    )
    order = (
        "p.party_id NULLS FIRST, p.relation_type NULLS FIRST, p.relation_start_date NULLS FIRST, "
        "(d.party_id IS NOT NULL) ASC, d.address_line_1 NULLS FIRST, d.address_line_2 NULLS FIRST, "
        f"d.city NULLS FIRST, {postal} NULLS FIRST, d.country_of_address NULLS FIRST, d.address_start_date NULLS FIRST"
    )
    return f"""
SELECT p.account_id, CAST(count(*) AS INTEGER) AS n_elements,
       '[' || string_agg(CAST({element} AS VARCHAR), ',' ORDER BY {order}) || ']' AS relations
FROM parties p LEFT JOIN party_address d ON p.party_id = d.party_id
WHERE p.account_id IS NOT NULL
GROUP BY p.account_id
"""


NEST_PARTY_RELATIONS_SQL = _nested_sql()

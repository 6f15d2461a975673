"""Building blocks of the event, checked over whole tables against plain Python and DuckDB."""

from __future__ import annotations

import collections
import os

import pytest

from ledgernest.plans import events, parts
from ledgernest.sources import catalog
from tests import brute
from tests.oracle import assert_same_rows, duckdb_rows

FOLDERS = ["odd", "sf0.01"]


def table_rows(tables, name):
    _, rows = duckdb_rows(f"SELECT * FROM {name}", tables)
    return rows


@pytest.fixture(scope="module", params=FOLDERS)
def feeds(request, data_root):
    tables = os.path.join(data_root, request.param)
    accounts = table_rows(tables, "accounts")
    parties = table_rows(tables, "parties")
    addresses = table_rows(tables, "party_address")
    return tables, accounts, parties, addresses, *brute.index(parties, addresses)


def test_account_events_whole_table(spark, feeds, scratch):
    tables, accounts, _, _, by_account, by_party = feeds
    got = collections.Counter((r.key, brute.mask(r.value)) for r in events.account_events(spark, tables, scratch).collect())
    want = collections.Counter(
        (a[2], brute.dumps(brute.indexed_event(a, by_account, by_party))) for a in accounts
    )
    assert got == want


def test_key_value_messages_and_envelope_agree(spark, feeds):
    tables, accounts, *_ = feeds
    messages = parts.event_envelope(spark, tables)
    rows = messages.collect()
    assert len(rows) == len(accounts)
    assert collections.Counter(r.account_id for r in rows) == collections.Counter(a[2] for a in accounts)
    assert all(r.event.startswith('{"eventHeader":{"eventIdentifier":') for r in rows)
    kv = events.key_value_messages(spark, tables).collect()
    assert collections.Counter(r.key for r in kv) == collections.Counter(a[2] for a in accounts)


def test_contract_projection(spark, feeds):
    tables, accounts, *_ = feeds
    got = collections.Counter((r.account_id, r.contract) for r in parts.contract_projection(spark, tables).collect())
    want = collections.Counter((a[2], brute.dumps(brute.drop_nulls(brute.contract(a)))) for a in accounts)
    assert got == want


def test_relation_projection(spark, feeds):
    tables, _, parties, *_ = feeds
    got = collections.Counter(tuple(r) for r in parts.relation_projection(spark, tables).collect())
    want = collections.Counter()
    for rel in parties:
        _, body = brute.element(rel, None, False, brute.UTC)
        body.pop("partyAddress")
        want[(rel[1], rel[2], brute.dumps(brute.drop_nulls(body)))] += 1
    assert got == want


def test_address_projection(spark, feeds):
    tables, _, _, addresses, *_ = feeds
    got = collections.Counter(tuple(r) for r in parts.address_projection(spark, tables).collect())
    want = collections.Counter()
    for address in addresses:
        _, body = brute.element((None, None, 1, None, None, None), address, False, brute.UTC)
        want[(address[1], brute.dumps(brute.drop_nulls(body["partyAddress"])))] += 1
    assert got == want


def test_nest_party_relations(spark, feeds):
    tables, _, parties, _, by_account, by_party = feeds
    got = {r.account_id: (r.n_elements, r.relations) for r in parts.nest_party_relations(spark, tables).collect()}
    want = {}
    for account_id in {p[1] for p in parties if p[1] is not None}:
        elements = brute.drop_nulls(brute.nested(account_id, by_account, by_party))
        want[account_id] = (len(elements), brute.dumps(elements))
    assert got == want


def test_small_wrappers(spark, feeds):
    tables, accounts, *_ = feeds
    n = len(accounts)
    wrapped = parts.change_wrapper(spark, tables).collect()
    assert len(wrapped) == n
    assert collections.Counter((r.account_id, r.branch_change.newValue, r.source_change.newValue) for r in wrapped) == \
        collections.Counter((a[2], a[9], a[3]) for a in accounts)
    assert all(r.branch_change.operation == "INSERT" and r.branch_change.oldValue is None for r in wrapped)
    titles = parts.title_lines_job(spark, tables).collect()
    want = collections.Counter(
        (a[2], a[0], tuple(t for t in (("lgl_ttl_ln_1", a[5]), ("lgl_ttl_ln_2", a[6])) if t[1] is not None))
        for a in accounts
    )
    assert collections.Counter((r.account_id, r.load_date, tuple(tuple(t) for t in r.title_lines)) for r in titles) == want
    tax = parts.tax_identifier_job(spark, tables).collect()
    assert collections.Counter((r.account_id, r.load_date, tuple(r.tax)) for r in tax) == \
        collections.Counter((a[2], a[0], (a[7], a[8])) for a in accounts)
    keys = parts.event_keys_job(spark, tables).collect()
    assert all(len(r.keys) == 1 and r.keys[0].keyField == "contractIdentifier" and r.keys[0].keyValue == r.account_id
               for r in keys)
    headers = parts.event_header_job(spark, tables).collect()
    assert len({r.eventIdentifier for r in headers}) == n and len({r.eventDateTime for r in headers}) == 1


RELATIONAL = [
    (parts.header_attach, parts.HEADER_ATTACH_SQL),
    (parts.active_accounts, parts.ACTIVE_ACCOUNTS_SQL),
    (parts.load_date_snapshot, parts.LOAD_DATE_SNAPSHOT_SQL),
    (parts.party_address_join, parts.PARTY_ADDRESS_JOIN_SQL),
    (parts.contract_party_join, parts.CONTRACT_PARTY_JOIN_SQL),
    (catalog.catalog_source, catalog.CATALOG_SOURCE_SQL),
    (parts.relation_projection, parts.RELATION_PROJECTION_SQL),
    (parts.address_projection, parts.ADDRESS_PROJECTION_SQL),
    (parts.contract_projection, parts.CONTRACT_PROJECTION_SQL),
    (parts.nest_party_relations, parts.NEST_PARTY_RELATIONS_SQL),
    (events.event_message_decode, events.EVENT_MESSAGE_DECODE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", RELATIONAL, ids=[c[0].__name__ for c in RELATIONAL])
def test_relational_parts_equal_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), sql, tables)


def test_json_sink_roundtrip_replaces_folder(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    first = parts.json_sink_roundtrip(spark, tables, scratch)
    first_rows = collections.Counter(tuple(r) for r in first.collect())
    second = parts.json_sink_roundtrip(spark, tables, scratch)
    second_rows = collections.Counter(tuple(r) for r in second.collect())
    assert sum(second_rows.values()) == sum(first_rows.values())
    assert not (first_rows & second_rows)


def test_text_events_whole_table(spark, feeds, scratch):
    import datetime as dt

    tables, accounts, _, _, by_account, by_party = feeds
    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    rows = events.account_events_text(spark, tables, "+05:30", scratch).collect()
    got = collections.Counter((r.key, brute.mask(r.value)) for r in rows)
    want = collections.Counter(
        (str(a[2]) if a[2] is not None else None,
         brute.dumps(brute.indexed_event(a, by_account, by_party, text=True, zone=ist)))
        for a in accounts if a[1] == 1
    )
    assert got == want


def test_daily_events_whole_table(spark, feeds, scratch):
    import datetime as dt

    tables, accounts, parties, addresses, _, _ = feeds
    day = dt.date(2024, 1, 15)
    rows = events.daily_account_events(spark, tables, "2024-01-15", "local", scratch).collect()
    by_account, by_party = brute.index([p for p in parties if p[0] == day], [d for d in addresses if d[0] == day])
    got = collections.Counter((r.load_date, r.key, brute.mask(r.value)) for r in rows)
    want = collections.Counter(
        (day, a[2], brute.dumps(brute.indexed_event(a, by_account, by_party)))
        for a in accounts if a[0] == day and a[1] == 1
    )
    assert got == want and sum(want.values()) > 0


def test_incremental_equals_daily_union_whole_table(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    out, state = scratch + "/inc", scratch + "/state"
    events.incremental_account_events(spark, tables, out, state, dates_per_run=5, max_runs=2)
    resumed = events.incremental_account_events(spark, tables, out, state, dates_per_run=5)
    got = collections.Counter((r.load_date, r.key, brute.mask(r.value)) for r in resumed.collect())
    accounts = spark.read.parquet(f"{tables}/accounts.parquet")
    dates = sorted(r.load_date for r in accounts.select("load_date").distinct().collect())
    want = collections.Counter()
    for day in dates:
        daily = events.daily_account_events(spark, tables, day.isoformat(), output_dir=f"{scratch}/d/{day}")
        want.update((r.load_date, r.key, brute.mask(r.value)) for r in daily.collect())
    assert got == want

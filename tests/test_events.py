"""The account event job against a plain-Python statement of the format."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from ledgernest.operators.nesting import enrich_relations
from ledgernest.plans import events
from ledgernest.plans.events import build_messages
from ledgernest.profiles import TYPED, text_profile
from ledgernest.sources.feeds import read_feeds
from ledgernest.storage import checkpoint_root
from tests import brute
from tests.fixtures import ACCOUNTS, ADDRESSES, PARTIES, write_tables

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
IST = dt.timezone(dt.timedelta(hours=5, minutes=30))


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, f"{checkpoint_root(spark)}/tests/tables-{uuid.uuid4().hex}")


def test_typed_events_match_plain_python(spark, tables, scratch):
    rows = events.account_events(spark, tables, output_dir=scratch).collect()
    got = collections.Counter((r.key, brute.mask(r.value)) for r in rows)
    want = collections.Counter(
        (a[2], brute.dumps(brute.event(a, PARTIES, ADDRESSES))) for a in ACCOUNTS
    )
    assert got == want


def test_text_events_match_plain_python(spark, tables, scratch):
    rows = events.account_events_text(spark, tables, offset="+05:30", output_dir=scratch).collect()
    got = collections.Counter((r.key, brute.mask(r.value)) for r in rows)
    want = collections.Counter(
        (str(a[2]) if a[2] is not None else None,
         brute.dumps(brute.event(a, PARTIES, ADDRESSES, text=True, zone=IST)))
        for a in ACCOUNTS if a[1] == 1
    )
    assert got == want
    times = {json.loads(r.value)["eventHeader"]["eventDateTime"] for r in rows}
    assert len(times) == 1 and next(iter(times)).endswith("+0530")


def test_header_ids_and_time(spark, tables, scratch):
    rows = events.account_events(spark, tables, output_dir=scratch).collect()
    headers = [json.loads(r.value)["eventHeader"] for r in rows]
    ids = [h["eventIdentifier"] for h in headers]
    assert all(UUID4.match(i) for i in ids)
    assert len(set(ids)) == len(ids) == len(ACCOUNTS)
    times = {h["eventDateTime"] for h in headers}
    assert len(times) == 1
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000", times.pop())


def test_edge_cases_in_wire_format(spark, tables, scratch):
    by_key = collections.defaultdict(list)
    for r in events.account_events(spark, tables, output_dir=scratch).collect():
        by_key[r.key].append(r.value)
    first = by_key[7000000001][0]
    assert '"contactStartDateTime":{"operation":"INSERT","newValue":"2020-02-29T20:30:00.000Z"}' in first
    assert '"addressPostalCode":123' in first
    assert "oldValue" not in first
    no_party = by_key[7000000004][0]
    assert '"contractTitle":{"operation":"INSERT","newValue":[]}' in no_party
    assert '"taxIdentifier":{"operation":"INSERT","newValue":{}}' in no_party
    assert "partyRelations" not in no_party
    only_second = by_key[7000000003][0]
    assert '"newValue":[{"contractTitleLineType":"lgl_ttl_ln_2","contractTitleLine":"Elm Fund"}]' in only_second
    assert '"contractBranchCode":{"operation":"INSERT"}' in only_second
    odd = by_key[7000000005][0]
    assert '"contractTitleLine":" "' in odd and '"contractTitleLine":""' in odd
    assert "Côte d’Ivoire" in odd and "Straße 5" in odd
    assert '"partyAddress":{"operation":"INSERT","newValue":{}}' in odd
    assert len(by_key[None]) == 1 and "partyRelations" not in by_key[None][0]
    assert len(by_key[7000000001]) == 2


def test_plan_has_four_shuffles_and_no_python(spark, tables):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        messages = build_messages(*read_feeds(spark, tables))
        plan = messages._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_repartitioned_inputs_give_same_messages(spark, tables):
    accounts, parties, addresses = read_feeds(spark, tables)
    fixed = dict(event_id=F.lit("ID"), event_time=F.lit(None).cast("timestamp"))
    one = build_messages(accounts, parties, addresses, **fixed)
    many = build_messages(accounts.repartition(5), parties.repartition(7), addresses.repartition(3), **fixed)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


@pytest.mark.parametrize("job", ["daily", "incremental"])
def test_rerun_of_a_date_leaves_nothing_of_the_earlier_run(spark, tables, scratch, job):
    from pyspark.sql import functions as F

    closed = f"{scratch}-closed"
    for name in ("accounts", "parties", "party_address"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        if name == "accounts":
            rows = rows.withColumn("active_ind", F.lit(0))
        rows.write.parquet(f"{closed}/{name}.parquet")
    assert events.daily_account_events(spark, tables, "2024-01-02", output_dir=scratch).count() > 0
    if job == "daily":
        assert events.daily_account_events(spark, closed, "2024-01-02", output_dir=scratch).count() == 0
    else:
        assert events.incremental_account_events(spark, closed, output_dir=scratch).count() == 0


def test_daily_job_selects_one_date(spark, tables, scratch):
    day = dt.date(2024, 1, 2)
    rows = events.daily_account_events(spark, tables, "2024-01-02", "qa", output_dir=scratch).collect()
    selected = [a for a in ACCOUNTS if a[0] == day and a[1] == 1]
    assert sorted((r.key for r in rows), key=repr) == sorted((a[2] for a in selected), key=repr)
    assert {r.load_date for r in rows} == {day}
    parties = [p for p in PARTIES if p[0] == day]
    addresses = [a for a in ADDRESSES if a[0] == day]
    want = collections.Counter(brute.dumps(brute.event(a, parties, addresses)) for a in selected)
    assert collections.Counter(brute.mask(r.value) for r in rows) == want
    empty = events.daily_account_events(spark, tables, "2023-06-01", output_dir=scratch + "-empty")
    assert empty.count() == 0
    with pytest.raises(ValueError):
        events.daily_account_events(spark, tables, "2024-01-02", "staging", output_dir=scratch)


def test_incremental_resumes_without_gaps_or_repeats(spark, tables, scratch):
    out, state = scratch + "/out", scratch + "/state"
    partial = events.incremental_account_events(spark, tables, out, state, dates_per_run=1, max_runs=1)
    assert {r.load_date for r in partial.collect()} == {dt.date(2024, 1, 1)}
    full = events.incremental_account_events(spark, tables, out, state, dates_per_run=1)
    again = events.incremental_account_events(spark, tables, out, state, dates_per_run=1)
    want = collections.Counter((a[0], a[2]) for a in ACCOUNTS if a[1] == 1)
    assert collections.Counter((r.load_date, r.key) for r in full.collect()) == want
    assert collections.Counter((r.load_date, r.key) for r in again.collect()) == want


def test_catalog_job_equals_file_job(spark, tables, scratch):
    from_catalog = events.catalog_account_events(spark, tables, output_dir=scratch + "/c")
    from_files = events.account_events(spark, tables, output_dir=scratch + "/f")
    assert collections.Counter((r.key, brute.mask(r.value)) for r in from_catalog.collect()) == \
        collections.Counter((r.key, brute.mask(r.value)) for r in from_files.collect())
    spark.sql("CREATE DATABASE IF NOT EXISTS ln_part_db")
    spark.createDataFrame([(1,)], "account_id bigint").write.mode("ignore").saveAsTable("ln_part_db.accounts")
    with pytest.raises(Exception, match="parties"):
        events.catalog_account_events(spark, tables, "ln_part_db")


def test_topic_records_have_text_keys(spark, tables, scratch):
    rows = events.topic_records_job(spark, tables, topic="t1", output_dir=scratch).collect()
    assert len(rows) == len(ACCOUNTS) and {r.topic for r in rows} == {"t1"}
    for r in rows:
        inner = json.loads(r.value)["keys"][0].get("keyValue")
        assert r.key == (None if inner is None else str(inner))


def test_text_profile_keeps_postal_code_text(spark, tables):
    messages = build_messages(*read_feeds(spark, tables), profile=text_profile("Z", active_only=False))
    values = " ".join(r.value for r in messages.collect())
    assert '"addressPostalCode":"00123"' in values and '"addressPostalCode":"A1B 2C3"' in values
    assert '"addressStartDate":"2019-01-15"' in values


@pytest.mark.parametrize("by_date", [False, True])
def test_salted_hot_parties_give_same_messages(spark, data_root, by_date):
    import os

    tables = os.path.join(data_root, "odd")
    accounts, parties, addresses = read_feeds(spark, tables)
    fixed = dict(event_id=F.lit("ID"), event_time=F.lit(None).cast("timestamp"), by_load_date=by_date)
    if by_date:
        fixed["keep"] = ("load_date",)
    plain = build_messages(accounts, parties, addresses, hot_party_rows=None, **fixed)
    salted = build_messages(accounts, parties, addresses, hot_party_rows=50, **fixed)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert collections.Counter(map(tuple, plain.collect())) == collections.Counter(map(tuple, salted.collect()))


def test_catalog_never_replaces_existing_tables(spark, tables):
    from ledgernest.sources.catalog import register_feeds

    spark.sql("CREATE DATABASE IF NOT EXISTS ln_managed_db")
    spark.createDataFrame([(1,)], "x int").write.mode("ignore").saveAsTable("ln_managed_db.accounts")
    with pytest.raises(ValueError, match="other data"):
        register_feeds(spark, tables, "ln_managed_db")
    assert spark.table("ln_managed_db.accounts").count() == 1


def test_any_number_of_hot_parties(spark, data_root):
    import os

    accounts, parties, addresses = read_feeds(spark, os.path.join(data_root, "sf0.001"))
    assert parties.select("party_id").distinct().count() > 1000
    for profile in (TYPED, text_profile("+05:30")):
        fixed = dict(event_id=F.lit("ID"), event_time=F.lit(None).cast("timestamp"), profile=profile)
        plain = build_messages(accounts, parties, addresses, hot_party_rows=None, **fixed)
        salted = build_messages(accounts, parties, addresses, hot_party_rows=1, **fixed)
        assert collections.Counter(map(tuple, plain.collect())) == collections.Counter(map(tuple, salted.collect()))


def test_accounts_too_large_for_one_event_are_named(spark, data_root):
    import os

    accounts, parties, addresses = read_feeds(spark, os.path.join(data_root, "odd"))
    relations = parties.where("account_id IS NOT NULL")
    counts = {r.account_id: r["count"] for r in enrich_relations(relations, addresses.select("party_id")).groupBy("account_id").count().collect()}
    largest = max(counts, key=counts.get)
    # Its parties have several addresses, so it has more elements than relations.
    assert relations.where(F.col("account_id") == largest).count() < counts[largest]
    with pytest.raises(ValueError, match=rf"{largest} \({counts[largest]} "):
        build_messages(accounts, parties, addresses, most_relations=counts[largest] - 1)
    assert build_messages(accounts, parties, addresses, most_relations=counts[largest]).count() == accounts.count()
    # Under one load date, no account of the set has as many elements as its largest one has in all.
    daily = enrich_relations(relations, addresses.select("load_date", "party_id"), ("load_date", "party_id"))
    most = daily.groupBy("load_date", "account_id").count().agg({"count": "max"}).first()[0]
    assert most < counts[largest]
    build_messages(accounts, parties, addresses, by_load_date=True, most_relations=most)


def test_publishing_without_connector_fails_loudly(spark, tables, scratch):
    from ledgernest.sinks.messages import publish_to_topic

    records = events.topic_records_job(spark, tables, topic="t1", output_dir=scratch)
    with pytest.raises(Exception, match="(?i)kafka"):
        publish_to_topic(records, "localhost:1")

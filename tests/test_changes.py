"""Change-only publishing against a plain comparison of daily payloads."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import uuid

from ledgernest.plans import changes, events
from ledgernest.storage import checkpoint_root
from ledgernest.schemas import stored_schema
from ledgernest.sources.feeds import read_feeds
from tests.test_snapshots import shuffled_columns

UTC = dt.timezone.utc


def payloads_by_day(rows):
    out = collections.defaultdict(list)
    for r in rows:
        doc = json.loads(r.value)
        doc.pop("eventHeader")
        out[(r.key, r.load_date)].append(json.dumps(doc, sort_keys=False))
    return out


def expected(rows):
    days = payloads_by_day(rows)
    want = collections.Counter()
    last = {}
    for key, day in sorted((k for k in days if k[0] is not None), key=lambda k: (k[0], k[1])):
        current = sorted(days[(key, day)])
        change = "new" if key not in last else ("changed" if last[key] != current else None)
        last[key] = current
        if change:
            want.update((day, key, change) for _ in current)
    want.update((day, None, "new") for (key, day), v in days.items() if key is None for _ in v)
    return want


def test_changes_on_whole_table(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    got = changes.changed_account_events(spark, tables).collect()
    accounts = spark.read.parquet(f"{tables}/accounts.parquet")
    dates = sorted(r.load_date for r in accounts.select("load_date").distinct().collect())
    daily = []
    for d in dates:
        daily += events.daily_account_events(spark, tables, d.isoformat(), output_dir=f"{scratch}/{d}").collect()
    assert collections.Counter((r.load_date, r.key, r.change) for r in got) == expected(daily)


def test_invented_history(spark):
    # made-up accounts over three loads: one changes branch, one stays, one arrives late, one repeats
    land = dt.datetime(2024, 1, 5, tzinfo=UTC)
    start = dt.datetime(2020, 1, 1, tzinfo=UTC)

    def row(day, account, branch):
        return (dt.date(2024, 1, day), 1, account, "AAA", start, "T", None, "T1", "X", branch, "Peru", land)

    rows = [row(1, 1, "B1"), row(1, 2, "B2"), row(2, 1, "B9"), row(2, 2, "B2"), row(2, 3, "B3"),
            row(3, 1, "B9"), row(3, 2, "B2"), row(3, 2, "B2")]
    folder = f"{checkpoint_root(spark)}/tests/changes-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, stored_schema("accounts")).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame([], stored_schema("parties")).write.parquet(f"{folder}/parties.parquet")
    spark.createDataFrame([], stored_schema("party_address")).write.parquet(f"{folder}/party_address.parquet")
    got = collections.Counter((r.load_date.day, r.key, r.change) for r in changes.changed_account_events(spark, folder).collect())
    assert got == collections.Counter({(1, 1, "new"): 1, (1, 2, "new"): 1, (2, 1, "changed"): 1,
                                       (2, 3, "new"): 1, (3, 2, "changed"): 2})


def test_only_account_rows_are_compared_across_dates(spark, data_root):
    messages = changes.changed_messages(*read_feeds(spark, os.path.join(data_root, "odd")))
    moved = shuffled_columns(messages)
    assert "account_id" in moved and "value" not in moved

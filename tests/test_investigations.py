"""Chains of shared parties, states as once known, and shifted columns, against plain Python."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ledgernest.plans import  reports
from ledgernest.sources.feeds import FEEDS, read_feed


def plain_chains(pairs, starts, most):
    of_party, links = collections.defaultdict(set), collections.defaultdict(dict)
    for account, party in pairs:
        if account is not None and party is not None:
            of_party[party].add(account)
    for party, accounts in sorted(of_party.items(), reverse=True):
        for a in accounts if len(accounts) <= most else ():
            links[a].update(dict.fromkeys(accounts - {a}, party))
    distance, queue = dict.fromkeys(starts, 0), collections.deque(starts)
    while queue:
        for b in links[a := queue.popleft()]:
            if b not in distance:
                distance[b] = distance[a] + 1
                queue.append(b)
    found = {(a, 0, None, None) for a in starts}
    for b, far in distance.items():
        if far:
            before = min(a for a in links[b] if distance[a] == far - 1)
            found.add((b, far, before, links[b][before]))
    return found


def test_distances_of_loads(spark, data_root):
    found = {tuple(r)[:3]: r for r in reports.feed_drift_alerts(spark, f"{data_root}/odd").collect()}
    want = 0
    for feed in FEEDS:
        rows = read_feed(spark, f"{data_root}/odd", feed).collect()
        loads = collections.defaultdict(list)
        for r in rows:
            loads[r.load_date].append(r)
        dates = sorted(loads)
        for before, date in zip(dates, dates[1:]):
            for column in set(rows[0].asDict()) - {"load_date", "ingested_at", "account_id", "party_id"}:
                old, new = (sorted((r[column] is not None, r[column] if r[column] is not None else 0) for r in loads[d]) for d in (before, date))
                far = max(abs(bisect.bisect_right(old, v) / len(old) - bisect.bisect_right(new, v) / len(new)) for v in {*old, *new})
                r = found[feed, date, column]
                assert (r.rows, r.previous_rows) == (len(new), len(old)) and abs(r.distance - far) < 1e-9
                assert r.shifted == (r.distance > 1.95 * ((len(new) + len(old)) / (len(new) * len(old))) ** 0.5)
                want += 1
    assert want == len(found)


def test_a_planted_shift_is_found(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    for feed in FEEDS:
        rows = read_feed(spark, tables, feed)
        if feed == "accounts":  # made-up fault: one load comes with another country in most rows
            rows = rows.withColumn("country", F.when((F.col("load_date") == "2024-01-12") & (F.hash("account_id") % 3 != 0), "ZZ").otherwise(F.col("country")))
        rows.write.parquet(f"{scratch}/{feed}.parquet")
    found = {(str(r.load_date), r.column_name) for r in reports.feed_drift_alerts(spark, scratch).where("shifted AND table_name = 'accounts'").collect()}
    assert {("2024-01-12", "country"), ("2024-01-13", "country")} <= found and ("2024-01-12", "branch_code") not in found

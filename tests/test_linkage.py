"""Linkage jobs against plain-Python union-find and all-pairs comparisons."""

from __future__ import annotations

import collections
import itertools
import os

import pytest
from tests.oracle import duckdb_rows


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def expected_groups(tables, k=1000):
    _, rel = duckdb_rows("SELECT DISTINCT party_id, account_id FROM parties WHERE party_id IS NOT NULL AND account_id IS NOT NULL", tables)
    _, accounts = duckdb_rows("SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL", tables)
    by_party = collections.defaultdict(set)
    for party, account in rel:
        by_party[party].add(account)
    parent = {a: a for _, a in rel}
    for members in by_party.values():
        if len(members) > k:
            continue
        first, *rest = sorted(members)
        for other in rest:
            ra, rb = _find(parent, first), _find(parent, other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for a in parent:
        comps[_find(parent, a)].append(a)
    info = {a: (min(m), len(m)) for m in comps.values() for a in m}
    return {a: info.get(a, (a, 1)) for (a,) in accounts}


def grams(text):
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_near_duplicates_invented(spark):
    from ledgernest.operators.linkage import near_duplicate_pairs

    # made-up normal forms: one near copy, one exact copy, one unrelated, one too short
    rows = [(1, "12 high street flat 3 london n1 4ab united kingdom"),
            (2, "12 high street flat 3 london n1 4ab united kingdon"),
            (3, "12 high street flat 3 london n1 4ab united kingdom"),
            (4, "99 other road paris france"),
            (5, "ab"), (6, "ab")]
    df = spark.createDataFrame(rows, "party_id bigint, address_key string")
    got = {(r.party_id_a, r.party_id_b): r.similarity for r in near_duplicate_pairs(df).collect()}
    g1, g2 = grams(rows[0][1]), grams(rows[1][1])
    near = len(g1 & g2) / len(g1 | g2)
    assert got == {(1, 3): 1.0, (1, 2): near, (2, 3): near}


def test_near_duplicates_broadcast_no_table(spark):
    from ledgernest.operators.linkage import near_duplicate_pairs

    # Spark takes these tables for small ones, however many addresses there are.
    df = spark.createDataFrame([(1, "12 high street london"), (2, "12 high street london")], "party_id bigint, address_key string")
    pairs = near_duplicate_pairs(df)
    assert pairs.count() == 1
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()

"""Feed reports against DuckDB statements of the same results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgernest.plans import reports
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (reports.feed_quality_report, reports.FEED_QUALITY_REPORT_SQL),
    (reports.duplicate_feed_rows, reports.DUPLICATE_FEED_ROWS_SQL),
    (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    (reports.orphan_relations, reports.ORPHAN_RELATIONS_SQL),
    (reports.orphan_addresses, reports.ORPHAN_ADDRESSES_SQL),
    (reports.accounts_without_parties, reports.ACCOUNTS_WITHOUT_PARTIES_SQL),
    (reports.parties_without_address, reports.PARTIES_WITHOUT_ADDRESS_SQL),
    (reports.postal_code_loss, reports.POSTAL_CODE_LOSS_SQL),
    (reports.repeated_account_keys, reports.REPEATED_ACCOUNT_KEYS_SQL),
    (reports.event_reconciliation, reports.EVENT_RECONCILIATION_SQL),
    (reports.top_accounts_by_relations, reports.TOP_ACCOUNTS_BY_RELATIONS_SQL),
    (reports.party_fanout, reports.PARTY_FANOUT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables), sql, tables)


def test_blank_counts_unicode_spaces(spark, scratch):
    # made-up rows: ordinary text, blanks of several kinds, and a zero-width char
    rows = [("x",), ("",), (" ",), ("　 \t",), ("​",), (None,)]
    df = spark.createDataFrame(rows, "city string").select(F.lit("2024-01-01").cast("date").alias("load_date"), "city")
    from ledgernest.operators.quality import column_profile

    row = column_profile(df, "t").collect()[0]
    assert (row.row_count, row.null_count, row.blank_count) == (6, 1, 3)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, exact = duckdb_rows(
        "SELECT load_date, count(*), count(DISTINCT party_id), count(DISTINCT account_id) FROM parties GROUP BY 1",
        tables,
    )
    got = {r.load_date: r for r in reports.approx_distinct_parties(spark, tables).collect()}
    assert set(got) == {e[0] for e in exact}
    for day, rows, parties, accounts in exact:
        r = got[day]
        assert r.relation_rows == rows
        assert abs(r.approx_parties - parties) <= 0.05 * parties
        assert abs(r.approx_accounts - accounts) <= 0.05 * accounts


def test_size_profile_and_oversized(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    profile = reports.event_size_profile(spark, tables).collect()
    sizes = reports._sized_messages(spark, tables).select("load_date", "value_bytes").collect()
    by_day = {}
    for r in sizes:
        by_day.setdefault(r.load_date, []).append(r.value_bytes)
    assert {p.load_date for p in profile} == set(by_day)
    for p in profile:
        values = sorted(by_day[p.load_date])
        n = len(values)
        assert p.events == n and p.max_bytes == values[-1]
        for q, got in ((0.5, p.p50), (0.9, p.p90), (0.99, p.p99)):
            low = sum(v < got for v in values)
            high = sum(v <= got for v in values)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1
    limit = sorted(v for vs in by_day.values() for v in vs)[-5]
    big = reports.oversized_events(spark, tables, limit_bytes=limit).collect()
    assert len(big) == sum(v > limit for vs in by_day.values() for v in vs)
    assert all(r.value_bytes > limit and r.relation_elements >= 0 for r in big)

"""Physical plans of the main jobs: pushdown, pruning, shuffles and no Python in hot paths."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from ledgernest.plans import events, parts, reports
from ledgernest.sources.feeds import read_feeds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_job_pushes_date_into_every_scan(spark, data_root):
    accounts, parties, addresses = read_feeds(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(events.daily_messages(accounts, parties, addresses, ["2024-01-15"]))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 3
    for scan in scans:
        assert "EqualTo(load_date,2024-01-15)" in scan
        assert "ingested_at" not in scan.split("ReadSchema:")[1]


def test_event_job_reads_only_needed_columns(spark, data_root):
    plan = plan_of(events.key_value_messages(spark, os.path.join(data_root, "sf0.01")))
    for scan in (line for line in plan.splitlines() if "FileScan parquet" in line):
        schema = scan.split("ReadSchema:")[1]
        assert "ingested_at" not in schema and "load_date" not in schema
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rankings_are_top_k(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for job in (reports.party_fanout, reports.top_accounts_by_relations):
        assert "TakeOrderedAndProject" in plan_of(job(spark, tables))


def test_profile_is_one_aggregation_per_table(spark, data_root):
    plan = plan_of(reports.feed_quality_report(spark, os.path.join(data_root, "sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3
    assert "SortMergeJoin" not in plan


def test_null_keys_bypass_the_join(spark, data_root):
    plan = plan_of(parts.party_address_join(spark, os.path.join(data_root, "sf0.01")))
    assert "IsNull(party_id)" in plan and "Union" in plan


def test_metadata_needs_no_join(spark, data_root):
    plan = plan_of(parts.header_attach(spark, os.path.join(data_root, "sf0.01")))
    assert "Join" not in plan and "Exchange" not in plan
    assert plan_of(parts.active_accounts(spark, os.path.join(data_root, "sf0.01")).where(F.lit(True))).count(
        "EqualTo(active_ind,1)") == 1


def test_heavy_keys_match_counts(spark, data_root, monkeypatch):
    from ledgernest.operators.nesting import heavy_keys
    from tests.oracle import duckdb_rows

    tables = os.path.join(data_root, "odd")
    parties = spark.read.parquet(f"{tables}/parties.parquet")
    _, parties_want = duckdb_rows(
        "SELECT party_id, count(*) FROM parties WHERE party_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 40", tables)
    _, accounts_want = duckdb_rows(
        "SELECT account_id, count(*) FROM parties WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 15", tables)
    assert sorted(map(tuple, heavy_keys(parties, "party_id", 40).collect())) == sorted(parties_want)
    assert sorted(map(tuple, heavy_keys(parties, "account_id", 15).collect())) == sorted(accounts_want)
    assert heavy_keys(parties, "party_id", 10**9) is None
    assert heavy_keys(parties, "account_id", parties.count()) is None
    # A sample of a tenth of the rows leads to the very heavy parties, with all of their rows.
    monkeypatch.setattr("ledgernest.operators.nesting.SAMPLED_PER_KEY", 30)
    heaviest = [w for w in parties_want if w[1] >= 300]
    assert heaviest and sorted(map(tuple, heavy_keys(parties, "party_id", 300).collect())) == sorted(heaviest)

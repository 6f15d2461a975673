"""Relations and accounts matched as streams, against the match over whole tables."""

from __future__ import annotations

import datetime as dt

from ledgernest.streaming import matches
from tests.oracle import assert_same_rows


def test_streamed_match_equals_whole_tables(spark, data_root):
    found = matches.relation_account_match(spark, f"{data_root}/odd")
    assert assert_same_rows(found, matches.RELATION_ACCOUNT_MATCH_SQL, f"{data_root}/odd") > 1000


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


def test_many_accounts_share_few_states(spark, scratch):
    # made-up rows: every account has one relation, and none of the even ones lands
    ids = spark.range(5000)
    landed = "timestamp '2024-01-01' AS ingested_at"
    ids.selectExpr("date '2024-01-01' AS load_date", "id AS account_id", "id AS party_id", landed).write.parquet(f"{scratch}/in/parties.parquet")
    ids.where("id % 2 = 1").selectExpr("id AS account_id", landed).write.parquet(f"{scratch}/in/accounts.parquet")
    found = matches.relation_account_match(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r.status, r.odd): r["count"] for r in found.groupBy("status", (found.account_id % 2).alias("odd")).count().collect()} == {("matched", 1): 2500, ("missing", 0): 2500}
    assert spark.read.format("statestore").load(f"{scratch}/out/checkpoint").count() <= matches.GROUPS

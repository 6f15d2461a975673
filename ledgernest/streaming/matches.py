"""Arriving relations matched with arriving accounts, as two streams.

A relation waits for its account until both streams have moved past its landing
time plus the wait; then it is reported as missing.  Accounts are remembered for
good, as a relation may name one that landed long before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgernest.storage import fresh_dir
from ledgernest.streaming.sources import table_stream

# Times are microseconds since 1970, so no session time zone matters.  Party ids travel as text, as pandas
# turns whole numbers beside nulls into rounded ones.
MATCHED = "load_date date, account_id bigint, party string, landed bigint, account_landed bigint"
# Of a group of accounts: their ids and when each landed first, and the relations that wait for one of them.
STATE = "ids array<bigint>, firsts array<bigint>, dates array<date>, accounts array<bigint>, parties array<string>, landed array<bigint>"
# Accounts share their state in so many groups, as one call for each account takes most of the time.
# A checkpoint holds on to the number.
GROUPS = 1024
DAY = 86_400_000_000
WAITING = ["load_date", "account_id", "party", "landed"]


def _matcher(wait: int):
    def match(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, firsts, *held = state.get if state.exists else [[]] * 6
        first = pd.Series(firsts, index=pd.Index(ids, dtype="int64"), dtype="int64")
        waiting = pd.DataFrame(dict(zip(WAITING, held, strict=True))).astype({"account_id": "int64", "landed": "int64"})
        if not state.hasTimedOut:
            new = pd.concat(parts)
            accounts = new[new["is_account"]]
            first = pd.concat([first, accounts.set_index("account_id")["landed"]]).groupby(level=0).min()
            waiting = pd.concat([waiting, new.loc[~new["is_account"], WAITING]], ignore_index=True)
        closed = state.getCurrentWatermarkMs() * 1000
        latest = waiting["landed"] + wait
        landed = pd.Series(first.astype("Int64").reindex(waiting["account_id"]).array, index=waiting.index)
        over = landed.notna() | (latest < closed)
        in_time = (landed <= latest).fillna(False)
        found = waiting[over].assign(account_landed=landed.where(in_time)[over])
        left = waiting[~over]
        columns = [[None if pd.isna(v) else v for v in left[name].tolist()] for name in WAITING]
        if len(first) or len(left):
            state.update((first.index.tolist(), first.tolist(), *columns))
        else:
            state.remove()
        if len(left):
            state.setTimeoutTimestamp(max(int(latest[~over].min()), closed) // 1000 + 1)
        if len(found):
            yield found

    return match


def start_account_match(relations: DataFrame, accounts: DataFrame, output_dir: str, checkpoint_dir: str, wait_days: int = 7, disorder: str = "1 hour", available_now: bool = True):
    """Start writing each relation to ``output_dir`` as soon as its account is known or its wait is over.

    Both streams come in the order of ``ingested_at``, give or take ``disorder``.
    A relation that comes later still counts, an account does not.
    A relation without an account id or a landing time is missing at once.
    """
    # Spark drops rows whose event time is late, so relations go on with a time that never is.
    never_late = F.lit("2200-01-01").cast("timestamp").alias("ingested_at")
    landed, party = F.unix_micros("ingested_at"), F.col("party_id").cast("string").alias("party")
    own = relations.withWatermark("ingested_at", disorder).select(never_late, F.lit(False).alias("is_account"), "load_date", "account_id", party, landed.alias("landed"))
    known = accounts.withWatermark("ingested_at", disorder).select(
        "ingested_at", F.lit(True).alias("is_account"), F.lit(None).cast("date").alias("load_date"), "account_id", F.lit(None).cast("string").alias("party"), landed.alias("landed")
    )
    arrived = known.unionByName(own).where("account_id IS NOT NULL AND landed IS NOT NULL")
    matched = arrived.withColumn("account_group", F.pmod(F.xxhash64("account_id"), F.lit(GROUPS))).groupBy("account_group").applyInPandasWithState(
        _matcher(wait_days * DAY), MATCHED, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    nameless = relations.where("account_id IS NULL OR ingested_at IS NULL").select("load_date", "account_id", party, landed.alias("landed"), F.lit(None).cast("bigint").alias("account_landed"))
    writer = matched.unionByName(nameless).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start(output_dir)


def account_matches(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Every relation that has arrived: the reported ones, and as missing those that still wait."""
    reported = spark.read.schema(MATCHED).parquet(output_dir)
    state = spark.read.format("statestore").load(checkpoint_dir).select("value.groupState.*")
    waiting = state.select(F.explode(F.arrays_zip("dates", "accounts", "parties", "landed")).alias("r")).select(
        F.col("r.dates").alias("load_date"), F.col("r.accounts").alias("account_id"), F.col("r.parties").alias("party"), F.col("r.landed").alias("landed"), F.lit(None).cast("bigint").alias("account_landed")
    )
    return reported.unionByName(waiting).select(
        "load_date", "account_id", F.col("party").cast("bigint").alias("party_id"), F.timestamp_micros("landed").alias("ingested_at"), F.timestamp_micros("account_landed").alias("account_ingested_at"),
        F.when(F.col("account_landed").isNull(), "missing").otherwise("matched").alias("status"),
    )


def relation_account_match(spark: SparkSession, tables_dir: str, output_dir: str | None = None, wait_days: int = 7, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream relations and accounts, and report each relation with its account or as missing one."""
    out = output_dir or fresh_dir(spark, "relation_account_match")
    streams = [table_stream(spark, tables_dir, feed, max_files_per_trigger) for feed in ("parties", "accounts")]
    start_account_match(*streams, f"{out}/relations", f"{out}/checkpoint", wait_days).awaitTermination()
    return account_matches(spark, f"{out}/relations", f"{out}/checkpoint")


RELATION_ACCOUNT_MATCH_SQL = """
SELECT p.load_date, p.account_id, p.party_id, p.ingested_at,
       CASE WHEN a.first <= p.ingested_at + INTERVAL 7 DAY THEN a.first END AS account_ingested_at,
       CASE WHEN a.first <= p.ingested_at + INTERVAL 7 DAY THEN 'matched' ELSE 'missing' END AS status
FROM parties p
LEFT JOIN (SELECT account_id, min(ingested_at) AS first FROM accounts GROUP BY account_id) a USING (account_id)
"""

"""Change-only publishing: daily account events emitted only when their content changed.

Every load re-delivers most accounts unchanged.  This job builds each load
date's events as the daily job does, fingerprints each account's payloads per
date, and keeps an account's events of a date only when that fingerprint
differs from the account's previous date with events (``changed``) or there is
no previous date (``new``).  The header (random id, run time) is left out of
the comparison.

The fingerprint of (account, date) is the row count and two sums of 31-bit
hashes of the payload texts: order-independent and combined map-side, so an
account with very many rows on one date never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.operators.envelope import encode_messages
from ledgernest.plans.events import CONTRACT_INPUTS, DAILY_SCHEMA, contract_events, emit_messages, nested_relations
from ledgernest.profiles import TYPED
from ledgernest.sources.feeds import conform_feed, read_feeds
from ledgernest.storage import fresh_dir

# The header is the event's first field and holds no nested object.
_HEADER = r'\A\{"eventHeader":\{[^{}]*\},'


def changed_dates(messages: DataFrame) -> DataFrame:
    """From daily messages (load_date, key, value): (load_date, account_id, change) where an account's events are new or changed."""
    body = F.regexp_replace("value", _HEADER, "")
    hashed = messages.where(F.col("key").isNotNull()).select(
        "load_date", F.col("key").alias("account_id"),
        F.pmod(F.xxhash64(body), F.lit(1 << 31)).alias("h1"),
        F.pmod(F.hash(body), F.lit(1 << 31)).cast("bigint").alias("h2"),
    )
    # Decimal sums cannot overflow, however many rows one account has on a date.
    wide = "decimal(38,0)"
    prints = hashed.groupBy("account_id", "load_date").agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("h1").cast(wide)).alias("s1"),
            F.sum(F.col("h2").cast(wide)).alias("s2"),
        ).alias("fp")
    )
    # One row per account and date: the window spans an account's dates only.
    previous = F.lag("fp").over(Window.partitionBy("account_id").orderBy("load_date"))
    return prints.select(
        "load_date", "account_id",
        F.when(previous.isNull(), F.lit("new")).when(previous != F.col("fp"), F.lit("changed")).alias("change"),
    ).where(F.col("change").isNotNull())


def changed_messages(accounts: DataFrame, parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Daily messages of active accounts, only the new or changed ones, with ``change``.

    The changed dates are found first and select account rows, so the long
    texts of events are built where they are needed and never shuffled.
    """
    keys = ("load_date", "account_id")
    nested = nested_relations(parties, addresses, by_load_date=True)
    active = conform_feed(accounts.where(F.col("active_ind") == 1), "accounts", TYPED.feed_profile)
    active = active.select("account_id", "load_date", *CONTRACT_INPUTS)
    keyed = active.where("load_date IS NOT NULL AND account_id IS NOT NULL")

    def messages(rows: DataFrame, *keep: str) -> DataFrame:
        return encode_messages(contract_events(rows, nested, keys, keep), keep=keep)

    # Both uses of these rows are alike, so Spark shuffles them once.
    changed = keyed.join(changed_dates(messages(keyed, "load_date")), list(keys))
    # Events without a key cannot be compared with anything; they are always new.
    unkeyed = active.where(F.col("account_id").isNull()).withColumn("change", F.lit("new"))
    return messages(changed, "load_date", "change").unionByName(messages(unkeyed, "load_date", "change"))


def changed_account_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events of active accounts, per load date, only where new or changed since the account's previous load."""
    messages = changed_messages(*read_feeds(spark, tables_dir))
    # Written once, as every evaluation would give the events other ids.
    written = emit_messages(spark, messages, fresh_dir(spark, "changed_account_events"), f"{DAILY_SCHEMA}, change string")
    return written.select("load_date", "key", "change", "value")

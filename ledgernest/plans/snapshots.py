"""Events for consumers that start late or keep up night by night, and the comparison of two runs.

A snapshot holds one event per account that is active now, with its current
relations and their parties' current addresses.  The nightly run publishes what
changed between the last published snapshot and the one after the new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.operators.envelope import without_run_values
from ledgernest.operators.nesting import rows_with_keys
from ledgernest.operators.state import latest_rows
from ledgernest.plans.events import build_messages, emit_messages
from ledgernest.plans.history import ACCOUNT_ORDER, RELATION_ORDER, current_addresses
from ledgernest.plans.landing import read_landing
from ledgernest.sinks.messages import MESSAGE_SCHEMA, read_json_lines, write_json_lines
from ledgernest.sources.feeds import FEEDS, read_feeds
from ledgernest.sources.landing import LandingStore
from ledgernest.storage import fresh_dir


def snapshot_messages(accounts: DataFrame, parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """(key, value): one event per account whose latest row is active, from the latest rows of all feeds."""
    active = latest_rows(accounts, ["account_id"], ACCOUNT_ORDER).where("active_ind = 1")
    relations = latest_rows(parties, ["account_id", "party_id"], RELATION_ORDER)
    return build_messages(active, relations, current_addresses(addresses))


def account_snapshot_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The starting state for a new consumer of account events, written as JSON Lines."""
    messages = snapshot_messages(*read_feeds(spark, tables_dir))
    return emit_messages(spark, messages, output_dir or fresh_dir(spark, "account_snapshot_events"), MESSAGE_SCHEMA)


def _digest() -> Column:
    """What tells messages apart, whatever their event id and time."""
    return F.unhex(F.sha2(without_run_values(F.col("value")), 256))


def replay_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per key of two runs' messages: how many each run has, and how many pairs of them are equal.

    Event id and event time are ignored.  Messages are counted by digest before
    they meet, so a key with very many messages is never gathered in one task.
    """
    digest = _digest().alias("digest")
    runs = first.select("key", digest, F.lit(1).alias("first"), F.lit(0).alias("second")).unionByName(
        second.select("key", digest, F.lit(0).alias("first"), F.lit(1).alias("second"))
    )
    counted = runs.groupBy("key", "digest").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    return counted.groupBy("key").agg(
        F.sum("first").alias("first_events"),
        F.sum("second").alias("second_events"),
        F.sum(F.least("first", "second")).alias("equal_events"),
    )


def event_replay_diff(spark: SparkSession, tables_dir: str, landed_before: str = "2024-02-01T00:00:00Z") -> DataFrame:
    """What the event job's rerun changes per account: the run over rows landed before an instant against one over all rows."""
    feeds = read_feeds(spark, tables_dir)
    earlier = [feed.where(F.col("ingested_at") < F.lit(landed_before).cast("timestamp")) for feed in feeds]
    first, second = (
        emit_messages(spark, build_messages(*run), fresh_dir(spark, "event_replay"), MESSAGE_SCHEMA) for run in (earlier, feeds)
    )
    return replay_difference(first, second)


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(key, value) that turn one snapshot into the next: new and changed messages, and a null value for keys that are gone.

    A snapshot has one message for each key, and none without a key.  Digests
    tell which messages differ, so only the texts of these are moved.
    """
    both = after.select("key", _digest().alias("new")).join(before.select("key", _digest().alias("old")), "key", "full")
    gone = both.where("new IS NULL").select("key", F.lit(None).cast("string").alias("value"))
    other = both.where("new IS NOT NULL AND (old IS NULL OR new != old)")
    return rows_with_keys(after, other, "key").select("key", "value").unionByName(gone)


def _published_runs(spark: SparkSession, folder: str) -> int:
    try:
        return spark.read.schema("run int").json(f"{folder}/published").count()
    except Exception as error:  # nothing is published before the first night
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return 0
        raise


def nightly_landing_events(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Load the landed files and write the messages that bring consumers up to date, as JSON Lines.

    ``store_dir`` keeps what nights share: the loaded rows, the quarantine and
    the published snapshots.  A run counts as published only after its messages
    are written to ``run=<n>`` of ``output_dir``; one that stopped earlier is
    done again in the same folders, against the same earlier snapshot.  A night
    without new files gives no messages.
    """
    root = store_dir or fresh_dir(spark, "nightly_store")
    target = output_dir or f"{root}/messages"
    feeds = read_feeds(spark, tables_dir)
    run = _published_runs(spark, root)
    if run == 0:
        write_json_lines(snapshot_messages(*feeds), f"{root}/snapshots/run=0")
    before = read_json_lines(spark, f"{root}/snapshots/run={run}")
    store = LandingStore(spark, f"{root}/landing")
    store.ingest(read_landing(spark, tables_dir))
    loaded = [feed.unionByName(store.table(name).select(*feed.columns)) for name, feed in zip(FEEDS, feeds, strict=True)]
    after = emit_messages(spark, snapshot_messages(*loaded), f"{root}/snapshots/run={run + 1}", MESSAGE_SCHEMA)
    changes = emit_messages(spark, snapshot_changes(before, after), f"{target}/run={run + 1}", MESSAGE_SCHEMA)
    spark.createDataFrame([(run + 1,)], "run int").coalesce(1).write.mode("append").json(f"{root}/published")
    return changes

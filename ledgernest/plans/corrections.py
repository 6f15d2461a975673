"""Corrections of load dates that were published before all of their rows had landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.operators.envelope import without_run_values
from ledgernest.operators.nesting import rows_with_keys
from ledgernest.plans.events import DAILY_SCHEMA, daily_messages, emit_messages
from ledgernest.sinks.messages import read_json_lines, write_json_lines
from ledgernest.sources.feeds import read_feeds
from ledgernest.storage import fresh_dir


def _named(messages: DataFrame) -> DataFrame:
    """The messages with a name that equal ones share, whatever their event id and time."""
    content = F.concat_ws("\n", F.col("load_date").cast("string"), F.coalesce(F.col("key").cast("string"), F.lit("")), without_run_values(F.col("value")))
    return messages.select("load_date", "key", "value", F.unhex(F.sha2(content, 256)).alias("name"))


def unpublished(messages: DataFrame, published: DataFrame) -> DataFrame:
    """The messages (load_date, key, value) that no published one cancels; each cancels one equal message."""
    named = _named(messages)
    counts = _named(published).groupBy("name").agg(F.count(F.lit(1)).alias("known"))
    own = named.groupBy("name").agg(F.count(F.lit(1)).alias("own"))
    # Names alone tell which messages are left, so only the texts of these few are moved.
    left = own.join(counts, "name", "left").where("known IS NULL OR own > known").select(F.xxhash64("name").alias("mark"))
    both = rows_with_keys(named.withColumn("mark", F.xxhash64("name")), left, "mark").join(counts, "name", "left")
    number = F.row_number().over(Window.partitionBy("name").orderBy("value"))
    repeated = both.where("known IS NOT NULL").withColumn("number", number).where("number > known")
    return both.where("known IS NULL").select("load_date", "key", "value").unionByName(repeated.select("load_date", "key", "value"))


def _dates(feed: DataFrame) -> list:
    return sorted(r.load_date for r in feed.select("load_date").distinct().collect())  # one row per calendar day


def late_event_corrections(spark: SparkSession, tables_dir: str, output_dir: str | None = None, days_open: int = 2) -> DataFrame:
    """Publish the daily events that are new or different because rows landed late: (load_date, key, value).

    Without earlier messages in ``output_dir``, its folder ``run=0`` first gets
    what the daily runs could see: the rows landed before midnight UTC
    ``days_open`` days after their load date.  Each later run compares the events
    of all rows with everything published so far, and writes what is missing to
    a folder ``run=<n>`` of its own, by load date.  Earlier folders stay as they
    are, and a run without newly landed rows adds no message.
    """
    root = output_dir or fresh_dir(spark, "late_event_corrections")
    feeds = read_feeds(spark, tables_dir)
    dates, schema = _dates(feeds[0]), f"{DAILY_SCHEMA}, run int"
    try:
        runs = [r.run for r in spark.read.schema("run int").json(f"{root}/finished").collect()]
    except Exception as error:  # nothing is published yet
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        closes = F.unix_date(F.col("load_date")) + days_open
        in_time = [feed.where(F.unix_micros("ingested_at") < closes.cast("bigint") * 86_400_000_000) for feed in feeds]
        write_json_lines(daily_messages(*in_time, dates), f"{root}/messages/run=0", partition_by=("load_date",))
        runs = [0]
        _finish(spark, root, 0)
    published = read_json_lines(spark, f"{root}/messages", schema).where(F.col("run").isin(runs))
    # Written once, as every evaluation would give the events other ids.
    events = emit_messages(spark, daily_messages(*feeds, dates), fresh_dir(spark, "daily_messages"), DAILY_SCHEMA)
    run = max(runs) + 1
    write_json_lines(unpublished(events, published), f"{root}/messages/run={run}", partition_by=("load_date",))
    _finish(spark, root, run)
    return read_json_lines(spark, f"{root}/messages/run={run}", DAILY_SCHEMA).select("load_date", "key", "value")


def _finish(spark: SparkSession, root: str, run: int) -> None:
    spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").json(f"{root}/finished")

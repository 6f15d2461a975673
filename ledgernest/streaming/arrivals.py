"""Arriving account rows counted per daily arrival window and load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.storage import fresh_dir
from ledgernest.streaming.sources import table_stream


def start_arrival_counts(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start counting rows per (one-day window of ``ingested_at``, load date, account), micro-batch by micro-batch.

    Each micro-batch writes its own counts to ``counts/batch=<id>``, which a
    replay after a restart overwrites.  Nothing is ever too late: there is no
    watermark and no state, and :func:`arrival_counts` adds the batches up.
    ``output_dir`` belongs to this checkpoint: a new checkpoint needs a new
    output folder, since batch numbers restart with it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("ingested_at", "1 day").alias("window"), "load_date", "account_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        counts.select(F.col("window.start").alias("window_start"), "load_date", "account_id", "n").write.mode(
            "overwrite"
        ).parquet(f"{output_dir}/counts/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_closed_windows(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    available_now: bool = True,
):
    """Start writing each (window, load date) once, when the watermark closes its window.

    Two chained event-time aggregations in append mode: per-account counts
    first (state spread by account), then rows and distinct accounts per
    window and load date.  The file sink writes ``closed/`` exactly once per
    window across restarts.  On a finite stream the latest windows stay open;
    :func:`arrival_counts` reports them, and rows that came after their window closed.
    """
    per_account = (
        stream.withWatermark("ingested_at", lateness)
        .groupBy(F.window("ingested_at", "1 day").alias("window"), "load_date", "account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    closed = per_account.groupBy("window", "load_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("account_id").alias("distinct_accounts")
    )
    writer = (
        closed.select(F.col("window.start").alias("window_start"), "load_date", "rows", "distinct_accounts")
        .writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(f"{output_dir}/closed")


def closed_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The windows written so far by :func:`start_closed_windows`."""
    return spark.read.schema(
        "window_start timestamp, load_date date, rows bigint, distinct_accounts bigint"
    ).parquet(f"{output_dir}/closed")


def arrival_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows and exact distinct accounts per arrival window and load date, over all batches written so far."""
    counts = spark.read.schema(
        "window_start timestamp, load_date date, account_id bigint, n bigint"
    ).parquet(f"{output_dir}/counts")
    per_account = counts.groupBy("window_start", "load_date", "account_id").agg(F.sum("n").alias("n"))
    return per_account.groupBy("window_start", "load_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("account_id").alias("distinct_accounts")
    )


def load_arrival_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the accounts table and count arriving rows per daily window and load date.

    Two queries read the stream: one writes each window once its watermark
    closes it (``closed/``), the other counts every row of every batch; the
    complete result is read from these counts, open windows and late rows included.
    """
    out = output_dir or fresh_dir(spark, "load_arrival_counts")
    checkpoints = checkpoint_dir or f"{out}/_checkpoint"
    stream = table_stream(spark, tables_dir, "accounts", max_files_per_trigger)
    running = [
        start_arrival_counts(stream, out, f"{checkpoints}/counts"),
        start_closed_windows(stream, out, f"{checkpoints}/closed"),
    ]
    for query in running:
        query.awaitTermination()
    return arrival_counts(spark, out)


LOAD_ARRIVAL_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(ingested_at) / 86400) * 86400) AS window_start, load_date,
       count(*) AS rows, count(DISTINCT account_id) AS distinct_accounts
FROM accounts GROUP BY 1, 2
"""

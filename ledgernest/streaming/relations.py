"""Relation rows streamed and split by whether they landed before their load's window closed.

A load's window stays open for ``lateness_days`` full days after its load date.
Whether a row is late depends on its own landing time alone, so files and
micro-batches can come in any size and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.storage import fresh_dir
from ledgernest.streaming.sources import table_stream


def start_late_relation_split(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, lateness_days: int = 2, available_now: bool = True
):
    """Start writing arriving relation rows to ``late=false`` and, diverted, to ``late=true`` of ``output_dir``.

    Spark's file sink writes every row exactly once across restarts.
    """
    closes = F.date_add("load_date", lateness_days + 1)
    landed = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    late = F.coalesce(landed >= closes, F.lit(False))
    writer = (
        stream.withColumn("late", late).writeStream.format("parquet").partitionBy("late")
        .outputMode("append").option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_dir)


def late_relation_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per load date: relation rows kept on time and rows diverted as late."""
    rows = spark.read.schema("load_date date, late boolean").parquet(output_dir)
    return rows.groupBy("load_date").agg(
        F.count_if(~F.col("late")).alias("on_time_rows"), F.count_if(F.col("late")).alias("late_rows")
    )


def late_relation_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    lateness_days: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the relations table, divert rows that landed after their load's window closed, count both."""
    out = output_dir or fresh_dir(spark, "late_relation_stream")
    stream = table_stream(spark, tables_dir, "parties", max_files_per_trigger)
    start_late_relation_split(stream, f"{out}/relations", f"{out}/checkpoint", lateness_days).awaitTermination()
    return late_relation_counts(spark, f"{out}/relations")

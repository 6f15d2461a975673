"""Landed files ingested continuously as their lines arrive."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from ledgernest.sources.landing import LandingStore
from ledgernest.storage import fresh_dir
from ledgernest.streaming.sources import table_stream


def start_landing_ingest(landing_stream: DataFrame, store: LandingStore, checkpoint_dir: str, available_now: bool = True):
    """Start ingesting each micro-batch of landed lines into ``store``.

    Batch ``n`` of this checkpoint becomes one run of the store: a replayed
    batch finds its run committed and does nothing, and a batch stopped before
    its commit is redone from scratch, so every line is loaded or quarantined
    exactly once.  Run ids carry a token of the checkpoint location, so a new
    checkpoint never mistakes its batches for another stream's; lines already
    committed by any run are skipped.
    """
    stream_token = f"{zlib.crc32(checkpoint_dir.encode('utf-8')):08x}"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, run_id=f"batch-{stream_token}-{batch_id:012d}")

    writer = landing_stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_landing_ingest(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the landing table into the typed feed tables and quarantine; returns per-file counts."""
    root = store_dir or fresh_dir(spark, "streaming_landing_store")
    store = LandingStore(spark, root)
    query = start_landing_ingest(
        table_stream(spark, tables_dir, "landing_lines", max_files_per_trigger), store, checkpoint_dir or f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return store.file_report()

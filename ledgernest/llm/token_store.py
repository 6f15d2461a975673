"""Token ids of a corpus as ORC files, in document order.

ORC stores the ids as run-length encoded integers in stripes that tasks read in
parallel.  Row indexes and Bloom filters on ``doc_id`` let a reader that wants
some documents skip the stripes and row groups without them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.llm.tokens import encoded
from ledgernest.llm.workers import prepare_workers
from ledgernest.storage import fresh_dir

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(32 << 20),
}


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Writes (doc_id, n_tokens, ids) to the new folder ``path``, ascending by doc_id within and across files.

    ``end_id`` ends every document; a null text is that id alone.  Rows without
    a doc_id come first, and rows that share one keep their own ids.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, starts in encoded(batch["text"], tokenizer, end_id):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, last - first),
                    "n_tokens": pa.array(np.diff(starts), pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32))),
                })

    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(rows, "doc_id bigint, n_tokens bigint, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of all documents, or of ``doc_ids``, whose filter reaches the ORC indexes."""
    stored = spark.read.schema("doc_id bigint, n_tokens bigint, ids array<int>").orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def stored_spans(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document; start counts the ids of all documents before it.

    Files are in document order, so a start is the sum of the earlier files'
    totals and a running sum within its own file.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            data = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "file": batch["file"],
                "n_tokens": pa.array(np.diff(ends), pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
            })

    prepare_workers(spark)
    stored = read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before")
    )
    sums = stored.select("doc_id", "file", "ids").mapInArrow(checksums, "doc_id bigint, file string, n_tokens bigint, ids_crc32 bigint")
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1))
    return sums.withColumn("within", F.coalesce(within, F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of every document and returns each one's span and checksum as read back."""
    path = fresh_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return stored_spans(spark, path)

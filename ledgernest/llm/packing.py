"""Packing documents of many lengths into training sequences of one length.

What fits together depends on lengths alone, so the plan is made on the
histogram of lengths, which has at most one entry per token of a sequence
however many documents there are.  Patterns of two or three lengths that fill a
sequence exactly get repeat counts by non-negative least squares; the counts are
rounded down, and what is left over is packed by best fit, longest first.  Spark
then hands every document its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.llm.tokens import encoded
from ledgernest.llm.workers import return_freed_memory, prepare_workers
from ledgernest.storage import fresh_dir

# Pieces of one length are numbered in groups of about this many rows.
ROWS_PER_GROUP = 10_000


def token_pieces(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's token ids, ``end_id`` at its end.

    Only documents longer than ``size`` are cut: every piece has ``size`` ids
    but for the first, which has the rest.  A null text is an empty text.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_freed_memory()
        for batch in batches:
            for first, last, ids, starts in encoded(batch["text"], tokenizer, end_id):
                counts = np.diff(starts)
                parts = -(-counts // size)
                doc = np.repeat(np.arange(last - first), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                end = starts[1:][doc] - (parts[doc] - 1 - piece) * size
                begin = np.maximum(end - size, starts[:-1][doc])
                columns = {
                    "doc_id": batch["doc_id"].slice(first, last - first).take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(begin - starts[:-1][doc], pa.int64()),
                    "length": pa.array(end - begin, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begin, end, strict=True)], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    prepare_workers(docs.sparkSession)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pieces, schema)


def exact_patterns(counts: np.ndarray, size: int, grid: int = 64) -> list[tuple[int, ...]]:
    """Patterns of two and three present lengths that add up to ``size``.

    Triples take two of their lengths from ``grid`` lengths spread evenly over the documents.
    """
    present = np.flatnonzero(counts[:size])
    patterns = {tuple(sorted((int(a), size - int(a)), reverse=True)) for a in present if counts[size - a]}
    if len(present):
        share = np.cumsum(counts[present]) / counts[present].sum()
        common = np.unique(present[np.minimum(np.searchsorted(share, (np.arange(grid) + 0.5) / grid), len(present) - 1)])
        for a in common:
            for b in common[common <= a]:
                if (c := size - int(a) - int(b)) > 0 and counts[c]:
                    patterns.add(tuple(sorted((int(a), int(b), c), reverse=True)))
    return sorted(patterns, reverse=True)


def fitted_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 40) -> list[float]:
    """Repeats x >= 0 of the patterns that minimise the squared distance between the lengths they use and ``counts``.

    Coordinate descent: each step sets one pattern's repeats to their best
    non-negative value while the others stay.
    """
    left = counts.astype(float).tolist()
    used = [list(Counter(p).items()) for p in patterns]
    norm = [sum(n * n for _, n in u) for u in used]
    repeats = [0.0] * len(patterns)
    for _ in range(sweeps):
        moved = 0.0
        for k, u in enumerate(used):
            step = max(-repeats[k], sum(n * left[length] for length, n in u) / norm[k])
            if step:
                repeats[k] += step
                moved = max(moved, abs(step))
                for length, n in u:
                    left[length] -= n * step
        if moved < 0.5:
            break
    return repeats


def best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, how many such sequences) by best fit, longest first, equal sequences together."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[length])
        placed: list[tuple[tuple[int, ...], int]] = []
        while todo:
            space = min((s for s, held in room.items() if s >= length and held), default=None)
            if space is None:
                fit = size // length
                if todo >= fit:
                    placed.append(((length,) * fit, todo // fit))
                if todo % fit:
                    placed.append(((length,) * (todo % fit), 1))
                break
            pattern, n = room[space].pop()
            more = min(space // length, todo)  # of this length in one such sequence
            take = min(n, todo // more)
            if n > take:
                room[space].append((pattern, n - take))
            placed.append((pattern + (length,) * more, take))
            todo -= take * more
        for pattern, n in placed:
            room[size - sum(pattern)].append((pattern, n))
    return [held for same in room.values() for held in same]


def sequence_plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences) that together hold ``counts`` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(left, size)
    for pattern, x in sorted(zip(patterns, fitted_repeats(patterns, left), strict=True), key=lambda p: -p[1]):
        if (n := min(int(x), *(int(left[length]) // k for length, k in Counter(pattern).items()))) > 0:
            plan.append((pattern, n))
            for length in pattern:
                left[length] -= n
    return plan + best_fit(left, size)


def _places(spark: SparkSession, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """(length, places): runs of sequences that take the pieces of a length, by the pieces' numbers."""
    taken: dict[int, int] = defaultdict(int)
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    sequence = 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            places[length].append((taken[length], taken[length] + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    schema = "length bigint, places array<struct<first:bigint,until:bigint,sequence:bigint,offset:bigint>>"
    return spark.createDataFrame(list(places.items()), schema)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Adds (sequence_id, offset) to pieces of 1 to ``size`` tokens, in as few sequences as the plan finds.

    Expects columns doc_id, piece and length; other columns stay.  Sequences are
    filled without gaps from offset 0.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    path = fresh_dir(spark, "pieces")
    pieces.write.parquet(path)  # the plan counts exactly the rows that get places
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    groups = 1 + max(counts.values(), default=0) // ROWS_PER_GROUP
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = grouped.groupBy("length", "group").count().select(
        "length", "group",
        (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("number", within).join(before, ["length", "group"]).withColumn("number", F.col("number") + F.col("before"))
    # The plan has a bounded number of runs per length, whatever the number of documents.
    placed = numbered.join(F.broadcast(_places(spark, sequence_plan(counts, size))), "length").withColumn(
        "place", F.filter("places", lambda p: (p["first"] <= F.col("number")) & (F.col("number") < p["until"]))[0]
    )
    return placed.select(
        *pieces.columns,
        (F.col("place.sequence") + F.col("number") - F.col("place.first")).alias("sequence_id"),
        F.col("place.offset").alias("offset"),
    )


def checksums(packed: DataFrame) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of packed pieces, the checksum taken from the ids they hold."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, at = ids.values.to_numpy().astype(np.uint32, copy=False), ids.offsets.to_numpy()
            columns = {name: batch[name] for name in batch.schema.names if name != "ids"}
            columns["ids_crc32"] = pa.array([zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids_crc32 bigint"
    found = packed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "sequence_id", "offset", "ids").mapInArrow(summed, schema)
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids packed into sequences of 2,048, as places and checksums of the pieces."""
    return checksums(pack(token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_ids=True)))

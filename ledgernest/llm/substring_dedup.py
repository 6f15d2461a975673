"""Finding passages that stand in earlier documents, wherever they start.

Texts are cut where a gear rolling hash of the last 16 bytes is the smallest
within some 48 places, so equal passages are cut alike however much text stands
before them, and any of 112 bytes or more have a whole chunk in common.  Chunks are
compared by their digests; neighbouring repeated chunks form a repeated run.  A
passage seldom starts and ends with a chunk, so each run is then compared byte by
byte with the earlier text, to where the common passage really starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.llm.hashing import HASHED_BYTES, word_hashes
from ledgernest.llm.tokens import slices, text_buffers
from ledgernest.llm.workers import prepare_workers
from ledgernest.storage import checkpoint_root

WINDOW = 16
# Places of which the one with the smallest hash is a cut.  A multiple of the usual lengths of a word with its space.
PLACES = 48
# How far a run is followed beyond its chunks; equal text that goes on for longer has another equal chunk.
REACH = WINDOW + 3 * PLACES
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
_NEVER = np.uint64((1 << 32) - 1)


def chunk_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks start: at every text, and at the smallest hash of any PLACES places in a row.

    Chunks have about half as many bytes on average.  Where text repeats itself
    within PLACES bytes, the same hash is smallest again and again; chunks then
    hold as many repeats as fill PLACES bytes.
    """
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    if len(data) > PLACES:
        rolling = _GEAR[data]
        for k in (1, 2, 4, 8):  # the hash of the last 1, 2, 4, 8 and then 16 bytes
            rolling[k:] = rolling[k:] + (rolling[:-k] << np.uint32(k))
        values = rolling[:-1].astype(np.uint64)  # of a cut after each byte but the last
        values[(data[1:] & 0xC0) == 0x80] = _NEVER  # a character is not cut in two
        for k in range(WINDOW - 1):  # nothing before the text has a say
            values[np.minimum(starts[:-1] + k, len(values) - 1)] = _NEVER
        least, width = values << np.uint64(32) | np.arange(len(values), dtype=np.uint64), 1
        while width < PLACES and len(least) > 1:
            step = min(width, PLACES - width, len(least) - 1)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        least = least[np.append(True, least[1:] != least[:-1])]
        least = least[least >> np.uint64(32) != _NEVER]
        cut, value = (least & _NEVER).astype(np.int64), least >> np.uint64(32)
        if len(cut):
            apart = np.diff(cut, append=cut[-1] + PLACES)
            fresh = np.append(True, (value[1:] != value[:-1]) | (apart[:-1] >= PLACES))
            begin = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            first[cut[(np.arange(len(cut)) - begin) % -(-PLACES // apart[begin]) == 0] + 1] = True
    return np.flatnonzero(first[:-1])


def chunks(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, start, length) of every chunk, in UTF-8 bytes.

    The digest is that of the chunk with the WINDOW bytes before it, as a chunk
    itself can be as short as one character.
    """
    prepare_workers(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffers(batch["text"])
            for first, last in slices(starts, HASHED_BYTES):
                own, at = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
                if not len(own):
                    continue
                begins = chunk_starts(own, at)
                ends = np.append(begins[1:], len(own))
                text = np.searchsorted(at, begins, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array(word_hashes(own, np.maximum(begins - WINDOW, at[text]), ends).view(np.int64)),
                    "doc_id": batch["doc_id"].slice(first, last - first).take(pa.array(text)),
                    "start": pa.array(begins - at[text], pa.int32()), "length": pa.array(ends - begins, pa.int32()),
                })

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("doc_id IS NOT NULL").mapInArrow(rows, "digest bigint, doc_id bigint, start int, length int")


def _alike(a: bytes, b: bytes) -> int:
    """How many bytes are the same from the start of both."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after each of a text's spans."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            data = text.encode()
            rows += [(doc_id, s["start"], s["end"], data[max(0, s["start"] - REACH) : s["start"]], data[s["end"] : s["end"] + REACH]) for s in spans]
        names = ["source_doc_id", "source_start", "source_end", "before", "after"]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _extended(data: bytes, parts: list[dict], min_bytes: int) -> list[list[int]]:
    """[start, end, source] of a text's passages: its runs with what they share around them, overlapping ones joined."""
    runs: dict[int, list[int]] = {}
    for part in parts:
        start = part["start"] - _alike(data[max(0, part["start"] - REACH) : part["start"]][::-1], part["before"][::-1])
        end = part["end"] + _alike(data[part["end"] : part["end"] + REACH], part["after"])
        while data[start] & 0xC0 == 0x80:  # a character is not cut in two
            start += 1
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        run = runs.setdefault(part["gap"], [start, end, part["source_doc_id"]])
        run[:] = min(run[0], start), max(run[1], end), min(run[2], part["source_doc_id"])
    passages: list[list[int]] = []
    for start, end, source in sorted(run for run in runs.values() if run[1] - run[0] >= min_bytes):
        if passages and start < passages[-1][1]:
            passages[-1][1:] = max(end, passages[-1][1]), min(source, passages[-1][2])
        else:
            passages.append([start, end, source])
    return passages


def repeated_passages(docs: DataFrame, min_bytes: int = 150) -> DataFrame:
    """(doc_id, start, length, source_doc_id, rest_sha256): passages of at least ``min_bytes`` that stand earlier, by doc_id and then by place.

    Offsets are UTF-8 bytes.  A passage is a run of chunks that all stand
    earlier, with the bytes on either side that also stand around them there.
    Passages of one document do not overlap.  ``source_doc_id`` is the smallest
    document that first has one of the chunks.  ``rest_sha256`` is the digest of
    the document's text without its passages, as :func:`without_passages` leaves it.
    Rows without a doc_id or text have no passages, nor have rows that share a
    doc_id, as a place in them would mean more than one text.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    shared = docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id").checkpoint()
    if not shared.isEmpty():  # without such rows no text has to be shuffled for this
        docs = docs.join(shared, "doc_id", "left_anti")
    # Dealt out once: the first places and the join take the same columns, so both read one shuffle.
    cut = chunks(docs).repartition("digest")
    firsts = cut.groupBy(F.col("digest").alias("same")).agg(F.min(F.struct("doc_id", "start", "length")).alias("first"), F.count(F.lit(1)).alias("copies"))
    later = cut.join(firsts.where("copies > 1"), F.col("digest") == F.col("same")).where("doc_id != first.doc_id OR start != first.start")
    order = Window.partitionBy("doc_id").orderBy("start")
    # Chunks that follow one another differ from the bytes covered so far by the same amount.
    gap = F.col("start") - F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The parts of a run that stand in one earlier place.
    parts = later.withColumn("gap", gap).groupBy("doc_id", "gap", F.col("first.doc_id").alias("source_doc_id"), (F.col("first.start") - F.col("start")).alias("shift")).agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end")
    )
    parts = parts.withColumns({"source_start": F.col("start") + F.col("shift"), "source_end": F.col("end") + F.col("shift")}).drop("shift").checkpoint()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    sources = parts.groupBy(F.col("source_doc_id").alias("doc_id")).agg(F.collect_set(F.struct(F.col("source_start").alias("start"), F.col("source_end").alias("end"))).alias("spans"))
    around = texts.join(sources, "doc_id").mapInArrow(_surroundings, "source_doc_id bigint, source_start int, source_end int, before binary, after binary")
    known = parts.join(around, ["source_doc_id", "source_start", "source_end"])
    by_text = known.groupBy("doc_id").agg(F.collect_list(F.struct("gap", "start", "end", "source_doc_id", "before", "after")).alias("parts"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "parts")), strict=True):
                data = text.encode()
                found = [(start, end - start, source) for start, end, source in _extended(data, own, min_bytes)]
                if found:
                    rest = hashlib.sha256(_rest(data, found)).hexdigest()
                    rows += [(doc_id, *passage, rest) for passage in found]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
                names = ["doc_id", "start", "length", "source_doc_id", "rest_sha256"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return texts.join(by_text, "doc_id").mapInArrow(passages, "doc_id bigint, start int, length int, source_doc_id bigint, rest_sha256 string")


def _rest(data: bytes, passages: list[tuple]) -> bytes:
    """The text without its passages, (start, length, ...) each."""
    at, kept = 0, []
    for start, length, *_ in sorted(passages):
        kept.append(data[at:start])
        at = start + length
    return b"".join([*kept, data[at:]])


def _cut_out(text: pd.Series, spans: pd.Series) -> pd.Series:
    def rest(text: str, spans: list[dict]) -> str:
        return _rest(text.encode(), [(span["start"], span["length"]) for span in spans]).decode()

    return pd.Series([t if s is None else rest(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages of :func:`repeated_passages` deleted from ``text``; doc_id must be unique."""
    prepare_workers(docs.sparkSession)
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("__spans"))
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("text", F.pandas_udf(_cut_out, "string")(F.col("text"), F.col("__spans"))).select(*docs.columns)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that an earlier document, or an earlier place, already has, and what is left of its document."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Finding benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity to it, so
MinHash is applied to size partitions: items are grouped by their number of
word shingles, and each group is compared with windows of the documents that
are little longer than its items.  An item then holds a large part of some
window, and one of 64 equal minima finds it.  Items with too few distinct
shingles for that are compared with windows of one shingle, which finds all of
them.  Every document found is verified by the exact share of the item's
shingles that it contains.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm.hashing import HASHED_BYTES, word_hashes
from ledgernest.llm.tokens import slices
from ledgernest.llm.words import lowered, shingle_hashes, word_spans
from ledgernest.llm.workers import return_freed_memory, prepare_workers

PERMUTATIONS = 64
BLOCK = 16  # shingles whose minima are taken together; windows are 2, 4, 8, ... blocks
# An item must fill this share of a window; 64 minima then miss fewer than one in a million.
LEAST_FILLED = 0.2
# Items are searched for in passes of at most about this many items and characters, which bounds what is broadcast.
ITEMS_PER_PASS = 20_000
CHARS_PER_PASS = 20_000_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """The distinct word shingles of a lower-cased text; all of its words if it has fewer than ``size``."""
    words = _WORD.findall(text)
    return set(zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else {tuple(words)} - {()}


def _near(values: np.ndarray) -> np.ndarray:
    """A table of the low 16 bits that occur in ``values``."""
    near = np.zeros(1 << 16, bool)
    near[values & values.dtype.type(0xFFFF)] = True
    return near


class ItemIndex:
    """Minima of items, by size partition and permutation, with the items' shingles for verification.

    ``single`` is the partition with windows of one shingle, by the number of
    words in a shingle: items with fewer than ``size`` words have shorter ones.
    """

    def __init__(self, items: list[tuple[int, str]], size: int, least: float):
        self.size, self.ids, self.shingles, self.sizes = size, [], [], []
        self.single: dict[int, dict[int, list[int]]] = {}
        data, starts = lowered(pa.array([text for _, text in items], pa.large_string()))
        first, last, texts = word_spans(data, starts)
        words = word_hashes(data, first, last)
        hashes, runs = shingle_hashes(words, texts, size)
        self.minima: dict[int, list[dict[int, list[int]]]] = {}
        for k, (item_id, _) in enumerate(items):
            own = hashes[runs[k] : runs[k + 1]]
            if not len(own):
                continue
            doublings = max(1, (-(-(len(own) - 1) // BLOCK)).bit_length())  # so that an item lies within one window
            while BLOCK * ((1 << doublings) - 1) + 1 < len(own):
                doublings += 1
            own_size = min(size, int(texts[k + 1] - texts[k]))
            if own_size < size:
                own, _ = shingle_hashes(words[texts[k] : texts[k + 1]], np.array([0, own_size]), own_size)
            distinct = np.unique(own)
            wanted = max(1, math.ceil(least * len(distinct) - 1e-9))
            if own_size < size or wanted < LEAST_FILLED * (BLOCK << doublings):
                # A document with ``wanted`` of the shingles has at least one of these.
                table = self.single.setdefault(own_size, defaultdict(list))
                for value in distinct[: len(distinct) - wanted + 1].tolist():
                    table[value].append(len(self.ids))
            else:
                tables = self.minima.setdefault(doublings, [defaultdict(list) for _ in range(PERMUTATIONS)])
                for p, low in enumerate(_minima(own)):
                    tables[p][low].append(len(self.ids))
            self.ids.append(item_id)
            self.sizes.append(own_size)
            self.shingles.append(_shingles(data[starts[k] : starts[k + 1]].tobytes(), own_size))

    def lookups(self) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
        """Per partition and permutation: a table of the minima's low 16 bits, and the sorted minima."""
        found = {}
        for doublings, tables in self.minima.items():
            found[doublings] = []
            for table in tables:
                values = np.sort(np.fromiter(table, np.uint32, len(table)))
                found[doublings].append((_near(values), values))
        return found

    def single_lookups(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per number of words in a shingle: a table of the hashes' low 16 bits, and the sorted hashes."""
        values = {size: np.sort(np.fromiter(table, np.uint64, len(table))) for size, table in self.single.items()}
        return {size: (_near(own), own) for size, own in values.items()}


def _permuted(hashes: np.ndarray, p: int) -> np.ndarray:
    return hashes * _FACTORS[p] + _SHIFTS[p]


def _minima(hashes: np.ndarray) -> list[int]:
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return [int(_permuted(short, p).min()) for p in range(PERMUTATIONS)]


def _candidates(hashes: np.ndarray, runs: np.ndarray, index: ItemIndex, lookups: dict) -> set[tuple[int, int]]:
    """(text, item) pairs with an equal minimum in some window."""
    counts = np.diff(runs)
    blocks = -(-counts // BLOCK)
    text = np.repeat(np.arange(len(counts)), blocks)
    if not len(text):
        return set()
    before = np.cumsum(blocks) - blocks
    begins = np.repeat(runs[:-1], blocks) + BLOCK * (np.arange(len(text)) - np.repeat(before, blocks))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    most = max(index.minima, default=0)
    same = [np.flatnonzero(text[: -(1 << d)] == text[1 << d :]) if len(text) > 1 << d else np.zeros(0, np.int64) for d in range(most)]
    found = set()
    for p in range(PERMUTATIONS):
        low = np.minimum.reduceat(_permuted(short, p), begins)
        for d in range(most):  # windows of twice as many blocks
            wider = low.copy()
            wider[same[d]] = np.minimum(low[same[d]], low[same[d] + (1 << d)])
            low = wider
            if d + 1 in lookups:
                near, values = lookups[d + 1][p]
                hit = np.flatnonzero(near[low & np.uint32(0xFFFF)])
                for k in hit[np.isin(low[hit], values)]:
                    found.update((int(text[k]), item) for item in index.minima[d + 1][p][int(low[k])])
    return found


def _single_candidates(words: np.ndarray, texts: np.ndarray, index: ItemIndex, lookups: dict) -> set[tuple[int, int]]:
    """(text, item) pairs with an equal shingle, for items compared with windows of one shingle."""
    found = set()
    for size, (near, values) in lookups.items():
        hashes, runs = shingle_hashes(words, texts, size)
        hit = np.flatnonzero(near[hashes & np.uint64(0xFFFF)])
        hit = hit[np.isin(hashes[hit], values)]
        for text, value in zip((np.searchsorted(runs, hit, "right") - 1).tolist(), hashes[hit].tolist(), strict=True):
            found.update((text, item) for item in index.single[size][value])
    return found


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment): the items of which a document holds at least the share ``least`` of shingles.

    Shingles are runs of ``size`` lower-cased words of letters and digits; an
    item with fewer words has one shingle, all of its words, and is contained
    wherever they stand in a row.  Texts that are null or have no word match
    nothing.  Repeated items each match.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-rows // ITEMS_PER_PASS), -(-chars // CHARS_PER_PASS))
    schema = "doc_id bigint, item_id bigint, containment double"
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in own], size, least))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            return_freed_memory()
            held, lookups, single = index.value, index.value.lookups(), index.value.single_lookups()
            for batch in batches:
                data, starts = lowered(batch["text"])
                for first, last in slices(starts, HASHED_BYTES):
                    own, at = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
                    begins, ends, texts = word_spans(own, at)
                    words = word_hashes(own, begins, ends)
                    hashes, runs = shingle_hashes(words, texts, held.size)
                    by_text = defaultdict(list)
                    for text, item in sorted(_candidates(hashes, runs, held, lookups) | _single_candidates(words, texts, held, single)):
                        by_text[text, held.sizes[item]].append(item)
                    matches = []
                    for (text, words_each), candidates in by_text.items():
                        shingles = _shingles(own[at[text] : at[text + 1]].tobytes(), words_each)
                        for item in candidates:
                            share = len(held.shingles[item] & shingles) / len(held.shingles[item])
                            if share >= least:
                                matches.append((batch["doc_id"][first + text].as_py(), held.ids[item], share))
                    if matches:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*matches, strict=True)], schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())]))

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains, with the share of their five-word shingles."""
    return contained_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

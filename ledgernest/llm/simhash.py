"""Near-duplicate documents by SimHash fingerprints and a join over binary tries.

Fingerprints form a binary trie.  To find all pairs within a few differing bits,
pairs of trie nodes are walked down together, bit by bit, adding up the bits
that differ and dropping a pair once it has too many.  The upper part of the
walk is a Spark join: every fingerprint goes to the pairs of upper nodes that it
belongs to.  Tasks walk the rest, one pair of nodes at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm.workers import return_freed_memory, prepare_workers
from ledgernest.operators.linkage import connected_components
from ledgernest.storage import checkpoint_root

# Fingerprints below one upper node, about; more fingerprints make more upper nodes.
FINGERPRINTS_PER_NODE = 1 << 18
# Node pairs walked at a time in a task.
PAIRS_AT_A_TIME = 1 << 20

_HASH = functools.partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, size: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are cut at ASCII white space and A-Z are lower-cased.  A text with
    fewer than ``size`` words has one shingle, all of its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(_HASH, runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""
    prepare_workers(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_freed_memory()
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), size) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id bigint, fingerprint bigint")


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the links a-b: linked entries get the smallest label of all that they reach."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        apart = labels[a] != labels[b]
        if not apart.any():
            break
        a, b, low = a[apart], b[apart], low[apart]
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped
    return labels


def close_groups(left: np.ndarray, right: np.ndarray, bits: int, most: int) -> np.ndarray:
    """Labels of left's and then right's entries after linking all pairs between them that differ in ``most`` bits or fewer.

    ``left`` and ``right`` are sorted distinct fingerprints whose ``bits`` lower
    bits are yet to be walked; the upper ones are equal within each.  The same
    object twice links pairs within it.
    """
    within = left is right
    shift = 0 if within else len(left)
    labels = np.arange(len(left) + (0 if within else len(right)))
    if not len(left) or not len(right):
        return labels
    ones = {}

    def ones_before(side: int, values: np.ndarray, bit: int) -> np.ndarray:
        if (side, bit) not in ones:
            ones[side, bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        return ones[side, bit]

    spent = int(np.bitwise_count((left[0] ^ right[0]) >> np.uint64(bits))) if bits < 64 else 0
    todo = [(bits, *(np.array([x]) for x in (0, len(left), 0, len(right), spent)))]
    while todo:
        bit, a, a_end, b, b_end, differ = todo.pop()
        if len(a) > PAIRS_AT_A_TIME:
            half = len(a) // 2
            todo += [(bit, *(x[:half] for x in (a, a_end, b, b_end, differ))), (bit, *(x[half:] for x in (a, a_end, b, b_end, differ)))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            close = np.bitwise_count(left[i] ^ right[j]) <= most
            labels = _joined(labels, i[close], j[close] + shift)
            a, a_end, b, b_end, differ = (x[~single] for x in (a, a_end, b, b_end, differ))
        if not len(a) or not bit:
            continue
        bit -= 1
        in_a, in_b = ones_before(0, left, bit), ones_before(0 if within else 1, right, bit)
        a_ones, b_ones = a_end - (in_a[a_end] - in_a[a]), b_end - (in_b[b_end] - in_b[b])  # where the bit turns to 1
        children = []
        for p, q in ((0, 0), (0, 1), (1, 0), (1, 1)):
            child = [a_ones if p else a, a_end if p else a_ones, b_ones if q else b, b_end if q else b_ones, differ + (p != q)]
            keep = (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= most)
            if within and (p, q) == (1, 0):
                keep &= a != b  # a node paired with itself has this pair already
            children.append([x[keep] for x in child])
        todo.append((bit, *(np.concatenate(x) for x in zip(*children, strict=True))))
    return labels


def close_links(distinct: DataFrame, most: int) -> DataFrame:
    """(src, dst): links between ids that connect all fingerprints which differ in ``most`` bits or fewer.

    Expects (id, fingerprint) with distinct fingerprints.  Within a pair of
    upper nodes, each fingerprint is linked to one of its group only.
    """
    prepare_workers(distinct.sparkSession)
    upper = max(6, (distinct.count() // FINGERPRINTS_PER_NODE).bit_length())
    masks = [sum(1 << k for k in bits) for n in range(most + 1) for bits in combinations(range(upper), n)]
    node = F.shiftrightunsigned("fingerprint", 64 - upper)
    other = F.explode(F.array(*map(F.lit, masks)))
    dealt = distinct.withColumn("node", node).withColumn("other", other).withColumn("other", F.col("node").bitwiseXOR(F.col("other")))
    dealt = dealt.select("id", "fingerprint", "node", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(value=rows["fingerprint"].to_numpy().view(np.uint64)).sort_values("value")
        low = rows[rows["node"] == rows["low"]]
        high = rows[rows["node"] != rows["low"]]
        left = low["value"].to_numpy()
        if rows["low"].iat[0] == rows["high"].iat[0]:
            labels, ids = close_groups(left, left, 64 - upper, most), low["id"].to_numpy()
        else:
            labels = close_groups(left, high["value"].to_numpy(), 64 - upper, most)
            ids = np.concatenate([low["id"].to_numpy(), high["id"].to_numpy()])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"src": ids[linked], "dst": ids[labels[linked]]})

    return dealt.groupBy("low", "high").applyInPandas(links, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, size: int = 3, most: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints that differ in ``most`` bits or fewer.

    component_id is the smallest doc_id that can be reached over such links.  A
    null text is empty; texts without words share fingerprint 0.  Rows without
    a doc_id link nothing and join the group of their fingerprint.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, size).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL").checkpoint()
    links = close_links(distinct, most).checkpoint()
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(links, nodes)
    components = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(components, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles as 16 hex digits, and its group at two differing bits."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

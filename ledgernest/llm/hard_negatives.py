"""Hard negatives: rows of other labels that score nearly as high with an anchor as its best rows of its own label.

The search is a join with a threshold that sinks.  Rows are dealt into blocks,
each with an inverted index of its own.  Dimensions are ordered by their share
in the lengths of the vectors, and what is left of a vector from some dimension
on has a norm.  Where that norm times the anchor's can't reach the threshold, the
rest of the row is left out of the index.  Scores add up dimension by dimension,
rows whose score and remaining norm stay below the threshold drop out, and those
that stay are scored exactly.  The threshold sinks until every window of scores
holds enough rows or ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgernest.llm.workers import prepare_workers
from ledgernest.storage import checkpoint_root

# Rows in one block's index.
BLOCK_ROWS = 30_000
# Dimensions whose scores are added in one step.
STEP = 8


class NormIndex:
    """Finds the vectors of a block that have at least a given inner product with another vector."""

    def __init__(self, vectors: np.ndarray):
        rows, width = vectors.shape
        self.vectors = vectors
        self.order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
        steps = max(1, -(-width // STEP))
        ordered = np.zeros((rows, steps * STEP))
        ordered[:, :width] = vectors[:, self.order]
        squares = (ordered**2).reshape(rows, steps, STEP).sum(axis=2)
        self.rest = np.zeros((steps + 1, rows))  # the norm of what is left from each step on
        self.rest[:-1] = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]).T
        # Postings of a step by falling norm, so that those which count for a threshold are the first ones.
        self.postings = [np.argsort(-self.rest[k], kind="stable") for k in range(steps)]
        self.values = [ordered[own, k * STEP : (k + 1) * STEP] for k, own in enumerate(self.postings)]

    def reaching(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(rows, their inner products) of at least ``threshold``."""
        steps = len(self.postings)
        ordered = np.zeros(steps * STEP)
        ordered[: len(query)] = query[self.order]
        norms = np.append(np.sqrt(np.cumsum((ordered.reshape(steps, STEP) ** 2).sum(axis=1)[::-1])[::-1]), 0.0)
        lowest = threshold - 0.5 - 1e-9 * abs(threshold) if math.isfinite(threshold) else threshold  # norms are rounded, scores are whole
        scores, bound = np.zeros(len(self.vectors)), self.rest[0] * norms[0]
        for k in range(steps):
            falling = self.rest[k][self.postings[k]] * norms[k]
            own = self.postings[k][: np.searchsorted(-falling, -lowest, "right")]
            scores[own] += self.values[k][: len(own)] @ ordered[k * STEP : (k + 1) * STEP]
            bound[own] = self.rest[k + 1][own] * norms[k + 1]
            found = np.flatnonzero(scores + bound >= lowest)
            if len(found) <= len(scores) // 20:
                break
        exact = self.vectors[found] @ query
        return found[exact >= threshold], exact[exact >= threshold]

    def best(self, query: np.ndarray, wanted: np.ndarray, ids: np.ndarray, windows: list[tuple[float, float]], most: int) -> Iterator[tuple[int, int, int]]:
        """(window, id, score) of the first ``most`` wanted rows with a score in each window, ties by id."""
        if not windows or not len(ids):
            return
        floor = min(low for low, _ in windows)
        top = float(self.rest[0].max() * np.sqrt((query.astype(float) ** 2).sum()))
        threshold, step = min(top, max(high for _, high in windows)), top / 8 + 1
        while True:
            threshold = max(threshold - step, floor) if threshold - step > -top else floor
            rows, scores = self.reaching(query, threshold)
            rows, scores = rows[wanted[rows]], scores[wanted[rows]]
            inside = [np.flatnonzero((scores >= low) & (scores <= high)) for low, high in windows]
            if threshold <= floor or all(len(own) >= most or threshold <= low for own, (low, _) in zip(inside, windows, strict=True)):
                break
            step *= 1.5
        for k, own in enumerate(inside):
            for at in own[np.lexsort((ids[rows[own]], -scores[own]))][:most]:
                yield k, int(ids[rows[at]]), int(scores[at])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def _searched(vectors: DataFrame, anchors: DataFrame, blocks: int, width: int, windows: Callable, same: bool, most: int) -> DataFrame:
    """(anchor_id, high, found_id, score): each block's first ``most`` rows in every window of every anchor.

    Anchors have a column ``highs``, and ``windows`` makes (low, high) of each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, index = None, [], None
        for batch in batches:
            kinds = list(zip(batch["block"].to_pylist(), batch["anchor"].to_pylist(), strict=True))
            at = 0
            for (own, anchor), same_kind in groupby(kinds):
                first, at = at, at + len(list(same_kind))
                part = batch.slice(first, at - first)
                if own != block:
                    block, parts, index = own, [], None
                if not anchor:
                    parts.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width)))
                    continue
                if not parts:
                    continue  # no row fell into this block
                if index is None:
                    ids, labels, matrix = (np.concatenate(same) for same in zip(*parts, strict=True))
                    index = NormIndex(matrix)
                found = []
                for anchor_id, label, query, highs in zip(part["vec_id"].to_pylist(), part["label"].to_pylist(), _matrix(part["vector"], width), part["highs"].to_pylist(), strict=True):
                    wanted = (labels == label) & (ids != anchor_id) if same else labels != label
                    found += [(anchor_id, highs[k], *row) for k, *row in index.best(query, wanted, ids, [windows(h) for h in highs], most)]
                columns = list(zip(*found, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "high", "found_id", "score"])

    columns = ["block", "anchor", "vec_id", "label", "vector", "highs"]
    own = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("anchor"), "vec_id", "label", "vector", F.lit(None).cast("array<bigint>").alias("highs"))
    asked = anchors.withColumn("anchor", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = own.unionByName(asked.select(*columns)).repartition(blocks, "block").sortWithinPartitions("block", "anchor")
    return dealt.mapInArrow(search, "anchor_id bigint, high bigint, found_id bigint, score bigint")


def _first(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each anchor's window over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row of ``embeddings`` where ``anchor`` holds.

    Expects vec_id, embedding and label.  Components are multiplied by ``scale``
    and rounded down; the score of two rows is their inner product.  An anchor's
    positives are its ``positives`` best other rows of its label.  For each, the
    first ``negatives`` rows of other labels follow whose score is at least
    ``percent`` percent of the positive's and at most as high; equal scores go
    by vec_id.

    Rows with a null id, label or vector, or a component that is null or not
    finite take no part.  Of rows with one vec_id the smallest label and vector
    count.  A shorter vector is filled up with zeros.  Scores beyond 64 bits are
    an error.  An empty table gives an empty table.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector")).alias("row"), anchor.alias("anchor")
    )
    vectors = rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor").checkpoint()
    size = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(F.expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"))).first()
    if (size[2] or 0) >= 2.0**63:
        raise ValueError("inner products of these vectors pass 64 bits")
    blocks = max(-(-size[0] // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    anchors, width = vectors.where("anchor").drop("anchor"), max(1, size[1] or 0)

    every = F.array(F.lit((1 << 63) - 1))
    best = _first(_searched(vectors, anchors.withColumn("highs", every), blocks, width, lambda high: (-math.inf, math.inf), True, positives), positives)
    best = best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # A negative positive score has no window: a share of it is higher than itself.
    highs = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_set("positive_score")).alias("highs"))
    close = _first(_searched(vectors, anchors.join(highs, "vec_id"), blocks, width, lambda high: (-(-high * percent // 100), high), False, negatives), negatives)
    close = close.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(close, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

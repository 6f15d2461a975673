"""Fingerprints of documents whose likeness estimates how much of their words two documents share.

Consistent weighted sampling: each of 64 samples picks one (word, level) of a
text, from gamma-distributed values that belong to the word.  Two texts pick the
same one with a probability equal to the generalised Jaccard similarity of their
word counts: the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgernest.llm.hashing import HASHED_BYTES, mixed, word_hashes
from ledgernest.llm.tokens import slices
from ledgernest.llm.words import lowered, word_spans
from ledgernest.llm.workers import prepare_workers

SAMPLES = 64
# A word draws its random values from rows of these tables, each row by other bits of its hash.
TABLE_ROWS = 1 << 12
TERMS_AT_A_TIME = 1 << 15


@functools.cache
def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scale r, offset beta, log of the threshold c) of TABLE_ROWS possible draws for every sample."""
    rng, shape = np.random.default_rng(11), (TABLE_ROWS, SAMPLES)
    return rng.gamma(2, 1, shape).astype(np.float32), rng.random(shape, np.float32), np.log(rng.gamma(2, 1, shape)).astype(np.float32)


def _samples(terms: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of samples per text, for texts whose distinct terms start at ``first``; none may be empty."""
    scale, offset, threshold = _random_tables()
    row = [(terms >> np.uint64(k)) & np.uint64(TABLE_ROWS - 1) for k in (0, 12, 24)]
    r, beta = scale[row[0]], offset[row[1]]
    level = np.floor(np.log(weights)[:, None] / r + beta)
    chance = threshold[row[2]] - r * (level - beta + 1)
    least = np.minimum.reduceat(chance, first, axis=0)
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(terms))))
    term, sample = np.nonzero(chance == least[text])
    picked = np.zeros(least.shape, np.uint16)
    names = mixed(terms[term] + mixed(level[term, sample].astype(np.int64).view(np.uint64) + np.uint64(1)))
    picked[text[term], sample] = names >> np.uint64(48)
    return picked


def signatures(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64 samples of each lower-cased text; a text without words has zeros."""
    begins, ends, first = word_spans(data, starts)
    texts = len(starts) - 1
    found = np.zeros((texts, SAMPLES), np.uint16)
    # Sorting by text and 40 bits of the hash brings a text's equal words together.
    text = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(first))
    keys = np.sort((text << np.uint64(40)) | (word_hashes(data, begins, ends) >> np.uint64(24)))
    if not len(keys):
        return found
    distinct = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    weights = np.diff(np.append(distinct, len(keys))).astype(np.float32)
    keys = keys[distinct]
    owner = (keys >> np.uint64(40)).astype(np.int64)
    terms = keys & np.uint64((1 << 40) - 1)
    filled, begin = np.unique(owner, return_index=True)
    bounds = np.append(begin, len(keys))
    for a, b in slices(bounds, TERMS_AT_A_TIME):
        part = slice(bounds[a], bounds[b])
        found[filled[a:b]] = _samples(terms[part], weights[part], bounds[a:b] - bounds[a])
    return found


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces each text column named in ``columns`` by its fingerprint, under the name given there.

    A fingerprint is 256 hex digits.  Equal texts have equal ones.  A text that
    is null or has no word has zeros.  Other columns stay.
    """
    prepare_workers(df.sparkSession)
    names = [columns.get(c, c) for c in df.columns]
    schema = ", ".join(f"`{n}` {'string' if c in columns else t}" for n, (c, t) in zip(names, df.dtypes, strict=True))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, values in zip(batch.schema.names, batch.columns, strict=True):
                if name in columns:
                    data, starts = lowered(values)
                    digits: list[str] = []
                    for first, last in slices(starts, HASHED_BYTES):
                        own = starts[first : last + 1]
                        found = signatures(data[own[0] : own[-1]], own - own[0]).astype(">u2")
                        digits += [row.tobytes().hex() for row in found]
                    values = pa.array(digits, pa.string())
                out.append(values)
            yield pa.RecordBatch.from_arrays(out, names=names)

    return df.mapInArrow(rows, schema)


def _equal_share(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer("".join(s).encode(), "S4").reshape(len(s), SAMPLES) for s in (a, b))
    return pd.Series((left == right).mean(axis=1))


def likeness(a: str, b: str) -> Column:
    """The share of equal samples in two fingerprint columns, 0 to 1."""
    return F.pandas_udf(_equal_share, "double")(F.col(a), F.col(b))


def compared(texts: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of column ``text`` and of other text columns, with their likeness to it.

    ``others`` names the likeness column wanted for each other text column.
    Every text column ends up as ``<column>_fingerprint``.
    """
    marked = with_fingerprints(texts, {c: f"{c}_fingerprint" for c in (text, *others)})
    return marked.withColumns({near: likeness(f"{text}_fingerprint", f"{c}_fingerprint") for c, near in others.items()})

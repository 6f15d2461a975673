"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgernest.llm.hard_negatives import NormIndex, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, block string"


def plain_negatives(rows, every, scale=256):
    valid = {i: (label, [math.floor(scale * x) for x in v]) for i, v, label in rows if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in valid if i % every == 0):
        label, own = valid[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i) for i, (_, v) in valid.items())
        for p, positive in [(-s, i) for s, i in scores if valid[i][0] == label and i != a][:5]:
            close = [(-s, i) for s, i in scores if valid[i][0] != label and 80 * p <= -100 * s <= 100 * p][:5]
            found |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(close, 1)}
    return found


@pytest.mark.parametrize("blocks", [None, 7])
def test_negatives_equal_all_pairs(spark, monkeypatch, blocks):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    vectors = [(centres[k % 6] + rng.normal(size=20) * 0.4).astype(np.float32).tolist() for k in range(500)]
    rows = [(k, v, int(rng.integers(3))) for k, v in enumerate(vectors)]
    # made-up odd rows: copies of one vector, missing parts, a short vector, zeros and a label with few rows
    rows += [(500 + k, vectors[0], k % 3) for k in range(60)]
    rows += [(600, None, 1), (610, vectors[1], None), (620, [1.0, None], 1), (630, [float("nan")] * 20, 1), (640, [float("inf")] * 20, 1), (None, vectors[2], 1),
             (650, [0.5], 1), (660, [], 2), (670, [0.0] * 20, 2), (680, vectors[3], 9), (690, vectors[3], 9), (700, [-x for x in vectors[3]], 8)]
    if blocks:
        monkeypatch.setattr("ledgernest.llm.hard_negatives.BLOCK_ROWS", blocks)
    df = spark.createDataFrame([(*r, 1.5, "x") for r in rows], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(rows, 10)
    assert len(found) == len(want) > 200 and {tuple(r) for r in found} == want


def test_index_finds_all_rows_over_a_threshold():
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(2000, 30)) * 100 * rng.random(30)).astype(np.int64)
    index = NormIndex(vectors)
    for query in vectors[:20]:
        scores = vectors @ query
        for threshold in (-math.inf, -1000, 0, *np.quantile(scores, [0.5, 0.99, 0.999]).tolist(), scores.max(), scores.max() + 1):
            rows, exact = index.reaching(query, threshold)
            assert rows.tolist() == np.flatnonzero(scores >= threshold).tolist() and (exact == scores[rows]).all()


def test_repeated_rows_and_empty_tables(spark):
    rows = [(10, [1.0], 1), (10, [1.0], 1), (11, [1.0], 1), (12, [0.9], 2), (12, [0.9], 2)]
    found = hard_negatives(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA), F.col("vec_id") == 10).collect()
    assert [tuple(r) for r in found] == [(10, 11, 1, 12, 65536, 58880)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(1, [1e20], 1, None, None)], SCHEMA), F.lit(True))

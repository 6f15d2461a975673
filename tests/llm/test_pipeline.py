"""The corpus pipeline from documents to packed token ids."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS

# Made-up documents for the tests; each is unlike the others.
TEXTS = [
    "The harbour master wrote down every ship that came in before the storm reached the outer wall",
    "Fresh bread needs flour, water, salt and a little patience while the dough rests near the oven",
    "Our neighbours planted seven apple trees along the northern fence when the winter had ended",
    "Nobody in the village could explain why the old clock struck thirteen on the last day of June",
]


@pytest.fixture()
def packed(spark, scratch):
    def run(rows):
        docs = [(doc_id, text, "en", "made up", len(text)) for doc_id, text in rows]
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(1, "an item that no document holds anywhere in its text")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return corpus_pipeline.run(spark, scratch).collect()

    return run


def test_result_holds_the_token_ids(packed):
    rows = packed(enumerate(TEXTS, 1))
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4]
    at = 0
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.sequence_id == 0 and r.offset == at and len(r.ids) == r.length > 10
        assert zlib.crc32(np.array(r.ids, np.uint32)) == r.ids_crc32
        at += r.length


def test_every_row_counts_once_whatever_its_doc_id(packed):
    # made up: a row loaded twice, one doc_id with two texts, and texts without a doc_id, one of them twice
    rows = packed([(1, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[3])])
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None", "None"]
    assert len({r.ids_crc32 for r in rows}) == 4


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_id bigint"


@pytest.fixture()
def benchmark(spark, scratch):
    """A folder with made-up benchmark items, one of them inside the second text."""
    spark.createDataFrame([(1, " ".join(TEXTS[1].split()[2:14])), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def documents(spark, texts):
    return spark.createDataFrame([(k if k % 3 else None, t, "en", "made up", len(t or ""), k) for k, t in enumerate(texts)], DOCUMENTS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_odd_texts(spark, benchmark, name, stage):
    assert stage(spark, documents(spark, []), benchmark).count() == 0
    found = stage(spark, documents(spark, [*ODD_TEXTS, *TEXTS, " ".join(TEXTS) * 500]), benchmark)
    assert found.count() > 0 and set(corpus_pipeline.COLUMNS) <= set(found.columns) or name == "packing"


def test_each_stage_decides_by_itself(spark, benchmark):
    stages = dict(corpus_pipeline.STAGES)

    def left(name, texts):
        return sorted(r.text for r in stages[name](spark, documents(spark, texts), benchmark).collect())

    assert left("language", [*TEXTS, "12345 67890", "", None]) == sorted(TEXTS)
    repeated = "\n".join(["a line of at least ten words that stands in two of the texts", TEXTS[0]])
    assert left("line_dedup", [repeated, f"{repeated}\n{TEXTS[2]}", TEXTS[3]]) == sorted([repeated, TEXTS[2], TEXTS[3]])
    assert left("near_duplicates", [*TEXTS, TEXTS[0], TEXTS[0].upper()]) == sorted(TEXTS)
    assert left("decontamination", TEXTS) == sorted([TEXTS[0], *TEXTS[2:]])


def test_lines_are_deleted_in_one_pass(spark):
    docs = spark.createDataFrame([(k, text, "en", "made up", len(text), k) for k, text in enumerate(TEXTS)], DOCUMENTS)
    plan = corpus_pipeline.delete_repeated_lines(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

"""Deleting runs of lines that stand earlier in the corpus.

The corpus is one long sequence of line ids.  Prefix doubling names its
suffixes by their first 1, 2, 4, ... lines: the name for twice as many lines is
the pair of names that stand there.  Suffixes with one name form an interval of
the suffix array, and their longest common prefix has at least that many lines.
Only suffixes that still have an equal go on, so doubling ends with the longest
repeated run.

A suffix that isn't the first of its interval repeats that first one.  Suffixes
that follow each other and repeat the same place of the same document make up
one maximal run, and it is a later copy.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.llm.workers import prepare_workers
from ledgernest.storage import checkpoint_root

WHITE = " \t\r\f\v"


def _hashed(*values: str | Column) -> Column:
    """A name of 96 bits, long enough to tell all runs of a large corpus apart."""
    return F.struct(F.xxhash64(*values).alias("a"), F.hash(*values).alias("b"))


def corpus_lines(docs: DataFrame) -> DataFrame:
    """(doc, place, line_no, name, n_words) of every line with a character that is not white space.

    ``doc`` is the doc_id with a hash of the text.  ``place`` counts these lines
    within the document, ``line_no`` all lines.  White space at the end of a
    line doesn't count.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, k: F.struct(k.alias("line_no"), F.rtrim(line, F.lit(WHITE)).alias("line")))
    doc = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc")
    return docs.select(doc, F.posexplode(F.filter(lines, lambda x: x["line"] != "")).alias("place", "at")).select(
        "doc", "place", "at.line_no", _hashed("at.line").alias("name"), F.size(F.split(F.trim("at.line"), r"\s+")).alias("n_words")
    )


def _repeated(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose name another one has, with the ``first`` of them by doc and place."""
    groups = suffixes.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place")).alias("first")).where("n > 1")
    return suffixes.join(groups.drop("n"), "name")


def repeated_runs(lines: DataFrame, min_lines: int = 1) -> DataFrame:
    """(doc, place, n_lines, first_doc, first_place): later copies of runs of lines, from :func:`_repeated` single lines.

    Each run is as long as it agrees with the place that it repeats.  A suffix
    repeats the first one with which it shares most doublings; doubling stops
    over at ``min_lines``, so a run of that length is found whatever else begins
    like it.
    """
    later = (F.col("first.doc") != F.col("doc")) | (F.col("first.place") != F.col("place"))
    suffixes, size, found = lines.select("doc", "place", "name", "first"), 1, []
    while not suffixes.isEmpty():
        found.append(suffixes.where(later).select("doc", "place", F.lit(size).alias("n_lines"), "first"))
        step = min(size, min_lines - size) if size < min_lines else size  # names may overlap
        after = suffixes.select("doc", (F.col("place") - step).alias("place"), F.col("name").alias("next"))
        pairs = suffixes.select("doc", "place", "name").join(after, ["doc", "place"])
        suffixes, size = _repeated(pairs.select("doc", "place", _hashed("name.a", "name.b", "next.a", "next.b").alias("name"))).checkpoint(), size + step
    intervals = lines.select("doc", "place", F.lit(0).alias("n_lines"), "first").limit(0)
    for level in found:
        intervals = intervals.unionByName(level)
    # The longest interval of each suffix counts; what lies on one diagonal and touches is one run.
    longest = intervals.groupBy("doc", "place").agg(F.max_by("first", "n_lines").alias("first"), F.max("n_lines").alias("n_lines"))
    on_diagonal = longest.withColumn("shift", F.col("place") - F.col("first.place"))
    diagonal = Window.partitionBy("doc", "first.doc", "shift").orderBy("place")
    reached = F.max(F.col("place") + F.col("n_lines")).over(diagonal.rowsBetween(Window.unboundedPreceding, -1))
    runs = on_diagonal.withColumn("run", F.sum(F.when(F.col("place") <= reached, 0).otherwise(1)).over(diagonal))
    return runs.groupBy("doc", F.col("first.doc").alias("first_doc"), "shift", "run").agg(
        F.min("place").alias("place"), (F.max(F.col("place") + F.col("n_lines")) - F.min("place")).alias("n_lines")
    ).select("doc", "place", "n_lines", "first_doc", (F.col("place") - F.col("shift")).alias("first_place"))


def repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 10) -> DataFrame:
    """(doc, line_no) of lines that belong to a later copy.

    A copy is a run of at least ``min_lines`` lines, or one line of at least
    ``min_words`` words, that stands earlier, by doc_id and then by line.  Blank
    lines do not count and do not break a run.
    """
    checkpoint_root(docs.sparkSession)
    # A row that was loaded twice has its lines twice.
    lines = _repeated(corpus_lines(docs)).dropDuplicates(["doc", "place"]).checkpoint()
    runs = repeated_runs(lines, min_lines).withColumn("place", F.explode(F.sequence("place", F.col("place") + F.col("n_lines") - 1)))
    covered = runs.groupBy("doc", "place").agg(F.max("n_lines").alias("n_lines"))
    deleted = (F.col("n_lines") >= min_lines) | (F.col("n_words") >= min_words)
    return lines.join(covered, ["doc", "place"]).where(deleted).select("doc", "line_no")


def _kept(text: pd.Series, deleted: pd.Series) -> pd.Series:
    def rest(text: str, deleted: list[int]) -> str | None:
        gone = set(deleted)
        lines = [line for k, line in enumerate(text.split("\n")) if k not in gone]
        return "\n".join(lines) if any(line.strip() for line in lines) else None

    return pd.Series([t if d is None else rest(t, d) for t, d in zip(text, deleted, strict=True)], dtype=object)


def without_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 10) -> DataFrame:
    """``docs`` with later copies deleted from ``text``, and ``lines_deleted``; see :func:`repeated_lines`.

    A document of which nothing but white space is left has a null text.  Null
    and blank texts and documents without a doc_id stay as they are.  Texts with
    one doc_id go by their hashes; fully equal rows are one document and lose
    the same lines.
    """
    prepare_workers(docs.sparkSession)
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    gone = repeated_lines(known, min_lines, min_words).groupBy("doc").agg(F.collect_list("line_no").alias("__deleted"))
    gone = gone.select(F.col("doc.doc_id").alias("__doc_id"), F.col("doc.text").alias("__text"), "__deleted")
    joined = docs.join(gone, (F.col("doc_id") == F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text")), "left")
    # As a nondeterministic function it runs once.  Else a later filter on the text would run it again, in further workers.
    kept = F.pandas_udf(_kept, "string").asNondeterministic()(F.col("text"), F.col("__deleted"))
    others = [c for c in docs.columns if c != "lines_deleted"]
    return joined.withColumn("text", kept).select(*others, F.coalesce(F.size("__deleted"), F.lit(0)).alias("lines_deleted"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the line runs that stand in earlier documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)

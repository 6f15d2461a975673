"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.

The first stage numbers the rows by doc_id in ``row_id``, and the stages up to
packing tell documents apart by that number.  So a doc_id may be null or occur
more than once: rows without one are treated like all others, come last in the
order of documents, and have a null doc_id in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm import decontamination, language, line_dedup, packing, simhash
from ledgernest.storage import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NUMBERED = (*COLUMNS, "row_id")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row as its doc_id; the given one is in ``given_id``."""
    return docs.select(F.col("row_id").alias("doc_id"), F.col("doc_id").alias("given_id"), *COLUMNS[1:])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in a recognisable language, which becomes their ``lang``, and numbers them."""
    # The text's hash deals rows without a doc_id, or with the same, to many tasks.
    ordered = docs.select(*COLUMNS).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    found = language.identify(ordered.withColumn("row_id", F.monotonically_increasing_id()), language.train(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)).withColumn("lang", F.col("lang_pred")).select(*NUMBERED)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes line runs that stand in earlier documents; a document of which nothing is left goes."""
    found = line_dedup.without_repeated_lines(_by_row(docs)).where("text IS NOT NULL")
    found = found.withColumn("n_chars", F.length("text").cast("bigint")).withColumnsRenamed({"doc_id": "row_id", "given_id": "doc_id"})
    return found.select(*NUMBERED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the smallest doc_id."""
    firsts = simhash.near_duplicates(_by_row(docs)).where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return docs.select(*NUMBERED).join(firsts, "row_id", "left_semi").select(*NUMBERED)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = decontamination.contained_items(_by_row(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.select(*NUMBERED).join(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the token ids of the documents into sequences of 2,048 tokens.

    Each row is a piece of a document with its ``ids`` and its place: a sequence
    is the ids of its pieces in the order of ``offset``.
    """
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("language", identify_language),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents, each to what its predecessor kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

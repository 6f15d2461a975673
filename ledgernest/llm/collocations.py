"""Phrases whose words stand together more often than by chance, per language.

Counting goes by phrase length: a phrase can only be frequent if all shorter
phrases inside it are, so each pass over the texts counts what the last one left
possible.  A phrase is first counted by a short name.  The next pass counts the
phrases with frequent names by their words, so that two with one name can't mix.

The frequent phrases are then written as two sorted streams, one by their words
from the first to the last, one from the last to the first.  In the first stream
every phrase comes right after its own beginnings, so the counts passed last are
those of the parts before each cut; the second gives the parts after it.  A
phrase that is as frequent as its beginning in either stream covers that
beginning.  Both streams are read once, side by side, without looking anything up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest.llm.hashing import BASE, mixed, word_hashes
from ledgernest.llm.tokens import slices, text_buffers
from ledgernest.llm.words import byte_class, distinct_words, word_spans
from ledgernest.llm.workers import prepare_workers, return_freed_memory
from ledgernest.storage import checkpoint_root, fresh_dir

# Phrases end at these characters; the others but space and tab make up words.
ENDS = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
WORD = ~(ENDS | byte_class((0x20, 0x20), (0x09, 0x09)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Texts are counted in slices of about this many bytes.
SLICE_BYTES = 1 << 22
# The frequent phrases of one length as a table of this many bits, whatever their number.  Two phrases may
# share a bit, which only means that a rare one is counted too.
FILTER_BITS = 1 << 25
# Spark's bitmap aggregate makes pieces of this many bits.
PIECE_BITS = 1 << 15


def _runs(data: np.ndarray, starts: np.ndarray, languages: np.ndarray, sizes: range, filters: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.DictionaryArray]]:
    """(size, where its runs start, their names, all words) for the runs of words of each size that may be frequent.

    ``languages`` has a number for each text.  ``filters`` holds, by size, the
    runs known to be frequent; a longer run must consist of such runs.
    """
    words, begins, first = distinct_words(data, starts, WORD)
    if not len(words):
        return
    _, bounds, letters = words.dictionary.buffers()
    bounds = np.frombuffer(bounds, np.int64)[: len(words.dictionary) + 1]
    each = word_hashes(np.frombuffer(letters, np.uint8), bounds[:-1], bounds[1:])[words.indices.to_numpy(zero_copy_only=False)]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    piece, language = np.cumsum(ENDS[data])[begins] + text, languages.astype(np.uint64)[text]
    run, fits = each, np.ones(len(each), bool)
    for size in range(1, sizes[-1] + 1):
        if size > 1:
            run = run[:-1] * BASE + each[size - 1 :]
            fits = fits[:-1] & fits[1:] & (piece[: len(run)] == piece[size - 1 :])
        at = np.flatnonzero(fits)
        names = mixed(run[at] ^ language[at])
        if size <= len(filters):
            bit = names % np.uint64(FILTER_BITS)
            known = (filters[size - 1][bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            fits[at[~known]] = False
            at, names = at[known], names[known]
        if size in sizes:
            yield size, at, names, words


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """(lower-cased texts in a row, where each starts plus the end, their rows)."""
    return_freed_memory()
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        for first, last in slices(starts, SLICE_BYTES):
            own = starts[first : last + 1]
            yield _LOWER[data[own[0] : own[-1]]], own - own[0], batch.slice(first, last - first)


def _phrases(words: pa.DictionaryArray, at: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
    """(distinct phrases of ``size`` words that start at the given words, how often)."""
    parts = [words.dictionary.take(words.indices.take(pa.array(at + k))) for k in range(size)]
    found = pc.value_counts(pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())))
    return found.field("values").cast(pa.large_string()).cast(pa.string()), found.field("counts")


def _counted(texts: DataFrame, named: range, spelled: range, filters: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, name, count) of the runs of words that may be frequent.

    Runs of ``named`` sizes only have a name, those of ``spelled`` sizes a
    language and a phrase.  With single words, a row without both counts all
    words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filters)
    columns = {"lang": pa.string(), "phrase": pa.string(), "name": pa.int64(), "count": pa.int64()}

    def batch(count: pa.Array, **given: pa.Array) -> pa.RecordBatch:
        given["count"] = count
        return pa.RecordBatch.from_arrays([given[c] if c in given else pa.nulls(len(count), kind) for c, kind in columns.items()], list(columns))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, starts, rows in _slices(batches):
            languages = rows["hash"].to_numpy()
            names = dict(zip(languages.tolist(), rows["lang"].to_pylist(), strict=True))
            of_word = np.repeat(languages, np.diff(word_spans(data, starts, WORD)[2])) if len(spelled) else None
            for size, at, runs, words in _runs(data, starts, languages, range(min([*named, *spelled]), 1 + max([*named, *spelled])), shared.value):
                if size in named:
                    found, counts = np.unique(runs, return_counts=True)
                    yield batch(pa.array(counts, pa.int64()), name=pa.array(found.view(np.int64)))
                    continue
                for number, lang in names.items():
                    if size == 1:
                        yield batch(pa.array([int((of_word == number).sum())], pa.int64()), lang=pa.array([lang]))
                    phrases, counts = _phrases(words, at[of_word[at] == number], size)
                    yield batch(counts, lang=pa.array([lang] * len(counts), pa.string()), phrase=phrases)

    return texts.mapInArrow(counted, "lang string, phrase string, name bigint, count bigint").groupBy("lang", "phrase", "name").agg(F.sum("count").alias("count"))


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each name; no more than ``FILTER_BITS`` reach the driver."""
    bit = frequent.where("name IS NOT NULL").select(F.col("name").bitwiseAND(FILTER_BITS - 1).alias("bit"))
    pieces = bit.groupBy(F.floor(F.col("bit") / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.col("bit") % PIECE_BITS).alias("bits"))
    table = np.zeros((FILTER_BITS // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for row in pieces.toLocalIterator():
        table[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5) -> DataFrame:
    """(lang, phrase, count) of all phrases of up to ``longest`` words (3 at least) that occur ``min_count`` times in texts of one language.

    Words are lower-cased (A to Z) and joined by single spaces.  A null lang is
    ``und``, a null text is empty.  A row with a null phrase per language counts
    all of its words.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text != ''")
    texts = texts.withColumn("hash", F.xxhash64("lang"))
    filters: list[np.ndarray] = []
    levels = []
    # Each pass spells the phrases whose names the last pass found frequent.  From three words on few are left.
    for named, spelled in ((range(1, 2), range(0)), (range(2, 3), range(1, 2)), (range(3, 4), range(2, 3)), (range(0), range(3, longest + 1))):
        counts = _counted(texts, named, spelled, filters)
        levels.append(counts.where((F.col("count") >= min_count) | (F.col("phrase").isNull() & F.col("name").isNull())).checkpoint())
        filters = [*filters, _filter(levels[-1])] if len(named) else filters
    spelled = levels[1].unionByName(levels[2]).unionByName(levels[3])
    return spelled.where("name IS NULL").select("lang", "phrase", "count")


def _passed_counts(frequent: DataFrame, words: Column, longest: int, path: str) -> DataFrame:
    """(lang, phrase, count, passed) by one sorted stream, ``passed`` holding the counts of the phrase's beginnings of 1, 2, ... words.

    The stream is cut into sorted parts.  A part that starts in the midst of a
    phrase's continuations is also given the few beginnings that stand before it.
    """
    spark = frequent.sparkSession
    ordered = frequent.select("lang", words.alias("words"), "phrase", "count").repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    ordered.withColumn("part", F.spark_partition_id()).write.parquet(path)
    stream = spark.read.parquet(path)
    tops = stream.groupBy("part").agg(F.min(F.struct("lang", "words")).alias("top")).where("size(top.words) > 1")
    before = tops.select(F.col("top.lang").alias("lang"), F.explode(F.expr("transform(sequence(1, size(top.words) - 1), k -> slice(top.words, 1, k))")).alias("words"), "part")
    given = stream.drop("part", "phrase").join(before, ["lang", "words"]).withColumn("phrase", F.lit(None).cast("string"))
    passing = Window.partitionBy("part").orderBy("lang", "words").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = [F.last(F.when(F.size("words") == k, F.col("count")), ignorenulls=True).over(passing) for k in range(1, longest)]
    passed = stream.unionByName(given).select("lang", "phrase", "words", "count", F.array(*last).alias("passed")).where("phrase IS NOT NULL")
    return passed.withColumn("passed", F.slice("passed", F.lit(1), F.size("words") - 1))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase and ``n`` all words of the language.  Of all cuts
    into two parts, which occur ``l`` and ``r`` times, the one with the lowest
    score counts, floor(1000 * a * n / (l * r)); of equal ones the first.  A
    phrase that never occurs outside one longer phrase is left out.  Ties in the
    score go by ``a``, then by the phrase.  An empty table has no phrases.
    """
    frequent = frequent_phrases(docs, min_count, longest)
    totals = frequent.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    phrases, words = frequent.where("phrase IS NOT NULL"), F.split("phrase", " ")
    folder = fresh_dir(docs.sparkSession, "phrases")
    forward = _passed_counts(phrases, words, longest, f"{folder}/forward")
    backward = _passed_counts(phrases, F.reverse(words), longest, f"{folder}/backward")
    # A phrase as frequent as its beginning (or its end, read backwards) leaves that one no occurrence of its own.
    covers = F.col("count") == F.element_at("passed", -1)
    shorter = F.slice("words", F.lit(1), F.size("words") - 1)
    longer = F.size("words") > 2
    covered = forward.where(longer & covers).select("lang", F.array_join(shorter, " ").alias("phrase")).unionByName(
        backward.where(longer & covers).select("lang", F.array_join(F.reverse(shorter), " ").alias("phrase"))
    )
    both = forward.where("size(words) > 1").select("lang", "phrase", F.col("count").alias("a"), F.col("passed").alias("before")).join(
        backward.select("lang", "phrase", F.col("passed").alias("after")), ["lang", "phrase"]
    )
    open_phrases = both.join(covered, ["lang", "phrase"], "left_anti").join(totals, "lang")
    # Products may pass 64 bits, so they are decimals.
    cut = F.expr("""array_min(transform(before, (l, k) -> struct(
        (cast(1000 * a as decimal(25)) * n) div (cast(l as decimal(19)) * after[size(after) - 1 - k]) AS score, k AS k, l AS l, after[size(after) - 1 - k] AS r)))""")
    scored = open_phrases.select("lang", "phrase", "a", "n", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Language identification from word frequencies, with character n-grams for unseen words.

A word that the model knows scores by its log frequency in each language.  For
any other word the model tries its character n-grams, the longest first, and
goes on to shorter ones until it knows some of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgernest.llm.tokens import release_encoders, slices
from ledgernest.llm.words import LETTERS, distinct_words, lowered
from ledgernest.llm.workers import prepare_workers

LONGEST_GRAM = 4
# Distinct words whose scores a worker remembers.
REMEMBERED_WORDS = 150_000


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between spaces, so that its start and end show."""
    marked = f" {word} "
    return [marked[k : k + n] for k in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams per language."""

    def __init__(self, counts: list[tuple[int, str, str, int, int]]):
        """``counts`` holds (n-gram length or 0 for words, language, term, count, count of all such terms of the language)."""
        self.languages = sorted({language for _, language, _, _, _ in counts})
        column = {language: k for k, language in enumerate(self.languages)}
        totals = np.ones((LONGEST_GRAM + 1, len(self.languages)))
        for n, language, _, _, total in counts:
            totals[n, column[language]] = 1 + total
        # One table holds the scores of all terms; the terms of each length know their rows.
        self.rows_of: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        terms = dict.fromkeys((n, term) for n, _, term, _, _ in counts)
        for row, (n, term) in enumerate(terms):
            self.rows_of[n][term] = row
        self.scores = np.full((len(terms), len(self.languages)), 0.5, np.float32)
        for n, language, term, count, _ in counts:
            self.scores[self.rows_of[n][term], column[language]] += count
        for n, rows in enumerate(self.rows_of):
            own = np.fromiter(rows.values(), np.int64, len(rows))
            self.scores[own] = np.log(self.scores[own] / totals[n])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.known_scores = np.zeros((0, len(self.languages) + 1), np.float32)

    def word_scores(self, word: str) -> np.ndarray:
        """Per language, the word's log frequency, or the mean of its longest known n-grams; 0 if nothing is known."""
        if word in self.rows_of[0]:
            return self.scores[self.rows_of[0][word]]
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [self.rows_of[n][g] for g in grams(word, n) if g in self.rows_of[n]]:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        """Remembers the scores of new words, with 1 at the end for those that have a letter."""
        new = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for k, word in enumerate(words):
            text = word.decode()
            if any(map(str.isalpha, text)):
                new[k, :-1], new[k, -1] = self.word_scores(text), 1
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.known_scores = np.concatenate([self.known_scores, new])

    def predict(self, data: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
        """(language or ``und``, share of the best language in the posterior) of each text."""
        words, _, first = distinct_words(data, starts, LETTERS)
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        width = len(self.languages) + 1
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        each = self.known_scores[own[words.indices.to_numpy(zero_copy_only=False)]].astype(float) if len(words) else np.zeros((0, width))
        sums = np.add.reduceat(np.vstack([each, np.zeros((1, width))]), first[:-1], axis=0) * (np.diff(first) > 0)[:, None]
        if not self.languages:
            return ["und"] * len(sums), np.zeros(len(sums))
        points = sums[:, :-1]
        chances = np.exp(points - points.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        letters = sums[:, -1] > 0
        names = [self.languages[k] if yes else "und" for k, yes in zip(chances.argmax(axis=1), letters, strict=True)]
        return names, np.where(letters, chances.max(axis=1), 0.0)


def training_texts(labelled: DataFrame, texts_per_language: int, letters_per_language: int) -> DataFrame:
    """(text, lang) of a bounded sample: different texts of each language, in the order of their hashes."""
    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    ).withColumn("name", F.xxhash64("text"))
    sizes = known.groupBy("lang", "name").agg(F.max(F.length("text").cast("bigint")).alias("length"))
    order = Window.partitionBy("lang").orderBy("name")
    first = sizes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    first = first.withColumn("before", F.sum("length").over(order) - F.col("length")).where(F.col("before") < letters_per_language)
    last = first.groupBy("lang").agg(F.max("name").alias("last"))
    return known.join(F.broadcast(last), "lang").where("name <= last").dropDuplicates(["lang", "name"]).select("text", "lang")


def train(labelled: DataFrame, texts_per_language: int = 4_000, letters_per_language: int = 20_000_000, min_count: int = 2) -> LanguageModel:
    """A model of the languages in ``lang``, from (text, lang).

    It is fitted on a sample: of each language up to ``texts_per_language``
    different texts, fewer if they have more than ``letters_per_language``
    characters together, but always one.  Copies of a text count once, so they
    can neither crowd out a language nor hide it.  Words and n-grams that occur
    less than ``min_count`` times in a language's sample are left out, unless
    the sample has no others.  Rows with a null text or lang are ignored.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    drawn = training_texts(labelled, texts_per_language, letters_per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()  # counts and models need the room if this worker encoded texts before
        for batch in batches:
            data, starts = lowered(batch["text"])
            words, _, first = distinct_words(data, starts, LETTERS)
            distinct, each = [w.decode() for w in words.dictionary.to_pylist()], words.indices.to_numpy(zero_copy_only=False)
            languages = np.repeat(np.array(batch["lang"].to_pylist(), object), np.diff(first))
            counts: Counter = Counter()
            for (language, word), count in Counter(zip(languages.tolist(), each.tolist(), strict=True)).items():
                counts[0, language, distinct[word]] += count
                for n in range(1, LONGEST_GRAM + 1):
                    for gram in grams(distinct[word], n):
                        counts[n, language, gram] += count
            keys = list(zip(*counts, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_pydict({
                "n": pa.array(keys[0], pa.int32()), "lang": pa.array(keys[1], pa.string()),
                "term": pa.array(keys[2], pa.string()), "count": pa.array(list(counts.values()), pa.int64()),
            })

    counts = drawn.select("text", "lang").mapInArrow(counted, "n int, lang string, term string, count bigint")
    totals = counts.groupBy("n", "lang", "term").agg(F.sum("count").alias("count"))
    same = Window.partitionBy("n", "lang")
    kept = totals.withColumn("most", F.max("count").over(same)).withColumn("total", F.sum("count").over(same)).where(F.col("count") >= F.least(F.lit(min_count), F.col("most")))
    return LanguageModel([tuple(r) for r in kept.select("n", "lang", "term", "count", "total").collect()])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), which replace columns of these names.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            names, scores = [], []
            data, starts = lowered(batch["text"])
            for first, last in slices(starts):
                own = starts[first : last + 1]
                found = shared.value.predict(data[own[0] : own[-1]], own - own[0])
                names += found[0]
                scores += found[1].tolist()
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predicted, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that has not seen a fifth of them (``held_out``)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")

"""Personal data in texts: values found by their form, and words that give such a value away.

E-mail and IP addresses, card and telephone numbers are found by patterns.  Each
distinct value is an entity to protect.  Deleting it may not be enough: a word
that stands beside it again and again tells who is meant.  How much it tells
follows from the corpus.  With p for shares of texts, a value c carries
-log p(c) of information, and a word t beside it reveals log(p(c, t) / (p(c) p(t)))
of that.  The quotient is the word's disclosure, 1 if the word stands nowhere but
with that value.  In texts that name the value, words of high disclosure are
removed, those of medium disclosure are generalised, and others stay.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.storage import fresh_dir

# A match starts at the first character of its run, or where the last match ended, so that a
# long run is tried once.  "++" takes all it can without ever giving back.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# A word that may reveal a value: letters between white space, perhaps with marks behind it.
MARKS = ".,;:!?"
BEFORE, AFTER = r"(?<!\S)", rf"(?=[{MARKS}]*+(?:\s|$))"
TERM = r"^\p{L}{3,}+$"
# Words are sought by their hashes in a table of this many bytes, whatever their number.  The table is part of the
# plan, which the driver keeps and prints several times.
BUCKETS = 1 << 18
# Spark's bitmap aggregate makes pieces of this many bits.
PIECE_BITS = 1 << 15
# Sums over long arrays are made in blocks of this many elements.
BLOCK = 128


def _digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _every(value: Column) -> Column:
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running_totals(lengths: Column) -> Column:
    """The sums of the first 1, 2, ... elements, in time that hardly grows faster than their number."""

    def total(first: Column, count: Column) -> Column:
        return F.aggregate(F.slice(lengths, first + 1, count), F.lit(0), lambda a, b: a + b)

    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int"))
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, k: F.array_append(sums, F.element_at(sums, -1) + total(k * BLOCK, F.lit(BLOCK))))
    return _with(before, lambda sums: F.transform(lengths, lambda _, k: sums[F.floor(k / BLOCK).cast("int")] + total(k - k % BLOCK, k % BLOCK + 1)))


def _spans(text: Column, pattern: Column, kind: str, valid: Callable[[Column], Column]) -> Column:
    """(kind, start, end, value) of each valid match, in code points, the end exclusive."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.length(gap) + F.length(value))
        ends = _with(steps, _running_totals)
        spans = F.zip_with(found, ends, lambda value, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
        return F.filter(spans, lambda span: valid(span["value"]))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _replaced(text: Column, pattern: Column, valid: Callable[[Column], Column], by: Callable[[Column], Column]) -> Column:
    """``text`` with each valid match replaced."""

    def joined(found: Column) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.concat(gap, F.when(value.isNull(), "").when(valid(value), by(value)).otherwise(value)))
        return F.array_join(pieces, "")

    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, joined(found)).otherwise(text))


def found_values(text: Column) -> Column:
    """(kind, start, end, value) of all personal values in a text, by kind, then by place."""
    return F.concat(*(_spans(text, F.lit(pattern), kind, partial(_valid, kind)) for kind, pattern in PATTERNS.items()))


def _text_name(text: str) -> Column:
    """A name of 96 bits that equal texts share."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def _words(text: str | Column) -> Column:
    """The different words of a text, without marks behind them."""
    return F.array_distinct(F.transform(F.split(text, r"\s+"), lambda word: F.rtrim(word, F.lit(MARKS))))


def _bucket(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(BUCKETS - 1)


def _hashed_table(terms: DataFrame) -> bytes:
    """A one at the place of each term's hash; 32 KB at most reach the driver."""
    places = terms.select(_bucket(F.col("term")).alias("place"))
    pieces = places.groupBy(F.floor(F.col("place") / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.col("place") % PIECE_BITS).alias("bits"))
    spread = [bytes(byte >> k & 1 for k in range(8)) for byte in range(256)]
    table = bytearray(BUCKETS)
    for row in pieces.collect():
        table[row["piece"] * PIECE_BITS : (row["piece"] + 1) * PIECE_BITS] = b"".join(map(spread.__getitem__, row["bits"]))
    return bytes(table)


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that Spark knows its size when it plans a join."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def disclosing_terms(docs: DataFrame, reach: int = 100, min_texts: int = 3, least: float = 0.75) -> DataFrame:
    """(name, term, disclosure) of the words that reveal a value in the text of that name.

    A word counts if it stands within ``reach`` characters of the value in at
    least ``min_texts`` different texts; copies of a text count once.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text != ''")
    held = texts.select("text", found_values(F.col("text")).alias("found")).where("size(found) > 0")
    around = F.concat(
        F.regexp_replace(F.substring("text", F.greatest(F.col("at.start") - reach, F.lit(0)) + 1, F.least(F.col("at.start"), F.lit(reach))), r"^\S+", ""), F.lit(" "),
        F.regexp_replace(F.substring("text", F.col("at.end") + 1, F.lit(reach)), r"\S+$", ""),
    )
    value = F.struct("at.kind", F.when(F.col("at.kind") == "email", F.lower("at.value")).otherwise(_digits(F.col("at.value"))).alias("value"))
    places = held.select(_text_name("text").alias("name"), "text", F.explode("found").alias("at")).select("name", value.alias("value"), around.alias("around"))
    beside = places.select("name", "value", F.explode_outer(F.filter(_words("around"), lambda word: word.rlike(TERM))).alias("term")).distinct()
    beside = _kept(beside, "words_beside_values")

    total = F.lit(float(texts.select(_text_name("text").alias("name")).distinct().count()))

    def disclosure(with_term: str) -> Column:
        return F.log(F.col("both") * total / (F.col("with_value") * F.col(with_term))) / F.log(total / F.col("with_value"))

    pairs = beside.where("term IS NOT NULL").groupBy("value", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_texts)
    values = beside.select("name", "value").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("with_value")).where(F.col("with_value") < total)
    # The texts with a term beside any value are some of those with the term.  Where even they are too many, as
    # with all common words, the term needs no count over the corpus.
    some = beside.select("name", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("with_term_at_least"))
    pairs = pairs.join(values, "value").join(some, "term").where(disclosure("with_term_at_least") >= least)
    pairs = _kept(pairs, "revealing_words")
    table = F.lit(_hashed_table(pairs))
    # Of all words of the corpus only those go on that may be among the terms.
    likely = F.filter(_words("text"), lambda word: F.substring(table, _bucket(word).cast("int") + 1, F.lit(1)) == F.lit(b"\x01"))
    words = texts.select(_text_name("text").alias("name"), F.explode(likely).alias("term"))
    counts = words.join(pairs.select("term").distinct(), "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    rated = pairs.join(counts, "term").select("value", "term", disclosure("with_term").alias("disclosure"))
    return beside.join(rated.where(F.col("disclosure") >= least), ["value", "term"]).groupBy("name", "term").agg(F.max("disclosure").alias("disclosure"))


def _any_of(terms: Column) -> Column:
    """A pattern for the given words; without words it matches nothing."""
    return F.when(F.size(terms) > 0, F.concat(F.lit(BEFORE + "(?:"), F.array_join(terms, "|"), F.lit(")" + AFTER))).otherwise(F.lit("(?!)"))


def sanitised(docs: DataFrame, generalise_from: float = 0.75, remove_from: float = 0.95, **context: int) -> DataFrame:
    """Adds ``spans``, (kind, start, end, value) of all that is personal, and ``sanitised_text``; both replace columns of these names.

    In the new text a value gives way to its kind in angle brackets.  Words that
    reveal it (kind ``term``) are removed from a disclosure of ``remove_from``
    on; from ``generalise_from`` on they become <name> with a capital letter and
    <word> without.  They are sought only in texts that hold the value, so a text
    without personal values stays as it is.  A null text has no spans and stays
    null.  See :func:`disclosing_terms` for ``reach`` and ``min_texts``.
    """
    terms = _kept(disclosing_terms(docs, least=generalise_from, **context).groupBy("name").agg(
        F.array_sort(F.collect_list(F.when(F.col("disclosure") >= remove_from, F.col("term")))).alias("removed"),
        F.array_sort(F.collect_list(F.when(F.col("disclosure") < remove_from, F.col("term")))).alias("general"),
    ), "revealing_words_of_texts")
    kept = [c for c in docs.columns if c.lower() not in ("spans", "sanitised_text")]
    given = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("given")
    found = docs.select(given, found_values(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("found"))
    # Rows without personal values match no name; a name of their own spreads them over the tasks.
    held = F.size("found") > 0
    named = found.withColumn("text", F.col("given.text").cast("string")).withColumn("name", F.when(held, _text_name("text")).otherwise(F.struct(F.monotonically_increasing_id().alias("a"), F.lit(None).cast("int").alias("b"))))
    joined = named.join(terms, "name", "left")
    none = F.array().cast("array<string>")
    removed, general = F.coalesce("removed", none), F.coalesce("general", none)
    revealing = _spans(F.col("text"), _any_of(F.concat(removed, general)), "term", _every)
    spans = F.when(F.col("removed").isNull(), F.col("found")).otherwise(F.concat("found", revealing))
    result = joined.select("given", "text", held.alias("held"), removed.alias("removed"), general.alias("general"), spans.alias("spans"), F.when(held, F.col("text")).alias("new"))
    new = F.col("new")
    for kind, pattern in PATTERNS.items():
        result = result.withColumn("new", _replaced(new, F.lit(pattern), partial(_valid, kind), lambda _, kind=kind: F.lit(f"<{kind}>")))
    result = result.withColumn("new", _replaced(new, _any_of(F.col("removed")), _every, lambda _: F.lit("")))
    result = result.withColumn("new", _replaced(new, _any_of(F.col("general")), _every, lambda word: F.when(F.initcap(word) == word, "<name>").otherwise("<word>")))
    return result.select("given.*", "spans", F.when(F.col("held"), new).otherwise(F.col("text")).alias("sanitised_text"))


def _equal(kind: str, value: Column) -> Column:
    return F.when(value == kind, value)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is personal in every document: counts by kind, digests of the places and of the text without it."""
    found = sanitised(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, partial(_equal, kind)))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    values = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_listed(values), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), F.sha2("sanitised_text", 256).alias("sanitised_sha256"))

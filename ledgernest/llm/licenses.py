"""Finding licence statements in texts by an exact set-similarity join.

Templates are word sequences, from two words to whole licence texts.  A text is looked at in overlapping blocks
of words, and a block matches a template if it holds at least a given share of
the template's distinct words.  Words are ordered by how many documents hold
them, the rarest first.  A template that reaches its share must then share one
of its first few words with the block, so only places of these rare words are
joined with the templates; length and position filters drop more pairs before
the words are counted.  Phrases must also stand word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that must stand word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Usual statements and first sentences of licences, and their labels.
STATEMENTS = {
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-2",
    "released under the mit license": "mit-release",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "licensed under cc by 4 0": "cc-by-4",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-text",
}
# Blocks start every STEP words and are twice as long, so that any run of up to STEP + 1 words lies within one.
# Longer templates are looked for in blocks of twice, four times, ... that size.
STEP = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text: A-Z lower-cased, cut at every ASCII character but letters and digits; null is empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def ordered_templates(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(template, label, exact, phrase, step, size, needed, place, word): each template's prefix words, rarest first.

    ``docs`` has column words, ``templates`` (template, label, exact, phrase,
    step, share).  A template needs ``needed`` of its ``size`` distinct words; its
    prefix is its first size - needed + 1 words by document frequency.
    """
    vocabulary = templates.select(F.explode("phrase").alias("word")).distinct()
    # Templates are a parameter of the job, so their words can be sent to every task.
    counted = docs.select(F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
    ranked = templates.withColumn("word", F.explode(F.array_distinct("phrase"))).join(F.broadcast(counted), "word", "left")
    by_template = ranked.groupBy("template", "label", "exact", "phrase", "step", "share").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word"))).alias("order")
    )
    size = F.size("order")
    sized = by_template.withColumn("size", size).withColumn("needed", F.greatest(F.lit(1), F.ceil(size * F.col("share")).cast("int")))
    prefix = F.slice("order", F.lit(1), F.col("size") - F.col("needed") + 1)
    return sized.select("template", "label", "exact", "phrase", "step", "size", "needed", F.posexplode(prefix).alias("place", "entry")).select(
        "template", "label", "exact", "phrase", "step", "size", "needed", "place", F.col("entry.word").alias("word")
    )


def matching_blocks(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, template, label, exact, phrase, step, size, block, held, shared): blocks that reach a template's share.

    ``docs`` has (doc_id, words).  ``held`` has the words of block number ``block``, which starts at word step * block.
    """
    prefixes = F.broadcast(ordered_templates(docs, templates))
    places = docs.select("doc_id", "words", F.posexplode("words").alias("at", "word")).join(prefixes, "word")
    here = F.floor(F.col("at") / F.col("step")).cast("int")
    blocks = places.withColumn("block", F.explode(F.when(here > 0, F.array(here, here - 1)).otherwise(F.array(here))))
    held = blocks.withColumn("held", F.slice("words", F.col("block") * F.col("step") + 1, 2 * F.col("step"))).where(
        # Length: the block has enough words.  Position: enough of the template's words are left from this one on.
        (F.size("held") >= F.col("needed")) & (F.col("size") - F.col("place") >= F.col("needed"))
    )
    shared = F.size(F.array_intersect("phrase", "held"))
    matching = held.withColumn("shared", shared).where(F.col("shared") >= F.col("needed"))
    return matching.drop("words", "at", "word", "place", "needed").dropDuplicates(["doc_id", "template", "block"])


def license_places(docs: DataFrame, phrases: dict[str, str], statements: dict[str, str], share: float = 0.8) -> DataFrame:
    """(doc_id, label, exact, start, score), a row per place of a phrase and per block that matches a statement.

    ``start`` is the number of the place's first word, from 0; null for statements.
    """
    rows = []
    for text, label, exact in [*((*p, True) for p in phrases.items()), *((*p, False) for p in statements.items())]:
        phrase, step = text.split(), STEP
        while len(phrase) > step + 1:
            step *= 2
        rows.append((text, label, exact, phrase, step, 1.0 if exact else share))
    schema = "template string, label string, exact boolean, phrase array<string>, step int, share double"
    templates = docs.sparkSession.createDataFrame(rows, schema)
    found = matching_blocks(docs.select("doc_id", words("text").alias("words")), templates)
    # A phrase counts in the block where it starts in the first half, so each place counts once.
    starts = F.filter(
        F.sequence(F.lit(0), F.least("step", F.size("held")) - 1),
        lambda k: F.slice("held", k + 1, F.size("phrase")) == F.col("phrase"),
    )
    at = F.explode(F.when(F.col("exact"), F.transform(starts, lambda k: (F.col("block") * F.col("step") + k).cast("bigint"))).otherwise(F.array(F.lit(None).cast("bigint"))))
    return found.select("doc_id", "label", "exact", at.alias("start"), (F.col("shared") / F.col("size")).alias("score"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS, share: float = 0.8) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    n_base counts the places of ``phrases``, first_word and last_word are the
    first and last of them.  ``labels`` adds the statements of which a block of
    the text holds at least the share ``share`` of words; ``score`` is the largest share
    found, 0 without any.  Rows that share a doc_id are taken together; a null
    text is empty.
    """
    docs = docs.select("doc_id", "text")
    places = license_places(docs, phrases, statements, share)
    nothing = (F.lit(None).cast("string").alias("label"), F.lit(None).cast("boolean").alias("exact"), F.lit(None).cast("bigint").alias("start"), F.lit(0.0).alias("score"))
    sizes = docs.select("doc_id", F.size(words("text")).cast("bigint").alias("n_words"), *nothing)
    every = sizes.unionByName(places.withColumn("n_words", F.lit(0).cast("bigint")))

    def joined(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    return every.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.count("start").alias("n_base"),
        F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        joined(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

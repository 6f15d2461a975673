"""Phrases against plain counting."""

import random
import re
from collections import Counter

from ledgernest.llm.collocations import collocations
from tests.llm.conftest import SCHEMA


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts.update((lang, tuple(words[k : k + n])) for k in range(len(words) - n + 1))
    frequent = {key: n for key, n in counts.items() if n >= min_count}
    covered = set()
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            covered |= {(lang, words[k : k + size]) for k in range(len(words) - size + 1) if frequent[lang, words[k : k + size]] == n}
    found = []
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in covered:
            cuts = [(1000 * a * totals[lang] // (frequent[lang, words[:k]] * frequent[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), frequent[lang, words[:k]], frequent[lang, words[k:]], totals[lang]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def made_up_texts(seed):
    """Texts over few words, one of them in a third of all places, with odd characters inside words."""
    rng = random.Random(seed)
    words = ["the"] * 12 + ["Of", "new", "york", "city", "a", "a\x01", "a\x01b", "é", "漢字", "-", "|", "x-y"] + ["new york city hall"] * 2
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", "\r\n"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [(t, rng.choice(["en", "en", "fr", "", None])) for t in texts] + [(None, "en"), ("", None), (" . ", "de"), ("b c " * 3000, "long")]


def test_phrases_equal_plain_counting(spark):
    rows = made_up_texts(1)
    docs = spark.createDataFrame([(k, t, lang, None, None, "x", 7.0, 1, "f") for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    for min_count, top in ((3, 2000), (20, 7)):
        found = sorted(tuple(r) for r in collocations(docs, min_count, top=top).collect())
        want = plain_collocations(rows, min_count, top)
        assert len(want) > 15 and found == sorted(want)


def test_phrases_of_documents(corpus):
    rows = [(r.text, r.lang) for r in corpus.select("text", "lang").collect()]
    assert sorted(tuple(r) for r in collocations(corpus, 10).collect()) == sorted(plain_collocations(rows, 10, 2000))


def test_no_documents_have_no_phrases(nothing):
    assert collocations(nothing).count() == 0

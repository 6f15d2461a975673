"""Languages, licences, fingerprints and chat transcripts against plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgernest.llm import chat, fingerprints, language, licenses
from tests.llm.conftest import ODD_TEXTS, SCHEMA, rows_of


def test_held_out_languages(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held_out = found.where("held_out").join(docs, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.98 * held_out.count() > 0


def test_languages_of_odd_rows(odd, nothing, corpus):
    model = language.train(corpus)
    found = {r.doc_id: r for r in language.identify(odd, model).collect()}
    letters = {k for k, t in enumerate(ODD_TEXTS, 1) if any(map(str.isalpha, t or ""))}
    assert {k for k, r in found.items() if r.lang_pred != "und"} == letters
    assert all(0 <= r.score <= 1 and r.label == "x" for r in found.values())
    assert language.identify(nothing, model).count() == 0
    assert {r.lang_pred for r in language.identify(odd, language.train(nothing)).collect()} == {"und"}


def plain_language(rows):
    """A function that scores a text as the model should, in plain Python."""
    counts, totals = Counter(), Counter()

    def words(text):
        return [w for w in re.findall("[a-z\x80-\U0010ffff]+", text.lower())]

    for text, lang in {r for r in rows if None not in r}:
        for word in words(text):
            for n, term in [(0, word), *((n, f" {word} "[k : k + n]) for n in range(1, 5) for k in range(len(word) + 3 - n))]:
                counts[n, lang, term] += 1
    most = Counter()
    for (n, lang, _), count in counts.items():
        most[n, lang] = max(most[n, lang], count)
        totals[n, lang] += count
    counts = {key: c for key, c in counts.items() if c >= min(2, most[key[:2]])}
    langs, known = sorted({lang for _, lang in totals}), {(n, term) for n, _, term in counts}

    def log_frequency(n, lang, term):
        return math.log((counts.get((n, lang, term), 0) + 0.5) / (totals[n, lang] + 1))

    def scores(text):
        sums, letters = dict.fromkeys(langs, 0.0), False
        for word in words(text or ""):
            if not any(map(str.isalpha, word)):
                continue
            letters = True
            tries = [(0, [word]), *((n, [f" {word} "[k : k + n] for k in range(len(word) + 3 - n)]) for n in (4, 3, 2, 1))]
            n, terms = next(((n, own) for n, all_terms in tries if (own := [t for t in all_terms if (n, t) in known])), (0, []))
            for lang in langs if terms else ():
                sums[lang] += sum(log_frequency(n, lang, t) for t in terms) / len(terms)
        best = max(langs, key=lambda lang: sums[lang])
        return (best, 1 / sum(math.exp(s - sums[best]) for s in sums.values())) if letters else ("und", 0.0)

    return scores


def test_languages_equal_plain_scores(corpus, odd):
    rows = [(r.text, r.lang) for r in corpus.select("text", "lang").collect()]
    scores, model = plain_language(rows), language.train(corpus)
    for docs in (corpus, odd):
        for r in language.identify(docs, model).select("text", "lang_pred", "score").collect():
            lang, score = scores(r.text)
            assert abs(r.score - score) < 1e-2 and (r.lang_pred == lang or abs(score - 0.5) < 1e-2)


def test_copies_do_not_hide_a_language(spark):
    # made-up texts: one French text in very many copies beside a few English and German ones
    english, german = [f"the house number {k} is near the old river" for k in range(40)], [f"das Haus Nummer {k} steht am alten Fluss" for k in range(3)]
    french = "le chat de la voisine dort sur la chaise"
    rows = [(french, "fr")] * 5000 + [(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "es"), ("sin idioma", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert language.training_texts(docs, 20, 10**6).groupBy("lang").count().collect() and {
        r.lang: r["count"] for r in language.training_texts(docs, 20, 10**6).groupBy("lang").count().collect()
    } == {"fr": 1, "en": 20, "de": 3}
    assert {r.lang: r["count"] for r in language.training_texts(docs, 20, 50).groupBy("lang").count().collect()} == {"fr": 1, "en": 2, "de": 2}
    model = language.train(docs, texts_per_language=20)
    asked = spark.createDataFrame([("the river",), ("la voisine",), ("das Haus",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["en", "fr", "de"]


def plain_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_licenses(spark, data_root, odd, nothing):
    # made-up licence lines, some at the edges of blocks, some with their words apart
    texts = ["MIT License", "license mit", "w " * 30 + "GNU General, Public\nLicense cc-by", "w " * 63 + "cc by " * 40, "Ä-cc by",
             "Released under this MIT license", "apache " * 70 + "license"]
    made = spark.createDataFrame(rows_of(texts), SCHEMA)
    for docs in (made, odd, spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")):
        want = {r.doc_id: plain_licenses(r.text) for r in docs.select("doc_id", "text").collect()}
        found = licenses.scan_licenses(docs).collect()
        assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == want
        assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert "mit-release" in {r.doc_id: r.labels for r in licenses.scan_licenses(made).collect()}[6]
    assert licenses.scan_licenses(nothing).count() == 0


def plain_statements(text, statements, share):
    """(labels, best share) of the statements of which an overlapping block of words holds enough."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    labels, best = set(), 0.0
    for statement, label in statements.items():
        step, wanted = 32, set(statement.split())
        while len(statement.split()) > step + 1:
            step *= 2
        for at in range(0, len(words), step):
            held = len(wanted & set(words[at : at + 2 * step]))
            if held >= max(1, math.ceil(len(wanted) * share)):
                labels.add(label)
                best = max(best, held / len(wanted))
    return labels, best


def test_statements_of_any_length(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(900)]
    # made-up licence texts of up to 700 words
    statements = {" ".join(rng.choices(vocabulary, k=n)): f"long-{n}" for n in (5, 33, 34, 120, 700)}

    def changed(text, part):
        return " ".join(w if rng.random() > part else "changed" for w in text.split())

    texts = [" ".join([*rng.choices(vocabulary, k=before), changed(t, part), *rng.choices(vocabulary, k=30)]) for t in statements for before in (0, 50, 777) for part in (0, 0.1, 0.3)]
    docs = spark.createDataFrame(rows_of([*texts, None, ""]), SCHEMA)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, {"w1 w2": "pair"}, statements).collect()}
    for k, text in enumerate([*texts, None, ""], 1):
        labels, best = plain_statements(text, statements, 0.8)
        assert set(filter(None, found[k].labels.split(","))) - {"pair"} == labels and (found[k].n_base or abs(found[k].score - best) < 1e-9)
    assert {label for r in found.values() for label in r.labels.split(",")} >= set(statements.values())


def test_fingerprints_estimate_the_shared_words(corpus, odd):
    def words(text):
        return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode()))

    rows = corpus.orderBy("doc_id").select("text").collect()
    pairs = [(k, a.text, b.text[: len(b.text) // 2] + a.text[len(a.text) // 2 :]) for k, (a, b) in enumerate(zip(rows, rows[1:], strict=False))]
    df = corpus.sparkSession.createDataFrame(pairs, "k int, text string, other string")
    found = {r.k: r.near for r in fingerprints.compared(df, "text", {"other": "near"}).collect()}
    errors = [found[k] - sum((words(a) & words(b)).values()) / sum((words(a) | words(b)).values()) for k, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.02 and sum(e * e for e in errors) / len(errors) < 0.08**2
    marked = fingerprints.compared(odd.select("doc_id", "text", F.col("text").alias("same")), "text", {"same": "near"}).collect()
    assert {r.near for r in marked} == {1.0} and {len(r.text_fingerprint) for r in marked} == {256}


@pytest.mark.parametrize("text", ["", "<|", "<|im_end|>\n", r"<\|im_start|><\\\| <", "plain <b> | \\", "</s>[INST] ok [/INST]", "~1~0\n"])
def test_transcripts_read_back(spark, text):
    # made-up texts that look like control strings
    events = [(1, 2, 1, "message", "assistant", text), (1, 1, 0, "message", f"us<|er\n~{text}", text), (1, 3, 2, "message", None, None)]
    df = spark.createDataFrame(events, "conv_id bigint, seq bigint, message bigint, kind string, role string, text string")
    segments = chat.rendered(chat.final_messages(df))
    found = segments.select(chat.parsed(chat.formatted()).alias("turns"), chat.loss_text().alias("loss"), chat.formatted().alias("all")).first()
    assert [tuple(t) for t in found.turns] == [(f"us<|er\n~{text}", text), ("assistant", text), ("", "")]
    assert found.loss == text and found.all.count("<|im_start|>") == found.all.count("<|im_end|>") == 3


def test_events_fold_into_final_messages(spark):
    # a made-up log: streamed deltas, a regeneration and an edit, stored out of order
    log = [(1, 5, 2, "delta", None, "ye"), (1, 1, 1, "message", "user", "Helo"), (1, 2, 2, "message", "assistant", "H"), (1, 3, 2, "delta", None, "i"),
           (1, 4, 2, "regenerate", None, "B"), (1, 6, 1, "edit", None, "Hello"), (2, 1, 1, "delta", "assistant", "a"), (2, 2, 1, None, None, "b")]
    df = spark.createDataFrame(log, "conv_id bigint, seq bigint, message bigint, kind string, role string, text string")
    found = {(r.conv_id, r.message): (r.role, r.text) for r in chat.final_messages(df).collect()}
    assert found == {(1, 1): ("user", "Hello"), (1, 2): ("assistant", "Bye"), (2, 1): ("assistant", "ab")}
    assert chat.transcript_digests(df.limit(0)).count() == 0

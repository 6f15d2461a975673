"""Personal data against plain Python, and words that give it away."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgernest.llm import personal_data
from tests.llm.conftest import SCHEMA, rows_of

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_values(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(n) <= 255 for n in m[0].split(".")) if kind == "ip" else False,
                     "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if valid:
                found.append((kind, m.start(), m.end(), m[0]))
    return found


# Made-up values and near misses; none belongs to anybody.
MADE_UP = [
    "a@b.com_x@y.org a.@b..c a@b.c.d.e. @x.y %@-.- é@x.y x@é.y", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3 1.2.3.4444",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111 5500000000000004  4111111111111111 1", "+1 (386) 555-3733, ++49 30 123456-7 +1234567 +12345678901234567 +1 . 2",
    "😀 漢字 a@b.cd 😀 +1 (386) 555-3733 4111111111111111", "a" * 200_000 + "@", "1" * 100_000, "1 " * 50_000, "+1" + " " * 50_000, "x@y.zz " * 3000, "1." * 50_000,
]


def test_values_equal_plain_matches(spark, corpus, odd, nothing):
    made = spark.createDataFrame(rows_of(MADE_UP), SCHEMA)
    for docs in (made, odd, corpus):
        found = personal_data.sanitised(docs).select("doc_id", "text", F.filter("spans", lambda s: s["kind"] != "term").alias("spans")).collect()
        assert found and all([tuple(s) for s in r.spans] == plain_values(r.text) for r in found)
    assert personal_data.sanitised(nothing).count() == 0


def test_digests_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = personal_data.document_personal_data(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == len(texts)
    for r in found:
        values = plain_values(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in values)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(v[0] == kind for v in values) for kind in PLAIN)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
        assert values or not r.spans


def test_words_that_give_a_value_away(spark):
    # made-up people and addresses; "Quillon" stands beside one address only, "porter" mostly, "the" everywhere
    named = [f"Text {k} {'abcdef'[k]}: write to Quillon the porter at q.lamb@mail.example or call" for k in range(6)]
    others = [f"In {k} we met the {'porter' if k < 2 else 'guest'} of house number {k} by the river" for k in range(60)]
    docs = spark.createDataFrame(rows_of([*named, *others, None, "", named[0], "Quillon is a word here"]), SCHEMA)
    found = {r.doc_id: r for r in personal_data.sanitised(docs, remove_from=0.93).collect()}
    terms = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found.values()}
    assert all("Quillon" in terms[k] and "porter" in terms[k] and "the" not in terms[k] for k in (1, 6, 69))
    assert not any(terms[k] for k in found if k not in (*range(1, 7), 69))
    assert "<email>" in found[1].sanitised_text and "Quillon" not in found[1].sanitised_text and "the <word> " in found[1].sanitised_text
    assert found[7].sanitised_text == others[0] and found[67].sanitised_text is None and found[70].sanitised_text == "Quillon is a word here"
    for r in found.values():
        assert all(r.text[s.start : s.end] == s.value for s in r.spans) and r.label == "x"


def test_copies_of_one_text_reveal_nothing(spark):
    # a made-up address in many copies of one text, which say no more than one does
    docs = spark.createDataFrame(rows_of(["Mail Quillon at q.lamb@mail.example now"] * 20 + [f"other text {k}" for k in range(20)]), SCHEMA)
    assert {s.kind for r in personal_data.sanitised(docs).collect() for s in r.spans} == {"email"}

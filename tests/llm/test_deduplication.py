"""Near duplicates, repeated lines, repeated passages and benchmark leaks against brute force."""

import hashlib
import random
import re

import numpy as np
import xxhash

from ledgernest.llm import decontamination, line_dedup, simhash, substring_dedup
from tests.llm.conftest import ODD_TEXTS, SCHEMA, rows_of


def plain_simhash(text, size=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[ \t-\r]+", lower) if w]
    runs = [" ".join(words[k : k + size]) for k in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, most=2):
    group = {k: k for k in values}
    for a in sorted(values):
        for b in sorted(values):
            if a < b and (values[a] ^ values[b]).bit_count() <= most and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates(corpus, odd):
    for docs in (corpus, odd):
        rows = docs.select("doc_id", "text").collect()
        values = {r.doc_id: plain_simhash(r.text) for r in rows}
        found = simhash.near_duplicates(docs).collect()
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == values
        assert {r.doc_id: r.component_id for r in found} == plain_components(values)


def test_trie_walk_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(20)]
    values = np.unique(np.concatenate([base, *near]))
    labels = simhash.close_groups(values, values, 64, 2)
    assert dict(enumerate(labels.tolist())) == plain_components(dict(enumerate(values.tolist())))


WHITE = " \t\r\f\v"


def plain_line_dedup(rows, min_lines=2, min_words=10):
    """Deletes every line run of the least length, and every long line, that stands earlier."""
    singles, runs, kept = set(), set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip(WHITE)]
        names = [lines[k].rstrip(WHITE) for k in full]
        gone, own_singles, own_runs = set(), set(), set()
        for place, k in enumerate(full):
            if names[place] in singles | own_singles and len(names[place].split()) >= min_words:
                gone.add(k)
            own_singles.add(names[place])
            run = tuple(names[place : place + min_lines])
            if len(run) == min_lines:
                gone |= set(full[place : place + min_lines]) if run in runs or run in own_runs else set()
                own_runs.add(run)
        singles |= own_singles
        runs |= own_runs
        rest = [line for k, line in enumerate(lines) if k not in gone]
        kept.append((doc_id, text if not gone else "\n".join(rest) if any(map(str.strip, rest)) else None))
    return sorted(kept, key=str)


def test_repeated_lines(spark, corpus, odd):
    rng = random.Random(3)
    # made-up texts of few different lines, so that runs of many lengths repeat and overlap
    few = [(k, "".join(rng.choice("abcdefgh") + rng.choice(["\n", "\n", "\r\n", " \n\n", "\n \r\n"]) for _ in range(rng.randrange(40)))) for k in range(60)]
    made = spark.createDataFrame([(*r, *[None] * 7) for r in few], SCHEMA)
    for docs, least in ((corpus, 2), (odd, 2), (made, 2), (made, 3), (made, 5), (made, 8)):
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        found = [tuple(r) for r in line_dedup.without_repeated_lines(docs, least).select("doc_id", "text").collect()]
        null = {k for k, t in rows if t is None}
        assert sorted((r for r in found if r[0] not in null), key=str) == plain_line_dedup([r for r in rows if r[1] is not None], least)
        assert sum(r[0] in null for r in found) == len(null)


def test_long_runs_are_found_whole(spark):
    # made-up lines; the second text repeats 150 of them, the third 37 of those and its own beginning
    lines = [f"line {k}" for k in range(400)]
    texts = ["\n".join(lines[:200]), "\r\n".join(["x", *lines[30:180], "y"]), "\n".join([*lines[300:310], *lines[100:137], *lines[300:310]])]
    docs = spark.createDataFrame([(k, t, *[None] * 7) for k, t in enumerate(texts)], SCHEMA)
    singles = line_dedup._repeated(line_dedup.corpus_lines(docs))
    runs = line_dedup.repeated_runs(singles).select("doc.doc_id", "place", "n_lines", "first_doc.doc_id", "first_place").collect()
    assert sorted(map(tuple, runs)) == [(1, 1, 150, 0, 30), (2, 10, 37, 0, 100), (2, 47, 10, 2, 0)]


def test_lines_of_documents_with_one_id(spark):
    # made-up rows: one id with two texts, a row loaded twice, and rows without an id
    rows = [(1, "a b\nc"), (1, "d\ne f\ng"), (2, "d\ne f\nh"), (2, "d\ne f\nh"), (None, "a b\nc"), (None, "a b\nc")]
    docs = spark.createDataFrame([(*r, *[None] * 7) for r in rows], SCHEMA)
    found = sorted(map(str, (r.text for r in line_dedup.without_repeated_lines(docs).collect())))
    assert found == sorted(["a b\nc"] * 3 + ["d\ne f\ng", "h", "h"])


def test_repeated_passages(spark):
    rng = np.random.default_rng(4)

    def prose(n):
        return " ".join("".join(rng.choice(list("abcdefghiéß"), rng.integers(2, 9))) for _ in range(n))

    passage = prose(60)
    clean = [prose(200) for _ in range(30)]
    copies = [f"{prose(k)} {passage} {prose(50 - k)}" for k in range(1, 50, 5)]
    texts = clean + copies + [clean[3]]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    passages = substring_dedup.repeated_passages(docs)
    found = passages.collect()
    assert {r.doc_id for r in found} == {*range(32, 41), 41}
    assert {r.source_doc_id for r in found} == {31, 4}
    for r in found:
        part = texts[r.doc_id - 1].encode()[r.start : r.start + r.length].decode()
        assert part in texts[r.source_doc_id - 1]
    rest = {r.doc_id: r.text for r in substring_dedup.without_passages(docs, passages).select("doc_id", "text").collect()}
    assert all(rest[k] == texts[k - 1] for k in range(1, 32)) and rest[41] == ""
    assert all(r.rest_sha256 == hashlib.sha256(rest[r.doc_id].encode()).hexdigest() for r in found)
    # One doc_id with two texts, and a row loaded twice: they have no passages, and others keep theirs.
    more = docs.unionByName(spark.createDataFrame([(5, copies[0], *[None] * 7), (33, copies[1], *[None] * 7)], SCHEMA))
    assert {r.doc_id for r in substring_dedup.repeated_passages(more).collect()} == {r.doc_id for r in found} - {33}


def test_texts_are_cut_into_chunks_once(spark, monkeypatch):
    cut, seen = substring_dedup.chunks, spark.sparkContext.accumulator(0)

    def counted(docs):
        def rows(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return cut(docs).mapInArrow(rows, "digest bigint, doc_id bigint, start int, length int")

    monkeypatch.setattr(substring_dedup, "chunks", counted)
    text = " ".join(f"word{k}" for k in range(200))
    docs = spark.createDataFrame(rows_of([text, f"another start {text}"]), SCHEMA)
    assert substring_dedup.repeated_passages(docs).count() == 1
    assert seen.value == cut(docs).count()


def test_passages_end_where_the_texts_differ(spark):
    rng = np.random.default_rng(6)

    def prose(n):
        return " ".join("".join(rng.choice(list("abcdefghiéß"), rng.integers(2, 6))) for _ in range(n))

    def cut_to(text, n):
        return text.encode()[:n].decode(errors="ignore")

    passages = [cut_to(prose(80), n) for n in [152] * 60 + [140] * 20]
    texts = [f"{prose(40)} <{p}> {prose(40)}" for p in passages] + [f"{prose(30)} ({p}) {prose(30)}" for p in passages]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert sorted((r.doc_id, r.source_doc_id) for r in found) == [(81 + k, 1 + k) for k in range(60)]
    for r in found:
        assert texts[r.doc_id - 1].encode()[r.start : r.start + r.length].decode() == passages[r.doc_id - 81]


def test_odd_rows_have_repeated_passages(odd):
    assert {r.doc_id for r in substring_dedup.repeated_passages(odd).collect()} <= {9, 10}


def test_benchmark_leaks(spark, data_root, corpus, odd):
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    # made-up items: an odd one of each kind, and part of the very long text
    more = spark.createDataFrame([(1000 + k, t) for k, t in enumerate([*ODD_TEXTS[:9], " ".join(ODD_TEXTS[9].split()[500:1500])])], "item_id bigint, text string")

    def words_of(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())

    def shingles(words, size):
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} - {()}

    for docs, wanted in ((corpus, items), (odd, more)):
        texts = {(r.doc_id, size): shingles(words_of(r.text), size) for r in docs.collect() for size in range(1, 6)}
        sizes = {r.item_id: min(5, len(words_of(r.text))) for r in wanted.collect()}
        sets = {(r.item_id, sizes[r.item_id]): shingles(words_of(r.text), sizes[r.item_id]) for r in wanted.collect() if sizes[r.item_id]}
        want = {(d, i): len(a & b) / len(b) for (d, n), a in texts.items() for (i, size), b in sets.items() if n == size and len(a & b) >= 0.8 * len(b)}
        assert want and {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(docs, wanted).collect()} == want


def test_short_items_inside_long_documents(spark):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in rng.permutation(60_000)]
    texts = [words[k : k + 300] for k in range(0, len(words), 300)]
    docs = spark.createDataFrame(rows_of([" ".join(t) for t in texts]), SCHEMA)
    # made-up items of one to eight words, from a document's beginning and from further on
    items = [(k, " ".join(t[at : at + 1 + k % 8])) for k, (t, at) in enumerate((t, at) for t in texts for at in (3, 7, 150))]
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.item_id, r.doc_id, r.containment) for r in found) == [(k, 1 + k // 3, 1.0) for k, _ in items]


def test_empty_tables(spark, nothing, corpus):
    assert simhash.near_duplicates(nothing).count() == 0
    assert line_dedup.without_repeated_lines(nothing).count() == 0
    assert substring_dedup.repeated_passages(nothing).count() == 0
    no_items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contained_items(corpus, no_items).count() == 0
    assert decontamination.contained_items(nothing, no_items).count() == 0

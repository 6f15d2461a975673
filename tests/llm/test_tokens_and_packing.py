"""Token ids against whole-text encoding; packing and storing as exact round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgernest.llm import packing, token_store
from ledgernest.llm.tokens import encoded, tokenizer_path
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(tokenizer_path())
    found.encode_special_tokens = True
    return found


def ids_of(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_those_of_the_whole_text(tokenizer):
    rng = random.Random(1)
    parts = ["a", "The", "é", "à", "×", "'", "'s", "'ll", ".", ",", "|", "<|piece|>", "<|endoftext|>", " ", "  ", "\n", "\t", " ",
             " ", "　", "\x1c", "\x85", "1", "23", "漢字", "́", "😀", "_", "\x00", "²"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3_000)]
    found = [ids[a:b].tolist() for _, _, ids, at in encoded(pa.array(texts), None, 9) for a, b in zip(at[:-1], at[1:], strict=True)]
    assert found == [ids_of(tokenizer, t, 9) for t in texts]


def test_packed_pieces_hold_every_document(odd, tokenizer):
    rows = packing.pack(packing.token_pieces(odd, size=64, with_ids=True), size=64).collect()
    sequences, documents = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(r.ids) == r.length and crc(r.ids) == r.ids_crc32
        assert r.offset == len(sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(documents.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 64)
        documents[r.doc_id] += r.ids
    assert documents == {k: ids_of(tokenizer, t, 0) for k, t in enumerate(ODD_TEXTS, 1)}
    summed = packing.checksums(odd.sparkSession.createDataFrame(rows)).collect()
    assert [tuple(r) for r in summed] == [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.sequence_id, r.offset) for r in rows]
    assert max(map(len, sequences.values())) <= 64


def test_plans_hold_all_pieces_in_nearly_the_fewest_sequences():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 2049, 40_000), np.minimum(rng.lognormal(6, 1, 40_000).astype(int) + 1, 2048), np.full(999, 683)):
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        held = {}
        sequences = 0
        for pattern, n in packing.sequence_plan(counts, 2048):
            assert n > 0 and sum(pattern) <= 2048
            sequences += n
            for length in pattern:
                held[length] = held.get(length, 0) + n
        assert held == counts
        fewest = -(-int(lengths.sum()) // 2048) if len(counts) > 1 else 500
        assert sequences <= fewest * 1.01 + 1


def test_stored_tokens_read_back_in_document_order(spark, odd, scratch, tokenizer):
    token_store.write_tokens(odd, scratch)
    start, want = 0, []
    for k, text in enumerate(ODD_TEXTS, 1):
        ids = ids_of(tokenizer, text, 2)
        want.append((k, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_store.stored_spans(spark, scratch).collect())) == want
    some = token_store.read_tokens(spark, scratch, [4, 7])
    assert {r.doc_id: r.ids for r in some.collect()} == {k: ids_of(tokenizer, ODD_TEXTS[k - 1], 2) for k in (4, 7)}
    assert "PushedFilters: [In(doc_id, [4,7])]" in some._jdf.queryExecution().toString()


def test_empty_tables(spark, nothing, scratch):
    assert packing.pack(packing.token_pieces(nothing)).count() == 0
    token_store.write_tokens(nothing, scratch)
    assert token_store.stored_spans(spark, scratch).count() == 0

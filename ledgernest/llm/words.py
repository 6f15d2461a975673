"""Words of many texts at once, as array operations over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgernest.llm.hashing import BASE, mixed
from ledgernest.llm.tokens import text_buffers


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes in the given ranges (both ends included)."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Of lower-cased text: letters (all that is not ASCII counts as letters), and letters with digits.
LETTERS = byte_class((ord("a"), ord("z")), (0x80, 0xFF))
LETTERS_AND_DIGITS = LETTERS | byte_class((ord("0"), ord("9")))


def lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of the lower-cased texts in a row, where each starts plus the end)."""
    return text_buffers(pc.utf8_lower(texts.cast(pa.large_string())))


def word_spans(data: np.ndarray, starts: np.ndarray, kind: np.ndarray = LETTERS_AND_DIGITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each word, its end, each text's first word plus the end): longest runs of ``kind`` within a text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    inner = starts[(starts > 0) & (starts < len(data))]
    joined = inner[inside[inner] & inside[inner + 1]]  # a word at a text's end meets one at the next text's start
    begins[joined] = ends[joined] = True
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends), np.searchsorted(first, starts, "left")


def distinct_words(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """(the words of all texts in a row, where each begins, each text's first word plus the end)."""
    begins, ends, first = word_spans(data, starts, kind)
    # Every second range between the bounds is a word.
    bounds = np.empty(2 * len(begins) + 1, np.int64)
    bounds[:-1:2], bounds[1::2], bounds[-1] = begins, ends, len(data)
    ranges = pa.Array.from_buffers(pa.large_binary(), 2 * len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return ranges.take(pa.array(np.arange(0, 2 * len(begins), 2))).dictionary_encode(), begins, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``size`` words, each text's first run plus the end).

    A text of fewer words has one run, all of its words; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], runs)
    end = np.repeat(first[1:], runs)
    padded = np.append(words, np.zeros(size, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * BASE + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mixed(total), before

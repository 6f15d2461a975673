"""Token ids of whole texts, encoded on executors with the ``tokenizers`` library.

A byte-level BPE tokenizer first cuts a text into small pieces and encodes each
on its own, so a piece has the same ids wherever it stands.  :class:`Encoder`
finds pieces with array operations, encodes those that it does not remember and
puts the ids back together.  The result equals encoding the whole text in one call.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from ledgernest.llm.hashing import word_hashes
from ledgernest.llm.workers import return_freed_memory

# Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18
# Pieces remembered between slices, with at most so many ids each: 17 MB in a worker, whatever the texts.
# Every piece has one place.  A frequent piece that lost its place to another soon takes it back.
PLACES, LONGEST = 1 << 19, 6
# New pieces encoded in one call, whose result takes about a hundred bytes a token.
PIECES_AT_A_TIME = 2_500

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file to use: ``path``, or the 50k byte-level file in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts in a row, where each text starts plus the end); a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together have at most ``most`` bytes, or one longer text."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, last
        first = last


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``values[start : start + count]``, one after another."""
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64)
    return values[at + np.repeat(starts - (ends - counts), counts)]


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 0x100 + k for k, byte in enumerate(others)}


class Encoder:
    """Encodes columns of texts to token ids with one byte-level BPE tokenizer file."""

    # Stands between pieces that are encoded together.  No piece holds it: a piece ends before the second "|".
    SEPARATOR = "<|piece|>"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        config = json.loads(self.tokenizer.to_str())
        split = config.get("pre_tokenizer") or {}
        if config.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer.add_special_tokens([self.SEPARATOR])
        self.merges, self.letters = self.tokenizer.model, byte_letters()
        self.separator = self.tokenizer.token_to_id(self.SEPARATOR)
        self.names, self.counts, self.ids = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.uint8), np.zeros((PLACES, LONGEST), np.uint32)

    @staticmethod
    def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces start: at a text, at white space after a word, at a mark after a letter.

        The tokenizer never joins text across these places.  A place after a
        character that may itself be a space outside ASCII is left out, which
        only makes a piece longer.
        """
        before, here = data[:-1], data[1:]
        cut = np.flatnonzero((_SPACE[here] & ~_SPACE[before]) | (_MARK[here] & _LETTER[before])) + 1
        last, lead = data[cut - 1], data[np.maximum(cut - 2, 0)]
        first = np.zeros(len(data) + 1, bool)
        first[cut[(last < 0x80) | ((lead >= 0xC3) & (lead <= 0xDF))]] = True
        first[starts] = True
        return np.flatnonzero(first[:-1])

    def _encode_joined(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece, from one call for all of them, with the separator after each."""
        joined = self.SEPARATOR.encode().join([*pieces, b""]).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.separator)
        return [ids[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends, strict=True)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces in a row, how many each has)."""
        found: list = [None] * len(pieces)
        others = []
        for k, piece in enumerate(pieces):
            word = piece.decode()
            # Letters with at most one space before them are never cut further, so they can go straight to the
            # merges.  Characters from U+0530 on may be letters in one Unicode version only.
            if (word[1:] if word[0] == " " else word).isalpha() and max(word) < "\u0530":
                found[k] = [token.id for token in self.merges.tokenize(piece.decode("latin-1").translate(self.letters))]
            else:
                others.append(k)
        for first in range(0, len(others), PIECES_AT_A_TIME):
            part = others[first : first + PIECES_AT_A_TIME]
            for k, ids in zip(part, self._encode_joined([pieces[k] for k in part]), strict=True):
                found[k] = ids
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text's ids start plus the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        cuts = self.piece_starts(data, starts)
        ends = np.append(cuts[1:], len(data))
        names = word_hashes(data, cuts, ends)
        place = (names & np.uint64(PLACES - 1)).astype(np.int64)
        missing = np.flatnonzero(self.names[place] != names)
        new, first, which = np.unique(names[missing], return_index=True, return_inverse=True)
        first = missing[first]
        raw = data.tobytes()
        found, sizes = self._encode_pieces([raw[a:b] for a, b in zip(cuts[first].tolist(), ends[first].tolist(), strict=True)])
        # The ids of known pieces stand in rows of the table, those of new ones behind it.
        ids = np.concatenate([self.ids.ravel(), found])
        begins = self.ids.size + np.cumsum(sizes) - sizes
        counts, at = self.counts[place].astype(np.int64), place * LONGEST
        counts[missing], at[missing] = sizes[which], begins[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        result = gathered(ids, at, counts), before[np.searchsorted(cuts, starts, "left")]
        self._remember(new, sizes, begins, ids)
        return result

    def _remember(self, names: np.ndarray, sizes: np.ndarray, begins: np.ndarray, ids: np.ndarray) -> None:
        """Puts short new pieces into their places, each in the stead of the piece that was there."""
        short = np.flatnonzero(sizes <= LONGEST)
        places, own = np.unique((names[short] & np.uint64(PLACES - 1)).astype(np.int64), return_index=True)
        own = short[own]
        self.names[places], self.counts[places] = names[own], sizes[own]
        for k in range(LONGEST):
            self.ids[places, k] = ids[np.minimum(begins[own] + k, len(ids) - 1)]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file: what it remembers serves all of its tasks."""
    made = Encoder(path)
    return_freed_memory()  # reading the file takes as much memory again as the encoder keeps
    return made


def release_encoders() -> None:
    """Frees what this worker remembers for encoding; the next encoding starts anew."""
    encoder.cache_clear()
    return_freed_memory()


def encoded(texts: pa.Array, path: str | None, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, their ids in a row, where each text's ids start plus the end), slice by slice.

    ``end_id`` follows every text; a null text is that id alone.
    """
    data, starts = text_buffers(texts)
    for first, last in slices(starts):
        own = starts[first : last + 1]
        ids, before = encoder(tokenizer_path(path)).encode(data[own[0] : own[-1]], own - own[0])
        yield first, last, np.insert(ids, before[1:], end_id), before + np.arange(len(before))

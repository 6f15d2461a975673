"""64-bit hashes of many byte ranges at once."""

from __future__ import annotations

import functools

import numpy as np

# Texts are hashed in slices of about this many bytes; the tables of powers are as long.
HASHED_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)])) for base in (BASE, _BASE_INVERSE))


_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes (a polynomial over random byte values), equal for equal words."""
    powers, inverses = _powers(max(HASHED_BYTES, 1 << len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[begins]) * inverses[begins])


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))

"""Masks that hide values yet keep equal ones equal, for one secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(secret: str, purpose: str) -> str:
    """A key for one purpose; it tells nothing about the secret or other keys."""
    return hashlib.sha256(f"{len(purpose)}:{purpose}:{secret}".encode()).hexdigest()


def masked_text(value: Column, secret: str, name: str) -> Column:
    """A keyed digest; without the secret nobody can find a text by masking guesses."""
    key = F.lit(_key(secret, name))
    return F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)


def masked_id(value: Column, secret: str, name: str) -> Column:
    """Another 64-bit number for each 64-bit number, never the same for two.

    Each of six rounds changes one half of the bits by a keyed digest of the
    other half, which can be undone, so no two numbers meet.
    """
    low = F.lit(0xFFFFFFFF)
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(low)
    halves = F.struct(left.alias("left"), right.alias("right"))
    keys = F.array(*[F.lit(_key(secret, f"{name}:{k}")) for k in range(6)])

    def turned(half: Column, key: Column) -> Column:
        digest = F.conv(F.left(F.sha2(F.concat(key, half["right"].cast("string")), 256), F.lit(8)), 16, 10).cast("bigint")
        return F.struct(half["right"].alias("left"), half["left"].bitwiseXOR(digest).alias("right"))

    joined = F.aggregate(keys, halves, turned, lambda half: F.shiftleft(half["left"], 32).bitwiseOR(half["right"]))
    return F.when(value.isNotNull(), joined)

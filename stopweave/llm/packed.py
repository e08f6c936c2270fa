"""Tables of hashes that are dealt out by hash and kept as packed arrays.

A corpus has about as many distinct n-grams as words. One row per n-gram costs
several times the text, so each chunk of documents sends one packed array to
every hash partition instead. A hash is its partition plus 40 more bits, stored as five bytes, so the
chance that two n-grams meet stays the same as the corpus and the number of
partitions grow together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes whose n-grams fill one partition, which one task holds in memory.
PART_BYTES = 40_000_000
#: Bits of a hash besides its partition.
BITS = 40


def partitions_for(docs: DataFrame, text_col: str, part_bytes: int = PART_BYTES) -> int:
    """How many hash partitions the texts of a table need."""
    size: Column = F.sum(F.octet_length(text_col))
    return max(1, -(-int(docs.agg(F.coalesce(size, F.lit(0))).first()[0]) // part_bytes))


def deal(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts hashes of the same partition together, where each begins, and the bits left in that order."""
    part = hashes % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    begins = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    rest = (hashes // np.uint64(parts)) & np.uint64((1 << BITS) - 1)
    return order, begins, rest[order]


def to_bytes(rest: np.ndarray) -> bytes:
    return rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : BITS // 8].tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) * 8 // BITS, 8), np.uint8)
    wide[:, : BITS // 8] = np.frombuffer(packed, np.uint8).reshape(-1, BITS // 8)
    return wide.view("<u8").ravel()

"""Words of texts and 64-bit hashes of words and word windows, vectorised per chunk of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Odd multipliers: the base of the window hash, and the final mix that spreads it over all bits.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

# Lower-cases A-Z, keeps 0-9, a-z and every non-ASCII byte, and turns all else into spaces.
_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, as UTF-8. None has no words."""
    return text.encode().lower().split() if text else []


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, as UTF-8."""
    return text.encode().translate(_ALPHANUMERIC).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word; the same in every process."""
    objects = np.empty(len(words), dtype=object)
    objects[:] = words
    return pd.util.hash_array(objects, categorize=False)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words (none when there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k : k + n]
    out ^= out >> np.uint64(31)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def chunks(texts: list[str | None], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``max_chars`` characters, so that memory stays bounded."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text: all hashes, sorted within each text, and the count per text.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words = [spaced_words(t) for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = hash_words([w for ws in words for w in ws])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    sets = []
    for i, n in enumerate(lengths):
        own = hashes[starts[i] : starts[i + 1]]
        sets.append(np.unique(hash_windows(own, min(size, n))) if n else np.empty(0, np.uint64))
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), counts

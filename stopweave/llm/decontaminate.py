"""Finds passages of benchmark items in documents by a prefix-filtered join on word shingles.

An item's windows are sets of shingles. All of a window must occur in a document,
so one shingle is enough as its prefix: the rarest one over all windows. Only
documents that hold it at some place are candidates, its offset in the window
fixes where the window would start, and the words there are then compared one
by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopweave.llm.words import alphanumeric_words, chunks, hash_windows, hash_words
from stopweave.session import checkpoint_root

#: Consecutive item words that count as a leak.
WINDOW = 13
#: Words in a shingle (shorter windows are one shingle).
SHINGLE = 5
#: Windows in one broadcast index, about 200 bytes each. Larger benchmarks are matched block by block.
BLOCK_WINDOWS = 250_000
#: A document is contaminated from one hit word in so many words.
HIT_SHARE = 20

_WINDOWS = "item string, words string"
_MATCH = "struct<n_words: long, hits: array<struct<start: int, stop: int>>, items: array<string>>"


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Every distinct window of every item: ``item``, ``words``. Items without words have none."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            words = alphanumeric_words(text)
            size = min(window, len(words))
            out.append([b" ".join(words[i : i + size]).decode() for i in range(len(words) - size + 1)] if words else [])
        return pa.array(out, pa.list_(pa.string()))

    return items.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.explode(cut(F.col(text_col))).alias("words")
    ).distinct()


@dataclass
class WindowIndex:
    """Windows of one length, found by their rarest shingle."""

    length: int
    shingle: int
    keys: np.ndarray  # sorted prefix shingles, one entry per window
    offsets: np.ndarray  # where the shingle is in the window
    windows: list[tuple[bytes, list[str]]]  # words and the items that have them


def build_index(rows: list[tuple[str, str]]) -> list[WindowIndex]:
    """Index (item, words) rows, one part per window length."""
    items: dict[bytes, list[str]] = {}
    for item, words in rows:
        items.setdefault(words.encode(), []).append(item)
    by_length: dict[int, list[bytes]] = {}
    for words in sorted(items):
        by_length.setdefault(words.count(b" ") + 1, []).append(words)
    parts = []
    for length, windows in by_length.items():
        size = min(SHINGLE, length)
        hashes = hash_words([w for words in windows for w in words.split()]).reshape(-1, length)
        shingles = np.stack([hash_windows(row, size) for row in hashes])
        _, at, often = np.unique(shingles, return_inverse=True, return_counts=True)
        offsets = often[at.reshape(shingles.shape)].argmin(axis=1)
        keys = shingles[np.arange(len(windows)), offsets]
        order = np.argsort(keys, kind="stable")
        parts.append(WindowIndex(length, size, keys[order], offsets[order], [(windows[i], items[windows[i]]) for i in order]))
    return parts


def match_words(words: list[bytes], hashes: np.ndarray, index: list[WindowIndex]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of the words that windows cover, and the items whose windows occur."""
    spans, found = [], set()
    shingles = {size: hash_windows(hashes, size) for size in {part.shingle for part in index}}
    for part in index:
        own = shingles[part.shingle]
        low = np.searchsorted(part.keys, own, "left")
        places = np.flatnonzero((low < len(part.keys)) & (part.keys[np.minimum(low, len(part.keys) - 1)] == own))
        for place in places.tolist():
            key = own[place]
            at = int(low[place])
            while at < len(part.keys) and part.keys[at] == key:
                start = place - int(part.offsets[at])
                text, items = part.windows[at]
                if start >= 0 and b" ".join(words[start : start + part.length]) == text:
                    spans.append((start, start + part.length))
                    found.update(items)
                at += 1
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged, found


def _matches(text: Column, index) -> Column:
    """``index`` is a broadcast :func:`build_index` result."""

    @F.arrow_udf(_MATCH)
    def match(texts: pa.Array) -> pa.Array:
        values, out = texts.to_pylist(), []
        for start, stop in chunks(values):
            words = [alphanumeric_words(t) for t in values[start:stop]]
            hashes = hash_words([w for own in words for w in own])
            at = 0
            for own in words:
                hits, items = match_words(own, hashes[at : at + len(own)], index.value)
                at += len(own)
                out.append({"n_words": len(own), "hits": [{"start": a, "stop": b} for a, b in hits], "items": sorted(items)})
        kind = pa.struct(
            [("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("items", pa.list_(pa.string()))]
        )
        return pa.array(out, kind)

    return match(text)


def mark_contamination(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``hits`` (spans of words), ``items`` (sorted ids) and ``contaminated`` to every document.

    Null and empty texts have no words and are clean. Repeated items count once,
    items without an id go under the empty string, and an empty benchmark marks
    nothing. Documents are never shuffled, so it doesn't matter how many of them
    share a passage. The benchmark is counted first and broadcast in blocks of
    ``BLOCK_WINDOWS`` windows; documents are checkpointed between blocks. Input
    columns with the names of results are replaced.
    """
    spark = docs.sparkSession
    windows = item_windows(items, item_id, item_text)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    columns = [c for c in docs.columns if c not in ("n_words", "hits", "items", "n_hit", "contaminated")]
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows]))
        docs = docs.withColumn(f"__match{block}", _matches(F.col(text_col), index))
        if block < blocks - 1:
            checkpoint_root(spark)
            docs = docs.checkpoint()
    matches = [F.col(f"__match{b}") for b in range(blocks)]
    joined = docs.select(
        *columns,
        matches[0]["n_words"].alias("n_words"),
        F.array_sort(F.concat(*[m["hits"] for m in matches])).alias("hits"),
        F.array_sort(F.array_distinct(F.concat(*[m["items"] for m in matches]))).alias("items"),
    )
    return joined.withColumn("n_hit", _covered(F.col("hits"))).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))
    )


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        start,
        lambda seen, span: F.struct(
            F.greatest(seen["stop"], span["stop"]).alias("stop"),
            (seen["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(seen["stop"], span["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )

"""Stupid-backoff language-model scores of documents, from counts over the whole corpus.

Count tables are partitioned by n-gram hash. Every block of documents sends each
partition the distinct n-grams it needs, gets their corpus counts back, and sums
the scores per document. A document's own occurrences are taken off first: else
its rarest phrases, seen nowhere else, would look certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopweave.llm.packed import deal, from_bytes, partitions_for, to_bytes
from stopweave.llm.words import hash_windows, hash_words, spaced_words

#: Longest n-grams.
ORDER = 3
#: The factor for each step back to a shorter n-gram.
BACKOFF = 0.4
#: Text bytes whose n-grams of one length fill a hash partition.
PART_BYTES = 20_000_000
#: Text bytes in a block of documents, which one task holds in memory.
BLOCK_BYTES = 16_000_000


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the place of each one's text."""
    words = [spaced_words(t) for t in texts]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return hash_words([w for own in words for w in own]), owner


def _ngrams(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams that lie within a text, and where each one ends. Lengths never share a hash."""
    ends = np.flatnonzero(owner[n - 1 :] == owner[: max(len(owner) - n + 1, 0)])
    return hash_windows(words, n)[ends] + np.uint64(n), ends + n - 1


def _small(counts: np.ndarray) -> bytes:
    """Counts of one or more: a bit each, then a byte for those over one, then those of 255 or more in full."""
    more = counts[counts > 1]
    return np.packbits(counts > 1).tobytes() + more.clip(max=255).astype(np.uint8).tobytes() + more[more >= 255].astype("<i8").tobytes()


def _from_small(packed: bytes, size: int) -> np.ndarray:
    bits = -(-size // 8)
    over_one = np.unpackbits(np.frombuffer(packed, np.uint8, bits), count=size).astype(bool)
    more = np.frombuffer(packed, np.uint8, np.count_nonzero(over_one), bits).astype(np.int64)
    more[more == 255] = np.frombuffer(packed[bits + len(more) :], "<i8")
    counts = np.ones(size, np.int64)
    counts[over_one] = more
    return counts


def _total(table: pa.Table) -> pa.Table:
    """Of one length and hash partition: every block's n-grams with their counts over all blocks, in the order they came."""
    grams = [from_bytes(b) for b in table.column("grams").to_pylist()]
    counts = np.concatenate([_from_small(b, len(g)) for b, g in zip(table.column("counts").to_pylist(), grams)])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, weights=counts)[place].astype(np.int64)
    split = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
    return table.select(["block", "part", "n"]).append_column("totals", pa.array([_small(t) for t in split], pa.binary()))


def _in_other_texts(grams: np.ndarray, owner: np.ndarray, answers: dict[int, bytes], parts: int) -> np.ndarray:
    """How often all other documents have each n-gram of a block."""
    distinct, place = np.unique(grams, return_inverse=True)
    by, at, _ = deal(distinct, parts)
    corpus = np.empty(len(distinct), np.int64)
    for part, packed in answers.items():
        own = by[at[part] : at[part + 1]]
        corpus[own] = _from_small(packed, len(own))
    others = corpus[place] - 1
    # An n-gram that occurs once in all is this one; the rest may occur in their own text again.
    often = np.flatnonzero(others)
    _, same, copies = np.unique(owner[often] * len(distinct) + place[often], return_inverse=True, return_counts=True)
    others[often] -= copies[same] - 1
    return others


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Per document: ``n_words``, ``log_score`` (sum of natural logs) and ``mean_log_score`` per word.

    A word scores how often it follows the words before it in all other documents,
    as a share of how often those occur there. If it never does, the n-gram gets
    shorter, at a factor of ``BACKOFF`` a step; a word that no other document has
    counts as half an occurrence. Texts without words score 0, with a null mean.
    Repeated rows are separate documents. An empty table gives no rows.
    """
    parts = partitions_for(docs, text_col, PART_BYTES)
    blocks = partitions_for(docs, text_col, BLOCK_BYTES)
    # An id decides the block; rows that share one are told apart by their texts.
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int").alias("block"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )

    def ask(table: pa.Table) -> pa.Table:
        words, owner = _words(table.column("text").to_pylist())
        rows = []
        for n in range(1, order + 1):
            distinct, counts = np.unique(_ngrams(words, owner, n)[0], return_counts=True)
            by, at, rest = deal(distinct, parts)
            counts = counts[by]
            rows += [(p, n, to_bytes(rest[at[p] : at[p + 1]]), _small(counts[at[p] : at[p + 1]])) for p in range(parts) if at[p + 1] > at[p]]
        part, n, grams, counts = zip(*rows) if rows else ((),) * 4
        block = [table.column("block")[0].as_py()] * len(rows)
        return pa.table([pa.array(block, pa.int32()), pa.array(part, pa.int32()), pa.array(n, pa.int32()), pa.array(grams, pa.binary()), pa.array(counts, pa.binary())], ["block", "part", "n", "grams", "counts"])

    totals = (
        dealt.groupBy("block")
        .applyInArrow(ask, "block int, part int, n int, grams binary, counts binary")
        .groupBy("part", "n")
        .applyInArrow(_total, "block int, part int, n int, totals binary")
    )
    words_in_all = docs.select(F.sum(F.regexp_count(text_col, F.lit("[^ \\t-\\r]+"))).alias("n")).first()["n"] or 1

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        words, owner = _words(own.column("text").to_pylist())
        answer = [{} for _ in range(order + 1)]
        for n, part, packed in zip(*(answers.column(c).to_pylist() for c in ("n", "part", "totals"))):
            answer[n][part] = packed
        # The score by the longest n-gram seen elsewhere, and how many steps longer ones could have been.
        best, history, steps = np.empty(0), np.empty(0, np.int64), np.zeros(len(words), np.int64)
        for n in range(1, order + 1):
            grams, ends = _ngrams(words, owner, n)
            others = np.zeros(len(words), np.int64)
            others[ends] = _in_other_texts(grams, owner[ends], answer[n], parts)
            if n == 1:
                best = np.log(np.maximum(others, 0.5) / words_in_all)
            else:
                steps[ends] += 1
                seen = np.flatnonzero(others)
                best[seen], steps[seen] = np.log(others[seen] / history[seen - 1]), 0
            history = others
        best += steps * np.log(BACKOFF)
        n_words = np.bincount(owner, minlength=own.num_rows)
        sums = np.bincount(owner, weights=best, minlength=own.num_rows)
        mean = pa.array(np.divide(sums, n_words, out=np.zeros(len(sums)), where=n_words > 0), mask=n_words == 0)
        return pa.table({"id": own.column("id"), "n_words": n_words, "log_score": sums, "mean_log_score": mean})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"id {kind}, n_words long, log_score double, mean_log_score double"
    )
    return scored.withColumnRenamed("id", id_col)

"""Alignment of two tokenizers: which runs of their tokens cover the same bytes of a text.

Both tokenizers cut a text into tokens, so each gives an increasing list of byte
offsets where tokens end. Where both end, a group of tokens ends. Finding those
places is a merge of two sorted lists. The texts of a batch are merged as one
long pair of lists, cut along the diagonals of the merge path: a binary search
on each diagonal finds how many ends of either list lie before it. That gives
pieces of equal work, however long single texts are. Each piece is merged by
itself, and a group that crosses a cut is put together from what its pieces found.

Two tokens that end together also cover the same bytes as far as the shorter one
reaches, so one is a suffix of the other. This bounds the pairs that can ever be
linked by the vocabularies (about half a million), whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopweave.llm.vocabularies import byte_tokens, lengths, piece_tokens
from stopweave.llm.words import chunks

#: Ends of both lists in one piece of the merge.
PIECE = 1 << 16
#: Characters of the texts that are merged together.
BATCH_CHARS = 500_000

ALIGNED = "n_a long, n_b long, groups string, links array<int>"


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """Where to cut two increasing lists: rows of (how many of ``a``, how many of ``b``) lie before each cut.

    One binary search per diagonal, all of them at once. Equal values stay on one side.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    from_a, from_b = low, diagonal - low
    # A cut between two equal values moves behind both.
    parted = (from_a > 0) & (from_b < len(b))
    parted[parted] = a[from_a[parted] - 1] == b[from_b[parted]]
    return np.stack([from_a, from_b + parted], axis=1)


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold, in order; each piece finds its own."""
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cuts = merge_cuts(a, b, piece).tolist()
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
        own_a, own_b = a[a0:a1], b[b0:b1]
        if len(own_a) and len(own_b):
            place = np.minimum(np.searchsorted(own_b, own_a), len(own_b) - 1)
            same = np.flatnonzero(own_b[place] == own_a)
            found_a.append(same + a0)
            found_b.append(place[same] + b0)
    return np.concatenate(found_a), np.concatenate(found_b)


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of tokens of which one is a suffix of the other, as ``a_id * len(b) + b_id`` in order."""

    def by_label(labels: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, label in enumerate(labels):
            if label:
                found.setdefault(label, []).append(i)
        return found

    of_a, of_b = by_label(a), by_label(b)
    pairs = {i * len(b) + j for label, own in of_a.items() for at in range(len(label)) for j in of_b.get(label[at:], ()) for i in own}
    pairs |= {i * len(b) + j for label, own in of_b.items() for at in range(1, len(label)) for i in of_a.get(label[at:], ()) for j in own}
    return np.sort(np.fromiter(pairs, np.int64, len(pairs)))


@dataclass(frozen=True)
class TokenizerPair:
    """The files of a byte-level vocabulary (A) and a sentencepiece vocabulary (B), and the pairs of tokens that can be linked."""

    a_file: bytes
    b_file: bytes
    pairs: np.ndarray

    @classmethod
    def of(cls, a_file: bytes, b_file: bytes) -> TokenizerPair:
        return cls(a_file, b_file, possible_pairs(byte_tokens(a_file).labels, piece_tokens(b_file).labels))


class Aligner:
    """Aligns texts in a worker process."""

    def __init__(self, pair: TokenizerPair):
        self.a, self.b, self.pairs = byte_tokens(pair.a_file), piece_tokens(pair.b_file), pair.pairs
        self.a_lengths, self.b_lengths = lengths(self.a.labels), lengths(self.b.labels)
        # A token's id as written in the groups, followed by the sign for more of them or for the last one.
        self.names = [f"{i}{sign}" for i in range(len(self.a.labels)) for sign in ",|"]
        self.names += [f"{i}{sign}" for i in range(len(self.b.labels)) for sign in ",;"]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids by A and B, or none where one of them doesn't give back the text with a space before it."""
        if text:
            whole = " " + text
            a, b = self.a.encode_plain(whole), self.b.encode_plain(text)
            data = whole.encode()
            if b"".join(map(self.a.labels.__getitem__, a)) == data == b"".join(map(self.b.labels.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        both = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(x[k]) for x in both], np.int64) for k in (0, 1))
        a, b = (np.fromiter((i for x in both for i in x[k]), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
        last_a, last_b = common_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        links = np.searchsorted(self.pairs, a[last_a] * len(self.b.labels) + b[last_b]).astype(np.int32)
        # In the written form, a group's A tokens come before its B tokens.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(a) + len(b), np.int64)
        signs_a, signs_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 1
        written[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = 2 * a + signs_a
        written[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = 2 * (len(self.a.labels) + b) + signs_b
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(map(self.names.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
        # Every text ends where both tokenizers end, so its groups are those up to its last A token.
        offsets = np.concatenate([[0], np.searchsorted(last_a, np.cumsum(n_a) - 1, side="right")]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(links))],
            names=["n_a", "n_b", "groups", "links"],
        )


def align_tokens(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_a`` and ``n_b`` tokens, their ``groups``, and a link per group.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids by A and by B of each run of
    bytes that no shorter run can replace. A link joins the last tokens of a group,
    and is the number of their pair among ``pair.pairs``. Null and empty texts, and
    those that a tokenizer doesn't keep byte for byte, have no tokens, groups or links.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(sent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in chunks(texts, BATCH_CHARS):
                found = aligner.align(texts[start:stop])
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *found.columns], names=[id_col, *found.schema.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(align, f"`{id_col}` {kind}, {ALIGNED}")


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How many links of the whole corpus hold each pair of tokens, in the order of ``pair.pairs``.

    Each task counts into one array; only sums of pairs, which the vocabularies bound, reach the driver.
    """
    n_pairs = len(pair.pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_pairs, np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_pairs)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(totals[found])], names=["pair", "n"])

    sums = aligned.select("links").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_pairs, np.int64)
    counts[sums.column("pair").to_numpy()] = sums.column("n").to_numpy()
    return counts


def score_links(aligned: DataFrame, pair: TokenizerPair, n_b_ids: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A link counts as often as its pair is linked in the whole corpus. It is among
    the best if no other A token is linked more often to its B token. Read
    ``aligned`` from a table: it is passed over twice. ``n_b_ids`` is the size of B's vocabulary.
    """
    counts = link_counts(aligned, pair)
    highest = np.zeros(n_b_ids, np.int64)
    np.maximum.at(highest, pair.pairs % n_b_ids, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[pair.pairs % n_b_ids]))

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def score(links: pa.Array) -> pa.Array:
        own_counts, best = sent.value
        own, sizes = links.flatten().to_numpy(), np.diff(links.offsets.to_numpy())
        ends = np.cumsum(sizes)
        total = lambda values: (sums := np.concatenate([[0], np.cumsum(values, dtype=np.int64)]))[ends] - sums[ends - sizes]
        columns = [pa.array(sizes.astype(np.int64)), pa.array(total(best[own])), pa.array(total(own_counts[own]))]
        return pa.StructArray.from_arrays(columns, names=["n_links", "n_best", "count_sum"])

    others = [c for c in aligned.columns if c != "links"]
    return aligned.select(*others, score(F.col("links")).alias("__scores")).select(*others, "__scores.*")

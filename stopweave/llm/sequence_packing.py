"""Packing of tokenized documents into training sequences of one length, by swap-based local search.

Only a piece's length decides where it fits, so the search works on bins of
lengths: a *kind* of bin is a list of lengths with the number of bins filled that
way. The corpus is counted once by length, at most one number for each length a
sequence can hold, and one exchange between two kinds moves as many bins at a time as
both have. The search therefore costs the same for any number of documents, and
all of them take part in it.

Bins start filled greedily. Then documents move between bins that aren't full, one
by one, one for one or two for one, and always so that the sum of squared fills
grows: fuller bins get fuller, and others run empty and vanish. At last every document takes a
place of its length, by its number among the documents of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopweave.llm.vocabularies import byte_tokens

#: Tokens in a training sequence.
SEQUENCE = 2048
#: The id that ends every document.
END = 0

Kind = tuple[int, ...]  # lengths in a bin, longest first


def greedy_bins(lengths: dict[int, int], size: int = SEQUENCE) -> Counter[Kind]:
    """Fill bins with the longest lengths that fit, as many bins alike at a time as the counts allow."""
    left, bins = dict(lengths), Counter()
    while left:
        room, own = size, Counter()
        for length in sorted(left, reverse=True):
            n = min(room // length, left[length])
            if n:
                own[length] = n
                room -= n * length
        times = min(left[length] // n for length, n in own.items())
        bins[tuple(own.elements())] += times
        left = {length: n - times * own[length] for length, n in left.items() if n > times * own[length]}
    return bins


def _parcels(kind: Kind) -> dict[int, Kind]:
    """What a bin can give at once, by its tokens: one document or, where no single one has as many, two."""
    ones = Counter(kind)
    pairs = combinations(sorted(ones), 2)
    return {a + b: (a, b) for a, b in [*pairs, *((x, x) for x, n in ones.items() if n > 1)]} | {x: (x,) for x in ones}


def _changed(kind: Kind, gone: Kind, new: Kind) -> Kind:
    left = Counter(kind)
    left.subtract(gone)
    left.update(new)
    return tuple(sorted(left.elements(), reverse=True))


class _OpenBins:
    """The bins that aren't full, and which of them can give a number of tokens at once."""

    def __init__(self, bins: Counter[Kind], size: int):
        self.bins, self.size = Counter(), size
        self.givers: list[list[tuple[int, Kind]]] = [[] for _ in range(size + 1)]
        self.parcels: dict[Kind, dict[int, Kind]] = {}
        for kind, n in bins.items():
            self.add(kind, n)

    def add(self, kind: Kind, n: int) -> None:
        if not kind:
            return
        if not self.bins[kind] and sum(kind) < self.size:
            self.parcels[kind] = _parcels(kind)
            for tokens in self.parcels[kind]:
                heappush(self.givers[tokens], (sum(kind), kind))
        self.bins[kind] += n

    def take(self, kind: Kind, n: int) -> None:
        self.bins[kind] -= n
        if not self.bins[kind]:
            del self.bins[kind]
            self.parcels.pop(kind, None)

    def emptiest(self, tokens: int, target: Kind) -> Kind | None:
        """The emptiest bin that can give so many tokens to ``target``."""
        heap, own = self.givers[tokens], None
        while heap and (heap[0][1] not in self.bins or heap[0][1] == target and self.bins[target] < 2):
            entry = heappop(heap)
            own = entry if entry[1] == target else own
        found = heap[0][1] if heap else None
        if own:
            heappush(heap, own)
        return found

    def exchange(self, target: Kind) -> tuple[Kind, Kind, Kind] | None:
        """The exchange that fills ``target`` most: the giving bin, what it gives and what it gets back."""
        fill = sum(target)
        for gain in range(self.size - fill, 0, -1):
            for back, returned in ((0, ()), *self.parcels[target].items()):
                giver = self.emptiest(back + gain, target) if back + gain <= self.size else None
                if giver and sum(giver) < fill + gain:
                    given = self.parcels[giver][back + gain]
                    if (len(given), len(returned)) not in ((2, 0), (2, 2)):
                        return giver, given, returned
        return None


def local_search(bins: Counter[Kind], size: int = SEQUENCE) -> Counter[Kind]:
    """Exchange documents between bins that aren't full for as long as that raises the sum of squared fills.

    The fullest bins are served first, each with the exchange that fills it most:
    one document moves, or goes for one or two others, or two go for one. A bin
    only receives if it ends up fuller than the giving one was, so that one gets
    emptier and vanishes in the end.
    """
    found = _OpenBins(bins, size)
    changed = True
    while changed:
        changed = False
        for target in sorted(found.parcels, key=lambda k: (-sum(k), k)):
            while target in found.parcels and (best := found.exchange(target)):
                giver, given, returned = best
                times = found.bins[target] // 2 if giver == target else min(found.bins[target], found.bins[giver])
                for old, new in ((target, _changed(target, returned, given)), (giver, _changed(giver, given, returned))):
                    found.take(old, times)
                    found.add(new, times)
                changed = True
    return found.bins


#: Bits for a piece's number among those of its length.
NUMBER_BITS = 50


@dataclass(frozen=True)
class Places:
    """Where pieces go, as runs: the pieces of one length from one number on fill bins of one kind."""

    first: np.ndarray  # length and first number of a run, in order
    sequence: np.ndarray  # the run's first bin
    each: np.ndarray  # pieces of this length in every bin of the run
    offset: np.ndarray  # where the first of them begins

    @classmethod
    def of(cls, bins: Counter[Kind]) -> Places:
        runs, used, sequence = [], Counter(), 0
        for kind in sorted(bins, reverse=True):
            offset = 0
            for length, each in sorted(Counter(kind).items(), reverse=True):
                runs.append((length << NUMBER_BITS | used[length], sequence, each, offset))
                used[length] += each * bins[kind]
                offset += each * length
            sequence += bins[kind]
        return cls(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it, for pieces given by length and number."""
        key = lengths.astype(np.int64) << NUMBER_BITS | numbers
        run = np.searchsorted(self.first, key, side="right") - 1
        bin_, place = np.divmod(key - self.first[run], self.each[run])
        return self.sequence[run] + bin_, self.offset[run] + place * lengths


def cut_documents(docs: DataFrame, tokenizer_json: bytes, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE) -> DataFrame:
    """Tokenize documents and cut those that are longer than a sequence; a row per piece.

    Each document ends with the token ``END``. Only the first piece of a long one
    can be shorter than a sequence. ``number`` counts the pieces of one length within ``task``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = byte_tokens(tokenizer_json), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*tokens.encode(text or ""), END], "<u4")
                stops = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - size) if piece else 0
                    rows.append((at, piece, start, stop - start, zlib.crc32(ids[start:stop]), task, seen[stop - start]))
                    seen[stop - start] += 1
            at, *columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                names=[id_col, "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, task long, number long"
    )


def pack_documents(
    docs: DataFrame, tokenizer_json: bytes, folder: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE
) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` tokens, as few as the search finds.

    Returns a row per piece of a document: its id, ``piece``, ``start`` in the
    document, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the
    sequence. Null and empty texts are one token, ``END``. Repeated rows are packed
    each time. ``folder`` takes the table of cut pieces, so that each text is tokenized once.
    """
    spark = docs.sparkSession
    cut_documents(docs, tokenizer_json, id_col, text_col, size).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # At most one row per length, and so at most ``size``.
    by_length = counts.groupBy("length").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    places = spark.sparkContext.broadcast(Places.of(local_search(greedy_bins(dict(zip(by_length["length"], by_length["n"])), size), size)))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, places.value.find(lengths.to_numpy(), numbers.to_numpy()))), names=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = pieces.join(firsts, ["task", "length"]).withColumn("place", place("length", F.col("first") + F.col("number")))
    return placed.select(id_col, "piece", "start", "length", "ids_crc32", "place.*")

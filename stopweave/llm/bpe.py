"""BPE encoding and decoding with a deterministic tokenization automaton.

The automaton reads tokens. Its start state has an arc for every byte. Merges
are then applied in order, each by a gadget for its pair (a, b): the state that
``a`` leads to loses its ``b`` arc, and every state with an ``a`` arc gets an arc
for the merged token. What remains are exactly the token sequences that BPE
produces, so a word's encoding is the one path that spells it.

Every state is reached by one token, and a merge adds or removes an arc at a
known time. The transition table is therefore filled for the states and arcs
that texts reach, from the times at which the gadgets changed them; written out
whole it would have a cell for each pair of tokens.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The published split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = float("inf")
#: Words and table cells that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Characters of the longest words that are remembered.
SHORT = 48
#: Bytes of the longest word ends that are remembered; longer ones seldom come again.
SHORT_END = 7


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Encoded words; those that are missing are encoded as they are looked up."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.encode(word)
        if len(word) <= SHORT:
            self[word] = found
        return found


class TokenAutomaton:
    """Encodes texts and gives the bytes of tokens, for one byte-level BPE vocabulary file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, byte_of = spec["model"], _byte_characters()
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_bytes = lambda token: bytes(map(byte_of.__getitem__, token))
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.labels = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for label, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.labels[i] = label
        self.merged: dict[tuple[int, int], int] = {}  # pair -> time of its gadget
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> its pair and that time
        for time, merge in enumerate(model["merges"]):
            a, b = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[a], self.ids[b]
            self.merged[pair] = time
            self.parts.setdefault(self.ids[a + b], (*pair, time))
        # The bytes of all tokens as a tree: (node, byte) -> next node and the token that ends there, or -1.
        self.spelling: dict[int, tuple[int, int]] = {}
        nodes = {b"": 0}
        for label in sorted(self.ids):
            for stop in range(1, len(label) + 1):
                if label[:stop] not in nodes:
                    nodes[label[:stop]] = len(nodes)
                    at = nodes[label[: stop - 1]] << 8 | label[stop - 1]
                    self.spelling[at] = nodes[label[:stop]], self.ids.get(label[:stop], -1)
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.removed: dict[tuple[int, int], float] = {}
        self.words = _Words(self._word)
        self.ends: dict[bytes, tuple[int, ...]] = {}

    def removal(self, state: int, token: int) -> float:
        """When the state that ``state`` leads to lost its arc for ``token``; NEVER if it still has it."""
        key = state, token
        if (time := self.removed.get(key)) is None:
            time = self.removed[key] = self._removal(state, token)
        return time

    def _removal(self, state: int, token: int) -> float:
        own = self.parts.get(state)
        if own is not None:
            # A merged token's state starts as a copy of the state of its right part.
            inherited = self.removal(own[1], token)
            if inherited < own[2]:
                return inherited
        arc = self.parts.get(token)
        if arc is not None and (own is None or arc[2] >= own[2]) and self.removal(state, arc[0]) <= arc[2]:
            return arc[2]  # it had no arc for the left part by then, so it never got this one
        return self.merged.get((state, token), NEVER)

    def _arcs(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """Tokens that spell the word on from ``at``, and where they end; the longest is last."""
        spelling, node, found = self.spelling, 0, []
        for stop in range(at, len(word)):
            step = spelling.get(node << 8 | word[stop])
            if step is None:
                break
            node, token = step
            if token >= 0:
                found.append((token, stop + 1))
        return found

    def path(self, word: bytes) -> list[int]:
        """The tokens along the one path that spells the word."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        removed, end = self.removed, len(word)
        tokens: list[int] = []
        untried = [self._arcs(word, 0)]
        seen = set()  # no two paths reach the same place, so a dead end needs no second visit
        while True:
            while untried[-1]:
                token, stop = untried[-1].pop()
                if stop not in seen:
                    if tokens:
                        state = tokens[-1]
                        time = removed.get((state, token))
                        if (self.removal(state, token) if time is None else time) != NEVER:
                            continue
                    tokens.append(token)
                    if stop == end:
                        return tokens
                    seen.add(stop)
                    untried.append(self._arcs(word, stop))
            untried.pop()
            tokens.pop()

    def spell(self, rest: bytes) -> tuple[int, ...]:
        """The same path as :meth:`path`, for short words: ends of words are remembered, as many words share them."""
        found = self.ends.get(rest)
        if found is None:
            if len(self.ends) >= REMEMBERED:
                self.ends.clear()
            arcs = self._arcs(rest, 0)
            while found is None:
                token, stop = arcs.pop()
                if stop == len(rest):
                    found = (token,)
                else:
                    end = self.spell(rest[stop:])
                    time = self.removed.get((token, end[0]))
                    if (self.removal(token, end[0]) if time is None else time) == NEVER:
                        found = (token, *end)
            if len(rest) <= SHORT_END:
                self.ends[rest] = found
        return found

    def _word(self, word: str) -> bytes:
        if len(self.removed) >= 4 * REMEMBERED:
            self.removed.clear()
        tokens = self.spell(word.encode()) if len(word) <= SHORT else self.path(word.encode())
        return array("i", tokens).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. A special token's name in it becomes that token."""
        pieces = self.split_special.split(text) if self.split_special else [text]
        out = []
        for piece in pieces:
            if piece in self.special:
                out.append(np.int32(self.special[piece]).tobytes())
            else:
                out.extend(map(self.words.__getitem__, SPLIT.findall(piece)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, one after the other; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _compiled(tokenizer_json: str) -> TokenAutomaton:
    return TokenAutomaton(tokenizer_json)


def _encode(texts: pa.Array, automaton: TokenAutomaton) -> pa.ListArray:
    ids = [automaton.encode(t or "") for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def _decode(lists: pa.ListArray, automaton: TokenAutomaton) -> pa.StringArray:
    ids, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
    return pa.array([automaton.decode(ids[start:stop].tolist()) for start, stop in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.string())


def encode_text(text: Column, tokenizer_json: str) -> Column:
    """Token ids of whole texts, as an array. Null and empty texts have no tokens."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, _compiled(tokenizer_json))

    return encode(text)


def decode_ids(ids: Column, tokenizer_json: str) -> Column:
    """The text that token ids spell, special tokens included. Null gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decode(lists, _compiled(tokenizer_json))

    return decode(ids)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file (about a megabyte), read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """Documents with their ``token_ids`` and the ``decoded`` text of those, in one pass over the texts."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        automaton = _compiled(tokenizer_json)
        ids = _encode(texts, automaton)
        return pa.StructArray.from_arrays([ids, _decode(ids, automaton)], names=["ids", "decoded"])

    result = both(F.col(text_col))
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["decoded"]})
